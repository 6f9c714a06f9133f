"""Column expressions shared by the survey operators.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Entity key columns of survey tables, highest priority first.
KEY_PRIORITY = ("SEQN", "SAMPLEID", "DRXFDCD", "DRXMC", "POOLID")

# Codebook label that marks a continuous (numeric) variable.
RANGE_LABEL = "Range of Values"

# Codebook code that stands for a missing answer; it never labels a value.
MISSING_CODE = "."

# Text the variable dictionary carries for the respondent key.
SEQN_LABEL = "Respondent sequence number"

# Whole numbers below this magnitude print through a 64-bit integer.
_LONG_LIMIT = 9.2e18

_SCI = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_name(c: Column | str) -> Column:
    """Table and variable names compare upper-cased with trailing blanks removed."""
    return F.upper(F.rtrim(_col(c)))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Referencing a lambda variable many times costs nothing, whereas
    referencing a column expression many times copies it into the plan and
    the generated code each time.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def scientific_to_plain(s: Column) -> Column:
    """Rewrite Java ``%.Ne`` text such as ``-1.2300e-04`` as a plain decimal.

    Trailing zeros of the mantissa are dropped, so the result is the
    shortest plain spelling of the same decimal.
    """

    def parts(t: Column) -> Column:
        digits = F.regexp_replace(
            F.concat(F.regexp_extract(t, _SCI, 2), F.regexp_extract(t, _SCI, 3)), "0+$", ""
        )
        return F.struct(
            F.regexp_extract(t, _SCI, 1).alias("sign"),
            F.when(digits == "", F.lit("0")).otherwise(digits).alias("digits"),
            F.regexp_extract(t, _SCI, 4).cast("int").alias("exp"),
        )

    def body(p: Column) -> Column:
        digits, exp = p["digits"], p["exp"]
        n = F.length(digits)
        whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp - n + 1, F.lit(0))))
        mid = F.concat(F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2, n))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), F.greatest(-exp - 1, F.lit(0))), digits)
        return F.concat(p["sign"], F.when(exp >= n - 1, whole).when(exp >= 0, mid).otherwise(small))

    return _let(s, lambda t: _let(parts(t), body))


def _shortest_scientific(x: Column) -> Column:
    # Any decimal of at most 15 significant digits survives a round trip
    # through a normal double, so the first of 15, 16 and 17 digits that reads
    # back exactly, with trailing zeros dropped, is the shortest spelling.
    def reads_back(fmt: str, otherwise):
        return lambda v: _let(
            F.format_string(fmt, v),
            lambda s: F.when(s.cast("double") == v, s).otherwise(otherwise(v)),
        )

    def seventeen(v: Column) -> Column:
        return F.format_string("%.16e", v)

    def sixteen(v: Column) -> Column:
        return _let(v, reads_back("%.15e", seventeen))

    def subnormal(v: Column) -> Column:
        out = F.format_string("%.16e", v)
        for k in range(15, -1, -1):
            f = F.format_string(f"%.{k}e", v)
            out = F.when(f.cast("double") == v, f).otherwise(out)
        return out

    def normal_or_not(v: Column) -> Column:
        return F.when(F.abs(v) < F.lit(2.2250738585072014e-308), subnormal(v)).otherwise(
            _let(v, reads_back("%.14e", sixteen))
        )

    return _let(x, normal_or_not)


def number_text(c: Column | str) -> Column:
    """Text of a double as a survey code.

    Integral values print as whole numbers without a decimal point (2.0 is
    ``2``); other values print as the shortest decimal that reads back to
    the same double, never with an exponent (0.000123, 123456789.5). Null
    stays null. A column given by name is built from one SQL expression,
    which keeps plans of wide tables cheap to analyse.
    """
    if isinstance(c, str):
        return number_text_sql(quote_ident(c))
    x = c.cast("double")
    integral = (x == F.floor(x)) & (F.abs(x) < F.lit(_LONG_LIMIT))
    special = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(integral, x.cast("long").cast("string"))
        .when(special, x.cast("string"))
        .otherwise(scientific_to_plain(_shortest_scientific(x)))
    )


def quote_ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


_SCI_SQL = "'^(-?)([0-9])[.]?([0-9]*)e([+-][0-9]+)$'"

# Non-integral values between 0.001 and 10 million first take the JVM's own
# spelling, which is plain decimal there and always reads back exactly. It is
# kept when it has at most 15 significant digits: distinct decimals of 15
# digits or fewer never share a double, so that spelling is the shortest.
# Anything else searches the digit count (1 to 17) for the first spelling
# that reads back, and writes it plainly.
_FAST_SQL = "CAST({x} AS STRING)"

_NUMBER_TEXT_SQL = """CASE
  WHEN {x} IS NULL THEN CAST(NULL AS STRING)
  WHEN {x} = floor({x}) AND abs({x}) < 9.2e18 THEN CAST(CAST({x} AS BIGINT) AS STRING)
  WHEN isnan({x}) OR abs({x}) = CAST('Infinity' AS DOUBLE) THEN CAST({x} AS STRING)
  WHEN abs({x}) >= 0.001 AND abs({x}) < 1e7
       AND length(trim(LEADING '0' FROM translate({fast}, '-.', ''))) <= 15 THEN {fast}
  ELSE element_at(transform(array(element_at(filter(
      transform(sequence(0, 16), k -> format_string(concat('%.', CAST(k AS STRING), 'e'), {x})),
      c -> CAST(c AS DOUBLE) = {x}), 1)), s -> element_at(transform(array(named_struct(
      'sign', regexp_extract(s, {p}, 1),
      'digits', coalesce(nullif(regexp_replace(
          concat(regexp_extract(s, {p}, 2), regexp_extract(s, {p}, 3)), '0+$', ''), ''), '0'),
      'exp', CAST(regexp_extract(s, {p}, 4) AS INT))), q -> concat(q.sign, CASE
        WHEN q.exp >= length(q.digits) - 1 THEN concat(q.digits, repeat('0', q.exp - length(q.digits) + 1))
        WHEN q.exp >= 0 THEN concat(substr(q.digits, 1, q.exp + 1), '.', substr(q.digits, q.exp + 2))
        ELSE concat('0.', repeat('0', -q.exp - 1), q.digits) END)), 1)), 1)
END"""


def number_text_sql(sql: str) -> Column:
    """:func:`number_text` of a SQL expression (a quoted column, ``num['X']``, ...)."""
    x = f"CAST({sql} AS DOUBLE)"
    return F.expr(_NUMBER_TEXT_SQL.format(x=x, p=_SCI_SQL, fast=_FAST_SQL.format(x=x)))


# Number of double-typed code columns from which a table's conversions share
# one array expression.
ARRAY_CONVERSION_FROM = 16


def _is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def code_texts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` of ``df`` by their code text, as :func:`code_text` does.

    A few double-typed columns get one generated expression each, which
    runs fastest. Past :data:`ARRAY_CONVERSION_FROM` of them, the columns of
    a row are converted together by one ``transform`` over an array, so the
    plan of a wide table holds a single conversion expression and stays cheap
    to optimise; the next projection picks the texts out again.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = [c for c in columns if c in types]
    frac = [c for c in wanted if _is_fractional(types[c])]
    if len(frac) < ARRAY_CONVERSION_FROM:
        return df.select(
            *[code_text(c, types[c]).alias(c) if c in wanted else F.col(quote_ident(c)) for c in df.columns]
        )
    x = "CAST(v AS DOUBLE)"
    body = _NUMBER_TEXT_SQL.format(x=x, p=_SCI_SQL, fast=_FAST_SQL.format(x=x))
    values = ", ".join(f"CAST({quote_ident(c)} AS DOUBLE)" for c in frac)
    texts = F.expr(f"transform(array({values}), v -> {body})")
    keep = [c for c in df.columns if c not in frac]
    staged = df.select(*[F.col(quote_ident(c)) for c in keep], texts.alias("__code_texts"))
    pos = {c: i for i, c in enumerate(frac)}
    out = []
    for c in df.columns:
        if c in pos:
            out.append(F.col("__code_texts")[pos[c]].alias(c))
        elif c in wanted:
            out.append(code_text(c, types[c]).alias(c))
        else:
            out.append(F.col(quote_ident(c)))
    return staged.select(*out)


def decimal_text(c: Column, dtype: T.DecimalType) -> Column:
    """All digits of a decimal, without an exponent or trailing zeros after the point."""
    if not dtype.scale:
        return c.cast("string")
    # A fixed number of places keeps very small values out of scientific notation.
    digits = F.replace(F.format_number(c, dtype.scale), F.lit(","), F.lit(""))
    return F.regexp_replace(digits, r"\.?0+$", "")


def code_text(c: Column | str, dtype: T.DataType) -> Column:
    """The code a cell stands for, as text.

    Strings stay as they are, doubles follow :func:`number_text`, decimals keep all
    digits, and dates and timestamps read as Spark prints and parses them.
    """
    name = c if isinstance(c, str) else None
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DecimalType):
        return decimal_text(c, dtype)
    if not _is_fractional(dtype):
        return c.cast("string")
    return number_text(name if name is not None else c)


def strip_crlf(c: Column | str) -> Column:
    """Delete every CR LF pair; lone CR, lone LF and tabs stay."""
    return F.replace(_col(c), F.lit("\r\n"), F.lit(""))


def strip_quote_chars(c: Column | str) -> Column:
    """Delete every double-quote character."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """An empty string is a missing answer."""
    return F.nullif(_col(c), F.lit(""))
