"""Quality rules kept in a bitmask ledger.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a new policy, a comparison of policies or an
ablation is bit arithmetic over a narrow table and never reads texts again.

Rules keep their bit for ever: new rules go to the end of ``RULES`` and retired
ones stay in place, unused by later policies.

Defined results for odd input: a null or empty text measures zero everywhere
and fails ``few_words``; repeated rows are judged one by one; columns of the
input other than the text pass through the ledger only when asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.landed import read_landed

SYMBOL = "[#*$%&|<>]+"
SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Words of a text: runs of anything but ASCII white space.
WORDS = r"array_remove(split(body, '[\\x20\\x09-\\x0D]+'), '')"

# One hash for each run of WINDOW words.
WINDOW_HASHES = f"""
CASE WHEN size(words) < {WINDOW} THEN array()
     ELSE transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))) END
"""

# Words inside windows that the text holds twice or more. Windows sort by hash,
# those equal to a neighbour are kept, and their word ranges are merged.
REPEATED_WORDS = f"""
CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L
     ELSE aggregate(
       sort_array(flatten(transform(
         array(sort_array(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))),
         s -> transform(filter(s, (e, j) -> e.h = get(s, j - 1).h OR e.h = get(s, j + 1).h), e -> e.i)))),
       named_struct('upto', 0, 'n', 0L),
       (a, i) -> named_struct('upto', i + {WINDOW}, 'n', a.n + {WINDOW} - greatest(a.upto - i, 0)),
       a -> a.n) END
"""

# (rule, condition for failing it), by bit. Conditions read the measurements.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("shouting", "2 * n_capitals > word_chars"),
    ("duplicate_lines", "10 * n_dup_lines > 3 * n_lines AND n_dup_lines > 2"),
    ("stuttering", "10 * n_stutters > 3 * n_words"),
    ("word_length", "word_chars > 20 * n_words"),
)

BASE_POLICY = ("few_words", "repeated_windows")
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": BASE_POLICY,
    "v2": (*BASE_POLICY, "symbols", "shouting", "duplicate_lines", "stuttering", "word_length"),
}


def count_of(pattern: str) -> Column:
    """Characters of the text inside matches of the pattern."""
    return (F.length("body") - F.length(F.regexp_replace("body", pattern, ""))).cast("long")


def measured(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and the measurements of each text that the rules read."""
    return (
        docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("body"))
        .withColumn("words", F.expr(WORDS))
        .withColumn("windows", F.expr(WINDOW_HASHES))
        .withColumn("lines", F.expr(r"filter(split(body, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')"))
        # As a generated row, measurements are taken once, whatever reads them.
        .select(*keep, F.inline(F.array(F.struct(
            F.expr("cast(size(words) as bigint)").alias("n_words"),
            F.length(F.regexp_replace("body", SPACE, "")).cast("long").alias("word_chars"),
            count_of(SYMBOL).alias("n_symbols"),
            F.expr("cast(size(lines) as bigint)").alias("n_lines"),
            F.expr("cast(size(lines) - size(array_distinct(lines)) as bigint)").alias("n_dup_lines"),
            F.expr(REPEATED_WORDS).alias("n_repeat_words"),
            count_of(r"\p{Lu}+").alias("n_capitals"),
            F.expr("cast(size(filter(words, (w, i) -> w = get(words, i - 1))) as bigint)").alias("n_stutters"),
        ))))
    )


def policy_mask(policy: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in policy)


def fails(policy: tuple[str, ...], failed: str = "failed_rules") -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def rule_ledger(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: measurements and ``failed_rules``, a bit per failed rule."""
    bits = " + ".join(f"IF({condition}, {1 << i}L, 0L)" for i, (_, condition) in enumerate(RULES))
    return measured(docs, text, keep).withColumn("failed_rules", F.expr(bits))


def ablations(ledger: DataFrame, policy: tuple[str, ...]) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects.

    The second count is what the policy would keep in addition without the
    rule. Documents are counted per distinct ledger value first, so the rules
    are compared on a table of at most a few hundred rows.
    """
    mask = policy_mask(policy)
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits[r]).cast("long").alias("bit")) for r in policy]))
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long"))
    return (
        ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
        .select("failed", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger of all documents with the base verdict and that of the current policy."""
    ledger = rule_ledger(read_landed(spark, source_dir, "documents"))
    return ledger.withColumn("base_failed", fails(BASE_POLICY)).withColumn("kept", ~fails(POLICIES["v2"]))
