"""Association of every laboratory analyte with one response, adjusted for covariates.

A linear model per analyte differs from the others only in its last term and in the rows
that have a value. All models therefore come from sums of products: tasks multiply the
columns of their rows once for all analytes, Spark adds up the sums, and each model is a
small system of equations, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = (
    "analyte string, n long, estimate double, std_error double, t_value double, p_value double, q_value double"
)
# A term counts as a combination of the others if less than this share of its variance is its own.
LEAST_OWN_VARIANCE = 1e-10


def product_sums(rows: DataFrame, shared: int, terms: list[str]) -> dict[str, np.ndarray]:
    """Per term, the sums of products of the first ``shared`` columns and the term's own, over rows that have it.

    The columns after the first ``shared`` ones are those of the terms.
    """
    pairs = list(combinations_with_replacement(range(shared), 2))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(terms), len(pairs) + shared + 1))
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]
            base, values = np.stack(columns[:shared], axis=1), np.stack(columns[shared:], axis=1)
            held = ~np.isnan(values)
            values = np.where(held, values, 0)
            products = np.stack([base[:, i] * base[:, j] for i, j in pairs], axis=1)
            total += np.concatenate(
                [held.T.astype(float) @ products, values.T @ base, (values**2).sum(axis=0)[:, None]], axis=1
            )
        yield pa.record_batch({"term": pa.array(terms), "sums": pa.array(total.tolist(), pa.list_(pa.float64()))})

    sums = rows.mapInArrow(multiply, "term string, sums array<double>").select("term", F.posexplode("sums"))
    found = {t: np.zeros((shared + 1, shared + 1)) for t in terms}
    places = [*pairs, *((i, shared) for i in range(shared + 1))]
    for term, at, value in sums.groupBy("term", "pos").agg(F.sum("col")).collect():
        i, j = places[at]
        found[term][i, j] = found[term][j, i] = value
    return found


def solve_last_term(sums: np.ndarray, levels: int) -> tuple[int, float | None, float | None, int]:
    """``(n, estimate, std_error, degrees of freedom)`` of the last column in the model of column 1.

    Column 0 is the constant. The ``levels`` columns before the last one are indicators
    of a category: the first level present is the baseline, absent ones have no term.
    """
    n, last = round(sums[0, 0]), len(sums) - 1
    indicators = [i for i in range(last - levels, last) if sums[i, i] > 0]
    used = [*range(2, last - levels), *indicators[1:], last]
    free = n - len(used) - 1
    if free <= 0:
        return n, None, None, free
    centred = sums - np.outer(sums[0], sums[0]) / n
    spread = np.diag(centred)[used]
    if (spread <= 1e-13 * np.diag(sums)[used]).any():
        return n, None, None, free
    scale = np.sqrt(spread)
    alike = centred[np.ix_(used, used)] / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < LEAST_OWN_VARIANCE:
        return n, None, None, free
    inverse = np.linalg.inv(alike)
    weights = inverse @ (centred[used, 1] / scale)
    left = max(centred[1, 1] - weights @ (centred[used, 1] / scale), 0.0)
    return n, weights[-1] / scale[-1], float(np.sqrt(left / free * inverse[-1, -1])) / scale[-1], free


def adjusted_p_values(p_values: list[float | None]) -> list[float | None]:
    """Benjamini-Hochberg values; those without a p-value are left out."""
    known = sorted((p, i) for i, p in enumerate(p_values) if p is not None)
    adjusted: list[float | None] = [None] * len(p_values)
    least = 1.0
    for rank, (p, i) in reversed(list(enumerate(known, 1))):
        least = adjusted[i] = min(least, p * len(known) / rank)
    return adjusted


def associate(rows: DataFrame, response: str, numeric: list[str], category: str, terms: list[str]) -> DataFrame:
    """One row per term: its estimate, error, t, p and q value in the linear model of ``response``.

    Each model has an intercept, the ``numeric`` columns, the levels of ``category`` and
    the term, over the rows where the term is not null. Other columns must not be null.
    A term that depends on the others, or has too few rows, has no estimate.
    """
    spark = rows.sparkSession
    levels = sorted(r[0] for r in rows.select(category).distinct().collect())
    continuous = [response, *numeric, *terms]
    # Values near zero keep their digits in sums of squares; with an intercept, a shift changes no estimate.
    means = rows.agg(*(F.avg(c).alias(c) for c in continuous)).first()
    shifted = {c: F.col(c).cast("double") - F.lit(means[c] or 0.0) for c in continuous}
    columns = [
        F.lit(1.0),
        *(shifted[c] for c in (response, *numeric)),
        *((F.col(category) == level).cast("double") for level in levels),
        *(shifted[c] for c in terms),
    ]
    ready = rows.select(*(c.alias(f"c{i}") for i, c in enumerate(columns)))
    student = spark._jvm.org.apache.commons.math3.distribution.TDistribution
    found = []
    for term, sums in product_sums(ready, 2 + len(numeric) + len(levels), terms).items():
        n, estimate, error, free = solve_last_term(sums, len(levels))
        t = estimate / error if error else None
        p = 2 * student(float(free)).cumulativeProbability(-abs(t)) if t is not None else None
        found.append((term, n, estimate, error, t, p))
    q_values = adjusted_p_values([row[-1] for row in found])
    plain = [tuple(None if v is None else v if isinstance(v, (str, int)) else float(v) for v in (*row, q)) for row, q in zip(found, q_values)]
    return spark.createDataFrame(plain, RESULT_SCHEMA)
