"""Logistic regression for a population, with errors that respect the survey's design.

Each turn of Newton's method needs only sums of products over the rows. Tasks add up
their own rows with NumPy, and a system with one equation per term is left to solve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.warehouse import Warehouse

RESULT_SCHEMA = "term string, estimate double, std_error double, odds_ratio double, ci_low double, ci_high double, n long"
DESIGN = ("years", "SDMVSTRA", "SDMVPSU")
INTERCEPT = "(Intercept)"
# Without a finite maximum, each turn moves the estimates on by about one unit.
TURNS, CLOSE = 30, 1e-9
# A term counts as a combination of the others if less than this share of its variance is its own.
LEAST_OWN_VARIANCE = 1e-10


def likelihood_sums(rows: DataFrame, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and information of the weighted model at the estimates ``at``.

    ``rows`` holds the weight, the response and then the terms.
    """
    k = len(at)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + k + k * k)
        for batch in batches:
            w, y, *x = (c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns)
            x = np.stack(x, axis=1)
            eta = x @ at
            # The chances of both responses, each with all its digits however small it is.
            yes, no = np.exp(-np.logaddexp(0, -eta)), np.exp(-np.logaddexp(0, eta))
            total[0] += w @ (y * eta - np.logaddexp(0, eta))
            total[1 : k + 1] += (w * (y * no - (1 - y) * yes)) @ x
            total[k + 1 :] += ((x * (w * yes * no)[:, None]).T @ x).ravel()
        yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()), "value": pa.array(total)})

    sums = np.zeros(1 + k + k * k)
    for place, value in rows.mapInArrow(add_up, "place int, value double").groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    return sums[0], sums[1 : k + 1], sums[k + 1 :].reshape(k, k)


def solve(information: np.ndarray, right: np.ndarray) -> np.ndarray | None:
    """The solution of the system, or None if its terms depend on each other."""
    scale = np.sqrt(np.diag(information))
    if not (np.isfinite(scale).all() and (scale > 0).all()):
        return None
    alike = information / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < LEAST_OWN_VARIANCE:
        return None
    return (np.linalg.solve(alike, (right.T / scale).T).T / scale).T


def maximise(rows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The estimates with the greatest likelihood and the information there; None without a single finite maximum."""
    at = np.zeros(k)
    best, gradient, information = likelihood_sums(rows, at)
    for _ in range(TURNS):
        step = solve(information, gradient)
        if step is None:
            return None
        # A step that overshoots is shortened. Rounding alone may lower the likelihood a little.
        while True:
            reached, gradient, information = likelihood_sums(rows, at + step)
            if reached >= best - 1e-9 * abs(best) or np.abs(step).max() < CLOSE:
                break
            step = step / 2
        at, best = at + step, reached
        if np.abs(step).max() < CLOSE * (1 + np.abs(at).max()):
            return at, information
    return None


def design_variance(rows: DataFrame, clusters: DataFrame, terms: list[str], at: np.ndarray) -> np.ndarray:
    """How much the gradient varies between the clusters of each stratum, summed over strata.

    ``clusters`` lists those of the whole design. One without rows adds nothing to the
    gradient but is counted, and a stratum with one cluster has no variance.
    """
    eta = sum((F.col(t) * float(b) for t, b in zip(terms, at)), F.lit(0.0))
    left = F.col("weight") * (F.col("response") - 1 / (1 + F.exp(-eta)))
    z = rows.groupBy(*DESIGN).agg(*(F.sum(left * F.col(t)).alias(t) for t in terms))
    stratum = list(DESIGN[:-1])
    every = clusters.join(z, list(DESIGN), "left").fillna(0.0, terms)
    means = every.groupBy(*stratum).agg(F.count("*").alias("m"), *(F.avg(t).alias(f"mean_{t}") for t in terms))
    d = [F.col(t) - F.col(f"mean_{t}") for t in terms]
    share = F.col("m") / (F.col("m") - 1)
    places = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    sums = every.join(means.where("m > 1"), stratum).agg(*(F.coalesce(F.sum(share * d[i] * d[j]), F.lit(0.0)) for i, j in places)).first()
    out = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(places, sums):
        out[i, j] = out[j, i] = value
    return out


def population_odds(
    cohort: DataFrame, design: DataFrame, response: str, numeric: list[str], category: str, warehouse: Warehouse, key: str = "SEQN"
) -> DataFrame:
    """One row per term of the logistic model of ``response``: estimate, error, odds ratio and its limits.

    ``design`` holds each respondent's ``weight``, cycle, stratum and cluster; rows of
    others are left out. Terms are the intercept, ``numeric`` and the levels of
    ``category`` in the cohort but for the smallest. Without a single finite maximum, as
    when a term separates the responses, only ``term`` and ``n`` are given.
    """
    joined = cohort.select(key, response, *numeric, category).join(design, key)
    joined = warehouse.write(joined, "_odds", "cohort")
    levels = sorted(r[0] for r in joined.select(category).distinct().collect())[1:]
    names = [INTERCEPT, *numeric, *(f"{category}{level}" for level in levels)]
    columns: list[Column] = [*(F.col(c).cast("double") for c in numeric), *((F.col(category) == level).cast("double") for level in levels)]
    # Terms of like size make "close" mean the same for all of them.
    spread = joined.agg(F.count("*"), *(f(c) for c in columns for f in (F.avg, F.stddev_pop))).first()
    n, centre, scale = spread[0], np.array(spread[1::2], float), np.array(spread[2::2], float)
    nothing = [(name, None, None, None, None, None, n) for name in names]
    spark = cohort.sparkSession
    if not n or (scale <= 1e-13 * np.abs(centre)).any():
        return spark.createDataFrame(nothing, RESULT_SCHEMA)
    terms = [f"x{i}" for i in range(len(names))]
    scaled = [F.lit(1.0), *((c - float(m)) / float(s) for c, m, s in zip(columns, centre, scale))]
    rows = joined.select(*DESIGN, F.col("weight").cast("double").alias("weight"), F.col(response).cast("double").alias("response"),
                         *(c.alias(t) for c, t in zip(scaled, terms)))
    # Weights of mean one keep the sums near the number of rows; errors do not depend on it.
    mean_weight = rows.agg(F.avg("weight")).first()[0]
    rows = rows.withColumn("weight", F.col("weight") / mean_weight)
    found = maximise(rows.select("weight", "response", *terms), len(terms))
    if found is None:
        return spark.createDataFrame(nothing, RESULT_SCHEMA)
    at, information = found
    inverse = solve(information, np.eye(len(terms)))
    if inverse is None:
        return spark.createDataFrame(nothing, RESULT_SCHEMA)
    variance = inverse @ design_variance(rows, design.select(*DESIGN).distinct(), terms, at) @ inverse.T
    back = np.diag([1.0, *(1 / scale)])
    back[0, 1:] = -centre / scale
    estimates, errors = back @ at, np.sqrt(np.maximum(np.diag(back @ variance @ back.T), 0))
    with np.errstate(over="ignore"):
        limits = np.exp([estimates, estimates - 1.96 * errors, estimates + 1.96 * errors]).T
    return spark.createDataFrame(
        [(name, float(b), float(e), *map(float, odds), n) for name, b, e, odds in zip(names, estimates, errors, limits)], RESULT_SCHEMA
    )
