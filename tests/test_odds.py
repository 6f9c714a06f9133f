"""The population model against Newton's method and the variance formula written out in NumPy."""

import numpy as np
import pytest

from tessera.operators.odds import population_odds

COHORT = "SEQN long, y int, a double, b double, g string"
PEOPLE = "SEQN long, years string, SDMVSTRA double, SDMVPSU double, weight double"


def made_up(n=500):
    draw = np.random.default_rng(2)
    people, cohort = [], []
    for i in range(n):
        stratum = float(draw.integers(1, 7))
        people.append((i, "2001" if i % 3 else "2003", stratum, 1.0 if stratum == 6 else float(draw.integers(1, 4)), float(draw.lognormal(8, 1))))
        a, b, g = float(draw.lognormal(0, 1)) / 1000, float(draw.integers(200, 900)), str(draw.integers(1, 4))
        y = int(draw.random() < 1 / (1 + np.exp(1.5 - 300 * a - 0.001 * b + (g == "2"))))
        # Everyone of one cluster is missing, and some are in the cohort twice.
        if people[-1][1:4] != ("2001", 2.0, 3.0):
            cohort += [(i, y, a, b, g)] * (1 + (i % 50 == 0))
    return cohort, people


def plain(cohort, people):
    of = {p[0]: p for p in people}
    levels = sorted({r[4] for r in cohort})[1:]
    x = np.array([[1, r[2], r[3], *(r[4] == level for level in levels)] for r in cohort], float)
    y, w = np.array([r[1] for r in cohort], float), np.array([of[r[0]][4] for r in cohort])
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        information = (x * (w * p * (1 - p))[:, None]).T @ x
        b += np.linalg.solve(information, x.T @ (w * (y - p)))
    strata = {}
    for q in people:
        strata.setdefault(q[1:3], {}).setdefault(q[3], np.zeros(len(b)))
    for r, z in zip(cohort, (w * (y - p))[:, None] * x):
        strata[of[r[0]][1:3]][of[r[0]][3]] += z
    middle = np.zeros_like(information)
    for clusters in strata.values():
        z = np.array(list(clusters.values()))
        if len(z) > 1:
            d = z - z.mean(axis=0)
            middle += len(z) / (len(z) - 1) * d.T @ d
    inverse = np.linalg.inv(information)
    return b, np.sqrt(np.diag(inverse @ middle @ inverse))


def fit(spark, warehouse, cohort, people):
    frames = spark.createDataFrame(cohort, COHORT).repartition(3), spark.createDataFrame(people, PEOPLE)
    return population_odds(*frames, "y", ["a", "b"], "g", warehouse).collect()


def test_equals_the_formulas(spark, warehouse):
    cohort, people = made_up()
    got = fit(spark, warehouse, cohort, people)
    assert [r.term for r in got] == ["(Intercept)", "a", "b", "g2", "g3"]
    estimates, errors = plain(cohort, people)
    assert [r.estimate for r in got] == pytest.approx(estimates, rel=1e-6)
    assert [r.std_error for r in got] == pytest.approx(errors, rel=1e-6)
    assert {r.n for r in got} == {len(cohort)}
    low = np.exp(estimates - 1.96 * errors)
    assert [r.ci_low for r in got] == pytest.approx(low, rel=1e-5)


@pytest.mark.parametrize("change", [
    lambda i, y, a, b, g: (i, 1, a, b, g),  # one response only
    lambda i, y, a, b, g: (i, int(b > 500), a, b, g),  # b separates the responses
    lambda i, y, a, b, g: (i, 1 if g == "3" else y, a, b, g),  # one level has one response only
    lambda i, y, a, b, g: (i, y, a, 3 * a + 1, g),  # dependent terms
    lambda i, y, a, b, g: (i, y, a, 5.0, g),  # a constant term
])
def test_without_a_finite_maximum(spark, warehouse, change):
    cohort, people = made_up(120)
    got = fit(spark, warehouse, [change(*r) for r in cohort], people)
    assert len(got) == 5 and all(tuple(r)[1:6] == (None,) * 5 and r.n == len(cohort) for r in got)


def test_empty_cohort(spark, warehouse):
    got = fit(spark, warehouse, [], made_up(10)[1])
    assert [(r.term, r.estimate, r.n) for r in got] == [("(Intercept)", None, 0), ("a", None, 0), ("b", None, 0)]
