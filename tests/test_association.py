"""The models of all terms against one least-squares fit per term."""

import math

import numpy as np

from tessera.operators.association import adjusted_p_values, associate


def fitted(rows, term):
    """Estimate and error of the last column, from the plain formula."""
    used = [r for r in rows if r[term] is not None]
    if not used:
        return 0, None, None
    levels = sorted({r["g"] for r in used})[1:]
    x = np.array([[1, r["a"], r["b"], *(r["g"] == level for level in levels), r[term]] for r in used], float)
    y = np.array([r["y"] for r in used])
    if len(x) <= x.shape[1] or np.linalg.matrix_rank(x) < x.shape[1]:
        return len(used), None, None
    weights, left = np.linalg.lstsq(x, y, rcond=None)[:2]
    error = math.sqrt(left[0] / (len(x) - x.shape[1])) * np.linalg.norm(np.linalg.pinv(x)[-1])
    return len(used), weights[-1], error


def test_equals_one_fit_per_term(spark):
    draw = np.random.default_rng(4)
    rows = []
    for i in range(200):
        a, b, g = float(draw.integers(1, 3)), float(draw.integers(200, 900)), str(draw.integers(1, 5))
        t1, t2 = draw.lognormal(3), draw.normal(1e5, 1)
        rows.append({
            "y": 0.1 * a + 1e-4 * b + 0.02 * t1 + draw.normal(), "a": a, "b": b, "g": g,
            "plain": t1,
            "far_from_zero": t2 if i % 3 else None,
            # Without one level of the category, and with another baseline.
            "few_levels": t1 if g in "23" else None,
            "dependent": 2 * a + 3,
            "constant": 4.0,
            "few_rows": t1 if i < 6 else None,
            "absent": None,
        })
    terms = [k for k in rows[0] if k not in "yabg"]
    schema = "y double, a double, b double, g string, " + ", ".join(f"{t} double" for t in terms)
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema).repartition(5)
    got = {r.analyte: r for r in associate(df, "y", ["a", "b"], "g", terms).collect()}
    assert set(got) == set(terms)
    for term in terms:
        n, estimate, error = fitted(rows, term)
        r = got[term]
        assert r.n == n
        if estimate is None:
            assert tuple(r)[2:] == (None,) * 5
        else:
            assert np.allclose([r.estimate, r.std_error, r.t_value], [estimate, error, estimate / error], rtol=1e-6)
    assert {t for t in terms if got[t].estimate is None} == {"dependent", "constant", "few_rows", "absent"}
    assert got["plain"].p_value < 0.05 and got["plain"].q_value >= got["plain"].p_value


def test_adjusted_p_values():
    assert adjusted_p_values([0.04, None, 0.01, 0.03, 0.9]) == [0.04 * 4 / 3, None, 0.04, 0.04 * 4 / 3, 0.9]
    assert adjusted_p_values([]) == []
