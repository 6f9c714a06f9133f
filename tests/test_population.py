"""Population estimates against a direct reading of their formulas, on made-up respondents."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tessera.operators import population

DEMO = "SEQN long, years string, SDMVSTRA double, SDMVPSU double, WTINT2YR double, WTMEC2YR double"


@pytest.fixture(scope="module")
def people():
    draw = np.random.default_rng(6)
    rows = []
    for i in range(300):
        stratum = float(draw.integers(1, 5))
        # Stratum 1 has a single cluster.
        cluster = 1.0 if stratum == 1 else float(draw.integers(1, 4))
        weight = round(float(draw.uniform(100, 9000)), 4)
        rows.append((i, ("2001-2002", "2003-2004")[i % 2], stratum, cluster, weight, weight if i % 7 else 0.0))
    return rows + [(900, "2001-2002", None, 1.0, 50.0, 50.0), (901, "2001-2002", 2.0, 1.0, None, None), rows[3], rows[4]]


def test_reference_ranges(spark, people):
    draw = np.random.default_rng(7)
    lab = []
    for i in range(310):
        value = round(float(draw.lognormal(1)), 1)
        lab.append((i, value if i % 5 else None, float(i % 4 == 0) if i % 3 else None, value - 3, 7.0))
    lab.append(lab[10])
    table = spark.createDataFrame(lab, "SEQN long, LBXA double, LBDALC double, LBXB double, URXC double")
    got = population.reference_ranges(table, spark.createDataFrame(people, DEMO), ["LBXA", "LBXB", "URXC"]).collect()
    weights = {p[0]: (p[1], p[5]) for p in people if p[5]}
    values = defaultdict(list)
    for seqn, a, below, b, c in set(lab):
        if seqn in weights:
            year, w = weights[seqn]
            for name, v, low in (("LBXA", a, below == 1), ("LBXB", b, None), ("URXC", c, None)):
                if v is not None:
                    values[name, year].append((v, w, low))
    assert {(r.analyte, r.years) for r in got} == set(values)
    for r in got:
        held = sorted(values[r.analyte, r.years], key=lambda x: x[0])
        total = math.fsum(w for _, w, _ in held)
        assert r.respondents == len(held)
        if r.analyte == "LBXA":
            assert math.isclose(r.below_limit, sum(w for _, w, low in held if low) / total, abs_tol=1e-12)
        else:
            assert r.below_limit is None
        if held[0][0] > 0:
            assert math.isclose(r.geometric_mean, math.exp(sum(w * math.log(v) for v, w, _ in held) / total))
        else:
            assert r.geometric_mean is None
        for p in population.PERCENTILES:
            upto = np.cumsum([w for _, w, _ in held])
            assert r[f"p{p}"] == held[int(np.searchsorted(upto, p / 100 * total * (1 - 1e-12)))][0]


def test_percentiles_that_the_weights_reach_exactly(spark):
    rows = [("a", float(v), 0.1) for v in range(1, 11)] + [("b", 5.0, 2.0)] * 3 + [("c", -1.0, 1.0), ("c", 1.0, 1.0)]
    values = spark.createDataFrame(rows, "g string, value double, w double").selectExpr("g", "value", "CAST(w AS decimal(24,8)) AS weight")
    got = {r.g: tuple(r)[1:] for r in population.weighted_percentiles(values, ["g"]).collect()}
    assert got == {"a": (5, 8, 9, 10), "b": (5, 5, 5, 5), "c": (-1, 1, 1, 1)}


def test_answer_shares(spark, people):
    draw = np.random.default_rng(8)
    given = [(i, v, a) for i in range(300) for v, a in (("Q1", "YN?"[draw.integers(3)]), ("Q2", "only")) if draw.random() < 0.6]
    # Two answers of one respondent, a repeated row, and a respondent without demographics.
    given += [(8, "Q1", "Y"), (8, "Q1", "N"), (8, "Q1", "N"), (5000, "Q1", "Y")]
    # One cluster of the design has no answer.
    empty = {p[0] for p in people if (p[1], p[2], p[3]) == ("2001-2002", 3.0, 2.0)}
    given = [g for g in given if g[0] not in empty]
    table = spark.createDataFrame(given, "SEQN long, Variable string, answer string")
    got = {(r.years, r.Variable, r.answer): r for r in population.answer_shares(table, spark.createDataFrame(people, DEMO)).collect()}
    design = {p[0]: (p[1], p[2], p[3], p[4]) for p in people if p[4] and p[2]}
    rows = [(*design[s], v, a) for s, v, a in set(given) if s in design]
    assert set(got) == {(r[0], r[4], r[5]) for r in rows}
    for (year, variable, answer), r in got.items():
        asked = [x for x in rows if x[0] == year and x[4] == variable]
        whole = math.fsum(x[3] for x in asked)
        share = math.fsum(x[3] for x in asked if x[5] == answer) / whole
        clusters = {d[1:3]: 0.0 for d in design.values() if d[0] == year}
        for x in asked:
            clusters[x[1:3]] += x[3] * ((x[5] == answer) - share) / whole
        variance = 0.0
        for stratum in {s for s, _ in clusters}:
            z = np.array([v for (s, _), v in clusters.items() if s == stratum])
            if len(z) > 1:
                variance += len(z) / (len(z) - 1) * ((z - z.mean()) ** 2).sum()
        assert r.respondents == sum(x[5] == answer for x in asked)
        assert math.isclose(r.share, share) and math.isclose(r.std_error, math.sqrt(variance), abs_tol=1e-9)
        if variable == "Q2":
            assert (r.share, r.std_error) == (1, 0)


def test_dietary_intake(spark):
    foods = [(1, 1.0, 10.0, 1.0, None, 2.0), (1, 1.0, 10.0, 1.0, None, 2.0), (1, 2.0, 5.0, None, None, 1.0), (2, 1.0, None, None, None, None), (3, 1.0, 1.0, 1.0, 1.0, 1.0)]
    demo = [(1, 1.0, None, 3.0, "2001-2002")] * 2 + [(2, 2.0, 40.0, 1.0, "2003-2004"), (4, 1.0, 1.0, 1.0, "2001-2002")]
    got = population.dietary_intake(
        spark.createDataFrame(foods, "SEQN long, DR1ILINE double, DR1IKCAL double, DR1IPROT double, DR1ICARB double, DR1ISUGR double"),
        spark.createDataFrame(demo, "SEQN long, RIAGENDR double, RIDAGEYR double, RIDRETH1 double, years string"),
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, 1.0, None, 3.0, "2001-2002", 2, 15.0, 1.0, None, 3.0), (2, 2.0, 40.0, 1.0, "2003-2004", 1, None, None, None, None),
    ]


def test_nutrient_sources(spark, people):
    draw = np.random.default_rng(10)
    rows = []
    for i in range(0, 300, 2):
        for line in range(draw.integers(1, 6)):
            values = [float(v) if draw.random() < 0.8 else None for v in draw.integers(0, 50, 2)]
            rows.append((i, float(line), float(draw.choice([11, 11, 12, 13])), values[0], values[1], None, 0.0))
    rows += [rows[0], (5000, 1.0, 12.0, 9.0, 9.0, 9.0, 9.0)]
    foods = spark.createDataFrame(
        rows, "SEQN long, DR1ILINE double, DR1IFDCD double, DR1IKCAL double, DR1IPROT double, DR1ICARB double, DR1ISUGR double"
    )
    names = spark.createDataFrame([(11, "Water"), (11, "Wine"), (12, "Bread")], "DRXFDCD long, DRXFCLD string")
    got = {(r.years, r.food_code): r for r in population.nutrient_sources(foods, spark.createDataFrame(people, DEMO), names).collect()}
    weights = {p[0]: (p[1], p[5]) for p in people if p[5]}
    counted = [(*weights[r[0]], *r) for r in set(rows) if r[0] in weights]
    assert set(got) == {(r[0], int(r[4])) for r in counted}
    for (year, code), r in got.items():
        of_year = [x for x in counted if x[0] == year]
        own = [x for x in of_year if x[4] == code]
        eaters, everyone = ({x[2]: x[1] for x in xs} for xs in (own, of_year))
        assert (r.food, r.consumers) == ({11: "Wine", 12: "Bread"}.get(code), len(eaters))
        assert math.isclose(r.consumer_share, sum(eaters.values()) / sum(everyone.values()))
        for name, at in (("energy_share", 5), ("protein_share", 6)):
            supplied = lambda xs: sum(x[1] * x[at] for x in xs if x[at] is not None)
            assert math.isclose(r[name], supplied(own) / supplied(of_year))
        assert r.carbohydrate_share is None and r.sugar_share is None


def test_foods_are_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(population, "FOODS_AT_ONCE", 10)
    for n in (5, 95, 400):
        foods = spark.range(n).selectExpr("id AS SEQN", "1.0D AS DR1ILINE", *(f"1.0D AS {c}" for c in population.NUTRIENTS.values()))
        spread = population.reported_foods(foods, "SEQN")
        assert spread.rdd.getNumPartitions() == n // 10 + 1 and spread.count() == n
