"""Estimates for the population behind a survey, weighted by its design.

Weights are added up as decimals. Sums therefore do not depend on the order of rows, and
a limit that the weights reach exactly is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = "decimal(24,8)"
PERCENTILES = (50, 75, 90, 95)
# Values are first summed in ranges of about one and a half percent.
RANGES_PER_UNIT = 64


def respondents(demo: DataFrame, weight: str, *columns: str, key: str = "SEQN") -> DataFrame:
    """Respondents with a positive ``weight``, each once."""
    kept = demo.where(F.col(weight) > 0).dropDuplicates([key])
    return kept.select(key, *columns, F.col(weight).cast(EXACT).alias("weight"))


def comment_column(analyte: str) -> str:
    """The column that tells whether an analyte was below the detection limit."""
    return analyte.replace("X", "D", 1) + "LC"


def measured_values(lab: DataFrame, people: DataFrame, analytes: list[str], key: str = "SEQN") -> DataFrame:
    """``(analyte, years, weight, value, below)`` of every value in ``lab``."""

    def cell(analyte: str) -> Column:
        comment = comment_column(analyte)
        below = F.coalesce(F.col(comment) == 1, F.lit(False)) if comment in lab.columns else F.lit(None)
        return F.struct(F.lit(analyte).alias("analyte"), F.col(analyte).alias("value"), below.cast("int").alias("below"))

    rows = lab.dropDuplicates([key]).join(people, key)
    cells = rows.select("years", "weight", F.explode(F.array(*map(cell, analytes))).alias("cell"))
    return cells.select("cell.*", "years", "weight").where(F.col("value").isNotNull())


def weighted_percentiles(values: DataFrame, groups: list[str], percentiles=PERCENTILES) -> DataFrame:
    """Per group, the smallest values up to which at least so many percent of the weight lie.

    Weights are first summed over ranges of values, then over the values of those ranges
    that hold a result. No task therefore sorts all values of a group.
    """
    part = F.floor(F.asinh("value") * RANGES_PER_UNIT).alias("part")
    weights = values.groupBy(*groups, part, "value").agg(F.sum("weight").alias("weight"))
    group = Window.partitionBy(*groups)
    upto = F.sum("weight").over(group.orderBy("part"))
    parts = (
        weights.groupBy(*groups, "part")
        .agg(F.sum("weight").cast(EXACT).alias("weight"))
        .select(*groups, "part", (upto - F.col("weight")).alias("before"), upto.alias("upto"), F.sum("weight").over(group).alias("whole"))
    )
    share = {p: F.col("whole") * F.lit(p) for p in percentiles}
    holds = [(F.col("before") * 100 < share[p]) & (F.col("upto") * 100 >= share[p]) for p in percentiles]
    holding = parts.where(F.array_contains(F.array(*holds), True))
    reached = F.col("before") + F.sum("weight").over(Window.partitionBy(*groups, "part").orderBy("value"))
    running = weights.join(holding, [*groups, "part"]).withColumn("reached", reached)
    return running.groupBy(*groups).agg(
        *(F.min(F.when(F.col("reached") * 100 >= share[p], F.col("value"))).alias(f"p{p}") for p in percentiles)
    )


def reference_ranges(lab: DataFrame, demo: DataFrame, analytes: list[str]) -> DataFrame:
    """Per analyte and survey cycle: respondents, share below the limit, geometric mean and percentiles.

    A value counts if its respondent has an examination weight. There is no geometric mean
    if a value is 0 or less, and no share for analytes without a comment column.
    """
    values = measured_values(lab, respondents(demo, "WTMEC2YR", "years"), analytes)
    groups = ["analyte", "years"]
    weight = F.col("weight").cast("double")
    summary = values.groupBy(*groups).agg(
        F.count("*").alias("respondents"),
        (F.sum(weight * F.col("below")) / F.sum(weight)).alias("below_limit"),
        F.when(F.min("value") > 0, F.exp(F.sum(weight * F.ln("value")) / F.sum(weight))).alias("geometric_mean"),
    )
    return summary.join(weighted_percentiles(values, groups), groups)


def answer_shares(answers: DataFrame, demo: DataFrame, key: str = "SEQN") -> DataFrame:
    """Share of the population that gives each answer, per cycle, with its standard error.

    ``answers`` holds ``(key, Variable, answer)``. The error is that of a ratio,
    linearised: what each cluster adds to the ratio's deviation varies between the
    clusters of a stratum. Clusters without answers add nothing but are counted, and a
    stratum with one cluster has no variance.
    """
    stratum, cluster = ["years", "SDMVSTRA"], ["years", "SDMVSTRA", "SDMVPSU"]
    people = respondents(demo.where("SDMVSTRA IS NOT NULL AND SDMVPSU IS NOT NULL"), "WTINT2YR", *cluster)
    clusters = people.groupBy(*stratum).agg(F.count_distinct("SDMVPSU").alias("clusters"))
    given = answers.distinct().join(people, key)
    weight = F.sum("weight").cast(EXACT)
    # All further tables have a row per cluster and answer at most.
    cells = given.groupBy(*cluster, "Variable", "answer").agg(F.count("*").alias("respondents"), weight.alias("weight"))
    asked = cells.groupBy(*cluster, "Variable").agg(weight.alias("asked"))
    totals = cells.groupBy("years", "Variable", "answer").agg(F.sum("respondents").alias("respondents"), weight.alias("given"))
    whole = totals.groupBy("years", "Variable").agg(F.sum("given").cast("double").alias("whole"))
    shares = totals.join(whole, ["years", "Variable"]).withColumn("share", F.col("given").cast("double") / F.col("whole"))
    part = F.coalesce(F.col("weight").cast("double"), F.lit(0.0)) - F.col("share") * F.col("asked").cast("double")
    deviations = (
        shares.drop("respondents")
        .join(asked, ["years", "Variable"])
        .join(cells.drop("respondents"), [*cluster, "Variable", "answer"], "left")
        .withColumn("z", part / F.col("whole"))
        .groupBy(*stratum, "Variable", "answer")
        .agg(F.sum("z").alias("z"), F.sum(F.col("z") ** 2).alias("squares"))
        .join(clusters, stratum)
    )
    n = F.col("clusters")
    variance = F.when(n > 1, n / (n - 1) * F.greatest(F.col("squares") - F.col("z") ** 2 / n, F.lit(0.0))).otherwise(0.0)
    errors = deviations.groupBy("years", "Variable", "answer").agg(F.sqrt(F.sum(variance)).alias("std_error"))
    return shares.join(errors, ["years", "Variable", "answer"]).select(
        "years", "Variable", "answer", "respondents", "share", "std_error"
    )


NUTRIENTS = {"energy_kcal": "DR1IKCAL", "protein_g": "DR1IPROT", "carbohydrate_g": "DR1ICARB", "sugar_g": "DR1ISUGR"}


# Reported foods per task. Tasks hold their foods in memory, and well-compressed ones would
# otherwise be put together into ever larger tasks.
FOODS_AT_ONCE = 200_000


def reported_foods(foods: DataFrame, key: str, *columns: str) -> DataFrame:
    """Each reported food once, spread by respondent over as many tasks as the table needs."""
    rows = foods.select(key, "DR1ILINE", *columns, *NUTRIENTS.values())
    return rows.repartition(foods.count() // FOODS_AT_ONCE + 1, key).dropDuplicates([key, "DR1ILINE"])


def dietary_intake(foods: DataFrame, demo: DataFrame, key: str = "SEQN") -> DataFrame:
    """Per respondent with a reported food: foods and nutrient totals of the day, and demographics.

    One shuffle by respondent serves both to drop copies of a food and to add up, so
    common foods do not matter.
    """
    totals = reported_foods(foods, key).groupBy(key).agg(F.count("*").alias("foods"), *(F.sum(c).alias(n) for n, c in NUTRIENTS.items()))
    people = demo.select(key, "RIAGENDR", "RIDAGEYR", "RIDRETH1", "years").dropDuplicates([key])
    return people.join(totals, key)


def nutrient_sources(foods: DataFrame, demo: DataFrame, names: DataFrame, key: str = "SEQN") -> DataFrame:
    """Per cycle and food: who eats it, and its share of the population's nutrients.

    Foods are first added up per respondent, in the shuffle that drops copies, and then
    combined before the next one. A food that nearly everyone reports is no hot key.
    """
    code = F.col("DR1IFDCD").cast("long").alias("food_code")
    eaten = reported_foods(foods, key, "DR1IFDCD").groupBy(key, code).agg(*(F.sum(c).alias(n) for n, c in NUTRIENTS.items()))
    eaten = eaten.join(respondents(demo, "WTMEC2YR", "years"), key)
    weight = F.sum("weight").cast("double")
    sources = eaten.groupBy("years", "food_code").agg(
        F.count("*").alias("consumers"), weight.alias("eaters"), *(F.sum(F.col("weight").cast("double") * F.col(n)).alias(n) for n in NUTRIENTS)
    )
    everyone = eaten.select("years", key, "weight").distinct().groupBy("years").agg(weight.alias("all_eaters"))
    totals = sources.groupBy("years").agg(*(F.sum(n).alias(f"all_{n}") for n in NUTRIENTS))
    named = names.groupBy(F.col("DRXFDCD").cast("long").alias("food_code")).agg(F.max("DRXFCLD").alias("food"))
    shares = [F.try_divide(n, f"all_{n}").alias(f"{n.rsplit('_', 1)[0]}_share") for n in NUTRIENTS]
    return sources.join(everyone, "years").join(totals, "years").join(named, "food_code", "left").select(
        "years", "food_code", "food", "consumers", (F.col("eaters") / F.col("all_eaters")).alias("consumer_share"), *shares
    )
