"""Analysis tables built by joining the standard extracts.

Every function takes extracts (lazy DataFrames) and joins them on their keys;
the extracts are computed unsorted (``ordered=False``) by the callers, since a
global sort is wasted work before a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COHORT_KEY = ["subject_id", "hadm_id", "stay_id"]


def sepsis_cohort_demographics(
    cohort: DataFrame, icustays: DataFrame, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Each cohort stay with care unit, timing, length of stay, gender, anchor age and death flag."""
    stays = icustays.select("stay_id", "first_careunit", "intime", "los")
    people = patients.select("subject_id", "gender", "anchor_age")
    flags = admissions.select("hadm_id", "hospital_expire_flag")
    return (
        cohort.select(*COHORT_KEY, "num_diagnoses")
        .join(stays, "stay_id", "left")
        .join(people, "subject_id", "left")
        .join(flags, "hadm_id", "left")
        .select(
            *COHORT_KEY, "num_diagnoses", "first_careunit", "intime", "los", "gender", "anchor_age",
            "hospital_expire_flag",
        )
    )


def sepsis_cohort_mortality(cohort: DataFrame, mortality: DataFrame) -> DataFrame:
    """Each cohort stay with whether a death is recorded and the days to death."""
    deaths = mortality.select("stay_id", F.lit(True).alias("_died"), "mortality_days")
    return cohort.select(*COHORT_KEY, "num_diagnoses").join(deaths, "stay_id", "left").select(
        *COHORT_KEY,
        "num_diagnoses",
        F.coalesce("_died", F.lit(False)).alias("died"),
        "mortality_days",
    )


def sepsis_mortality_by_careunit(
    cohort: DataFrame, icustays: DataFrame, mortality: DataFrame, within_days: int = 30
) -> DataFrame:
    """Per first care unit: cohort stays, those with a recorded death, and deaths within a limit.

    ``mortality`` is the unlimited mortality extract; deaths within the limit
    are its rows with at most ``within_days`` days (unknown days excluded), so
    one pass over the mortality inputs serves both counts.
    """
    units = icustays.select("stay_id", "first_careunit")
    died = mortality.select(
        "stay_id",
        F.lit(1).alias("_died"),
        F.when(F.col("mortality_days") <= within_days, F.lit(1)).alias("_died_within"),
    )
    return (
        cohort.select("stay_id")
        .join(units, "stay_id", "left")
        .join(died, "stay_id", "left")
        .groupBy("first_careunit")
        .agg(
            F.count(F.lit(1)).alias("n_stays"),
            F.count("_died").alias("n_died"),
            F.count("_died_within").alias("n_died_30d"),
        )
    )


def sepsis_ventilation_hours(cohort: DataFrame, gap_episodes: DataFrame) -> DataFrame:
    """Each cohort stay with its number of ventilation episodes and their total hours."""
    totals = gap_episodes.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ventilation_hours").alias("_h")
    )
    return cohort.select(*COHORT_KEY).join(totals, "stay_id", "left").select(
        *COHORT_KEY,
        F.coalesce("_n", F.lit(0).cast("long")).alias("n_episodes"),
        F.coalesce("_h", F.lit(0.0)).alias("total_hours"),
    )


def ventilated_stay_mortality(gap_episodes: DataFrame, icustays: DataFrame, mortality_30d: DataFrame) -> DataFrame:
    """Known ICU stays with ventilation: episodes, total hours, and death within 30 days."""
    totals = gap_episodes.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.sum("ventilation_hours").alias("total_hours")
    )
    died = mortality_30d.select("stay_id", F.lit(True).alias("_died")).distinct()
    return (
        totals.join(icustays.select("stay_id", "subject_id", "hadm_id"), "stay_id")
        .join(died, "stay_id", "left")
        .select(
            "stay_id", "subject_id", "hadm_id", "n_episodes", "total_hours",
            F.coalesce("_died", F.lit(False)).alias("died_30d"),
        )
    )


def cohort_vitals(stays: DataFrame, vitals: DataFrame, stay_column: str = "icustay_id") -> DataFrame:
    """Vital signs of the stays in ``stays``, each observation once however often a stay is listed."""
    cohort = stays.select(F.col(stay_column).alias("stay_id"))
    return vitals.join(cohort, "stay_id", "left_semi").select(vitals.columns)


def cohort_first_vitals(cohort: DataFrame, first_vitals: DataFrame) -> DataFrame:
    """Baseline vital signs of a cohort: the first value of each vital-sign item in each cohort stay."""
    return first_vitals.join(cohort.select("stay_id").distinct(), "stay_id", "left_semi").select(first_vitals.columns)


def baseline_table(stays: DataFrame, in_cohort: Column, numeric: list[str], categorical: list[str], cohort: str) -> DataFrame:
    """Characteristics of a cohort's stays beside all other stays, with standardised differences.

    Numeric ones have one row with mean and sample deviation; categorical ones have one per
    level, with the share of stays.  Levels are upper-cased text without outer spaces, and
    missing values are a level of their own.  ``cohort`` names the cohort's columns.
    """
    groups = {cohort: F.col("_in"), "other": ~F.col("_in")}
    tagged = stays.withColumn("_in", in_cohort)

    def usable(name: str) -> Column:
        return F.when(~F.isnan(F.col(name).cast("double")), F.col(name).cast("double"))

    measures = [
        F.struct(
            F.lit(name).alias("characteristic"), F.lit(None).cast("string").alias("level"),
            *[
                f(F.when(mine, usable(name))).alias(f"{group}_{kind}")
                for group, mine in groups.items()
                for kind, f in (("n", F.count), ("value", F.avg), ("sd", F.stddev_samp))
            ],
        )
        for name in numeric
    ]
    numbers = tagged.agg(F.array(*measures).alias("rows")).select(F.inline("rows"))

    level = [
        F.struct(F.lit(name).alias("characteristic"), F.upper(F.trim(F.col(name).cast("string"))).alias("level"))
        for name in categorical
    ]
    counts = tagged.select("_in", F.explode(F.array(*level)).alias("of")).groupBy("of.characteristic", "of.level").agg(
        *[F.count(F.when(mine, 1)).alias(f"{group}_n") for group, mine in groups.items()]
    )
    every = Window.partitionBy("characteristic")
    for group in groups:
        total = F.sum(f"{group}_n").over(every)
        counts = counts.withColumn(f"{group}_value", F.when(total > 0, F.col(f"{group}_n") / total))
        share = F.col(f"{group}_value")
        counts = counts.withColumn(f"{group}_sd", F.sqrt(share * (1 - share)))
    spread = F.sqrt((F.pow(f"{cohort}_sd", F.lit(2)) + F.pow("other_sd", F.lit(2))) / 2)
    columns = [f"{group}_{kind}" for group in groups for kind in ("n", "value", "sd")]
    return numbers.unionByName(counts).select(
        "characteristic", "level", *columns,
        F.when(spread > 0, (F.col(f"{cohort}_value") - F.col("other_value")) / spread).alias("std_difference"),
    )
