"""Inputs for models: hourly series and first-day features of each ICU stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.spread import join_spread
from cohortkit.functions.text import VENTILATION_LABEL_PATTERN, VITAL_SIGNS_CATEGORY_PATTERN, contains_term, ilike
from cohortkit.functions.time import MICROS_PER_HOUR, micros_between
from cohortkit.operators.cleaning import with_items, with_standard_values

# The main vital signs and what their item labels contain, in any case.
MAIN_SIGNS = {"heart_rate": "heart rate", "mean_bp": "bp mean", "spo2": "spo2", "temperature": "temperature"}


def _value_of(sign: str) -> Column:
    return F.when(contains_term("vital_type", MAIN_SIGNS[sign]), F.col("value"))


def vital_signs_hourly(clean_vital_signs: DataFrame, icustays: DataFrame) -> DataFrame:
    """Per stay a gapless hourly series of the main vital signs from ICU entry on.

    A sign's value is the mean of its values charted in the hour, or else its last known
    one; it is NULL before the first.  The series ends with the last hour that has a row.

    Values are averaged per stay and hour first.  Only these rows, under 9,000 for a
    stay of a year, are put in order per stay; each then also covers the empty hours
    up to the next one.
    """
    entries = icustays.select("stay_id", "intime")
    rows = join_spread(clean_vital_signs, entries, "stay_id", ["charttime", "itemid", "value"])
    since = micros_between("intime", "charttime")
    hours = (
        rows.where(since >= 0)
        .groupBy("stay_id", "intime", F.floor(since / F.lit(MICROS_PER_HOUR)).cast("int").alias("_hour"))
        .agg(F.count(F.lit(1)).alias("n_values"), *[F.avg(_value_of(s)).alias(s) for s in MAIN_SIGNS])
    )
    stay = Window.partitionBy("stay_id").orderBy("_hour")
    known = hours.select(
        "stay_id", "intime", "_hour", "n_values",
        F.when(F.lag("_hour").over(stay).isNull(), 0).otherwise(F.col("_hour")).alias("_from"),
        (F.coalesce(F.lead("_hour").over(stay), F.col("_hour") + 1) - 1).alias("_to"),
        *[F.last(s, ignorenulls=True).over(stay).alias(s) for s in MAIN_SIGNS],
    )
    hour = F.col("hour")
    return known.withColumn("hour", F.explode(F.sequence("_from", "_to"))).select(
        "stay_id", "hour",
        F.timestamp_add("HOUR", hour, "intime").alias("hour_start"),
        F.when(hour == F.col("_hour"), F.col("n_values")).otherwise(F.lit(0)).alias("n_values"),
        *[F.when(hour >= F.col("_hour"), F.col(s)).alias(s) for s in MAIN_SIGNS],
    )


def first_day_features(
    icustays: DataFrame,
    patients: DataFrame,
    admission_ages: DataFrame,
    mortality_30d: DataFrame,
    chartevents: DataFrame,
    d_items: DataFrame,
    d_item_limits: DataFrame,
    d_units: DataFrame,
    hours: int = 24,
) -> DataFrame:
    """One row per ICU stay: demographics, extremes of the first day's vital signs, outcome.

    The first day is the ``hours`` hours from ICU entry.  Vital signs are cleaned as in
    ``clean_vital_signs``; ``ventilated`` tells whether a ventilator item was charted.
    Both come from one pass over the chart events, and repeated events change nothing.
    """
    items = d_items.select(
        "itemid", F.col("label").alias("vital_type"), "unitname",
        F.coalesce(ilike("category", VITAL_SIGNS_CATEGORY_PATTERN), F.lit(False)).alias("_vital"),
        ilike("label", VENTILATION_LABEL_PATTERN).alias("_ventilation"),
    ).where("_vital OR _ventilation")
    events = chartevents.select("stay_id", "charttime", "itemid", "valuenum", "valueuom")
    events = with_items(events, items, d_item_limits)
    rows = join_spread(events, icustays.select("stay_id", "intime"), "stay_id", ["charttime", "itemid"])
    since = micros_between("intime", "charttime")
    first_day = rows.where((since >= 0) & (since < hours * MICROS_PER_HOUR))
    clean = F.col("_vital") & F.col("reason").isNull()
    signs = with_standard_values(first_day, d_units).groupBy("stay_id").agg(
        F.max(F.when(clean, _value_of("heart_rate"))).alias("heart_rate_max"),
        F.min(F.when(clean, _value_of("mean_bp"))).alias("mean_bp_min"),
        F.min(F.when(clean, _value_of("spo2"))).alias("spo2_min"),
        F.max(F.when(clean, _value_of("temperature"))).alias("temperature_max"),
        F.max("_ventilation").alias("ventilated"),
    )
    died = mortality_30d.select("stay_id", F.lit(True).alias("died_30d"))
    return (
        icustays.select("subject_id", "hadm_id", "stay_id", "first_careunit")
        .join(signs, "stay_id", "left")
        .join(died, "stay_id", "left")
        .join(admission_ages.select("hadm_id", "age_admission"), "hadm_id", "left")
        .join(patients.select("subject_id", "gender"), "subject_id", "left")
        .select(
            "subject_id", "hadm_id", "stay_id", "first_careunit", "gender", "age_admission",
            "heart_rate_max", "mean_bp_min", "spo2_min", "temperature_max",
            F.coalesce("ventilated", F.lit(False)).alias("ventilated"),
            F.coalesce("died_30d", F.lit(False)).alias("died_30d"),
        )
    )
