"""Where a patient was: charted values and ventilation attributed to care units.

An admission's transfers place the patient in a unit from their ``intime`` until
the next later one.  Of transfers at the same time the one with the largest id
counts; before the first one, and in a transfer without a unit, the place is NULL.

An admission has few transfers, so they are gathered into one array per admission
and looked up there; no range join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.time import MICROS_PER_HOUR, micros_between


def _moves(transfers: DataFrame) -> DataFrame:
    return transfers.groupBy("hadm_id").agg(
        F.collect_list(F.struct("intime", "transfer_id", "careunit")).alias("_moves")
    )


def _unit_at(time: Column) -> Column:
    return F.array_max(F.filter("_moves", lambda move: move["intime"] <= time))["careunit"]


def with_location(rows: DataFrame, transfers: DataFrame, time: str = "charttime") -> DataFrame:
    """``rows`` plus ``careunit``, where the row's admission was at its ``time``."""
    return (
        rows.join(_moves(transfers), "hadm_id", "left")
        .withColumn("careunit", _unit_at(F.col(time)))
        .select(*rows.columns, "careunit")
    )


def vital_signs_by_location(clean_vital_signs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Clean vital signs summarised per care unit, kind and unit of measurement.

    Values are summed up per stay first, so that counting stays needs no row per value.
    """
    group = ["careunit", "vital_type", "unit"]
    per_stay = with_location(clean_vital_signs, transfers).groupBy(*group, "stay_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"),
        F.sum("value").alias("total"),
    )
    return per_stay.groupBy(*group).agg(
        F.count("stay_id").alias("n_stays"),
        F.sum("n").alias("n_values"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        (F.sum("total") / F.sum("n")).alias("mean_value"),
    )


def ventilation_hours_by_location(episodes: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per stay and care unit: ventilation episodes that spent time there, and their hours.

    Episodes are cut at every transfer inside them, so a stay's hours add up to the
    exact length of its episodes.
    """
    start, end = F.col("ventilation_start"), F.col("ventilation_end")
    inside = F.transform(
        F.filter("_moves", lambda move: (move["intime"] > start) & (move["intime"] < end)), lambda move: move["intime"]
    )
    cuts = F.array_sort(F.array_distinct(F.concat(F.array(start, end), F.coalesce(inside, F.array()))))
    parts = F.arrays_zip(
        F.slice("_cuts", 1, F.size("_cuts") - 1).alias("start"), F.slice("_cuts", 2, F.size("_cuts") - 1).alias("end")
    )
    key = ["subject_id", "hadm_id", "stay_id"]
    return (
        episodes.join(_moves(transfers), "hadm_id", "left")
        .withColumn("_cuts", cuts)
        .withColumn("_part", F.explode(parts))
        .withColumn("careunit", _unit_at(F.col("_part.start")))
        .groupBy(*key, "careunit")
        .agg(
            F.count_distinct("ventilation_start").alias("n_episodes"),
            (F.sum(micros_between("_part.start", "_part.end")) / F.lit(float(MICROS_PER_HOUR))).alias("hours"),
        )
    )
