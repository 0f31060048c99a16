"""Mechanical ventilation episodes from charted ventilator items.

A ventilation event is any chart event whose item label, lower-cased, starts
with "vent" (so "Ventricular Drain Output" counts and "Minute Ventilation" does
not; the pattern is a parameter).  Category and value are ignored, and stays
need not be known ICU stays.  Events are grouped into episodes with a 14-hour
gap, either by the documented gap rule (``rule="gap"``, recommended for real
durations) or by the shifted boundary rule (``rule="shifted"``, the default,
which reproduces earlier extracts); see ``cohortkit.operators.episodes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.text import VENTILATION_LABEL_PATTERN, ilike
from cohortkit.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros
from cohortkit.operators.episodes import gap_episodes, shifted_episodes
from cohortkit.session import run_folder

EPISODE_COLUMNS = ["subject_id", "hadm_id", "stay_id", "ventilation_start", "ventilation_end", "ventilation_hours"]
STAY_KEY = ["subject_id", "hadm_id", "stay_id"]


def ventilation_events(
    chartevents: DataFrame,
    d_items: DataFrame,
    subject_id: int | None = None,
    label_pattern: str = VENTILATION_LABEL_PATTERN,
) -> DataFrame:
    """Chart events of ventilation items: (subject_id, hadm_id, stay_id, charttime)."""
    items = d_items.where(ilike("label", label_pattern)).select("itemid")
    events = chartevents.select("subject_id", "hadm_id", "stay_id", "charttime", "itemid")
    if subject_id is not None:
        events = events.where(F.col("subject_id") == F.lit(int(subject_id)).cast("long"))
    return events.join(items, "itemid").select("subject_id", "hadm_id", "stay_id", "charttime")


def materialize(events: DataFrame) -> DataFrame:
    """Write ``events`` once as Parquet below the shared work folder and read them from there.

    Used when one job reads the ventilation events several times: the events
    are a small share of all chart events, so writing them once is cheaper
    than scanning chart events again, and it also cuts the lineage.
    """
    spark = events.sparkSession
    path = run_folder(spark, "ventilation-events")
    events.write.parquet(path)
    return spark.read.parquet(path)


def episodes_of_events(
    events: DataFrame, rule: str = "shifted", gap_hours: float = 14.0, ordered: bool = True
) -> DataFrame:
    """Episodes of ventilation events (subject_id, hadm_id, stay_id, charttime) under ``rule``."""
    names = dict(start_col="ventilation_start", end_col="ventilation_end", hours_col="ventilation_hours")
    if rule == "gap":
        out = gap_episodes(events, STAY_KEY, "charttime", gap_hours, **names)
    elif rule == "shifted":
        out = shifted_episodes(events, ["subject_id", "stay_id"], STAY_KEY, "charttime", gap_hours, **names)
    else:
        raise ValueError(f"unknown episode rule {rule!r}; use 'gap' or 'shifted'")
    out = out.select(*EPISODE_COLUMNS)
    if ordered:
        out = out.orderBy(F.asc_nulls_last("subject_id"), F.asc_nulls_last("ventilation_start"))
    return out


def ventilation_episodes(
    chartevents: DataFrame,
    d_items: DataFrame,
    subject_id: int | None = None,
    rule: str = "shifted",
    gap_hours: float = 14.0,
    label_pattern: str = VENTILATION_LABEL_PATTERN,
    ordered: bool = True,
    materialize_events: bool = False,
) -> DataFrame:
    """Ventilation episodes with start, end and hours (rounded half up to 0.01).

    ``rule="gap"``: maximal runs of events no more than ``gap_hours`` apart,
    per (subject_id, hadm_id, stay_id); a gap of exactly 14 hours stays inside.
    ``rule="shifted"``: boundaries found per (subject_id, stay_id), episodes per
    (subject_id, hadm_id, stay_id, group).  Under both rules, episodes of
    0.00 hours are dropped, and repeated rows and row order change nothing.

    The shifted rule reads the events twice (for the run boundaries and for
    the groups); ``materialize_events=True`` writes them once to the
    checkpoint folder first instead of scanning chart events twice.
    """
    events = ventilation_events(chartevents, d_items, subject_id, label_pattern)
    if materialize_events:
        events = materialize(events)
    return episodes_of_events(events, rule, gap_hours, ordered)


def episode_totals(episodes: DataFrame, prefix: str = "") -> DataFrame:
    """Per stay: number of episodes and total hours."""
    return episodes.groupBy(*STAY_KEY).agg(
        F.count(F.lit(1)).alias(f"{prefix}episodes" if prefix else "n_episodes"),
        F.sum("ventilation_hours").alias(f"{prefix}hours" if prefix else "total_hours"),
    )


def ventilation_mode_comparison(chartevents: DataFrame, d_items: DataFrame, materialize_events: bool = True) -> DataFrame:
    """Per stay: episodes and hours under the shifted rule and the gap rule, side by side.

    Both rules read the same ventilation events, which are materialized once
    (see ``materialize``) unless ``materialize_events`` is false.
    """
    events = ventilation_events(chartevents, d_items)
    if materialize_events:
        events = materialize(events)
    none = {"parity_episodes": F.lit(0), "parity_hours": F.lit(0.0), "gap_episodes": F.lit(0), "gap_hours": F.lit(0.0)}
    totals = [
        episode_totals(episodes_of_events(events, rule, ordered=False), prefix)
        for rule, prefix in (("shifted", "parity_"), ("gap", "gap_"))
    ]
    # Added up rather than joined, so that a stay with a NULL key part still meets itself.
    both = [t.select(*STAY_KEY, *[c if c in t.columns else zero.alias(c) for c, zero in none.items()]) for t in totals]
    return both[0].unionByName(both[1]).groupBy(*STAY_KEY).agg(*[F.sum(c).alias(c) for c in none])


def ventilation_hours_by_careunit(episodes: DataFrame, icustays: DataFrame) -> DataFrame:
    """Episodes summarised per first care unit; stays missing from ``icustays`` form the NULL unit."""
    units = icustays.select("stay_id", "first_careunit")
    return (
        episodes.join(units, "stay_id", "left")
        .groupBy("first_careunit")
        .agg(
            F.count_distinct("stay_id").alias("n_stays"),
            F.count(F.lit(1)).alias("n_episodes"),
            F.sum("ventilation_hours").alias("total_hours"),
        )
        .withColumn("mean_hours", F.col("total_hours") / F.col("n_episodes"))
    )


def ventilator_free_days(episodes: DataFrame, patients: DataFrame, days: int = 28) -> DataFrame:
    """Per ventilated patient, the days alive and off the ventilator after the first ventilation.

    The window is ``days`` times 24 hours long.  Time covered by two episodes counts once.
    A patient who died before the window's end has none; a death counts from midnight of
    its date, also before the first ventilation.
    """
    patient = Window.partitionBy("subject_id")
    earlier = patient.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = episodes.select(
        "subject_id", "ventilation_start", epoch_micros("ventilation_start").alias("start"), epoch_micros("ventilation_end").alias("end")
    ).withColumn("stop", F.min("start").over(patient) + days * MICROS_PER_DAY)
    # What lies after every earlier episode's end and before the window's.
    begin = F.greatest(F.col("start"), F.coalesce(F.max("end").over(earlier), F.col("start")))
    covered = spans.withColumn("new", F.greatest(F.least("end", "stop") - begin, F.lit(0)))
    hours = covered.groupBy("subject_id", "stop").agg(
        F.min("ventilation_start").alias("first_ventilation"),
        (F.sum("new") / F.lit(float(MICROS_PER_HOUR))).alias("ventilated_hours"),
    )
    died = F.coalesce(epoch_micros(F.col("dod").cast("timestamp_ntz")) < F.col("stop"), F.lit(False))
    return hours.join(patients.select("subject_id", "dod"), "subject_id", "left").select(
        "subject_id", "first_ventilation", "ventilated_hours", died.alias(f"died_{days}d"),
        F.when(died, 0.0).otherwise(days - F.col("ventilated_hours") / 24).alias("ventilator_free_days"),
    )
