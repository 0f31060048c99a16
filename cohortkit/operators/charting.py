"""Charted observations: vital signs and their summaries.

Chart events are by far the largest table, and one long ICU stay can hold a
large share of them.  Every extract here therefore filters events through the
small item dictionary before anything is shuffled.  Rows that are returned meet
the known stays in a semi join, whose skewed stays adaptive execution splits.
Summaries are aggregated first, and only one row per stay and item is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import VITAL_SIGNS_CATEGORY_PATTERN, contains_term, ilike

VITAL_COLUMNS = ["subject_id", "hadm_id", "stay_id", "charttime", "itemid", "vital_type", "valuenum", "valueuom"]
STAY_ITEM = ["subject_id", "hadm_id", "stay_id", "itemid"]


def vital_items(d_items: DataFrame, label_term: str | None = None) -> DataFrame:
    """Items whose category contains "vital signs" (any case), optionally by label term."""
    items = d_items.where(ilike("category", VITAL_SIGNS_CATEGORY_PATTERN))
    if label_term is not None:
        items = items.where(contains_term("label", label_term))
    return items.select("itemid", F.col("label").alias("vital_type"))


def busiest_subject(chartevents: DataFrame) -> int | None:
    """The patient with the most chart events (ties: the smallest id).

    The per-patient counts are aggregated on the executors; only the top row
    comes back.
    """
    top = (
        chartevents.where(F.col("subject_id").isNotNull())
        .groupBy("subject_id").count()
        .orderBy(F.desc("count"), F.asc_nulls_last("subject_id"))
        .limit(1)
        .collect()
    )
    return None if not top else top[0]["subject_id"]


def _vital_events(
    chartevents: DataFrame,
    items: DataFrame,
    subject_id: int | None,
    columns: list[str],
) -> DataFrame:
    events = chartevents.select(*columns)
    if subject_id is not None:
        events = events.where(F.col("subject_id") == F.lit(int(subject_id)).cast("long"))
    return events.join(items.select("itemid"), "itemid", "left_semi")


def _of_known_stays(rows: DataFrame, icustays: DataFrame) -> DataFrame:
    return rows.join(icustays.select("stay_id"), "stay_id", "left_semi")


def vital_signs(
    chartevents: DataFrame,
    icustays: DataFrame | None,
    d_items: DataFrame,
    subject_id: int | None = None,
    label_term: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Vital-sign observations of known ICU stays, uncleaned, labelled by item.

    NULL values, error codes, unit variants and repeated rows pass through.
    ``subject_id`` (0 is a real id) and ``label_term`` (a LIKE pattern on the
    item label) narrow the result.  With ``icustays=None`` stays aren't checked, for
    callers that join known stays anyway.
    """
    items = vital_items(d_items, label_term)
    cols = ["subject_id", "hadm_id", "stay_id", "charttime", "itemid", "valuenum", "valueuom"]
    events = _vital_events(chartevents, items, subject_id, cols)
    if icustays is not None:
        events = _of_known_stays(events, icustays)
    out = events.join(items, "itemid").select(*VITAL_COLUMNS)
    if ordered:
        out = out.orderBy(F.asc_nulls_last("subject_id"), F.asc_nulls_last("charttime"))
    return out


def vital_sign_stay_summary(chartevents: DataFrame, icustays: DataFrame, d_items: DataFrame) -> DataFrame:
    """Per stay and vital-sign item: row count, value count, min, max and mean value.

    Events are aggregated before the labels are attached.
    """
    items = vital_items(d_items)
    cols = ["subject_id", "hadm_id", "stay_id", "itemid", "valuenum"]
    events = _vital_events(chartevents, items, None, cols)
    stats = events.groupBy(*STAY_ITEM).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("valuenum").alias("n_values"),
        F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"),
        F.avg("valuenum").alias("mean_value"),
    )
    return _of_known_stays(stats, icustays).join(items, "itemid").select(
        *STAY_ITEM, "vital_type", "n_rows", "n_values", "min_value", "max_value", "mean_value"
    )


def first_vitals_per_stay(chartevents: DataFrame, icustays: DataFrame, d_items: DataFrame) -> DataFrame:
    """First charted value of each vital-sign item in each stay.

    ``min(struct(charttime, valuenum))`` picks the earliest time and, among
    rows at that time, the smallest value, in one partial aggregate with no
    window sort.
    """
    items = vital_items(d_items)
    cols = ["subject_id", "hadm_id", "stay_id", "itemid", "charttime", "valuenum"]
    events = _vital_events(chartevents, items, None, cols)
    firsts = (
        events.where(F.col("valuenum").isNotNull())
        .groupBy(*STAY_ITEM)
        .agg(F.min(F.struct("charttime", "valuenum")).alias("first"))
    )
    return _of_known_stays(firsts, icustays).join(items, "itemid").select(
        *STAY_ITEM,
        "vital_type",
        F.col("first.charttime").alias("first_charttime"),
        F.col("first.valuenum").alias("first_value"),
    )


def vital_sign_quantiles_approx(
    chartevents: DataFrame,
    icustays: DataFrame,
    d_items: DataFrame,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate median and 95th percentile of each vital-sign item's values.

    Greenwald-Khanna summaries (``percentile_approx``) are merged map-side;
    the rank error is at most n / ``accuracy``, and each answer is one of the
    item's own values.
    """
    items = vital_items(d_items)
    cols = ["stay_id", "itemid", "valuenum"]
    events = _of_known_stays(_vital_events(chartevents, items, None, cols), icustays)
    stats = (
        events.where(F.col("valuenum").isNotNull())
        .groupBy("itemid")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.percentile_approx("valuenum", [0.5, 0.95], accuracy).alias("q"),
        )
    )
    return stats.join(items, "itemid").select(
        "itemid", "vital_type", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def vital_sign_unit_variants(chartevents: DataFrame, icustays: DataFrame, d_items: DataFrame) -> DataFrame:
    """Per vital-sign item and unit spelling as stored: rows, values and value range.

    Shows where one item is charted under several unit spellings (such as
    ``BPM`` and ``bpm``) before values are compared across stays.  A NULL
    unit forms its own group.
    """
    items = vital_items(d_items)
    cols = ["stay_id", "itemid", "valuenum", "valueuom"]
    events = _of_known_stays(_vital_events(chartevents, items, None, cols), icustays)
    stats = events.groupBy("itemid", "valueuom").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("valuenum").alias("n_values"),
        F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"),
    )
    return stats.join(items, "itemid").select(
        "itemid", "vital_type", "valueuom", "n_rows", "n_values", "min_value", "max_value"
    )
