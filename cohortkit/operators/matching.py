"""Comparison groups: cases paired one to one with patients who are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.spread import numbered_within


def _first_stays(stays: DataFrame, alike: list[str]) -> DataFrame:
    first = stays.groupBy("subject_id").agg(F.min(F.struct("intime", "stay_id", *alike)).alias("first"))
    return first.select("first.stay_id", *[F.col("first")[c].alias(c) for c in alike])


def matched_controls(stays: DataFrame, cases: DataFrame, excluded: DataFrame, alike: list[str]) -> DataFrame:
    """Each case's stay and that of a control patient who equals it in the columns ``alike``.

    ``stays`` are all stays that may take part, with ``subject_id``, ``stay_id``, ``intime``
    and the columns ``alike``.  A patient is a case by the first stay that is in ``cases``,
    or a control by the very first stay if the patient isn't in ``excluded``.  Within a
    group of equals, both are taken in order of ``stay_id``: the first case gets the first
    control, and so on.  Cases left over when a group's controls run out get NULL.
    """
    case_stays = _first_stays(stays.join(cases.select("stay_id"), "stay_id", "left_semi"), alike)
    control_stays = _first_stays(stays.join(excluded.select("subject_id"), "subject_id", "left_anti"), alike)
    numbered_cases = numbered_within(case_stays, alike, "stay_id", "_turn")
    controls = numbered_within(control_stays, alike, "stay_id", "_turn").select(
        F.col("stay_id").alias("control_stay_id"), *[F.col(c).alias(f"_c_{c}") for c in ("_turn", *alike)]
    )
    same = [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in ("_turn", *alike)]
    return numbered_cases.join(controls, same, "left").select(
        F.col("stay_id").alias("case_stay_id"), "control_stay_id", *alike
    )
