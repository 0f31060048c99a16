"""Physical plans: no Python UDFs or cartesian products, filters reach the scans,
dictionaries are broadcast, and episodes shuffle summaries rather than whole stays."""

from __future__ import annotations

import os

import pytest

from cohortkit.operators import charting, diagnoses, quality, ventilation
from cohortkit.plans import jobs
from cohortkit.sources.tables import ClinicalTables
from cohortkit.streaming.chartevents import vital_signs_of_stream


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    name for name in (
        "admission_ages_icu_subjects", "admission_race", "patient_gender", "stays_by_diagnosis_any",
        "sepsis_cohort_required", "sepsis_admissions", "admission_diagnosis_sets", "patients_per_diagnosis",
        "distinct_patients_by_title_approx", "cohort_sizes_by_term", "vital_signs_by_label",
        "vital_sign_stay_summary", "first_vitals_per_stay", "vital_sign_quantiles_approx",
        "diagnosis_cohort_vitals", "ventilation_episodes_gap", "ventilation_mode_comparison",
        "ventilation_hours_by_careunit", "event_sessions_14h", "icu_mortality_30d", "mortality_by_gender",
        "mortality_counts_by_limit", "sepsis_cohort_demographics", "sepsis_cohort_mortality",
        "sepsis_mortality_by_careunit", "sepsis_ventilation_hours", "ventilated_stay_mortality",
    )
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian_operators(spark, sf001, name):
    text = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, (name, banned)


def test_subject_filter_and_columns_reach_the_scan(spark, sf001):
    t = ClinicalTables.from_files(spark, sf001)
    df = charting.vital_signs(t.chartevents, t.icustays, t.d_items, subject_id=0)
    scans = [line for line in plan(df).splitlines() if "FileScan" in line and "chartevents" in line]
    assert scans
    assert all("EqualTo(subject_id,0)" in line for line in scans)
    assert all("storetime" not in line.split("ReadSchema")[1] for line in scans)


def test_dictionaries_are_broadcast(spark, sf001):
    t = ClinicalTables.from_files(spark, sf001)
    text = plan(charting.vital_signs(t.chartevents, t.icustays, t.d_items, ordered=False))
    assert "BroadcastHashJoin" in text
    text = plan(diagnoses.sepsis_cohort(t.icustays, t.diagnoses_icd, t.d_icd_diagnoses, ordered=False))
    assert "BroadcastHashJoin" in text


def test_stays_are_not_sent_through_the_driver_in_each_micro_batch(spark, sf001):
    t = ClinicalTables.from_files(spark, sf001)
    text = plan(vital_signs_of_stream(t.chartevents, t.icustays, t.d_items))
    assert text.count("BroadcastHashJoin") == 1  # the item dictionary
    assert "ShuffledHashJoin" in text


def test_episode_windows_run_over_bucket_summaries(spark, sf001):
    t = ClinicalTables.from_files(spark, sf001)
    df = ventilation.ventilation_episodes(t.chartevents, t.d_items, rule="gap", ordered=False)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = text.index("Window")
    # The window's input is the per-bucket aggregate, not the raw events.
    assert "Aggregate" in text[window_at:]
    assert "_bucket" in text


@pytest.fixture
def large_stays(spark):
    """Joins as they are planned when the stays are too many to broadcast, but the dictionaries aren't."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "9000")
    yield
    spark.conf.set(limit, before)


def stay_joins(df) -> list[str]:
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [itemid" not in text, "the chart events are shuffled by item"
    return [line for line in text.splitlines() if "SortMergeJoin [stay_id" in line]
