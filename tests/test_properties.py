"""Properties of the extracts on the 0.01-scale tables.

A patient filter gives exactly the filtered full result, and raising the day
limit of the mortality extract never removes a stay.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import charting, diagnoses, mortality, ventilation
from cohortkit.sources.tables import ClinicalTables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return ClinicalTables.from_files(spark, sf001)


@pytest.fixture(scope="module")
def subjects(t):
    # The busiest patient, a patient with few events, and an id nobody has.
    busiest = charting.busiest_subject(t.chartevents)
    quiet = t.chartevents.groupBy("subject_id").count().orderBy("count", "subject_id").first().subject_id
    return [busiest, quiet, 0]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_subject_filter_equals_filtered_result(t, subjects):
    cases = [
        lambda s: diagnoses.sepsis_cohort(t.icustays, t.diagnoses_icd, t.d_icd_diagnoses, subject_id=s, ordered=False),
        lambda s: charting.vital_signs(t.chartevents, t.icustays, t.d_items, subject_id=s, ordered=False),
        lambda s: mortality.icu_mortality(t.icustays, t.admissions, t.patients, subject_id=s, ordered=False),
        lambda s: ventilation.ventilation_episodes(t.chartevents, t.d_items, subject_id=s, ordered=False),
        lambda s: ventilation.ventilation_episodes(t.chartevents, t.d_items, subject_id=s, rule="gap", ordered=False),
    ]
    for build in cases:
        full = build(None)
        for s in subjects:
            assert rows(build(s)) == rows(full.where(F.col("subject_id") == s))


def test_raising_the_day_limit_never_removes_a_stay(t):
    previous = set()
    for limit in (-30, 0, 1, 7, 30, 365, 10_000):
        stays = {
            r.stay_id
            for r in mortality.icu_mortality(t.icustays, t.admissions, t.patients, limit_days=limit).collect()
        }
        assert previous <= stays
        previous = stays
    everything = mortality.icu_mortality(t.icustays, t.admissions, t.patients)
    known = {r.stay_id for r in everything.where(F.col("mortality_days").isNotNull()).collect()}
    assert previous == known
