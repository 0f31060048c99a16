"""Hand-worked answers for study outcomes, the comorbidity index, baseline tables and event logs.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import charting, demographics, diagnoses, history, mortality, ventilation
from cohortkit.operators.comorbidity import charlson_index
from cohortkit.operators.history import patient_event_log
from cohortkit.plans import reports
from cohortkit.sources.schemas import FURTHER_SCHEMAS
from golden import day, golden_tables, ts


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def test_ventilator_free_days(spark):
    spans = [
        (1, "2150-01-01 00:00:00", "2150-01-03 00:00:00"), (1, "2150-01-02 00:00:00", "2150-01-02 12:00:00"),  # inside
        (1, "2150-01-02 12:00:00", "2150-01-04 00:00:00"),  # a day of its own
        (1, "2150-01-28 00:00:00", "2150-02-10 00:00:00"),  # outlasts the window by all but a day
        (2, "2150-01-01 12:00:00", "2150-01-01 18:00:00"), (3, "2150-01-01 12:00:00", "2150-01-01 18:00:00"),
    ]
    episodes = spark.createDataFrame(
        [(s, ts(a), ts(b)) for s, a, b in spans], "subject_id long, ventilation_start timestamp_ntz, ventilation_end timestamp_ntz"
    )
    # The window of patient 2 ends at noon of the day of death, that of patient 3 the day before.
    people = spark.createDataFrame([(2, day("2150-01-29")), (3, day("2150-01-30"))], "subject_id long, dod date")
    rows = ventilation.ventilator_free_days(episodes, people).collect()
    assert {r.subject_id: (r.ventilated_hours, r.died_28d, r.ventilator_free_days) for r in rows} == {
        1: (96.0, False, 24.0), 2: (6.0, True, 0.0), 3: (6.0, False, 27.75),
    }


def test_charlson_index(spark):
    admissions = spark.createDataFrame([(1, h) for h in range(1, 6)], "subject_id long, hadm_id long")
    codes = [
        (1, "4280", 9), (1, "I509", 10), (1, "25000", 9), (1, "E1122", 10),  # failure once, diabetes in its severe form
        (2, "C780", 10), (2, "C341", 10), (2, "1629", 9),  # metastatic cancer only
        (3, "I109", 10), (3, "042", 10),  # neither is a condition in version 10
        (4, "042", 9), (4, "042", 9),
    ]
    billed = spark.createDataFrame(codes, "hadm_id long, icd_code string, icd_version int")
    ages = spark.createDataFrame([(1, 49), (2, 50), (3, 79), (4, 95)], "hadm_id long, age_admission int")
    rows = {r.hadm_id: r for r in charlson_index(admissions, billed, ages).collect()}
    assert {h: (r.charlson_index, r.age_adjusted_index) for h, r in rows.items()} == {
        1: (3, 3), 2: (6, 7), 3: (0, 3), 4: (6, 10), 5: (0, None),
    }
    assert rows[1].conditions == ["diabetes", "diabetes_with_complications", "heart_failure"] and rows[5].conditions == []


def test_baseline_table(spark):
    stays = spark.createDataFrame(
        [(True, 1.0, "White"), (True, 3.0, " WHITE "), (False, 5.0, None), (False, None, "white"), (False, float("nan"), "ASIAN")],
        "c boolean, los double, race string",
    )
    rows = reports.baseline_table(stays, F.col("c"), ["los"], ["race"], "cohort").collect()
    got = {(r.characteristic, r.level): tuple(r)[2:] for r in rows}
    assert got[("los", None)] == (2, 2.0, pytest.approx(2**0.5), 1, 5.0, None, None)
    third = pytest.approx((2 / 9) ** 0.5)
    assert got[("race", "WHITE")] == (2, 1.0, 0.0, 1, pytest.approx(1 / 3), third, pytest.approx(2.0))
    assert got[("race", None)][:4] == (0, 0.0, 0.0, 1) and len(rows) == 4


def test_event_log_keeps_each_patient_together_in_order(spark, t):
    moves = spark.createDataFrame([(1, 1, 10, "admit", "Ward", ts("2149-12-31 23:00:00"), None)], FURTHER_SCHEMAS["transfers"])
    twice = t.chartevents.unionByName(t.chartevents)
    log = patient_event_log(t.patients, t.admissions, t.icustays, moves, t.diagnoses_icd, twice)
    rows = log.withColumn("part", F.spark_partition_id()).collect()
    assert len({(r.subject_id, r.part) for r in rows}) == len({r.subject_id for r in rows})
    first = [r for r in rows if r.subject_id == 1]
    times = [r.time for r in first]
    known = [x for x in times if x]
    assert times == [None] * (len(times) - len(known)) + sorted(known)
    assert [r.numeric_value for r in first if r.code == "BIRTH_YEAR"] == [2090.0]
    assert [(r.time, r.text_value) for r in first if r.code == "TRANSFER/admit"] == [(ts("2149-12-31 23:00:00"), "Ward")]
    assert sum(r.code.startswith("CHART/") for r in rows) == t.chartevents.count()
    assert {r.code for r in first if r.code.startswith("DIAG")} == {"DIAGNOSIS/10/C1", "DIAGNOSIS/10/R1", "DIAGNOSIS/10/L1"}


def test_event_log_gets_more_partitions_as_it_grows(spark, t, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 100)
    people = spark.range(2000).selectExpr("id AS subject_id", "'F' AS gender", "50 AS anchor_age", "2150 AS anchor_year", "CAST(NULL AS DATE) AS dod")
    moves = spark.createDataFrame([], FURTHER_SCHEMAS["transfers"])
    log = patient_event_log(people, t.admissions, t.icustays, moves, t.diagnoses_icd, t.chartevents)
    sizes = [r["count"] for r in log.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) > 4000 and max(sizes) < 500


# -- reports over the made-up extract in golden.py ------------------------------


def test_diagnosis_reports(t):
    found = {r.hadm_id: r.n_sepsis_codes for r in diagnoses.sepsis_admissions(t.diagnoses_icd, t.d_icd_diagnoses).collect()}
    assert found == {10: 1, 11: 1, 20: 1, 30: 1, 99: 1}
    sets = {r.hadm_id: (r.num_diagnoses, r.icd_codes) for r in diagnoses.admission_diagnosis_sets(t.diagnoses_icd, t.d_icd_diagnoses).collect()}
    assert sets[10] == (3, ["C1", "L1", "R1"]) and sets[20] == (1, ["C2"]) and sets[30] == (2, ["C3", "R1"])
    carriers = {(r.icd_code, r.icd_version): (r.n_subjects, r.n_admissions)
                for r in diagnoses.patients_per_diagnosis(t.diagnoses_icd, t.d_icd_diagnoses).collect()}
    assert carriers[("C1", 10)] == (1, 2) and carriers[("L1", 10)] == (3, 4) and carriers[("R1", 9)] == (1, 1)
    sizes = diagnoses.cohort_sizes_by_term(
        t.spark, t.icustays, t.admissions, t.diagnoses_icd, t.d_icd_diagnoses, ["kidney", "pneumonia", "none"]
    ).collect()
    assert {r.term: (r.n_rows, r.n_stays, r.n_subjects) for r in sizes} == {
        "kidney": (6, 4, 3), "pneumonia": (3, 3, 2), "none": (0, 0, 0),
    }


def test_vital_sign_reports(t):
    summary = {r.itemid: (r.n_rows, r.n_values, r.min_value, r.mean_value)
               for r in charting.vital_sign_stay_summary(t.chartevents, t.icustays, t.d_items).collect()}
    assert summary == {1: (2, 1, 88.0, 88.0), 2: (1, 1, 37.5, 37.5)}
    firsts = {r.itemid: r.first_value for r in charting.first_vitals_per_stay(t.chartevents, t.icustays, t.d_items).collect()}
    assert firsts == {1: 88.0, 2: 37.5}
    units = {(r.itemid, r.valueuom): r.n_rows for r in charting.vital_sign_unit_variants(t.chartevents, t.icustays, t.d_items).collect()}
    assert units == {(1, "bpm"): 2, (2, "C"): 1}


def test_mortality_and_cohort_reports(t):
    deaths = mortality.icu_mortality(t.icustays, t.admissions, t.patients, ordered=False)
    by_gender = {r.gender: (r.n_stays, r.n_subjects, r.n_within_30d) for r in mortality.mortality_by_gender(deaths, t.patients).collect()}
    assert by_gender == {"F": (3, 2, 3), "M": (2, 2, 1)}
    limits = {r.limit_days: (r.n_stays, r.n_subjects) for r in mortality.mortality_counts_by_limit(deaths, [0, 27, 30]).collect()}
    assert limits == {0: (2, 2), 27: (3, 3), 30: (4, 3)}
    cohort = diagnoses.sepsis_cohort(t.icustays, t.diagnoses_icd, t.d_icd_diagnoses, ordered=False)
    died = {r.stay_id: (r.died, r.mortality_days) for r in reports.sepsis_cohort_mortality(cohort, deaths).collect()}
    assert died == {100: (True, 30), 101: (True, 27), 300: (True, 0), 990: (False, None)}
    units = {r.first_careunit: (r.n_stays, r.n_died, r.n_died_30d)
             for r in reports.sepsis_mortality_by_careunit(cohort, t.icustays, deaths).collect()}
    assert units == {"MICU": (3, 3, 3), "CCU": (1, 0, 0)}
    people = {r.stay_id: (r.gender, r.anchor_age, r.hospital_expire_flag)
              for r in reports.sepsis_cohort_demographics(cohort, t.icustays, t.patients, t.admissions).collect()}
    assert people == {100: ("F", 60, 0), 101: ("F", 60, 0), 300: ("M", 45, 1), 990: ("F", 30, None)}
    ages = demographics.admission_ages(t.patients, t.admissions, cohort.select("subject_id"), empty_means_all=False)
    assert sorted(r.hadm_id for r in ages.collect()) == [10, 11, 30]


def test_ventilation_reports(t):
    episodes = ventilation.ventilation_episodes(t.chartevents, t.d_items, rule="gap", ordered=False)
    units = {r.first_careunit: (r.n_stays, r.n_episodes, r.total_hours)
             for r in ventilation.ventilation_hours_by_careunit(episodes, t.icustays).collect()}
    assert units == {"MICU": (3, 4, 12.0), "CCU": (1, 1, 28.0), "SICU": (1, 1, 5.0), None: (1, 1, 1.0)}
    both = {r.stay_id: (r.parity_episodes, r.parity_hours, r.gap_episodes, r.gap_hours)
            for r in ventilation.ventilation_mode_comparison(t.chartevents, t.d_items).collect()}
    assert both[100] == (2, 30.0, 2, 8.0) and both[300] == (0, 0.0, 1, 3.0)
    cohort = diagnoses.sepsis_cohort(t.icustays, t.diagnoses_icd, t.d_icd_diagnoses, ordered=False)
    hours = {r.stay_id: (r.n_episodes, r.total_hours) for r in reports.sepsis_ventilation_hours(cohort, episodes).collect()}
    assert hours == {100: (2, 8.0), 101: (0, 0.0), 300: (1, 3.0), 990: (0, 0.0)}
    deaths = mortality.icu_mortality(t.icustays, t.admissions, t.patients, limit_days=30, ordered=False)
    known = {r.stay_id: r.died_30d for r in reports.ventilated_stay_mortality(episodes, t.icustays, deaths).collect()}
    assert known == {100: True, 200: False, 300: True, 500: True, 900: False}
