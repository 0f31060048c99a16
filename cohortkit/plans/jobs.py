"""Ready-to-run jobs: each reads the clinical tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds one Parquet file or
folder per table (``<folder>/<table>.parquet``).  Jobs that produce a
standard extract also write it as a Parquet folder below the session's work
folder (see ``cohortkit.session.work_dir``) and return the rows read back
from it.  Parameters follow the everyday defaults; the underlying operator
functions take every parameter explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import (
    charting,
    cleaning,
    comorbidity,
    demographics,
    diagnoses,
    features,
    history,
    locations,
    matching,
    mortality,
    risk,
    stays,
    ventilation,
)
from cohortkit.operators.episodes import gap_episodes
from cohortkit.plans import reports
from cohortkit.session import run_folder
from cohortkit.sources.schemas import EVENTS
from cohortkit.sources.sinks import write_extract
from cohortkit.sources.tables import ClinicalTables, read_table

# Search term of the kidney cohort used by the diagnosis examples.
KIDNEY = "kidney"
# Terms reported by the cohort size table.
COHORT_SIZE_TERMS = ("sepsis", "kidney", "fracture", "liver", "hemorrhage")
# Day limits reported by the mortality count table.
MORTALITY_LIMITS = (0, 7, 30, 90, 365)


def tables(spark: SparkSession, folder: str) -> ClinicalTables:
    """The clinical tables stored under ``folder``."""
    return ClinicalTables.from_files(spark, folder)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, *order: str) -> DataFrame:
    path = write_extract(df, run_folder(spark, name), name)
    back = spark.read.schema(df.schema).parquet(path)
    if order:
        back = back.orderBy(*[F.asc_nulls_last(c) for c in order])
    return back


def _icu_subjects(t: ClinicalTables) -> DataFrame:
    return t.icustays.select("subject_id").distinct()


# -- demographics ------------------------------------------------------------


def admission_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Age at every admission (anchor age adjusted by calendar year), written as an extract."""
    t = tables(spark, folder)
    out = demographics.admission_ages(t.patients, t.admissions, ordered=False)
    return _write_and_read(spark, out, "admission_ages", "subject_id", "admittime")


def admission_ages_icu_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Admission ages of every patient who has an ICU stay, over all their admissions."""
    t = tables(spark, folder)
    return demographics.admission_ages(t.patients, t.admissions, subjects=_icu_subjects(t), empty_means_all=True)


def admission_race(spark: SparkSession, folder: str) -> DataFrame:
    """Race recorded on every admission, as stored."""
    return demographics.admission_race(tables(spark, folder).admissions)


def admission_race_icu_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Race per admission for every patient who has an ICU stay."""
    t = tables(spark, folder)
    return demographics.admission_race(t.admissions, subjects=_icu_subjects(t), empty_means_all=True)


def patient_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Gender of every patient, as stored."""
    return demographics.patient_gender(tables(spark, folder).patients)


def patient_gender_icu_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Gender of every patient who has an ICU stay."""
    t = tables(spark, folder)
    return demographics.patient_gender(t.patients, subjects=_icu_subjects(t), empty_means_all=True)


def sepsis_admission_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Admission ages of the sepsis cohort's patients, over all their admissions."""
    t = tables(spark, folder)
    cohort = diagnoses.sepsis_cohort(t.icustays, t.diagnoses_icd, t.d_icd_diagnoses, ordered=False)
    return demographics.admission_ages(
        t.patients, t.admissions, subjects=cohort.select("subject_id").distinct(), empty_means_all=False
    )


# -- diagnoses ---------------------------------------------------------------


def _stays_by_diagnosis(t: ClinicalTables, term: str, ordered: bool = True) -> DataFrame:
    return diagnoses.stays_by_diagnosis(
        t.icustays, t.admissions, t.patients, t.diagnoses_icd, t.d_icd_diagnoses, term, ordered=ordered
    )


def stays_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays with demographics, once per 'kidney' diagnosis of their admission; written as an extract."""
    out = _stays_by_diagnosis(tables(spark, folder), KIDNEY, ordered=False)
    return _write_and_read(spark, out, "stays_by_diagnosis", "subject_id", "intime")


def stays_by_diagnosis_wildcard(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnosis search with a wildcard term, 'sep_is' ('_' matches one character)."""
    return _stays_by_diagnosis(tables(spark, folder), "sep_is")


def stays_by_diagnosis_any(spark: SparkSession, folder: str) -> DataFrame:
    """The diagnosis search with the empty term: every stay times every titled diagnosis."""
    return _stays_by_diagnosis(tables(spark, folder), "")


def diagnosis_codes_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary codes whose title contains 'kidney', for picking a cohort's codes."""
    return diagnoses.diagnosis_codes_by_term(tables(spark, folder).d_icd_diagnoses, KIDNEY)


def _sepsis(t: ClinicalTables, ordered: bool = True, **kwargs) -> DataFrame:
    return diagnoses.sepsis_cohort(t.icustays, t.diagnoses_icd, t.d_icd_diagnoses, ordered=ordered, **kwargs)


def sepsis_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The sepsis ICU cohort with its diagnosis sets, written as an extract."""
    out = _sepsis(tables(spark, folder), ordered=False)
    return _write_and_read(spark, out, "sepsis_cohort", "subject_id", "hadm_id")


def sepsis_cohort_required(spark: SparkSession, folder: str) -> DataFrame:
    """The sepsis cohort limited to stays with a 'kidney' diagnosis, lists trimmed to it."""
    return _sepsis(tables(spark, folder), required_term=KIDNEY)


def sepsis_cohort_keep_all(spark: SparkSession, folder: str) -> DataFrame:
    """The stays of the 'kidney' sepsis cohort with their full diagnosis lists."""
    return _sepsis(tables(spark, folder), required_term=KIDNEY, keep_all_diagnoses=True)


def sepsis_cohort_subject(spark: SparkSession, folder: str) -> DataFrame:
    """The sepsis cohort of the patient with the most chart events."""
    t = tables(spark, folder)
    subject = charting.busiest_subject(t.chartevents)
    if subject is None:
        return _sepsis(t).limit(0)
    return _sepsis(t, subject_id=subject)


def sepsis_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every admission with a sepsis diagnosis and its number of distinct sepsis codes."""
    t = tables(spark, folder)
    return diagnoses.sepsis_admissions(t.diagnoses_icd, t.d_icd_diagnoses)


def admission_diagnosis_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per admission: the number and sorted sets of its titled codes, versions and titles."""
    t = tables(spark, folder)
    return diagnoses.admission_diagnosis_sets(t.diagnoses_icd, t.d_icd_diagnoses)


def patients_per_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary diagnosis: exact numbers of distinct patients and admissions."""
    t = tables(spark, folder)
    return diagnoses.patients_per_diagnosis(t.diagnoses_icd, t.d_icd_diagnoses)


def distinct_patients_by_title_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary diagnosis: approximate distinct patients (exact when few)."""
    t = tables(spark, folder)
    return diagnoses.distinct_patients_by_title_approx(t.diagnoses_icd, t.d_icd_diagnoses)


def cohort_sizes_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, stays and patients found by the diagnosis search for several terms in one pass."""
    t = tables(spark, folder)
    return diagnoses.cohort_sizes_by_term(
        spark, t.icustays, t.admissions, t.diagnoses_icd, t.d_icd_diagnoses, COHORT_SIZE_TERMS
    )


# -- vital signs -------------------------------------------------------------


def _vitals(t: ClinicalTables, ordered: bool = True, **kwargs) -> DataFrame:
    return charting.vital_signs(t.chartevents, t.icustays, t.d_items, ordered=ordered, **kwargs)


def vital_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Vital-sign observations of known ICU stays, uncleaned, written as an extract."""
    out = _vitals(tables(spark, folder), ordered=False)
    return _write_and_read(spark, out, "vital_signs", "subject_id", "charttime")


def vital_signs_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Vital-sign observations of items whose label contains 'heart'."""
    return _vitals(tables(spark, folder), label_term="heart")


def vital_signs_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Vital-sign observations of the patient with the most chart events."""
    t = tables(spark, folder)
    subject = charting.busiest_subject(t.chartevents)
    if subject is None:
        return _vitals(t).limit(0)
    return _vitals(t, subject_id=subject)


def vital_sign_stay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay and vital-sign item: rows, values, min, max and mean."""
    t = tables(spark, folder)
    return charting.vital_sign_stay_summary(t.chartevents, t.icustays, t.d_items)


def first_vitals_per_stay(spark: SparkSession, folder: str) -> DataFrame:
    """First charted value of each vital-sign item in each stay."""
    t = tables(spark, folder)
    return charting.first_vitals_per_stay(t.chartevents, t.icustays, t.d_items)


def vital_sign_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile per vital-sign item."""
    t = tables(spark, folder)
    return charting.vital_sign_quantiles_approx(t.chartevents, t.icustays, t.d_items)


def vital_sign_unit_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per vital-sign item and unit spelling: rows, values and value range."""
    t = tables(spark, folder)
    return charting.vital_sign_unit_variants(t.chartevents, t.icustays, t.d_items)


def vital_sign_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay and vital-sign item: error codes and values outside the plausible range, for cleaning reports."""
    t = tables(spark, folder)
    return cleaning.vital_sign_outliers(t.chartevents, t.icustays, t.d_items, t.d_item_limits)


def _clean_vitals(t: ClinicalTables, icustays: DataFrame | None) -> DataFrame:
    return cleaning.clean_vital_signs(t.chartevents, icustays, t.d_items, t.d_item_limits, t.d_units)


def vital_signs_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Clean vital signs summarised per care unit in which they were charted."""
    t = tables(spark, folder)
    return locations.vital_signs_by_location(_clean_vitals(t, t.icustays), t.transfers)


def vital_signs_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless hourly series of the main vital signs of each stay, for time-series models."""
    t = tables(spark, folder)
    return features.vital_signs_hourly(_clean_vitals(t, None), t.icustays)


def first_day_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ICU stay with its first day's features and 30-day outcome, written as an extract."""
    t = tables(spark, folder)
    out = features.first_day_features(
        t.icustays, t.patients, demographics.admission_ages(t.patients, t.admissions, ordered=False),
        _mortality(t, ordered=False, limit_days=30), t.chartevents, t.d_items, t.d_item_limits, t.d_units,
    )
    return _write_and_read(spark, out, "first_day_features")


def mortality_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of death within 30 days per ICU stay, by models that never saw the patient.

    The area under the ROC curve over all stays is printed and written beside the scores,
    as the extract ``mortality_risk_quality``.
    """
    root = run_folder(spark, "mortality_risk_scores")
    scores = risk.mortality_risk_scores(first_day_features(spark, folder))
    scores = spark.read.schema(scores.schema).parquet(write_extract(scores, root, "mortality_risk_scores"))
    area = risk.area_under_roc(scores)
    quality = scores.agg(F.count(F.lit(1)).alias("n_stays"), F.count_if("died_30d").alias("n_died"))
    write_extract(quality.withColumn("area_under_roc", F.lit(area).cast("double")), root, "mortality_risk_quality")
    print(f"mortality_risk_scores\tarea under ROC curve\t{area}")
    return scores


def icu_readmissions_30d(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays followed by the patient's next ICU stay within 30 days of discharge."""
    return stays.icu_readmissions(tables(spark, folder).icustays, 30)


def diagnosis_cohort_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Vital signs of the stays found by the 'kidney' diagnosis search, each once."""
    t = tables(spark, folder)
    stays = _stays_by_diagnosis(t, KIDNEY, ordered=False)
    # The search finds known stays only, so the vital signs needn't look them up too.
    return reports.cohort_vitals(stays, charting.vital_signs(t.chartevents, None, t.d_items, ordered=False))


# -- ventilation -------------------------------------------------------------


def _episodes(t: ClinicalTables, rule: str, ordered: bool = True, **kwargs) -> DataFrame:
    return ventilation.ventilation_episodes(
        t.chartevents, t.d_items, rule=rule, ordered=ordered, materialize_events=rule == "shifted", **kwargs
    )


def ventilation_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Ventilation episodes under the shifted boundary rule, written as an extract."""
    out = _episodes(tables(spark, folder), "shifted", ordered=False)
    return _write_and_read(spark, out, "ventilation_episodes", "subject_id", "ventilation_start")


def ventilation_episodes_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Ventilation episodes under the documented 14-hour gap rule."""
    return _episodes(tables(spark, folder), "gap")


def ventilation_episodes_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-rule ventilation episodes of items whose label starts with 'ventilator'."""
    return _episodes(tables(spark, folder), "gap", label_pattern="ventilator%")


def ventilation_episodes_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Shifted-rule ventilation episodes of the patient with the most chart events."""
    t = tables(spark, folder)
    subject = charting.busiest_subject(t.chartevents)
    if subject is None:
        return _episodes(t, "shifted").limit(0)
    return _episodes(t, "shifted", subject_id=subject)


def ventilation_mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay: episodes and hours under both rules, side by side."""
    t = tables(spark, folder)
    return ventilation.ventilation_mode_comparison(t.chartevents, t.d_items)


def ventilation_hours_by_careunit(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-rule ventilation episodes summarised per first care unit."""
    t = tables(spark, folder)
    return ventilation.ventilation_hours_by_careunit(_episodes(t, "gap", ordered=False), t.icustays)


def ventilation_hours_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-rule ventilation hours of each stay, split over the care units where they were spent."""
    t = tables(spark, folder)
    return locations.ventilation_hours_by_location(_episodes(t, "gap", ordered=False), t.transfers)


def ventilator_free_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days alive and off the ventilator in the 28 days after each patient's first ventilation."""
    t = tables(spark, folder)
    return ventilation.ventilator_free_days(_episodes(t, "gap", ordered=False), t.patients)


def event_sessions_14h(spark: SparkSession, folder: str) -> DataFrame:
    """Gap episodes (14 hours) per user over the generic ``events`` table."""
    events = read_table(spark, f"{folder.rstrip('/')}/events.parquet", "events", EVENTS)
    events = events.where(F.col("user_id").isNotNull())
    return gap_episodes(events, ["user_id"], "ts", 14.0, count_col="n_events")


# -- mortality ---------------------------------------------------------------


def _mortality(t: ClinicalTables, ordered: bool = True, **kwargs) -> DataFrame:
    return mortality.icu_mortality(t.icustays, t.admissions, t.patients, ordered=ordered, **kwargs)


def icu_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays with a recorded death, days to death and a label, written as an extract."""
    out = _mortality(tables(spark, folder), ordered=False)
    return _write_and_read(spark, out, "icu_mortality", "mortality_days")


def icu_mortality_30d(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays whose patient died within 30 days of ICU entry."""
    return _mortality(tables(spark, folder), limit_days=30)


def icu_mortality_0d(spark: SparkSession, folder: str) -> DataFrame:
    """ICU stays whose patient died before a full day after ICU entry (limit 0)."""
    return _mortality(tables(spark, folder), limit_days=0)


def icu_mortality_subject(spark: SparkSession, folder: str) -> DataFrame:
    """ICU mortality rows of the patient with the most chart events."""
    t = tables(spark, folder)
    subject = charting.busiest_subject(t.chartevents)
    if subject is None:
        return _mortality(t).limit(0)
    return _mortality(t, subject_id=subject)


def mortality_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Stays with a recorded death, patients, and deaths within 30 days, per gender."""
    t = tables(spark, folder)
    return mortality.mortality_by_gender(_mortality(t, ordered=False), t.patients, 30)


def mortality_counts_by_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Stays and patients with death within 0, 7, 30, 90 and 365 days, in one pass."""
    t = tables(spark, folder)
    return mortality.mortality_counts_by_limit(_mortality(t, ordered=False), list(MORTALITY_LIMITS))


# -- sepsis cohort reports ---------------------------------------------------


def sepsis_cohort_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """The sepsis cohort as an analysis table with unit, timing, demographics and death flag."""
    t = tables(spark, folder)
    return reports.sepsis_cohort_demographics(_sepsis(t, ordered=False), t.icustays, t.patients, t.admissions)


def sepsis_cohort_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """Each sepsis cohort stay with whether a death is recorded and days to death."""
    t = tables(spark, folder)
    return reports.sepsis_cohort_mortality(_sepsis(t, ordered=False), _mortality(t, ordered=False))


def sepsis_mortality_by_careunit(spark: SparkSession, folder: str) -> DataFrame:
    """Per first care unit: sepsis stays, deaths and deaths within 30 days."""
    t = tables(spark, folder)
    return reports.sepsis_mortality_by_careunit(_sepsis(t, ordered=False), t.icustays, _mortality(t, ordered=False), 30)


def sepsis_cohort_first_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline vital signs of the sepsis cohort: each item's first value in each cohort stay."""
    t = tables(spark, folder)
    firsts = charting.first_vitals_per_stay(t.chartevents, t.icustays, t.d_items)
    return reports.cohort_first_vitals(_sepsis(t, ordered=False), firsts)


def sepsis_ventilation_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each sepsis cohort stay with its gap-rule ventilation episodes and hours."""
    t = tables(spark, folder)
    return reports.sepsis_ventilation_hours(_sepsis(t, ordered=False), _episodes(t, "gap", ordered=False))


def ventilated_stay_mortality(spark: SparkSession, folder: str) -> DataFrame:
    """Known ventilated stays: episodes, hours and death within 30 days."""
    t = tables(spark, folder)
    return reports.ventilated_stay_mortality(
        _episodes(t, "gap", ordered=False), t.icustays, _mortality(t, ordered=False, limit_days=30)
    )


def sepsis_matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Each sepsis patient's first cohort stay with a control of equal gender, age decade and first care unit."""
    t = tables(spark, folder)
    ages = demographics.admission_ages(t.patients, t.admissions, ordered=False)
    known = (
        t.icustays.select("subject_id", "hadm_id", "stay_id", "intime", "first_careunit")
        .join(ages.select("hadm_id", F.floor(F.col("age_admission") / 10).cast("int").alias("age_decade")), "hadm_id")
        .join(t.patients.select("subject_id", "gender"), "subject_id")
    )
    path = run_folder(spark, "matching-stays")
    known.write.parquet(path)
    return matching.matched_controls(
        spark.read.schema(known.schema).parquet(path), _sepsis(t, ordered=False),
        diagnoses.sepsis_admissions(t.diagnoses_icd, t.d_icd_diagnoses), ["gender", "first_careunit", "age_decade"],
    )


def sepsis_baseline_table(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline characteristics of the sepsis cohort beside all other ICU stays."""
    t = tables(spark, folder)
    ages = demographics.admission_ages(t.patients, t.admissions, ordered=False)
    stays = (
        t.icustays.select("subject_id", "hadm_id", "stay_id", "first_careunit", "los")
        .join(ages.select("hadm_id", "age_admission"), "hadm_id", "left")
        .join(t.patients.select("subject_id", "gender"), "subject_id", "left")
        .join(t.admissions.select("hadm_id", "admission_type", "race", "hospital_expire_flag"), "hadm_id", "left")
        .join(_sepsis(t, ordered=False).select("stay_id", F.lit(True).alias("_sepsis")), "stay_id", "left")
    )
    categories = ["gender", "first_careunit", "admission_type", "race", "hospital_expire_flag"]
    return reports.baseline_table(stays, F.col("_sepsis").isNotNull(), ["age_admission", "los"], categories, "sepsis")


def charlson_index(spark: SparkSession, folder: str) -> DataFrame:
    """Charlson comorbidity index of every hospital admission, plain and adjusted by age."""
    t = tables(spark, folder)
    ages = demographics.admission_ages(t.patients, t.admissions, ordered=False)
    return comorbidity.charlson_index(t.admissions, t.diagnoses_icd, ages)


def patient_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every patient as coded events in order of time, written as an extract."""
    t = tables(spark, folder)
    log = history.patient_event_log(t.patients, t.admissions, t.icustays, t.transfers, t.diagnoses_icd, t.chartevents)
    return _write_and_read(spark, log, "patient_event_log")


# -- tables ------------------------------------------------------------------


def load_clinical_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read and check the seven tables, register them for SQL, and count their rows."""
    t = tables(spark, folder)
    t.register_views()
    return t.row_counts()


# Example caller query for the SQL job: ICU stays per diagnosis title, for
# titles matching a bound LIKE pattern.
EXAMPLE_SQL = """
SELECT d.long_title, COUNT(DISTINCT i.stay_id) AS n_stays
FROM icustays i
JOIN diagnoses_icd dx ON dx.hadm_id = i.hadm_id
JOIN d_icd_diagnoses d ON d.icd_code = dx.icd_code AND d.icd_version = dx.icd_version
WHERE lower(d.long_title) LIKE :pattern
GROUP BY d.long_title
"""


EXAMPLE_ARGS = {"pattern": "%"}


def adhoc_sql(
    spark: SparkSession, folder: str, query: str = EXAMPLE_SQL, args: dict | None = EXAMPLE_ARGS
) -> DataFrame:
    """Run caller SQL over the seven registered tables; values bind as named parameters."""
    return tables(spark, folder).sql(query, args)
