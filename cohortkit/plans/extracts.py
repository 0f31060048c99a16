"""The eight standard extracts, each one call with its parameters, and lists of requests.

    extracts.vital_signs(tables, subject_id=7, label_term="pressure")

A parameter that isn't given doesn't filter; parameters given together all apply.
Results are lazy and unsorted.  ``run_requests`` runs a list of such calls and
writes each result to a folder of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.cohort import Subjects
from cohortkit.operators import charting, demographics, diagnoses, mortality, ventilation
from cohortkit.sources.sinks import claim_extracts, write_extract
from cohortkit.sources.tables import ClinicalTables


def admission_ages(t: ClinicalTables, subject_ids: Subjects = None) -> DataFrame:
    """Age at each admission; an empty list of patients means everyone."""
    return demographics.admission_ages(t.patients, t.admissions, subject_ids, ordered=False)


def admission_race(t: ClinicalTables, subject_ids: Subjects = None) -> DataFrame:
    """Race recorded on each admission; an empty list of patients means everyone."""
    return demographics.admission_race(t.admissions, subject_ids)


def patient_gender(t: ClinicalTables, subject_ids: Subjects = None) -> DataFrame:
    """Gender of each patient; an empty list of patients means everyone."""
    return demographics.patient_gender(t.patients, subject_ids)


def stays_by_diagnosis(t: ClinicalTables, term: str = "") -> DataFrame:
    """ICU stays, once per diagnosis whose title contains the term."""
    return diagnoses.stays_by_diagnosis(
        t.icustays, t.admissions, t.patients, t.diagnoses_icd, t.d_icd_diagnoses, term, ordered=False
    )


def sepsis_cohort(
    t: ClinicalTables, subject_id: int | None = None, required_term: str | None = None, keep_all_diagnoses: bool = False
) -> DataFrame:
    """ICU stays with a sepsis diagnosis and at least two codes, optionally with a further diagnosis."""
    return diagnoses.sepsis_cohort(
        t.icustays, t.diagnoses_icd, t.d_icd_diagnoses, subject_id, required_term, keep_all_diagnoses, ordered=False
    )


def vital_signs(t: ClinicalTables, subject_id: int | None = None, label_term: str | None = None) -> DataFrame:
    """Charted vital signs, optionally of one patient or of items whose label contains the term."""
    return charting.vital_signs(t.chartevents, t.icustays, t.d_items, subject_id, label_term, ordered=False)


def ventilation_episodes(t: ClinicalTables, subject_id: int | None = None, rule: str = "shifted") -> DataFrame:
    """Ventilation episodes; ``rule="gap"`` gives real durations."""
    return ventilation.ventilation_episodes(
        t.chartevents, t.d_items, subject_id, rule, ordered=False, materialize_events=rule == "shifted"
    )


def icu_mortality(t: ClinicalTables, limit_days: int | None = None, subject_id: int | None = None) -> DataFrame:
    """ICU stays with a recorded death, optionally within some days of ICU entry."""
    return mortality.icu_mortality(t.icustays, t.admissions, t.patients, limit_days, subject_id, ordered=False)


EXTRACTS = {
    f.__name__: f
    for f in (
        admission_ages, admission_race, patient_gender, stays_by_diagnosis,
        sepsis_cohort, vital_signs, ventilation_episodes, icu_mortality,
    )
}


@dataclass(frozen=True)
class ExtractRequest:
    """One wanted extract: a number of the caller's, the extract's name and its parameters."""

    number: int
    extract: str
    parameters: Mapping[str, object] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.number:04d}-{self.extract}"


def run_requests(
    t: ClinicalTables, requests: Sequence[ExtractRequest], output_root: str, concurrent_jobs: int = 4
) -> DataFrame:
    """Write each request's result to ``output_root/<number>-<extract>`` and report its size.

    Requests must have different numbers.  An unknown extract or parameter fails before
    anything is written.  Returns one row per request, counted from the written files.
    """
    if len({r.number for r in requests}) < len(requests):
        raise ValueError("two extract requests have the same number")
    unknown = [r.extract for r in requests if r.extract not in EXTRACTS]
    if unknown or not requests:
        raise ValueError(f"no such extract: {unknown[0]}" if unknown else "no extract requests are given")
    results = [EXTRACTS[r.extract](t, **r.parameters) for r in requests]
    claim_extracts(t.spark, output_root, [r.folder for r in requests])
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        paths = list(pool.map(lambda df, r: write_extract(df, output_root, r.folder), results, requests))
    reports = [
        t.spark.read.schema(df.schema).parquet(path)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("subject_id").alias("n_subjects"))
        .select(F.lit(r.number).alias("request_no"), F.lit(r.extract).alias("extract_name"), "row_count", "n_subjects")
        for r, df, path in zip(requests, results, paths)
    ]
    return reduce(DataFrame.unionByName, reports)
