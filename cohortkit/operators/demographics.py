"""Demographic extracts: age at admission, race per admission, gender.

Each function takes DataFrames shaped like the declared tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.cohort import Subjects, restrict_subjects


def admission_ages(
    patients: DataFrame,
    admissions: DataFrame,
    subjects: Subjects = None,
    ordered: bool = True,
    empty_means_all: bool = True,
) -> DataFrame:
    """Age of each patient at each admission, adjusted by calendar year.

    ``age_admission = anchor_age + year(admittime) - anchor_year``, with no cap:
    admissions before the anchor year give smaller ages.  Admissions whose
    patient is unknown are dropped (inner join).  A subject filter is applied
    to both sides before the join, so it reaches both Parquet scans.
    """
    p = restrict_subjects(
        patients.select("subject_id", "anchor_age", "anchor_year"), subjects, empty_means_all=empty_means_all
    )
    a = restrict_subjects(
        admissions.select("subject_id", "hadm_id", "admittime"), subjects, empty_means_all=empty_means_all
    )
    out = a.join(p, "subject_id").select(
        "subject_id",
        "hadm_id",
        "admittime",
        (F.col("anchor_age") + F.year("admittime") - F.col("anchor_year")).cast("int").alias("age_admission"),
    )
    if ordered:
        out = out.orderBy(F.asc_nulls_last("subject_id"), F.asc_nulls_last("admittime"))
    return out


def admission_race(admissions: DataFrame, subjects: Subjects = None, empty_means_all: bool = True) -> DataFrame:
    """Race recorded on every admission, as stored (one row per admission)."""
    a = admissions.select("hadm_id", "subject_id", "race")
    return restrict_subjects(a, subjects, empty_means_all=empty_means_all)


def patient_gender(patients: DataFrame, subjects: Subjects = None, empty_means_all: bool = True) -> DataFrame:
    """Gender of every patient, as stored (one row per patient row)."""
    p = patients.select("subject_id", "gender")
    return restrict_subjects(p, subjects, empty_means_all=empty_means_all)
