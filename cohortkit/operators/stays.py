"""ICU stays in order: details per stay, and readmission after discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.time import MICROS_PER_DAY, hours_rounded, micros_between


def icu_readmissions(icustays: DataFrame, within_days: int = 30) -> DataFrame:
    """Stays followed by another ICU stay of the patient within ``within_days`` of discharge.

    The follower is the patient's first stay that starts at or after the discharge
    (ties by stay id), at most ``within_days`` 24-hour periods later.  Stays that
    overlap the discharge are not readmissions.  Patients have few stays, so pairing
    them per patient stays small.
    """
    stays = icustays.select("subject_id", "hadm_id", "stay_id", "outtime").where("outtime IS NOT NULL")
    later = icustays.select("subject_id", F.col("stay_id").alias("next_stay_id"), F.col("intime").alias("next_intime"))
    gap = micros_between("outtime", "next_intime")
    followers = stays.join(later, "subject_id").where(
        gap.between(0, within_days * MICROS_PER_DAY) & (F.col("stay_id") != F.col("next_stay_id"))
    )
    first = followers.groupBy("subject_id", "hadm_id", "stay_id", "outtime").agg(
        F.min(F.struct("next_intime", "next_stay_id")).alias("next")
    )
    return first.select(
        "subject_id", "hadm_id", "stay_id", "outtime", "next.next_stay_id", "next.next_intime"
    ).withColumn("hours_to_readmission", hours_rounded("outtime", "next_intime"))


def icu_stay_details(icustays: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Every ICU stay with its admission, demographics and position among the patient's stays.

    Stays are numbered from 1 by ``intime``, ties by ``stay_id``.  Columns of a missing
    admission or patient are NULL; ``age_admission`` is then NULL too.
    """
    order = Window.partitionBy("subject_id").orderBy("intime", "stay_id")
    age = F.col("anchor_age") + F.year("admittime") - F.col("anchor_year")
    return (
        icustays.withColumn("stay_number", F.row_number().over(order))
        .join(patients.select("subject_id", "gender", "dod", "anchor_age", "anchor_year"), "subject_id", "left")
        .join(admissions.select("hadm_id", "admittime", "dischtime", "race", "hospital_expire_flag"), "hadm_id", "left")
        .select(
            "subject_id", "hadm_id", "stay_id", "first_careunit", "last_careunit", "intime", "outtime", "los",
            "admittime", "dischtime", "race", "hospital_expire_flag", "gender", "dod",
            age.cast("int").alias("age_admission"), "stay_number",
        )
    )
