"""The whole history of every patient as one log of coded events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["subject_id", "hadm_id", "stay_id", "time", "code", "numeric_value", "text_value"]
#: Rows that one task compares and sorts on average; a task holds about 500 bytes for each.
ROWS_PER_TASK = 400_000


def _events(table: DataFrame, code: str | Column, time: str | None = None, number: str | Column | None = None, text: str | None = None) -> DataFrame:
    """One event per row of ``table``; ids that the table lacks are NULL."""

    def column(name: str | Column | None, kind: str) -> Column:
        value = name if isinstance(name, Column) else F.lit(None) if name is None else F.col(name)
        return value.cast(kind)

    ids = [column(c if c in table.columns else None, "long").alias(c) for c in EVENT_COLUMNS[:3]]
    return table.select(
        *ids, column(time, "timestamp_ntz").alias("time"), (F.lit(code) if isinstance(code, str) else code).alias("code"),
        column(number, "double").alias("numeric_value"), column(text, "string").alias("text_value"),
    )


def patient_event_log(
    patients: DataFrame, admissions: DataFrame, icustays: DataFrame, transfers: DataFrame,
    diagnoses: DataFrame, chartevents: DataFrame,
) -> DataFrame:
    """Demographics, stays, moves, diagnoses and charted values as events, each patient's in order of time.

    Diagnoses are coded at discharge and take its time.  Deaths and departures without a
    time are no events; other events without a time come first.  Equal rows appear once.
    A patient's events lie together in one partition, so one written file holds them all.
    The rows are counted first: partitions are as many as keep each small, however long the log.
    """
    tables = (patients, admissions, icustays, transfers, diagnoses, chartevents)
    n_parts = 1 + sum(table.count() for table in tables) // ROWS_PER_TASK
    discharges = admissions.select("hadm_id", "dischtime")
    parts = [
        _events(patients, "GENDER", text="gender"),
        _events(patients, "BIRTH_YEAR", number=F.col("anchor_year") - F.col("anchor_age")),
        _events(patients.where("dod IS NOT NULL"), "DEATH", "dod"),
        _events(admissions, "ADMISSION", "admittime", text="admission_type"),
        _events(admissions.where("dischtime IS NOT NULL"), "DISCHARGE", "dischtime"),
        _events(icustays, "ICU_IN", "intime", text="first_careunit"),
        _events(icustays.where("outtime IS NOT NULL"), "ICU_OUT", "outtime", text="last_careunit"),
        _events(transfers, F.concat(F.lit("TRANSFER/"), "eventtype"), "intime", text="careunit"),
        _events(
            diagnoses.join(discharges, "hadm_id", "left"),
            F.concat(F.lit("DIAGNOSIS/"), F.col("icd_version").cast("string"), F.lit("/"), "icd_code"), "dischtime",
        ),
        _events(chartevents, F.concat(F.lit("CHART/"), F.col("itemid").cast("string")), "charttime", "valuenum", "value"),
    ]
    log = reduce(DataFrame.unionByName, parts).repartition(n_parts, "subject_id").dropDuplicates()
    return log.sortWithinPartitions("subject_id", F.asc_nulls_first("time"), "code")
