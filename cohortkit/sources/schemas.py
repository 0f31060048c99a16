"""Declared column types of the clinical tables.

Only the columns that some extract reads are declared; other source columns
are ignored.  Identifiers are 64-bit, times carry no zone (TIMESTAMP_NTZ, so
no session zone can shift them), the date of death is a DATE, and diagnosis
codes stay text so that leading zeros survive ("0389" is not "389").
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
SMALL_INT = T.IntegerType()
TEXT = T.StringType()
TIME = T.TimestampNTZType()
DAY = T.DateType()
REAL = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PATIENTS = _struct(
    ("subject_id", ID),
    ("gender", TEXT),
    ("anchor_age", SMALL_INT),
    ("anchor_year", SMALL_INT),
    ("dod", DAY),
)

ADMISSIONS = _struct(
    ("hadm_id", ID),
    ("subject_id", ID),
    ("admittime", TIME),
    ("race", TEXT),
    ("hospital_expire_flag", SMALL_INT),
    ("dischtime", TIME),
    ("admission_type", TEXT),
)

ICUSTAYS = _struct(
    ("stay_id", ID),
    ("subject_id", ID),
    ("hadm_id", ID),
    ("first_careunit", TEXT),
    ("last_careunit", TEXT),
    ("intime", TIME),
    ("outtime", TIME),
    ("los", REAL),
)

DIAGNOSES_ICD = _struct(
    ("subject_id", ID),
    ("hadm_id", ID),
    ("seq_num", SMALL_INT),
    ("icd_code", TEXT),
    ("icd_version", SMALL_INT),
)

D_ICD_DIAGNOSES = _struct(
    ("icd_code", TEXT),
    ("icd_version", SMALL_INT),
    ("long_title", TEXT),
)

D_ITEMS = _struct(
    ("itemid", ID),
    ("label", TEXT),
    ("category", TEXT),
    ("unitname", TEXT),
)

CHARTEVENTS = _struct(
    ("subject_id", ID),
    ("hadm_id", ID),
    ("stay_id", ID),
    ("charttime", TIME),
    ("storetime", TIME),
    ("itemid", ID),
    ("value", TEXT),
    ("valuenum", REAL),
    ("valueuom", TEXT),
    ("warning", SMALL_INT),
)

# The seven tables in the order reports list them.
CLINICAL_SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "icustays": ICUSTAYS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "d_icd_diagnoses": D_ICD_DIAGNOSES,
    "d_items": D_ITEMS,
    "chartevents": CHARTEVENTS,
}

TRANSFERS = _struct(
    ("transfer_id", ID),
    ("subject_id", ID),
    ("hadm_id", ID),
    ("eventtype", TEXT),
    ("careunit", TEXT),
    ("intime", TIME),
    ("outtime", TIME),
)

D_ITEM_LIMITS = _struct(
    ("itemid", ID),
    ("low_value", REAL),
    ("high_value", REAL),
)

D_UNITS = _struct(
    ("unit_text", TEXT),
    ("unit", TEXT),
    ("factor", REAL),
    ("shift", REAL),
)

# Tables that only some extracts need: moves between care units, and the
# dictionaries for cleaning charted values.
FURTHER_SCHEMAS: dict[str, T.StructType] = {
    "transfers": TRANSFERS,
    "d_item_limits": D_ITEM_LIMITS,
    "d_units": D_UNITS,
}

# The part of the hospital's records that each table belongs to.  Copies of the
# records usually keep the two parts in two folders, databases or schemas.
ICU_TABLES = ("icustays", "chartevents", "d_items", "d_item_limits", "d_units")
HOSPITAL_TABLES = ("patients", "admissions", "diagnoses_icd", "d_icd_diagnoses", "transfers")

# Generic keyed event stream used by the episode rule outside charting.
EVENTS = _struct(
    ("event_id", ID),
    ("ts", TIME),
    ("user_id", ID),
    ("event_type", TEXT),
    ("value", REAL),
)
