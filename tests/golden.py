"""A tiny hand-made clinical extract whose answers were worked out by hand.

All rows are made up for the tests; every row exists to catch one specific
mistake (see the comments).
"""

from __future__ import annotations

import datetime as dt

from cohortkit.sources.schemas import CLINICAL_SCHEMAS
from cohortkit.sources.tables import ClinicalTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# Subject 4 has no admission; subject 9 (used below) has no patients row.
PATIENTS = [
    (1, "F", 60, 2150, day("2150-02-01")),
    (2, "M", 91, 2160, None),
    (3, "M", 45, 2170, day("2170-05-01")),
    (4, "F", 30, 2180, None),
    (5, "F", 70, 2140, day("2140-01-01")),
]

# Admission 10 precedes the anchor year, 11 has no ICU stay, 20 is flagged as
# a death although the patient has no date of death.
ADMISSIONS = [
    (10, 1, ts("2149-12-31 23:00:00"), "WHITE", 0),
    (11, 1, ts("2150-01-30 08:00:00"), "UNKNOWN", 1),
    (20, 2, ts("2163-06-01 00:00:00"), None, 1),
    (30, 3, ts("2170-05-01 06:00:00"), "ASIAN", 1),
    (50, 5, ts("2140-01-03 09:00:00"), "OTHER", 0),
    (90, 9, ts("2190-01-01 00:00:00"), "OTHER", 0),
]

# Stays 100 and 101 share an admission; stay 990 points at a missing admission.
ICUSTAYS = [
    (100, 1, 10, "MICU", "MICU", ts("2150-01-01 10:00:00"), ts("2150-01-03 22:00:00"), 2.5),
    (101, 1, 10, "MICU", "SICU", ts("2150-01-05 00:00:00"), ts("2150-01-06 00:00:00"), 1.0),
    (200, 2, 20, "CCU", "CCU", ts("2163-06-01 00:00:00"), ts("2163-06-03 00:00:00"), 2.0),
    (300, 3, 30, "MICU", "MICU", ts("2170-05-01 10:00:00"), ts("2170-05-01 22:00:00"), 0.5),
    (500, 5, 50, "SICU", "SICU", ts("2140-01-03 10:00:00"), ts("2140-01-04 10:00:00"), 1.0),
    (900, 9, 90, "MICU", "MICU", ts("2190-01-01 00:00:00"), ts("2190-01-02 00:00:00"), 1.0),
    (990, 4, 99, "CCU", "CCU", ts("2180-01-01 00:00:00"), ts("2180-01-02 00:00:00"), 1.0),
]

# C1-C3 hit one sepsis pattern each; N1 has "septic" mid-title and must not
# match; R1 exists in both versions with different meanings.
D_ICD = [
    ("C1", 10, "Sepsis due to bacteria"),
    ("C2", 9, "Unspecified septicemia"),
    ("C3", 10, "Septic arterial embolism"),
    ("N1", 10, "Severe illness with septic shock"),
    ("R1", 10, "Acute kidney failure"),
    ("R1", 9, "Essential hypertension"),
    ("L1", 10, "Pneumonia"),
]

# Admission 10 repeats a code; ZZ is not in the dictionary.
DIAGNOSES = [
    (10, "C1", 10), (10, "R1", 10), (10, "R1", 10), (10, "L1", 10),
    (11, "C1", 10), (11, "L1", 10),
    (20, "C2", 9), (20, "ZZ", 9),
    (30, "C3", 10), (30, "R1", 9), (30, "R1", 10),
    (50, "N1", 10), (50, "R1", 10),
    (90, "L1", 10),
    (99, "C2", 9), (99, "L1", 10),
]

# Item 4 starts with "vent" although it is not ventilation; item 5 does not.
D_ITEMS = [
    (1, "Heart Rate", "Routine Vital Signs"),
    (2, "Temperature Celsius", "routine vital signs"),
    (3, "Ventilator Mode", "Respiratory"),
    (4, "Ventricular Drain", "Output"),
    (5, "Minute Ventilation", "Respiratory"),
]

# Stay 777 is not in icustays.
CHARTEVENTS = [
    (1, 10, 100, "2150-01-01 11:00:00", 1, 88.0, "bpm"),
    (1, 10, 100, "2150-01-01 11:00:00", 2, 37.5, "C"),
    (1, 10, 100, "2150-01-01 12:00:00", 1, None, "bpm"),
    (2, 20, 777, "2163-06-05 01:00:00", 1, 70.0, "bpm"),
    (1, 10, 100, "2150-01-01 10:00:00", 3, None, None),
    (1, 10, 100, "2150-01-01 12:00:00", 3, None, None),
    (1, 10, 100, "2150-01-01 14:00:00", 3, None, None),
    (1, 10, 100, "2150-01-02 16:00:00", 3, None, None),
    (1, 10, 100, "2150-01-02 18:00:00", 3, None, None),
    (1, 10, 100, "2150-01-02 20:00:00", 3, None, None),
    (2, 20, 200, "2163-06-01 00:00:00", 3, None, None),
    (2, 20, 200, "2163-06-01 14:00:00", 3, None, None),
    (2, 20, 200, "2163-06-02 04:00:00", 3, None, None),
    (3, 30, 300, "2170-05-01 10:00:00", 3, None, None),
    (3, 30, 300, "2170-05-01 13:00:00", 3, None, None),
    (3, 30, 300, "2170-05-01 13:00:00", 4, None, None),
    (3, 30, 300, "2170-05-01 19:00:00", 5, None, None),
    (5, 50, 500, "2140-01-03 10:00:00", 3, None, None),
    (5, 50, 500, "2140-01-03 15:00:00", 3, None, None),
    (2, 20, 777, "2163-06-05 00:00:00", 4, None, None),
    (2, 20, 777, "2163-06-05 00:00:18", 4, None, None),
    (2, 20, 777, "2163-06-05 01:00:00", 4, None, None),
    (9, 90, 900, "2190-01-01 00:00:00", 3, None, None),
    (9, 90, 900, "2190-01-01 00:00:17", 3, None, None),
    (9, 90, 900, "2190-01-01 01:00:00", 3, None, None),
]


def golden_tables(spark) -> ClinicalTables:
    def frame(name, rows):
        # Columns that no golden answer needs are left out of the rows above.
        width = len(CLINICAL_SCHEMAS[name])
        return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], CLINICAL_SCHEMAS[name])

    events = [
        (s, h, st, ts(t), None, item, None, v, uom, None) for (s, h, st, t, item, v, uom) in CHARTEVENTS
    ]
    diagnoses = [(None, h, i + 1, code, version) for i, (h, code, version) in enumerate(DIAGNOSES)]
    subjects = {10: 1, 11: 1, 20: 2, 30: 3, 50: 5, 90: 9, 99: 4}
    diagnoses = [(subjects[h], h, seq, code, version) for (_, h, seq, code, version) in diagnoses]
    frames = {
        "patients": frame("patients", PATIENTS),
        "admissions": frame("admissions", ADMISSIONS),
        "icustays": frame("icustays", ICUSTAYS),
        "diagnoses_icd": frame("diagnoses_icd", diagnoses),
        "d_icd_diagnoses": frame("d_icd_diagnoses", D_ICD),
        "d_items": frame("d_items", D_ITEMS),
        "chartevents": frame("chartevents", events),
    }
    return ClinicalTables.from_frames(spark, frames)
