"""Hand-worked answers for cleaned vital signs, care units, series and features.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.operators import features, locations
from cohortkit.sources.schemas import CHARTEVENTS, CLINICAL_SCHEMAS, FURTHER_SCHEMAS
from golden import ts

ITEMS = [
    (1, "Heart Rate", "Routine Vital Signs", "bpm"),
    (2, "Temperature Fahrenheit", "routine vital signs", "°F"),
    (3, "Ventilator Mode", "Respiratory", None),
    (4, "Blood Pressure", "Alarms", "mmHg"),
]
LIMITS = [(1, 20.0, 300.0), (2, None, 110.0)]
UNITS = [("bpm", "bpm", 1.0, 0.0), ("BPM", "bpm", 1.0, 0.0), ("°F", "°C", 0.5, 2.0)]
STAYS = [(100, 1, 10, "MICU", "MICU", ts("2150-01-01 10:30:00"), None, None)]

# (stay, time, item, value, unit): what becomes of each row is told at its right.
EVENTS = [
    (100, "2150-01-01 11:00:00", 1, 80.0, "bpm"),  # clean
    (100, "2150-01-01 11:00:00", 1, 80.0, "BPM"),  # the same once units are alike
    (100, "2150-01-01 11:20:00", 1, 90.0, None),  # clean, in the item's own unit
    (100, "2150-01-01 14:00:00", 1, 300.0, "bpm"),  # clean: the limit itself is plausible
    (100, "2150-01-01 14:00:00", 1, 300.5, "bpm"),  # too high
    (100, "2150-01-01 14:00:00", 1, 19.0, "bpm"),  # too low
    (100, "2150-01-01 14:00:00", 1, 0.0, "bpm"),  # error code, not too low
    (100, "2150-01-01 14:00:00", 2, -1.0, "K"),  # error code before unknown unit
    (100, "2150-01-01 14:00:00", 2, 70.0, "K"),  # unknown unit
    (100, "2150-01-01 14:00:00", 2, 70.0, "K"),  # repeated: both stay set aside
    (100, "2150-01-01 15:00:00", 2, 70.0, "°F"),  # clean, 37 degrees
    (100, "2150-01-01 15:00:00", 1, float("nan"), "bpm"),  # no value
    (100, "2150-01-01 15:00:00", 1, None, "bpm"),  # no value
    (100, "2150-01-01 10:00:00", 1, 99.0, "bpm"),  # clean, but before ICU entry
    (100, "2150-01-02 10:30:00", 3, None, None),  # ventilation exactly 24 hours after entry
    (100, "2150-01-01 11:00:00", 4, 80.0, "mmHg"),  # not a vital sign
    (777, "2150-01-01 11:00:00", 1, 80.0, "bpm"),  # unknown stay
]


@pytest.fixture(scope="module")
def t(spark):
    frames = {
        "d_items": spark.createDataFrame(ITEMS, CLINICAL_SCHEMAS["d_items"]),
        "d_item_limits": spark.createDataFrame(LIMITS, FURTHER_SCHEMAS["d_item_limits"]),
        "d_units": spark.createDataFrame(UNITS, FURTHER_SCHEMAS["d_units"]),
        "icustays": spark.createDataFrame(STAYS, CLINICAL_SCHEMAS["icustays"]),
        "chartevents": spark.createDataFrame(
            [(1, 10, stay, ts(time), None, item, None, value, unit, None) for stay, time, item, value, unit in EVENTS],
            CHARTEVENTS,
        ),
    }
    return frames


def test_first_day_features(spark, t):
    ages = spark.createDataFrame([(10, 59)], "hadm_id long, age_admission int")
    people = spark.createDataFrame([], CLINICAL_SCHEMAS["patients"])
    deaths = spark.createDataFrame([(100,)], "stay_id long")

    def feature_row(hours):
        [row] = features.first_day_features(
            t["icustays"], people, ages, deaths, t["chartevents"], t["d_items"], t["d_item_limits"], t["d_units"], hours
        ).collect()
        return row

    row = feature_row(24)
    assert (row.heart_rate_max, row.temperature_max, row.spo2_min) == (300.0, 37.0, None)
    assert (row.gender, row.age_admission, row.ventilated, row.died_30d) == (None, 59, False, True)
    assert feature_row(25).ventilated and feature_row(1).heart_rate_max == 90.0


# Transfer 3 replaces 2, which has the same time; transfer 5 has no unit.
TRANSFERS = [
    (1, "ED", "2150-01-01 08:00:00"),
    (2, "Ward", "2150-01-01 12:00:00"),
    (3, "MICU", "2150-01-01 12:00:00"),
    (4, "ED", "2150-01-01 14:00:00"),
    (5, None, "2150-01-01 15:00:00"),
]


@pytest.fixture(scope="module")
def transfers(spark):
    rows = [(i, 1, 10, "transfer", unit, ts(time), None) for i, unit, time in TRANSFERS]
    return spark.createDataFrame(rows, FURTHER_SCHEMAS["transfers"])


def test_location_is_the_latest_transfer_at_or_before(spark, transfers):
    times = ["07:59", "08:00", "11:59", "12:00", "14:30", "23:00"]
    rows = spark.createDataFrame(
        [(10, ts(f"2150-01-01 {t}:00")) for t in times] + [(11, ts("2150-01-01 09:00:00"))],
        "hadm_id long, charttime timestamp_ntz",
    )
    found = locations.with_location(rows, transfers).orderBy("hadm_id", "charttime").collect()
    assert [r.careunit for r in found] == [None, "ED", "ED", "MICU", "ED", None, None]


def test_ventilation_is_split_at_transfers(spark, transfers):
    schema = "subject_id long, hadm_id long, stay_id long, ventilation_start timestamp_ntz, ventilation_end timestamp_ntz"
    episodes = spark.createDataFrame(
        [
            (1, 10, 100, ts("2150-01-01 07:00:00"), ts("2150-01-01 14:20:00")),
            (1, 10, 100, ts("2150-01-01 14:30:00"), ts("2150-01-01 15:00:00")),
            (2, 11, 200, ts("2150-01-01 07:00:00"), ts("2150-01-01 08:00:01")),  # no transfers
        ],
        schema,
    )
    rows = locations.ventilation_hours_by_location(episodes, transfers).collect()
    assert {(r.stay_id, r.careunit): (r.n_episodes, round(r.hours * 3600)) for r in rows} == {
        (100, None): (1, 3600), (100, "ED"): (2, 4 * 3600 + 1200 + 1800), (100, "MICU"): (1, 7200), (200, None): (1, 3601),
    }
