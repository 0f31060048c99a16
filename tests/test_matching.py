"""Pairing cases with controls, and numbering rows within groups of any size."""

from __future__ import annotations
from hypothesis import strategies as st
from cohortkit.operators.matching import matched_controls
from golden import ts


def test_cases_take_the_controls_in_order(spark):
    # (patient, stay, entry, gender); made up for the test.
    stays = spark.createDataFrame(
        [
            (1, 50, ts("2150-01-02 00:00:00"), "F"), (1, 51, ts("2150-01-01 00:00:00"), "F"),  # represented by stay 51
            (2, 40, ts("2150-01-01 00:00:00"), "F"),
            (3, 30, ts("2150-01-01 00:00:00"), "M"),
            (4, 70, ts("2150-01-01 00:00:00"), "F"), (4, 10, ts("2150-01-01 00:00:00"), "F"),  # tie: stay 10
            (5, 20, ts("2150-01-01 00:00:00"), "F"),  # excluded, though not a case
            (6, 60, ts("2150-01-01 00:00:00"), None), (7, 61, ts("2150-01-01 00:00:00"), None),
        ],
        "subject_id long, stay_id long, intime timestamp_ntz, gender string",
    )
    cases = spark.createDataFrame([(50,), (51,), (40,), (30,), (60,)], "stay_id long")
    excluded = spark.createDataFrame([(1,), (2,), (3,), (5,), (6,)], "subject_id long")
    rows = matched_controls(stays, cases, excluded, ["gender"]).collect()
    assert {r.case_stay_id: r.control_stay_id for r in rows} == {40: 10, 51: None, 30: None, 60: 61}


ids = st.one_of(st.integers(-5, 5), st.integers(-(2**63), 2**63 - 1), st.integers(2**20 - 3, 2**20 + 3))
