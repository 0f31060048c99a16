"""Hand-worked readmissions; the stays are made up for the test."""

from datetime import datetime as at

from cohortkit.operators.stays import icu_readmissions


def test_only_stays_after_the_discharge_count(spark):
    rows = [
        (1, 10, 100, at(2130, 1, 1), at(2130, 1, 5)),
        (1, 11, 101, at(2130, 1, 3), at(2130, 1, 4)),  # overlaps the first stay
        (1, 12, 102, at(2130, 1, 5), at(2130, 1, 6)),  # starts at the discharge
        (2, 20, 200, at(2130, 1, 1), at(2130, 1, 2)),
        (2, 21, 201, at(2130, 2, 1), at(2130, 2, 2)),  # exactly 30 days later
        (3, 30, 300, at(2130, 1, 1), at(2130, 1, 2)),
        (3, 31, 301, at(2130, 2, 1, 0, 1), None),  # one minute too late
    ]
    stays = spark.createDataFrame(
        rows, "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz, outtime timestamp_ntz"
    )
    got = {(r.stay_id, r.next_stay_id, r.hours_to_readmission) for r in icu_readmissions(stays).collect()}
    assert got == {(100, 102, 0.0), (101, 102, 24.0), (200, 201, 720.0)}
