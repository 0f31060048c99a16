"""Time arithmetic, sepsis titles and patient filters against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions.cohort import restrict_subjects
from cohortkit.functions.text import is_sepsis_title
from cohortkit.functions.time import hours_rounded, whole_days

START = dt.datetime(2150, 1, 1)


def py_days(intime: dt.datetime, dod: dt.date) -> int:
    us = (dt.datetime.combine(dod, dt.time()) - intime) // dt.timedelta(microseconds=1)
    return int(us / 86_400_000_000) if us >= 0 else -int(-us / 86_400_000_000)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-4000, 4000)), min_size=1, max_size=200))
def test_whole_days_and_hours(spark, pairs):
    rows = [(START + dt.timedelta(microseconds=us), (START + dt.timedelta(days=d)).date(), us) for us, d in pairs]
    df = spark.createDataFrame(rows, "t timestamp_ntz, d date, us long")
    got = df.select(
        whole_days("t", "d").alias("days"),
        hours_rounded(F.lit(START).cast("timestamp_ntz"), "t").alias("hours"),
        "t", "d", "us",
    ).collect()
    for r in got:
        assert r.days == py_days(r.t, r.d)
        if r.us >= 0:
            assert r.hours == ((r.us + 18_000_000) // 36_000_000) / 100.0


def test_sepsis_titles(spark):
    # Made-up diagnosis titles.
    titles = {
        "Sepsis, unspecified organism": True,
        "Severe SEPSIS with shock": True,
        "Septicemia due to E. coli": True,
        "Septic arthritis": True,
        "Aseptic necrosis of bone": False,
        "Postprocedural septic shock": False,
        "Pneumonia": False,
    }
    df = spark.createDataFrame([(t,) for t in titles] + [(None,)], "long_title string")
    got = {r.long_title: r.s for r in df.select("long_title", is_sepsis_title().alias("s")).collect()}
    assert {k: v for k, v in got.items() if k is not None} == titles
    assert got[None] is None


def test_patient_filters(spark):
    df = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (None, "d")], "subject_id long, x string")
    def ids(out):
        return sorted(r.subject_id for r in out.collect() if r.subject_id is not None)

    assert ids(restrict_subjects(df, 0)) == [0]
    assert ids(restrict_subjects(df, np.int64(2))) == [2]
    assert ids(restrict_subjects(df, np.array([1, 2]))) == [1, 2]
    assert ids(restrict_subjects(df, [])) == [0, 1, 2]
    assert ids(restrict_subjects(df, [2, 2, 9])) == [2]
    empty = spark.createDataFrame([], "subject_id long")
    assert restrict_subjects(df, empty).count() == 0
    assert restrict_subjects(df, empty, empty_means_all=True).count() == 4
    cohort = spark.createDataFrame([(1,), (1,), (None,)], "subject_id long")
    assert [tuple(r) for r in restrict_subjects(df, cohort).collect()] == [(1, "b")]


def test_long_patient_lists_are_joined(spark):
    df = spark.range(30_000).selectExpr("id AS subject_id", "id % 7 AS x")
    wanted = list(range(0, 30_000, 2))
    out = restrict_subjects(df, wanted)
    assert out.columns == ["subject_id", "x"]
    assert out.count() == 15_000
