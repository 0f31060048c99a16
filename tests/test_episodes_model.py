"""Episode rules against a plain Python model, on generated times.

Times include ties, repeats, gaps of exactly 14 hours, spans across many time
buckets and times before 1970; keys are many per run so that one Spark job
checks hundreds of key histories at once.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from cohortkit.operators.episodes import gap_episodes, shifted_episodes

GAP = 14 * 3600 * 1_000_000
BASE = dt.datetime(1969, 12, 25)


def round_hours(us: int) -> float:
    return ((us + 18_000_000) // 36_000_000) / 100.0


def to_us(t: dt.datetime) -> int:
    return (t - BASE) // dt.timedelta(microseconds=1)


def gap_model(rows):
    by_key = defaultdict(list)
    for key, _, t in rows:
        by_key[key].append(t)
    out = set()
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        count = 0
        for t in times:
            if to_us(t) - to_us(prev) > GAP:
                out.add((key, start, prev, round_hours(to_us(prev) - to_us(start)), count))
                start, count = t, 0
            prev = t
            count += 1
        out.add((key, start, prev, round_hours(to_us(prev) - to_us(start)), count))
    return {e for e in out if e[3] > 0}


def shifted_model(rows):
    by_key = defaultdict(set)
    for key, _, t in rows:
        by_key[key].add(t)
    boundaries = {}
    for key, times in by_key.items():
        ordered = sorted(times)
        marks = [
            i + 1 == len(ordered) or to_us(ordered[i + 1]) - to_us(ordered[i]) > GAP for i in range(len(ordered))
        ]
        boundaries[key] = [t for t, m in zip(ordered, marks) if m]
    groups = defaultdict(list)
    for key, extra, t in rows:
        g = sum(1 for b in boundaries[key] if b <= t)
        groups[(key, extra, g)].append(t)
    out = set()
    for (key, extra, _), times in groups.items():
        hours = round_hours(to_us(max(times)) - to_us(min(times)))
        if hours > 0:
            out.add((key, extra, min(times), max(times), hours))
    return out


offsets = st.lists(
    st.one_of(
        st.integers(0, 40 * 24 * 60),
        st.sampled_from([0, 14 * 60, 28 * 60, 14 * 60 + 1, 42 * 60]),
    ),
    min_size=1,
    max_size=30,
)
histories = st.lists(st.tuples(offsets, st.integers(0, 59), st.integers(0, 1)), min_size=1, max_size=40)

SCHEMA = T.StructType(
    [
        T.StructField("k", T.LongType()),
        T.StructField("extra", T.LongType()),
        T.StructField("t", T.TimestampNTZType()),
    ]
)


def build(data):
    rows = []
    for key, (minutes, seconds, hadm) in enumerate(data):
        for m in minutes:
            rows.append((key, key * 10 + hadm, BASE + dt.timedelta(minutes=m, seconds=seconds)))
        rows.append(rows[-1])
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(histories)
def test_gap_episodes_match_model(spark, data):
    rows = build(data)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {
        (r.k, r.episode_start, r.episode_end, r.episode_hours, r.n)
        for r in gap_episodes(df, ["k"], "t", 14.0, count_col="n").collect()
    }
    assert got == gap_model(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(histories)
def test_shifted_episodes_match_model(spark, data):
    rows = build(data)
    # A second admission id on some rows of a key checks that runs are found per key
    # while episodes are split by the extra grouping column.
    mixed = [(k, e if i % 3 else e + 1, t) for i, (k, e, t) in enumerate(rows)]
    df = spark.createDataFrame(mixed, SCHEMA).repartition(3)
    got = {
        (r.k, r.extra, r.episode_start, r.episode_end, r.episode_hours)
        for r in shifted_episodes(df, ["k"], ["k", "extra"], "t", 14.0).collect()
    }
    assert got == shifted_model(mixed)


def test_exact_gap_and_rounding_edges(spark):
    rows = [
        (1, 1, BASE), (1, 1, BASE + dt.timedelta(hours=14)),  # exactly 14 h stays in one episode
        (2, 2, BASE), (2, 2, BASE + dt.timedelta(hours=14, microseconds=1)),  # just over splits
        (3, 3, BASE), (3, 3, BASE + dt.timedelta(seconds=18)),  # 0.005 h rounds up to 0.01
        (4, 4, BASE), (4, 4, BASE + dt.timedelta(seconds=17, microseconds=999999)),  # rounds to 0.00
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.k, r.episode_hours) for r in gap_episodes(df, ["k"], "t").collect())
    assert got == [(1, 14.0), (3, 0.01)]
