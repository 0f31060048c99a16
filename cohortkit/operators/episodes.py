"""Gap-based episodes over keyed event times, without gathering a key in one task.

Two rules are offered.

``gap_episodes``: an episode is a maximal run of a key's events whose distinct
times are each at most ``gap`` after the previous one.  This is the rule to
use for real durations.

``shifted_episodes``: the grouping that a LEAD / running-SUM formulation
produces when it flags the *last* event of each run and counts flags up to
and including the current time.  Each run's last time then opens the next
group, and a key's final time stands alone.  For events at 0, 2, 4, 30, 32 and
34 hours with a 14-hour gap it gives 0-2 and 4-32, where the gap rule gives
0-4 and 30-34.  It is kept for reproducing extracts made with that rule.

How it scales.  A window over all events of one key would send every event of
a long, busy key (one ICU stay can hold a tenth of all chart events) to a
single task.  Instead, time is cut into buckets of width ``gap``.  Two times in
one bucket are less than ``gap`` apart, so a run never breaks inside a bucket;
breaks can only fall between consecutive non-empty buckets.  Events are first
reduced to one summary row per (key, bucket) by a partial aggregate, which
spreads a hot key over many tasks; only these summaries, at most
(time span / gap) per key, are ordered per key to find where runs break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.time import MICROS_PER_HOUR, epoch_micros, hours_rounded, micros_between


def _gap_micros(gap_hours: float) -> int:
    micros = int(round(gap_hours * MICROS_PER_HOUR))
    if micros <= 0:
        raise ValueError("gap must be positive")
    return micros


def _with_bucket(df: DataFrame, time_col: str, gap_us: int) -> DataFrame:
    us = epoch_micros(time_col)
    # Start of the bucket in microseconds: an exact multiple of the gap.
    return df.withColumn("_bucket", us - F.pmod(us, F.lit(gap_us)))


def _bucket_summaries(df: DataFrame, keys: Sequence[str], time_col: str, gap_us: int, count_rows: bool) -> DataFrame:
    aggs = [F.min(time_col).alias("_first"), F.max(time_col).alias("_last")]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("_rows"))
    return _with_bucket(df, time_col, gap_us).groupBy(*keys, "_bucket").agg(*aggs)


def gap_episodes(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_hours: float = 14.0,
    start_col: str = "episode_start",
    end_col: str = "episode_end",
    hours_col: str = "episode_hours",
    count_col: str | None = None,
    drop_zero: bool = True,
) -> DataFrame:
    """Maximal runs of each key's events with successive times at most ``gap_hours`` apart.

    One row per episode: the keys, the earliest and latest time, the span in
    hours rounded half up to two decimals and, with ``count_col``, the number
    of event rows (repeats counted).  Rows with a NULL time are ignored.
    Episodes of 0.00 hours are dropped unless ``drop_zero`` is false.
    """
    keys = list(keys)
    rows = events.select(*keys, time_col).where(F.col(time_col).isNotNull())
    buckets = bucket_summaries(rows, keys, time_col, gap_hours, count_rows=count_col is not None)
    return episodes_from_buckets(buckets, keys, gap_hours, start_col, end_col, hours_col, count_col, drop_zero)


def bucket_summaries(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_hours: float = 14.0, count_rows: bool = False
) -> DataFrame:
    """One row per key and time bucket: ``_bucket``, ``_first``, ``_last`` (and ``_rows``).

    Summaries of the same bucket merge by min, max (and sum), so summaries of
    separate batches of events can be combined in any order, and merging a
    batch twice changes nothing when rows are not counted.
    """
    return _bucket_summaries(events, list(keys), time_col, _gap_micros(gap_hours), count_rows)


def episodes_from_buckets(
    buckets: DataFrame,
    keys: Sequence[str],
    gap_hours: float = 14.0,
    start_col: str = "episode_start",
    end_col: str = "episode_end",
    hours_col: str = "episode_hours",
    count_col: str | None = None,
    drop_zero: bool = True,
) -> DataFrame:
    """Gap episodes from bucket summaries (see ``bucket_summaries``)."""
    keys = list(keys)
    gap_us = _gap_micros(gap_hours)
    w = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    opens = (prev_last.isNull() | (micros_between(prev_last, F.col("_first")) > gap_us)).cast("int")
    numbered = buckets.withColumn("_opens", opens).withColumn(
        "_episode", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    aggs = [F.min("_first").alias(start_col), F.max("_last").alias(end_col)]
    if count_col is not None:
        aggs.append(F.sum("_rows").cast("long").alias(count_col))
    out = numbered.groupBy(*keys, "_episode").agg(*aggs)
    out = out.withColumn(hours_col, hours_rounded(start_col, end_col))
    if drop_zero:
        out = out.where(F.col(hours_col) > 0)
    tail = [count_col] if count_col is not None else []
    return out.select(*keys, start_col, end_col, hours_col, *tail)


def shifted_episodes(
    events: DataFrame,
    run_keys: Sequence[str],
    group_keys: Sequence[str],
    time_col: str,
    gap_hours: float = 14.0,
    start_col: str = "episode_start",
    end_col: str = "episode_end",
    hours_col: str = "episode_hours",
) -> DataFrame:
    """Episodes under the shifted boundary rule (see the module notes).

    Runs and boundaries are found per ``run_keys``; a distinct time ``u`` is a
    boundary when no later time exists or the next one is more than the gap
    after it.  An event's group is the number of boundaries at or before its
    time, and episodes are the rows sharing ``group_keys`` plus that group.
    Tied times share a group.  Spans of 0.00 hours are dropped.

    Each event learns its group from its bucket's summary: the run the bucket
    belongs to and that run's last time.  Events at the run's last time take
    the run's number; earlier events take the number before it.
    """
    run_keys = list(run_keys)
    extra = [k for k in group_keys if k not in run_keys]
    gap_us = _gap_micros(gap_hours)
    times = (
        events.select(*run_keys, *extra, time_col)
        .where(F.col(time_col).isNotNull())
        .distinct()
    )
    times = _with_bucket(times, time_col, gap_us)
    buckets = times.groupBy(*run_keys, "_bucket").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    w = Window.partitionBy(*run_keys).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    next_first = F.lead("_first").over(w)
    opens = (prev_last.isNull() | (micros_between(prev_last, F.col("_first")) > gap_us)).cast("int")
    closes = next_first.isNull() | (micros_between(F.col("_last"), next_first) > gap_us)
    runs = (
        buckets.withColumn("_opens", opens)
        .withColumn("_closes", closes)
        .withColumn("_run", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn(
            "_run_last",
            F.min(F.when(F.col("_closes"), F.col("_last"))).over(
                w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
            ),
        )
        .select(*run_keys, "_bucket", "_run", "_run_last")
    )
    # Null-safe key comparison, so that a NULL key part still joins its own runs.
    on = [times[k].eqNullSafe(runs[k]) for k in (*run_keys, "_bucket")]
    grouped = times.join(runs, on).select(times["*"], runs["_run"], runs["_run_last"]).withColumn(
        "_group", F.when(F.col(time_col) == F.col("_run_last"), F.col("_run")).otherwise(F.col("_run") - 1)
    )
    keys = [*run_keys, *extra]
    ordered_keys = list(group_keys) + [k for k in keys if k not in group_keys]
    out = grouped.groupBy(*ordered_keys, "_group").agg(
        F.min(time_col).alias(start_col), F.max(time_col).alias(end_col)
    )
    out = out.withColumn(hours_col, hours_rounded(start_col, end_col)).where(F.col(hours_col) > 0)
    return out.select(*ordered_keys, start_col, end_col, hours_col)
