"""Slicing JDBC reads: every row once, hot patients split, types and text unchanged.

Uses an in-memory Derby database inside the Spark JVM; all rows are made up
for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from cohortkit.sources import database
from cohortkit.sources.schemas import CHARTEVENTS

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_slices_cover_every_row_once_and_split_the_hot_patient(spark):
    url = f"jdbc:derby:memory:slices_{uuid.uuid4().hex[:8]};create=true"
    t0 = dt.datetime(2150, 3, 1, 10, 30, 0, 123456)
    rows = []
    for i in range(300):
        # Patient 7 holds a third of the rows; some of its rows lack an item.
        subject = 7 if i % 3 == 0 else (i * 7919) % 1000
        item = None if i % 30 == 0 else 220000 + i % 17
        rows.append((subject, 1, 1, t0 + dt.timedelta(minutes=i), None, item, "it's, \"odd\" é", 1.5, "bpm", 0))
    rows += [
        (None, 1, 1, t0, t0, 1, None, None, None, None),  # NULL patient id
        (-(2**62), 1, 1, t0, t0, 2, "low", 0.0, "C", 1),  # extreme ids
        (2**62, 1, 1, t0, t0, 3, "high", -0.5, "C", 1),
    ]
    rows += rows[:5]  # repeated rows stay repeated
    source = spark.createDataFrame(rows, CHARTEVENTS)
    source.write.format("jdbc").option("url", url).option("dbtable", "chartevents").option(
        "driver", DRIVER
    ).save()

    predicates = database.slice_predicates(spark, url, "chartevents", 6, split_column="itemid")
    assert sum("= 7 AND" in p for p in predicates) >= 2
    copied = database.read_sliced(spark, url, "chartevents", 6, split_column="itemid")
    assert copied.rdd.getNumPartitions() == len(predicates)
    assert copied.exceptAll(source).count() == 0 and source.exceptAll(copied).count() == 0
    assert copied.count() == len(rows)
    by_slice = (
        copied.where(F.col("subject_id") == 7)
        .groupBy(F.spark_partition_id().alias("slice"))
        .count()
        .collect()
    )
    assert sum(r["count"] for r in by_slice) == 102
    assert len(by_slice) >= 2 and max(r["count"] for r in by_slice) < 102


def test_far_off_ids_leave_the_slices_balanced(spark):
    url = f"jdbc:derby:memory:far_{uuid.uuid4().hex[:8]};create=true"
    t0 = dt.datetime(2150, 3, 1)
    ids = [-(2**61), *range(1_000_000, 1_000_400), 2**62]
    rows = [(i, 1, 1, t0, None, 1, None, None, None, None) for i in ids]
    options = {"url": url, "dbtable": "icu.chartevents", "driver": DRIVER}
    spark.createDataFrame(rows, CHARTEVENTS).write.format("jdbc").options(**options).save()

    copied = database.read_sliced(spark, url, "chartevents", 8, split_column="itemid", schema="icu")
    sizes = [r["count"] for r in copied.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == len(ids) and max(sizes) <= 2 * len(ids) / 8
    assert sorted(r.subject_id for r in copied.select("subject_id").collect()) == ids
