"""Approximate aggregates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortkit.plans import jobs
from cohortkit.sources.tables import ClinicalTables


def test_distinct_patients_within_five_percent(spark, sf001):
    approx = {
        (r.icd_code, r.icd_version): r.n_subjects_approx
        for r in jobs.distinct_patients_by_title_approx(spark, sf001).collect()
    }
    exact = {
        (r.icd_code, r.icd_version): r.n_subjects for r in jobs.patients_per_diagnosis(spark, sf001).collect()
    }
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert math.floor(n * 0.95) <= approx[key] <= math.ceil(n * 1.05), (key, n, approx[key])


def test_distinct_patients_large_groups_use_the_sketch(spark):
    # Made-up diagnosis rows: one code carried by 5,000 patients, one by 7.
    from cohortkit.operators.diagnoses import distinct_patients_by_title_approx

    rows = spark.range(5000).select(
        F.col("id").alias("subject_id"), F.lit("A").alias("icd_code"), F.lit(10).alias("icd_version")
    ).unionByName(
        spark.range(7).select(F.col("id").alias("subject_id"), F.lit("B").alias("icd_code"), F.lit(10).alias("icd_version"))
    )
    dictionary = spark.createDataFrame([("A", 10, "Alpha"), ("B", 10, "Beta")], "icd_code string, icd_version int, long_title string")
    got = {r.icd_code: r.n_subjects_approx for r in distinct_patients_by_title_approx(rows, dictionary).collect()}
    assert got["B"] == 7
    assert abs(got["A"] - 5000) <= 250


def test_quantiles_within_rank_bound(spark, sf001):
    t = ClinicalTables.from_files(spark, sf001)
    vitals = jobs.vital_signs(spark, sf001).where(F.col("valuenum").isNotNull())
    values = {}
    for r in vitals.select("itemid", "valuenum").collect():
        values.setdefault(r.itemid, []).append(r.valuenum)
    got = jobs.vital_sign_quantiles_approx(spark, sf001).collect()
    assert {r.itemid for r in got} == set(values)
    labels = {r.itemid: r.label for r in t.d_items.collect()}
    for r in got:
        ordered = sorted(values[r.itemid])
        n = len(ordered)
        assert r.n_values == n and r.vital_type == labels[r.itemid]
        for q, answer in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == answer]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks), (r.itemid, q)
