"""Copies of the tables for a study group, and what a new release changes in the extracts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import diagnoses
from cohortkit.plans.extracts import EXTRACTS
from cohortkit.session import run_folder
from cohortkit.sources.schemas import CLINICAL_SCHEMAS, FURTHER_SCHEMAS
from cohortkit.sources.sinks import write_extract
from cohortkit.sources.tables import ClinicalTables


def copy_for_patients(raw: Mapping[str, DataFrame], subjects: DataFrame, output_root: str) -> DataFrame:
    """Write each table's rows of the given patients, all columns unchanged, to ``output_root/<table>``.

    Tables without a ``subject_id`` are dictionaries and copied whole.  A new run replaces
    the copy.  Returns the rows and distinct patients per table, counted from the copy.
    """
    reports = []
    for name, table in raw.items():
        of_patients = "subject_id" in table.columns
        rows = table.join(subjects, "subject_id", "left_semi").select(*table.columns) if of_patients else table
        copy = table.sparkSession.read.schema(table.schema).parquet(write_extract(rows, output_root, name))
        patients = F.count_distinct("subject_id") if of_patients else F.first(F.lit(None).cast("long"))
        counted = copy.agg(F.count(F.lit(1)).alias("row_count"), patients.alias("n_subjects"))
        reports.append(counted.select(F.lit(name).alias("table_name"), "row_count", "n_subjects"))
    return reduce(DataFrame.unionByName, reports)


def cohort_database(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """All tables for the patients of the sepsis cohort alone, to share or to work on apart."""
    root = output_root or run_folder(spark, "cohort-database")
    t = ClinicalTables.from_files(spark, folder)
    cohort = diagnoses.sepsis_cohort(t.icustays, t.diagnoses_icd, t.d_icd_diagnoses, ordered=False)
    path = run_folder(spark, "cohort-patients")
    cohort.select("subject_id").distinct().write.parquet(path)
    raw = {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in (*CLINICAL_SCHEMAS, *FURTHER_SCHEMAS)}
    return copy_for_patients(raw, spark.read.parquet(path), root)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one side has, with ``change`` = ``added`` or ``removed``; repeats count."""
    both = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    counted = both.groupBy(*new.columns).agg(F.sum("_n").cast("int").alias("_n")).where("_n != 0")
    copies = F.explode(F.array_repeat(F.lit(0), F.abs("_n")))
    return counted.withColumn("_copy", copies).select(*new.columns, F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"))


def compare_releases(old: ClinicalTables, new: ClinicalTables, output_root: str) -> DataFrame:
    """Run the eight extracts on two releases of the tables and write what changed in each.

    ``output_root`` gets the extracts in ``old`` and ``new``, and the added and removed rows
    in ``changes``.  Rows are compared in all columns; NULL equals NULL, and a changed row is
    one removed and one added.  Returns one row of counts per extract.
    """
    reports = []
    for name, extract in EXTRACTS.items():
        sides = {}
        for release, tables in (("old", old), ("new", new)):
            rows = extract(tables)
            sides[release] = new.spark.read.schema(rows.schema).parquet(write_extract(rows, f"{output_root}/{release}", name))
        changes = row_changes(sides["old"], sides["new"])
        path = write_extract(changes, f"{output_root}/changes", name, partition_by=["change"])
        changed = new.spark.read.schema(changes.schema).parquet(path)
        counts = changed.agg(
            F.count(F.when(F.col("change") == "added", 1)).alias("n_added"),
            F.count(F.when(F.col("change") == "removed", 1)).alias("n_removed"),
            F.count_distinct("subject_id").alias("n_subjects"),
        )
        reports.append(
            counts.select(
                F.lit(name).alias("extract_name"), F.lit(sides["old"].count()).cast("long").alias("n_old"),
                F.lit(sides["new"].count()).cast("long").alias("n_new"), "n_added", "n_removed", "n_subjects",
            )
        )
    return reduce(DataFrame.unionByName, reports)
