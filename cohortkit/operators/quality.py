"""Data-quality checks and the quarantine of chart events.

Every check is a plain aggregate or anti join, so it runs at the size of the
table.  Failing rows are kept, not dropped: the checks return them tagged with
table and check, and the report counts what was set aside.  Matching is exact
(no trimming or case folding); NULL keys never match a parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.spread import join_spread
from cohortkit.sources.tables import ClinicalTables

# (table, check) pairs reported by ``validate_tables``, in report order.
CHECKS = (
    ("patients", "null_key"),
    ("patients", "duplicate_key"),
    ("admissions", "duplicate_key"),
    ("admissions", "orphan_subject"),
    ("icustays", "duplicate_key"),
    ("icustays", "orphan_admission"),
    ("diagnoses_icd", "duplicate_row"),
    ("diagnoses_icd", "unknown_code"),
    ("d_icd_diagnoses", "duplicate_key"),
    ("d_items", "duplicate_key"),
    ("chartevents", "duplicate_row"),
    ("chartevents", "orphan_stay"),
    ("chartevents", "unknown_item"),
)

FAILED_ROW_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("row", T.StringType()),
    ]
)


def _tagged(df: DataFrame, table: str, check: str) -> DataFrame:
    """Failing rows as (table_name, check_name, row as JSON text with NULL fields kept)."""
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), row.alias("row"))


def null_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        test = F.col(k).isNull()
        cond = test if cond is None else (cond | test)
    return df.where(cond)


def duplicate_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows whose (non-NULL) key occurs more than once."""
    present = df.where(~F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True))
    repeated = present.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    return present.join(repeated, list(keys), "left_semi")


def orphans(df: DataFrame, parent: DataFrame, keys: Sequence[str], parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows whose reference is NULL or absent from ``parent``."""
    parent_keys = list(parent_keys or keys)
    refs = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, keys)]).distinct()
    return df.join(refs, list(keys), "left_anti").select(*df.columns)


def row_checks(
    df: DataFrame, table: str, references: Sequence[tuple[str, DataFrame, Sequence[str]]]
) -> DataFrame:
    """Repeated rows and broken references of one table; returns the tagged failing rows.

    ``references`` lists (check name, parent table, key columns).  Rows are first counted
    per distinct row: every copy beyond the first is a ``duplicate_row`` failure, and every
    copy without a parent fails that reference's check.  Only distinct rows meet the
    parents, and those of a frequent key are spread over several tasks.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    copies = F.col("_copies")
    none = F.array().cast("array<string>")
    checks = [F.array_repeat(F.lit("duplicate_row"), copies - 1)]
    for i, (name, parent, keys) in enumerate(references):
        known = parent.select(*keys).distinct().withColumn(f"_known_{i}", F.lit(True))
        counted = join_spread(counted, known, list(keys), cols, "left")
        checks.append(F.when(F.col(f"_known_{i}").isNull(), F.array_repeat(F.lit(name), copies)).otherwise(none))
    exploded = counted.select(*cols, F.explode(F.concat(*checks)).alias("check_name"))
    row = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return exploded.select(F.lit(table).alias("table_name"), "check_name", row.alias("row"))


def failing_rows(t: ClinicalTables) -> DataFrame:
    """Every failing row of every check, tagged with table and check."""
    parts = [
        _tagged(null_key(t.patients, ["subject_id"]), "patients", "null_key"),
        _tagged(duplicate_key(t.patients, ["subject_id"]), "patients", "duplicate_key"),
        _tagged(duplicate_key(t.admissions, ["hadm_id"]), "admissions", "duplicate_key"),
        _tagged(orphans(t.admissions, t.patients, ["subject_id"]), "admissions", "orphan_subject"),
        _tagged(duplicate_key(t.icustays, ["stay_id"]), "icustays", "duplicate_key"),
        _tagged(orphans(t.icustays, t.admissions, ["hadm_id"]), "icustays", "orphan_admission"),
        row_checks(
            t.diagnoses_icd, "diagnoses_icd", [("unknown_code", t.d_icd_diagnoses, ["icd_code", "icd_version"])]
        ),
        _tagged(duplicate_key(t.d_icd_diagnoses, ["icd_code", "icd_version"]), "d_icd_diagnoses", "duplicate_key"),
        _tagged(duplicate_key(t.d_items, ["itemid"]), "d_items", "duplicate_key"),
        row_checks(
            t.chartevents,
            "chartevents",
            [("orphan_stay", t.icustays, ["stay_id"]), ("unknown_item", t.d_items, ["itemid"])],
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quality_report(spark: SparkSession, failed: DataFrame) -> DataFrame:
    """One row per (table, check), zero included, counting the failing rows."""
    checks = spark.createDataFrame(
        [(t, c, i) for i, (t, c) in enumerate(CHECKS)], "table_name string, check_name string, _order int"
    )
    counts = failed.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("violations"))
    return (
        checks.join(counts, ["table_name", "check_name"], "left")
        .select("table_name", "check_name", F.coalesce("violations", F.lit(0).cast("long")).alias("violations"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def chartevent_dispositions(chartevents: DataFrame, icustays: DataFrame, d_items: DataFrame) -> DataFrame:
    """Every chart event row with its disposition.

    ``disposition`` is ``clean`` for the first copy of each distinct row of a
    known stay and item, ``repeat`` for its further copies, and otherwise
    ``orphan_stay`` (unknown stay) or ``unknown_item`` (known stay, unknown
    item).  Each input row appears exactly once, values unchanged.

    Copies are counted first, so that long notes are moved once.  The distinct rows of a
    very long stay are then looked up in several tasks.
    """
    cols = chartevents.columns
    counted = chartevents.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    stays = icustays.select("stay_id").distinct().withColumn("_stay_known", F.lit(True))
    items = d_items.select("itemid").distinct().withColumn("_item_known", F.lit(True))
    flagged = join_spread(counted, stays, "stay_id", ["charttime", "itemid", "value"], "left").join(items, "itemid", "left")
    copies = F.col("_copies")
    dispositions = (
        F.when(F.col("_stay_known").isNull(), F.array_repeat(F.lit("orphan_stay"), copies))
        .when(F.col("_item_known").isNull(), F.array_repeat(F.lit("unknown_item"), copies))
        .otherwise(F.concat(F.array(F.lit("clean")), F.array_repeat(F.lit("repeat"), copies - 1)))
    )
    return flagged.select(*cols, F.explode(dispositions).alias("disposition"))
