"""Writing extracts: Parquet folders, CSV with JSON-encoded lists, and reruns.

A rerun of a job must replace its earlier output instead of adding to it.
Spark's overwrite mode does that, but it deletes whatever the target folder
holds, so this module only ever overwrites folders that it has itself
recorded as extract folders in the output root's manifest
(``_cohortkit_extracts``).  A target that exists but is not recorded there is
left alone and the write fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_cohortkit_extracts"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def _recorded(spark: SparkSession, root: str) -> set[str]:
    """Extract folder names recorded in the root's manifest (a few lines of text)."""
    fs, p = hadoop_fs(spark, f"{root.rstrip('/')}/{MANIFEST}")
    if not fs.exists(p):
        return set()
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return {line.strip() for line in text.splitlines() if line.strip()}


def _record(spark: SparkSession, root: str, *names: str) -> None:
    known = _recorded(spark, root)
    if set(names) <= known:
        return
    fs, p = hadoop_fs(spark, f"{root.rstrip('/')}/{MANIFEST}")
    stream = fs.create(p, True)
    stream.write(bytearray("\n".join(sorted(known | set(names))) + "\n", "utf-8"))
    stream.close()


def claim_extracts(spark: SparkSession, root: str, names: list[str]) -> None:
    """Record several extract folders at once, before writing them concurrently.

    Fails, writing nothing, if any of them exists without being recorded.
    """
    known = _recorded(spark, root)
    for name in names:
        path = f"{root.rstrip('/')}/{name}"
        if name not in known and _exists(spark, path):
            raise FileExistsError(f"{path} exists and was not written as an extract; refusing to replace it")
    _record(spark, root, *names)


def write_extract(
    df: DataFrame,
    root: str,
    name: str,
    file_format: str = "parquet",
    partition_by: list[str] | None = None,
    **options: str,
) -> str:
    """Write ``df`` to ``root/name``, replacing an earlier extract of the same name.

    The folder name is recorded in the root's manifest before the first
    write, so a run that stops midway can still be replaced by the next run.
    Returns the folder path.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}"
    if _exists(spark, path) and name not in _recorded(spark, root):
        raise FileExistsError(f"{path} exists and was not written as an extract; refusing to replace it")
    _record(spark, root, name)
    writer = df.write.mode("overwrite").format(file_format).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


EXTRACT_PROPERTY = "cohortkit.extract"


def write_table(df: DataFrame, name: str, replace: bool = False, partition_by: list[str] | None = None) -> str:
    """Save ``df`` as a catalog table; with ``replace``, replace an earlier extract table.

    Only tables carrying the library's table property are replaced, so a
    table of the same name made by someone else is never dropped.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        owned = any(
            row[0] == EXTRACT_PROPERTY for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        )
        if not (replace and owned):
            raise FileExistsError(f"table {name} exists" + ("" if owned else " and was not written as an extract"))
    writer = df.write.mode("overwrite" if replace else "errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{EXTRACT_PROPERTY}' = 'true')")
    return name


def json_lists(df: DataFrame) -> DataFrame:
    """Encode every array column as compact JSON array text (for CSV, which has no lists)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as CSV with a header row; lists become JSON text, text is quoted as needed.

    The folder holds one file per task, each starting with the header row, so
    readers use ``header=true`` (as Spark, DuckDB and pandas readers do for
    folders of CSV parts).  Quotes inside a field are doubled.
    """
    return write_extract(
        json_lists(df), root, name, file_format="csv", header="true", escape='"', quoteAll="false",
        encoding="UTF-8",
    )


__all__ = ["write_extract", "write_table", "write_csv", "json_lists", "MANIFEST"]
