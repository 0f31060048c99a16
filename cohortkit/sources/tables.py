"""Loading the clinical tables with declared, checked column types.

``ClinicalTables`` is a lazy bundle of the seven clinical tables and, where a
source has them, the transfers and the dictionaries for cleaning.  A table is read the
first time it is used, its columns are checked against the declared schema
(missing columns and type mismatches fail with the table and column named),
and only the declared columns are kept, so Parquet scans read nothing else.
Tables can come from a folder of Parquet (or CSV) files, from catalog tables,
from a JDBC database or from DataFrames already in hand.  A source that keeps
hospital tables and ICU tables in two places is named by ``two_places``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.schemas import CLINICAL_SCHEMAS, FURTHER_SCHEMAS, HOSPITAL_TABLES, ICU_TABLES

# Where tables lie: one folder, database or schema for all, or one per table name.
Places = str | Mapping[str, str]


def two_places(hospital: str, icu: str) -> dict[str, str]:
    """Places of the tables of a source that keeps hospital and ICU tables apart."""
    return dict.fromkeys(HOSPITAL_TABLES, hospital) | dict.fromkeys(ICU_TABLES, icu)


def place_of(places: Places | None, name: str) -> str | None:
    """The folder, database or schema of table ``name``; None if none is given at all."""
    if places is None or isinstance(places, str):
        return places
    if name not in places:
        raise KeyError(f"no place is given for table {name}")
    return places[name]


class SchemaMismatch(ValueError):
    """A clinical table lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Fail on a missing column or a wrong type; keep only the declared columns.

    Column names match case-insensitively, as Spark SQL does; the types must
    be exactly the declared ones, because a silent cast could strip leading
    zeros from codes or move a time stamp by a time zone.
    """
    found = {field.name.lower(): field for field in df.schema.fields}
    columns = []
    for field in expected.fields:
        actual = found.get(field.name.lower())
        if actual is None:
            raise SchemaMismatch(f"table {table}: column {field.name} is missing")
        if actual.dataType != field.dataType:
            raise SchemaMismatch(
                f"table {table}: column {field.name} has type "
                f"{actual.dataType.simpleString()}, expected {field.dataType.simpleString()}"
            )
        columns.append(F.col(f"`{actual.name}`").alias(field.name))
    return df.select(*columns)


# Parquet inputs whose own schema has been checked, by path and file state.
_VERIFIED: set[tuple] = set()


def _fingerprint(spark: SparkSession, path: str, table: str, expected: T.StructType) -> tuple | None:
    """Identity of a Parquet input and its current state, or None if unknown (e.g. a glob)."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        status = fs.getFileStatus(hadoop_path)
        if status.isDirectory():
            summary = fs.getContentSummary(hadoop_path)
            state = (status.getModificationTime(), summary.getLength(), summary.getFileCount())
        else:
            state = (status.getModificationTime(), status.getLen())
    except Exception:
        return None
    return (path, table, expected.json(), *state)


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    schema: T.StructType | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one table from files and check it against its declared schema.

    Parquet carries its own schema, which is checked as is.  Text formats are
    never type-inferred: CSV is read as text with a header check and then
    cast under ANSI rules, so a malformed value fails the job instead of
    turning into NULL.
    """
    expected = schema or {**CLINICAL_SCHEMAS, **FURTHER_SCHEMAS}[table]
    reader = spark.read.options(**(options or {}))
    if file_format == "parquet":
        key = _fingerprint(spark, path, table, expected)
        if key is None or key not in _VERIFIED:
            # Every file's footer is read (once per file state), so a file whose
            # types conflict with the others fails here rather than mid-job.
            check_schema(reader.option("mergeSchema", "true").parquet(path), expected, table)
            if key is not None:
                _VERIFIED.add(key)
        # Once the files' own schema has been checked, reading them with the
        # declared schema skips inferring it again and needs no projection.
        return reader.schema(expected).parquet(path)
    if file_format == "csv":
        raw = reader.option("header", "true").option("inferSchema", "false").csv(path)
        names = {name.lower(): name for name in raw.columns}
        missing = [f.name for f in expected.fields if f.name.lower() not in names]
        if missing:
            raise SchemaMismatch(f"table {table}: column {missing[0]} is missing")
        typed = raw.select(
            *[F.col(f"`{names[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in expected.fields]
        )
        return typed
    return check_schema(reader.format(file_format).load(path), expected, table)


class ClinicalTables:
    """The clinical tables, loaded lazily and checked once each.

    ``loader(name)`` returns the raw DataFrame of one table; the bundle checks
    it against ``schemas[name]`` on first use and remembers the result.
    """

    NAMES = tuple(CLINICAL_SCHEMAS)

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        schemas: Mapping[str, T.StructType] | None = None,
    ) -> None:
        self.spark = spark
        self._loader = loader
        self._schemas = {**CLINICAL_SCHEMAS, **FURTHER_SCHEMAS} if schemas is None else dict(schemas)
        self._loaded: dict[str, DataFrame] = {}

    # -- constructors -------------------------------------------------------

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        folder: Places,
        file_format: str = "parquet",
        layout: str = "{folder}/{name}.parquet",
        options: Mapping[str, str] | None = None,
    ) -> ClinicalTables:
        """Tables stored as files, one path per table built from ``layout``.

        ``folder`` is one folder for all tables or a folder per table (see ``two_places``).
        """

        def load(name: str) -> DataFrame:
            path = layout.format(folder=place_of(folder, name).rstrip("/"), name=name)
            return read_table(spark, path, name, file_format=file_format, options=options)

        return cls(spark, load)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: Places | None = None) -> ClinicalTables:
        """Tables registered in the session catalog, in one database or a database per table."""

        def load(name: str) -> DataFrame:
            place = place_of(database, name)
            return spark.table(f"{place}.{name}" if place else name)

        return cls(spark, load)

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        num_slices: int = 8,
        properties: Mapping[str, str] | None = None,
        schema: Places | None = None,
    ) -> ClinicalTables:
        """Tables in a relational database, large ones read in parallel slices by patient.

        ``schema`` names one database schema for all tables or a schema per table;
        without it, the connection's own schema is read.
        """
        from cohortkit.sources.database import database_tables

        return database_tables(spark, url, num_slices, properties, schema)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> ClinicalTables:
        """Tables given as DataFrames (for instance, rows built in a notebook)."""
        return cls(spark, lambda name: frames[name])

    # -- access -------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        if name not in self._loaded:
            raw = self._loader(name)
            expected = self._schemas[name]
            if [(f.name, f.dataType) for f in raw.schema.fields] == [(f.name, f.dataType) for f in expected.fields]:
                self._loaded[name] = raw
            else:
                self._loaded[name] = check_schema(raw, expected, name)
        return self._loaded[name]

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @property
    def icustays(self) -> DataFrame:
        return self.table("icustays")

    @property
    def diagnoses_icd(self) -> DataFrame:
        return self.table("diagnoses_icd")

    @property
    def d_icd_diagnoses(self) -> DataFrame:
        return self.table("d_icd_diagnoses")

    @property
    def d_items(self) -> DataFrame:
        return self.table("d_items")

    @property
    def chartevents(self) -> DataFrame:
        return self.table("chartevents")

    @property
    def transfers(self) -> DataFrame:
        return self.table("transfers")

    @property
    def d_item_limits(self) -> DataFrame:
        return self.table("d_item_limits")

    @property
    def d_units(self) -> DataFrame:
        return self.table("d_units")

    # -- SQL and counts -----------------------------------------------------

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register each table as a temporary view under its own name."""
        for name in names or self.NAMES:
            self.table(name).createOrReplaceTempView(name)

    def sql(self, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run Spark SQL over the registered tables; values bind through ``args``.

        Bind caller values as named parameters (``:name``) rather than
        splicing them into the text, so quotes in a search term cannot change
        the query.
        """
        self.register_views()
        return self.spark.sql(query, args=dict(args) if args else None)

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """One row per table: its name and number of rows, repeats included."""
        parts = [
            self.table(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name in (names or self.NAMES)
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

