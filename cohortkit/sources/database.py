"""Copying the clinical tables out of a relational database over JDBC.

Large tables are read in parallel slices by ``subject_id`` ranges: Spark
issues one query per slice, the first slice also takes NULL ids and the end
slices are open-ended, so every row is read exactly once whatever the id
range.  Ranges are cut by the number of rows they hold, not by their width, so
a few far-off ids don't leave most rows in one slice.  A patient holding more
than one slice's share of the rows is read in slices of its own, cut by a
second column, so no query reads it whole.  The counts come from small
aggregate queries run in the database, with integer division as in PostgreSQL.
Dictionaries are read whole.  Time stamps are read as zone-less values and text
is kept as stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.schemas import CLINICAL_SCHEMAS, FURTHER_SCHEMAS
from cohortkit.sources.sinks import write_extract
from cohortkit.sources.tables import ClinicalTables, Places, check_schema, place_of

SLICED_TABLES = ("patients", "admissions", "icustays", "diagnoses_icd", "chartevents", "transfers")
SCHEMAS = {**CLINICAL_SCHEMAS, **FURTHER_SCHEMAS}


def _quote(identifier: str) -> str:
    """ANSI-quoted identifier; tables written by Spark keep lower-case column names."""
    return '"' + identifier.replace('"', '""') + '"'


def _select_list(name: str) -> str:
    return ", ".join(_quote(c) for c in SCHEMAS[name].fieldNames())


def _custom_schema(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in SCHEMAS[name].fields)


def _options(properties: Mapping[str, str] | None, name: str) -> dict[str, str]:
    opts = {"preferTimestampNTZ": "true", "customSchema": _custom_schema(name), "fetchsize": "10000"}
    opts.update(properties or {})
    return opts


def _qualified(name: str, schema: str | None) -> str:
    return f"{schema}.{name}" if schema else name


def read_whole(
    spark: SparkSession, url: str, name: str, properties: Mapping[str, str] | None = None, schema: str | None = None
) -> DataFrame:
    """One table in a single query (for the small dictionaries)."""
    columns = _select_list(name)
    df = (
        spark.read.format("jdbc")
        .options(**_options(properties, name))
        .option("url", url)
        .option("dbtable", f"(SELECT {columns} FROM {_qualified(name, schema)}) t")
        .load()
    )
    return check_schema(df, SCHEMAS[name], name)


def _scalar_rows(spark: SparkSession, url: str, query: str, opts: Mapping[str, str]) -> list:
    """Rows of a small aggregate query run inside the database."""
    plain = {k: v for k, v in opts.items() if k != "customSchema"}
    return spark.read.format("jdbc").options(**plain).option("url", url).option("query", query).load().collect()


# Into how many equal parts an id range is cut while looking for its dense places.
_PARTS = 64


def _dense_parts(count, column: str, lo: int, hi: int, most: int) -> list[tuple[int, int]]:
    """(start, rows) of consecutive id ranges in order; only a single id holds over ``most`` rows."""
    if lo < 0 <= hi:  # so that no difference of two ids leaves 64 bits
        return _dense_parts(count, column, lo, -1, most) + _dense_parts(count, column, 0, hi, most)
    width = -(-(hi - lo + 1) // _PARTS)
    part = f"({column} - ({lo})) / {width}"
    found = []
    for k, rows in sorted((int(k), int(n)) for k, n in count(part, f"{column} BETWEEN {lo} AND {hi}")):
        start = lo + k * width
        if rows > most and width > 1:
            found += _dense_parts(count, column, start, min(hi, start + width - 1), most)
        else:
            found.append((start, rows))
    return found


def _ranges(rows_of, table: str, column: str, where: str, share: int) -> list[str]:
    """Disjoint conditions of about ``share`` rows each that cover every value of ``column``, NULL included."""
    col = _quote(column)
    lo, hi = rows_of(f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table} WHERE {where}")[0]
    cuts, held = [], 0
    if lo is not None:

        def count(part: str, within: str) -> list:
            parts = f"SELECT {part} AS part FROM {table} WHERE {where} AND {within}"
            return rows_of(f"SELECT part, COUNT(*) AS n FROM ({parts}) p GROUP BY part")

        for start, rows in _dense_parts(count, col, int(lo), int(hi), max(1, share // 4)):
            if held and held + rows > share:
                cuts.append(start)
                held = 0
            held += rows
    ends = [None, *cuts, None]
    conds = []
    for start, end in zip(ends, ends[1:]):
        parts = [f"{col} >= {start}"] * (start is not None) + [f"{col} < {end}"] * (end is not None)
        conds.append(" AND ".join(parts) or f"{col} IS NOT NULL")
    return [f"({conds[0]} OR {col} IS NULL)", *conds[1:]]


def slice_predicates(
    spark: SparkSession,
    url: str,
    name: str,
    num_slices: int,
    column: str = "subject_id",
    split_column: str | None = None,
    properties: Mapping[str, str] | None = None,
    schema: str | None = None,
) -> list[str]:
    """WHERE conditions that cover every row of ``name`` exactly once, in slices of similar size.

    No slice holds much more than one ``num_slices``-th of the rows.  A "hot" id
    with more rows than that is taken out of the ranges and read in several
    slices of its own, cut by ranges of ``split_column``, so no single query
    (and no single task) reads it whole.
    """
    opts = _options(properties, name)
    table, col = _qualified(name, schema), _quote(column)

    def rows_of(query: str) -> list:
        return _scalar_rows(spark, url, query, opts)

    share = max(1, int(rows_of(f"SELECT COUNT(*) AS n FROM {table}")[0][0]) // max(1, num_slices))
    hot = []
    if split_column is not None:
        hot = rows_of(
            f"SELECT {col} AS k, COUNT(*) AS n FROM {table} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING COUNT(*) > {share}"
        )
    if not hot:
        return _ranges(rows_of, table, column, f"{col} IS NOT NULL", share)
    excluded = f"{col} NOT IN ({', '.join(str(int(key)) for key, _ in hot)})"
    conds = [f"({c}) AND ({col} IS NULL OR {excluded})" for c in _ranges(rows_of, table, column, excluded, share)]
    for key, _ in hot:
        conds += [f"{col} = {key} AND {c}" for c in _ranges(rows_of, table, split_column, f"{col} = {key}", share)]
    return conds


def read_sliced(
    spark: SparkSession,
    url: str,
    name: str,
    num_slices: int,
    column: str = "subject_id",
    split_column: str | None = None,
    properties: Mapping[str, str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """One table read as parallel queries, one per slice from ``slice_predicates``."""
    columns = _select_list(name)
    opts = _options(properties, name)
    predicates = slice_predicates(spark, url, name, num_slices, column, split_column, properties, schema)
    df = spark.read.options(**opts).jdbc(
        url, f"(SELECT {columns} FROM {_qualified(name, schema)}) t", predicates=predicates,
        properties=dict(properties or {}),
    )
    return check_schema(df, SCHEMAS[name], name)


# Column used to split the rows of one very large patient into further slices.
SPLIT_COLUMNS = {"chartevents": "itemid", "diagnoses_icd": "hadm_id", "admissions": "hadm_id", "icustays": "stay_id",
                 "transfers": "transfer_id"}


def database_tables(
    spark: SparkSession,
    url: str,
    num_slices: int = 8,
    properties: Mapping[str, str] | None = None,
    schema: Places | None = None,
) -> ClinicalTables:
    """The tables of a database, in one schema or several: large ones sliced, dictionaries whole."""

    def load(name: str) -> DataFrame:
        place = place_of(schema, name)
        if name in SLICED_TABLES:
            split = SPLIT_COLUMNS.get(name)
            return read_sliced(spark, url, name, num_slices, split_column=split, properties=properties, schema=place)
        return read_whole(spark, url, name, properties, place)

    return ClinicalTables(spark, load)


def copy_tables(
    spark: SparkSession,
    url: str,
    output_root: str,
    num_slices: int = 8,
    properties: Mapping[str, str] | None = None,
    schema: Places | None = None,
) -> dict[str, str]:
    """Copy the seven tables into one Parquet folder each; returns the folders by table."""
    tables = database_tables(spark, url, num_slices, properties, schema)
    return {name: write_extract(tables.table(name), output_root, name) for name in ClinicalTables.NAMES}
