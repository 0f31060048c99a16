"""Structured Streaming ingestion of chart events.

Chart events arrive as files (or any streaming source) in arrival order; late
rows (charted days before they are stored) and exact re-sent copies occur.
Three streaming jobs are provided, each restartable from its checkpoint
folder with exactly-once results:

* ``start_vital_signs_stream`` appends vital-sign observations of known stays
  to a Parquet extract (stream-static joins with the small item dictionary
  and the stay keys; Spark's file sink commits each micro-batch once).
* ``start_dedup_stream`` ingests every distinct row once.  A 256-bit digest of
  the whole row is the de-duplication key kept in the state store, so a copy
  arriving any time later is still recognised, at 32 bytes of state per
  distinct row.
* ``start_episode_stream`` keeps gap-based ventilation episodes current.  Each
  micro-batch is reduced to first and last times per stay and time bucket, which
  are merged into a stored table of such summaries; only the touched part of it
  is rewritten, and episodes are derived when it is read.  A late row can
  therefore start, extend or join episodes already reported, and no row is
  dropped for being late (there is no watermark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.spread import join_spread
from cohortkit.operators.charting import VITAL_COLUMNS, vital_items
from cohortkit.operators.episodes import bucket_summaries, episodes_from_buckets
from cohortkit.operators.ventilation import EPISODE_COLUMNS, STAY_KEY, ventilation_events
from cohortkit.sources.buckets import BucketStore
from cohortkit.sources.schemas import CHARTEVENTS

ROW_COLUMNS = CHARTEVENTS.fieldNames()


def read_chartevent_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Chart events as a stream of Parquet files under ``source``, with the declared schema."""
    reader = spark.readStream.schema(CHARTEVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def vital_signs_of_stream(events: DataFrame, icustays: DataFrame, d_items: DataFrame) -> DataFrame:
    """Vital-sign observations of known stays, from a stream of chart events.

    The stay and item tables are static sides of the joins: their files are
    listed when the stream starts, so stays added later are picked up on the
    next restart.  A micro-batch has no adaptive execution to split a very long
    stay, so each stay's rows are dealt to several tasks.  The stays are dealt likewise:
    sent to every task, they would pass through the driver in each micro-batch.
    """
    stays = icustays.select("stay_id").distinct().hint("shuffle_hash")
    vitals = events.join(vital_items(d_items), "itemid")
    return join_spread(vitals, stays, "stay_id", ["charttime", "itemid"]).select(*VITAL_COLUMNS)


def start_vital_signs_stream(
    events: DataFrame, icustays: DataFrame, d_items: DataFrame, output: str, checkpoint: str
) -> StreamingQuery:
    """Append vital signs to the Parquet extract at ``output``; progress kept in ``checkpoint``."""
    return (
        vital_signs_of_stream(events, icustays, d_items)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .start(output)
    )


VITAL_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("stay_id", T.LongType()),
        T.StructField("charttime", T.TimestampNTZType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("vital_type", T.StringType()),
        T.StructField("valuenum", T.DoubleType()),
        T.StructField("valueuom", T.StringType()),
    ]
)


def read_stream_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed by a streaming file sink at ``path``.

    Reading the sink's folder goes through its commit log, so files of
    micro-batches that never committed are not seen; the schema is given so
    that an output with no rows yet still reads as an empty table.
    """
    return spark.read.schema(schema).parquet(path)


def read_vital_signs_output(spark: SparkSession, path: str) -> DataFrame:
    """The vital-sign extract written by ``start_vital_signs_stream``."""
    return read_stream_output(spark, path, VITAL_SCHEMA)


def read_dedup_output(spark: SparkSession, path: str) -> DataFrame:
    """The distinct chart events written by ``start_dedup_stream``."""
    return read_stream_output(spark, path, CHARTEVENTS)


def row_digest(columns: list[str] = ROW_COLUMNS) -> F.Column:
    """SHA-256 of a row's values (NULLs and microseconds kept), as 32 bytes.

    Doubles are normalised the way Spark compares them when grouping
    (adding 0.0 turns -0.0 into 0.0), so rows that ``distinct`` would merge
    get one digest.
    """
    kinds = {f.name: f.dataType for f in CHARTEVENTS.fields}
    values = [
        (F.col(c) + F.lit(0.0)).alias(c) if isinstance(kinds.get(c), T.DoubleType) else F.col(c) for c in columns
    ]
    text = F.to_json(
        F.struct(*values),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return F.unhex(F.sha2(text, 256))


# State store that keeps state on local disk instead of executor memory; the
# de-duplication state grows with the number of distinct rows.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_dedup_stream(events: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Ingest the stream into the Parquet table at ``output`` with exact copies removed.

    Unless the session already names a state store, the RocksDB store is
    used, so the digests of all rows seen so far live on disk, not in memory.
    """
    spark = events.sparkSession
    setting = "spark.sql.streaming.stateStore.providerClass"
    unset = spark.conf.get(setting, None) is None
    distinct = events.withColumn("_digest", row_digest()).dropDuplicates(["_digest"]).select(*ROW_COLUMNS)
    writer = distinct.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    try:
        if unset:
            spark.conf.set(setting, ROCKSDB_STATE_STORE)
        return writer.start(output)  # the query keeps the settings it starts with
    finally:
        if unset:
            spark.conf.unset(setting)


SUMMARY_SCHEMA = T.StructType(
    [
        *[T.StructField(k, T.LongType()) for k in (*STAY_KEY, "_bucket")],
        *[T.StructField(k, T.TimestampNTZType()) for k in ("_first", "_last")],
    ]
)


def _summaries(spark: SparkSession, path: str, buckets: int = 64) -> BucketStore:
    return BucketStore(spark, path, SUMMARY_SCHEMA, STAY_KEY, buckets)


def start_episode_stream(
    events: DataFrame, d_items: DataFrame, output: str, checkpoint: str, gap_hours: float = 14.0, buckets: int = 64
) -> StreamingQuery:
    """Merge the stream's ventilation events into the summaries at ``output``.

    Progress is kept in ``checkpoint``.  Merging a micro-batch twice changes nothing, so a
    restart may repeat the last one.  However often a stay is touched, its stored summaries
    are bounded by its time span divided by the gap; see ``read_episode_output``.
    """
    store = _summaries(events.sparkSession, output, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = ventilation_events(batch, d_items).where("charttime IS NOT NULL")
        new = bucket_summaries(rows, STAY_KEY, "charttime", gap_hours).persist()
        try:
            touched = store.touched(new)
            if touched:
                both = store.read(touched).unionByName(new.select(*SUMMARY_SCHEMA.fieldNames()))
                merged = both.groupBy(*STAY_KEY, "_bucket").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
                store.replace(merged, touched, batch_id + 1)
        finally:
            new.unpersist()

    return events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).start()


def read_episode_output(spark: SparkSession, path: str, gap_hours: float = 14.0) -> DataFrame:
    """Current episodes of all stays, from the summaries that ``start_episode_stream`` keeps.

    ``gap_hours`` must be that of the stream.
    """
    names = dict(start_col="ventilation_start", end_col="ventilation_end", hours_col="ventilation_hours")
    episodes = episodes_from_buckets(_summaries(spark, path).read(), STAY_KEY, gap_hours, **names)
    return episodes.select(*EPISODE_COLUMNS).orderBy(
        F.asc_nulls_last("subject_id"), F.asc_nulls_last("ventilation_start")
    )
