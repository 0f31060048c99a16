"""Spark session settings for cohort extraction, and the shared work folder.

The extracts are plain DataFrame plans, so most of the tuning is left to
Catalyst and adaptive query execution (AQE): runtime broadcast of small
dimension tables behind Spark's own size check, coalescing of small shuffle
partitions, and splitting of skewed join partitions (one ICU stay can hold a
large share of all chart events).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session used by the library should carry.  Time stamps in the
# clinical tables carry no zone; pinning the session zone keeps any LTZ value
# that a caller mixes in from shifting with the machine's zone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None,
    app_name: str = "cohortkit",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults applied.

    On a cluster, leave ``master`` unset so that spark-submit decides.  Set
    ``shuffle_partitions`` so that one shuffle partition holds roughly
    100-200 MB of the largest shuffled table (chart events).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream progress and written extracts.

    This is ``spark.checkpoint.dir``, which must name storage that every executor can
    reach.  A session with a local master may leave it unset and gets a fresh
    temporary folder; on a cluster that is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-"))
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work folder for one run of one job."""
    return os.path.join(work_dir(spark), "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")
