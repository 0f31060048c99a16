"""A uniform shuffle of all rows into shards of exact size.

The rows lie in blocks.  How many rows each block sends to each shard is drawn
first: with block sizes as row sums and shard sizes as column sums, the matrix of
a uniformly random assignment follows the multivariate hypergeometric law.  Each
block then permutes its rows and deals them out by its row of the matrix, and each
shard permutes what it received.  Every order of all rows is equally likely, and
shard sizes differ by one row at most.

Only the matrix, blocks times shards, is made in the driver program.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import block_count, documents, running_sum, saved

SHARDS = 24
SEED = 20_240


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken without replacement are good, for any sizes.

    Exact rejection for log-concave laws: a flat middle with exponential tails,
    scaled by the probability of the mode, lies above every such law.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    def log_mass(k: int) -> float:
        return log_choose(good, k) + log_choose(bad, drawn - k)

    mode = min(high, max(low, (good + 1) * (drawn + 1) // (good + bad + 2)))
    top = log_mass(mode)
    peak = math.exp(top - log_choose(good + bad, drawn))
    width = 1 + peak / 2
    while True:
        if rng.random() * (1 + width) <= width:
            y = rng.random() * width / peak
        else:
            y = (width - math.log(1 - rng.random())) / peak
        k = mode + rng.choice((-1, 1)) * round(y)
        if low <= k <= high and rng.random() * min(1.0, math.exp(width - peak * y)) <= math.exp(log_mass(k) - top):
            return k


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; the sums are the given sizes."""
    rng = random.Random(seed)
    free = list(shards)
    matrix = []
    for size in blocks:
        row, left, others = [], size, sum(free)
        for shard, room in enumerate(free):
            others -= room
            sent = hypergeometric(rng, room, others, left)
            row.append(sent)
            left -= sent
            free[shard] -= sent
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, n_shards: int, key: list[str], seed: int = SEED) -> DataFrame:
    """``docs`` plus ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``key`` names columns that tell rows apart; the result depends on them, the
    number of rows and the seed only.  Rows equal in the key are spread like any
    others.  NULLs are allowed everywhere.  The table is read more than once, so pass
    a stored one.  Existing columns named ``shard`` and ``slot`` are replaced.
    """
    spark = docs.sparkSession
    total = docs.count()
    n_blocks = block_count(total)
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("row"))
    names = [F.col("row")[c] for c in key]
    rows = rows.select(
        "row",
        F.pmod(F.xxhash64(F.lit(seed), *names), F.lit(n_blocks)).cast("int").alias("block"),
        F.xxhash64(F.lit(seed + 1), *names).alias("first"),
        F.xxhash64(F.lit(seed + 2), *names).alias("second"),
    )
    sizes = {r["block"]: r["count"] for r in rows.groupBy("block").count().collect()}
    shards = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    matrix = communication_matrix([sizes.get(b, 0) for b in range(n_blocks)], shards, seed)
    bounds = [(b, [sum(row[: s + 1]) for s in range(n_shards - 1)]) for b, row in enumerate(matrix)]
    dealt = spark.createDataFrame(bounds, "block int, bounds array<long>")

    place = F.row_number().over(Window.partitionBy("block").orderBy("first", "second"))
    sent = (
        rows.withColumn("place", place)
        .join(dealt, "block")
        .withColumn("shard", F.size(F.filter("bounds", lambda b: b < F.col("place"))))
        .select("row", "shard", "second", F.xxhash64("second", "place").alias("tie"))
    )
    placed = running_sum(sent, "shard", "second", ["tie"], F.lit(1), 1 + n_blocks // n_shards, "slot")
    return placed.select("row.*", "shard", "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum to verify copies."""
    text = F.coalesce(F.col("text"), F.lit(""))
    listed = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    out = shuffle_into_shards(saved(listed, "shard-input"), SHARDS, ["doc_id", "text_crc32"])
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
