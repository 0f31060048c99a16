"""Groups of near-duplicate documents by order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it has
occurred before.  A sketch samples the four labelled shingles with the smallest hashes and keeps
them in text order, so it agrees when two texts share content in the same order.  Texts
that agree in one of twenty sketches are candidates; at similarity 0.8 fewer than one
pair in 10,000 agrees in none.  For texts of few shingles that would not hold, so these
are also candidates if they share one of their first few shingles by hash, as all like
texts of that length do.

Equal texts are one text with several documents.  Within a bucket of texts that share a
sketch, all are compared with one leader, the text that shares its sketches with most
others: of many edited copies that is the original.  Those that are not like it are
mostly different texts around one common passage.  Where links leave a bucket in several
groups, its members part into new buckets by the rarest fifth of their shingles: like
texts always share one of these, texts around a common passage seldom do.  They choose
leaders there, sixteen times as many each time, and a bucket is done when all that are
left in it are in one group.  So texts already linked are not compared again, every link
between two groups is looked for, and no bucket is held in one task.  Accepted links are
joined into groups by alternating stars.

Hundreds of copies with so many edits that no two are alike share all their common
shingles.  They are told apart without their texts: when the first shingle that two texts
share comes late in the order from rare to common, too few are left for similarity 0.8.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortkit.llm.common import documents, saved

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 20
SAMPLED = 4
#: Texts with up to so many shingles are also found by shared shingles; from 20 on, sketches suffice.
FEW_SHINGLES = 25
#: Shingles are counted in so many classes to tell rare ones from common ones.
SHINGLE_CLASSES = 1 << 20
_SEEDS = np.random.default_rng(12).integers(0, 2**63, (SKETCHES, 1), np.uint64)


class WordHashes(dict):
    """64-bit hash per word, kept until there are many.

    Most distinct words occur once, so a larger table takes memory and saves no time.
    """

    def __missing__(self, word: str) -> int:
        if len(self) >= 100_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found

    def shingles(self, text: str | None) -> np.ndarray:
        """Hashes of the five-word shingles in order; a shorter text is one shingle."""
        words = np.array([self[w] for w in (text or "").split()], np.uint64)
        size = min(SHINGLE, len(words))
        out = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k]
        return out


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Shingle hashes mixed with the number of earlier occurrences."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if new.all():
        return shingles
    at = np.arange(len(ranked))
    earlier = np.empty(len(ranked), np.uint64)
    earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return shingles + earlier * np.uint64(0xD6E8FEB86659FD93)


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """Per hash function, the sampled labelled shingles in text order, as one hash."""
    items = labelled(shingles)
    rank = (items ^ _SEEDS) * np.uint64(0xC2B2AE3D27D4EB4F)
    rank ^= rank >> np.uint64(32)
    rank *= np.uint64(0x9E3779B97F4A7C15)
    if len(items) > SAMPLED:
        chosen = np.sort(np.argpartition(rank, SAMPLED, axis=1)[:, :SAMPLED], axis=1)
    else:
        chosen = np.tile(np.arange(len(items)), (SKETCHES, 1))
    out = np.zeros(SKETCHES, np.uint64)
    for k in range(chosen.shape[1]):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + items[chosen[:, k]]
    return out.view(np.int64)


def _shared_part(n: int, least: float = SIMILARITY) -> int:
    """How many of ``n`` shingles, first in any common order, hold one that every like text has."""
    return n - ceil(least * n - 1e-9) + 1


def candidate_buckets(shingles: np.ndarray) -> np.ndarray:
    """The buckets in which a text looks for like ones."""
    found = order_sketches(shingles) ^ np.arange(SKETCHES) * 0x5851F42D4C957F2D
    if len(shingles) > FEW_SHINGLES:
        return found
    first = np.sort(labelled(shingles) * np.uint64(0x9E3779B97F4A7C15))[: _shared_part(len(shingles))]
    return np.r_[found, first.view(np.int64)]


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles matched in order over all shingles of both texts; 0 where it is below ``least``.

    The alignment stays in the band that such a similarity allows.  Its columns are
    the bits of one number (a zero is a matched column), updated once per shingle.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - short :][::-1] != b[len(b) - short :][::-1])
    tail = int(differ[0]) if len(differ) else short
    a, b = a[: len(a) - tail].tolist(), b[: len(b) - tail].tolist()
    matched = head + tail

    places: dict[int, list[int]] = {}
    for i, x in enumerate(a):
        places.setdefault(x, []).append(i)
    band = int((1 - least) / (1 + least) * total) + 2
    width = 2 * band + 1
    full = (1 << width) - 1
    columns, low = full, 0
    for j, x in enumerate(b):
        if j > band:
            matched += not columns & 1
            columns = columns >> 1 | 1 << width - 1
            low += 1
        at = places.get(x)
        if at:
            hits = 0
            for i in at[bisect_left(at, low) :]:
                if i >= low + width:
                    break
                hits |= 1 << i - low
            step = columns & hits
            columns = (columns + step | columns - step) & full
    matched += width - columns.bit_count()
    similarity = matched / (total - matched)
    return similarity if similarity >= least else 0.0


def _sketch(texts: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            found = [candidate_buckets(words.shingles(t)) for t in batch.column(1).to_pylist()]
            buckets = np.concatenate(found) if found else np.zeros(0, np.int64)
            nodes = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(buckets)], names=["node", "bucket"])

    return texts.select("node", "text").mapInArrow(sketch, "node long, bucket long")


def rarest_shingles(
    shingles: np.ndarray, counts: np.ndarray, least: float = SIMILARITY
) -> tuple[np.ndarray, np.ndarray]:
    """The labelled shingles of which two texts of similarity ``least`` share at least one.

    With each comes how many shingles are left from there on in the order.

    Such texts have at least that part of their shingles in common.  So when all are
    put in one order, here from rare to common, they also meet in what comes first.
    Shingles that are alone in their class occur in no other text and are left out.
    """
    items = labelled(shingles)
    seen = counts[items & np.uint64(SHINGLE_CLASSES - 1)]
    first = np.lexsort((items, seen))[: _shared_part(len(items), least)]
    shared = np.flatnonzero(seen[first] > 1)
    return items[first][shared].view(np.int64), len(items) - shared


def may_be_alike(size_a, left_a, size_b, left_b, least: float = SIMILARITY):
    """Whether two texts can reach ``least`` if a shingle they share is the first shared one.

    ``size`` counts a text's shingles and ``left`` those from the shared one on; no more
    than the smaller ``left`` can be in common.  Like texts pass at their first shared
    shingle.  Works on numbers and on columns.
    """
    needed = least * (size_a + size_b) - 1e-6
    return ((1 + least) * left_a >= needed) & ((1 + least) * left_b >= needed)


def _rare_buckets(texts: DataFrame) -> DataFrame:
    """``bucket``, ``node``, ``size`` and ``rest`` for the rarest shingles of each text.

    ``size`` is the number of the text's shingles, ``rest`` those from this one on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = WordHashes(), np.zeros(SHINGLE_CLASSES, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(total, labelled(words.shingles(text)) & np.uint64(SHINGLE_CLASSES - 1), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["class", "n"])

    counted = texts.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    rows = counted.where("n > 1").toArrow()  # as columns; a million row objects would fill the driver
    counts = np.ones(SHINGLE_CLASSES, np.int64)
    counts[rows["class"].to_numpy()] = rows["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            read = [words.shingles(t) for t in batch.column(1).to_pylist()]
            chosen = [rarest_shingles(s, shared.value) for s in read]
            times = [len(c) for c, _ in chosen]
            none = np.zeros(0, np.int64)
            columns = (
                np.concatenate([none, *(c for c, _ in chosen)]),
                np.repeat(batch.column(0).to_numpy(), times),
                np.repeat(np.array([len(s) for s in read], np.int64), times),
                np.concatenate([none, *(rest for _, rest in chosen)]),
            )
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "node", "size", "rest"])

    return texts.select("node", "text").mapInArrow(choose, "bucket long, node long, size long, rest long")


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    words = WordHashes()
    return pd.Series([aligned_similarity(words.shingles(x), words.shingles(y)) for x, y in zip(a, b)], dtype=float)


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``grp``, the smallest node it is linked to, for the links ``a``-``b``.

    Alternating stars: every node hands its larger neighbours to its smallest one, then
    its smaller neighbours.  Only minima are aggregated, so a hub's links stay spread out.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        )
        edges = saved(small.select("e.*").where("a > b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("grp"))
        state = now


def _still_apart(rest: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets whose texts are in several groups, with the group of each (``grp``).

    Rows that can't be like even the shortest text of their bucket go as well.
    """
    placed = rest.join(groups, "node", "left").withColumn("grp", F.coalesce("grp", "node"))
    several = placed.groupBy("bucket").agg(
        F.min("grp").alias("low"), F.max("grp").alias("high"), F.min("size").alias("shortest")
    )
    several = saved(several.where("low < high").select("bucket", "shortest"), "open-buckets")
    able = may_be_alike(F.col("size"), F.col("rest"), F.col("shortest"), F.col("rest"))
    return placed.join(several, "bucket").where(able).drop("shortest")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``group_id`` per document: the smallest key among its near duplicates.

    A document without any is its own group.  NULL texts count as empty, and equal
    texts are duplicates whatever their length.  A document without a key belongs to its
    group too; where no other has a key, the group has a number over 2^62 made from the text.
    """
    words = F.coalesce(F.col(text), F.lit(""))
    made_up = F.shiftrightunsigned(F.xxhash64(words), 2).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(
        F.coalesce(F.col(key).cast("long"), made_up).alias("key"), F.col(key).isNull().alias("unkeyed"), words.alias("text")
    )
    named = rows.select("key", "unkeyed", F.xxhash64("text").alias("h1"), F.crc32(F.encode("text", "UTF-8")).alias("h2"))
    named = saved(named, "text-digests")
    first = saved(named.groupBy("h1", "h2").agg(F.min("key").alias("node")), "distinct-texts")
    texts = rows.select(F.col("key").alias("node"), "text")

    # Lists of keys and buckets are stored before they pick rows from larger tables: Spark then
    # knows their size, and needn't move the larger table where the list is small.
    repeated = not named.groupBy("key").count().where("count > 1").isEmpty()
    sketched = _sketch(texts).join(first.select("node"), "node", "left_semi")
    sketched = saved(sketched.distinct() if repeated else sketched, "sketches")
    sizes = saved(sketched.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-buckets")
    shared = saved(sketched.join(sizes, "bucket"), "shared-sketches")
    weight = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    # Sketches tell nothing of places in a text: with sizes of zero, every pair may be alike.
    unplaced = F.lit(0).cast("long")
    first_buckets = shared.join(weight, "node").select(
        "bucket", "node", "weight", unplaced.alias("size"), unplaced.alias("rest"), F.col("node").alias("grp")
    )
    left = saved(first_buckets, "buckets")
    tried = docs.sparkSession.createDataFrame([], "a long, b long")
    groups = docs.sparkSession.createDataFrame([], "node long, grp long")
    narrowed, n_leaders = False, 1
    while not left.isEmpty():
        # Only texts that still have something to be compared with travel on.
        open_texts = texts.join(saved(left.select("node").distinct(), "open-nodes"), "node", "left_semi")
        texts = saved(open_texts.dropDuplicates(["node"]) if repeated else open_texts, "open-texts")
        repeated = False
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("weight"), "node"))
        leaders = left.withColumn("place", rank).where(F.col("place") <= n_leaders)
        leaders = leaders.select(
            "bucket", F.col("node").alias("leader"), F.col("weight").alias("top"), F.col("grp").alias("led"),
            F.col("size").alias("top_size"), F.col("rest").alias("top_rest"),
        )
        after = (F.col("weight") < F.col("top")) | ((F.col("weight") == F.col("top")) & (F.col("node") > F.col("leader")))
        able = may_be_alike(F.col("size"), F.col("rest"), F.col("top_size"), F.col("top_rest"))
        asked = left.join(leaders, "bucket").where(after & (F.col("grp") != F.col("led")) & able)
        pairs = asked.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
        new = saved(pairs.join(tried, ["a", "b"], "left_anti"), "candidates")
        led = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")).join(new.select("b").distinct(), "b", "left_semi")
        compared = new.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(led, "b")
        found = saved(compared.select("a", "b", _similarity("text_a", "text_b").alias("similar")), "compared")
        tried = tried.unionByName(found.select("a", "b"))
        links = found.where("similar > 0").select("a", "b")
        if not links.isEmpty():
            # Earlier links are in the groups already: each text is linked to the smallest of its group.
            groups = connected_groups(links.unionByName(groups.select(F.col("node").alias("a"), F.col("grp").alias("b"))))
        if narrowed:
            left = left.join(leaders.select("bucket", F.col("leader").alias("node")), ["bucket", "node"], "left_anti")
        else:
            mixed = saved(_still_apart(left.drop("grp"), groups).select("node").distinct(), "open-nodes")
            rare = saved(_rare_buckets(texts.join(mixed, "node", "left_semi")), "rare-shingles")
            left, narrowed = rare.join(weight, "node"), True
        left = left.select("bucket", "node", "weight", "size", "rest")
        left, n_leaders = saved(_still_apart(left, groups), "buckets"), 16 * n_leaders

    group_id = F.coalesce("grp", "node")
    return named.join(first, ["h1", "h2"]).join(groups, "node", "left").select(
        F.when(~F.col("unkeyed"), F.col("key")).alias(key), group_id.alias("group_id")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its group of near duplicates."""
    return near_duplicate_groups(documents(spark, folder))
