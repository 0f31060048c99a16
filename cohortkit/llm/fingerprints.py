"""Document fingerprints: one-permutation MinHash over five-word shingles.

Every shingle is hashed once.  The hash's leading bits choose one of 128 bins and
each bin keeps its smallest hash.  A bin that stays empty borrows from the first
filled bin on a probe path of its own, the same path for every document, so that
borrowed values agree as often as the documents do.  Of each bin only the eight
lowest bits are stored, as two hexadecimal digits.  Unrelated bins agree in those
bits once in 256 times; the likeness is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import block_count, documents, let, words_of

BINS = 128
BITS = 8
SHINGLE = 5
_BIN_SHIFT = 57
_REST = (1 << _BIN_SHIFT) - 1


def shingle_hashes(words: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one shingle, even an empty one."""

    def runs(w: Column) -> Column:
        return F.transform(
            F.slice(w, F.lit(1), F.size(w) - (SHINGLE - 1)),
            lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, SHINGLE))),
        )

    return let(words, lambda w: F.when(F.size(w) <= SHINGLE, F.array(F.xxhash64(w))).otherwise(runs(w)))


def fingerprint_bins(text: Column) -> Column:
    """One small number per bin.  NULL counts as an empty text; equal texts agree."""
    # The largest hash of each bin stands for "empty" and makes every bin appear once.
    empty = F.array(*(F.lit((b << _BIN_SHIFT) | _REST) for b in range(-BINS // 2, BINS // 2)))

    def smallest(hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda h, i: (i == 0) | (F.shiftright(h, _BIN_SHIFT) != F.shiftright(F.get(hashes, i - 1), _BIN_SHIFT)),
        )

    def low_bits(h: Column) -> Column:
        return F.when(h.bitwiseAND(F.lit(_REST)) != _REST, h.bitwiseAND(F.lit((1 << BITS) - 1)).cast("short"))

    def densified(bins: Column) -> Column:
        # Odd steps visit all bins, so a filled one is always found.
        def borrow(value: Column, i: Column) -> Column:
            step = F.pmod(F.xxhash64(i), F.lit(BINS // 2)).cast("int") * 2 + 1
            probes = let(
                step, lambda s: F.coalesce(*(F.get(bins, F.pmod(i + s * t, F.lit(BINS))) for t in range(1, BINS)))
            )
            return F.when(value.isNotNull(), value).otherwise(probes)

        return F.transform(bins, borrow)

    ordered = F.sort_array(F.concat(shingle_hashes(words_of(text)), empty))
    return let(F.transform(let(ordered, smallest), low_bits), densified)


def packed(bins: Column) -> Column:
    """The fingerprint as text, two hexadecimal digits per bin."""
    digits = F.array(*(F.lit(f"{b:02x}") for b in range(1 << BITS)))
    return F.array_join(F.transform(bins, lambda b: F.get(digits, b)), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) from the bins of two documents."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(BINS))
    chance = 1 / 2**BITS
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def with_next(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``df`` plus ``next``: ``fields`` of the row with the next smaller key, at the end the first row's.

    The keys are cut into ranges at keys that occur, and the row at each cut is also
    sent to the range above it, so no task needs all rows.  A NULL key comes last; rows
    with equal keys follow one another in the order of their fields.
    """
    last = F.coalesce(F.col(key), F.lit(-(2**63)))
    size, top = df.agg(F.count(F.lit(1)), F.max(last)).first()
    n = block_count(size)
    at = F.array(*(F.lit(i / n) for i in range(1, n))) if n > 1 else F.array(F.lit(0.5))
    cuts = sorted(set(df.agg(F.percentile_approx(last, at, 20 * n + 10_000)).first()[0] or []))
    bounds = F.array(*(F.lit(c).cast("long") for c in cuts)) if cuts else F.array().cast("array<long>")

    home = F.size(F.filter(bounds, lambda c: c < last))
    copies = F.array(
        F.struct(home.alias("range"), F.lit(0).alias("guest")),
        F.when(F.array_contains(bounds, last), F.struct((home + 1).alias("range"), F.lit(1).alias("guest"))),
        F.when(last == F.lit(top), F.struct(F.lit(0).alias("range"), F.lit(2).alias("guest"))),
    )
    placed = df.select(
        F.struct("*").alias("row"), last.alias("key"), F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("at")
    ).select("row", "key", "at.*")
    follows = Window.partitionBy("range").orderBy(
        (F.col("guest") == 2).asc(), F.col("key").desc(), *(F.col("row")[f] for f in fields)
    )
    following = F.lead(F.struct(*(F.col("row")[f].alias(f) for f in fields))).over(follows)
    return placed.withColumn("next", following).where("guest = 0").select("row.*", "next")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness.

    A third of each text is replaced by the start of its neighbour: the likeness to
    that copy shows how the fingerprint answers to a known edit, and the likeness to
    the neighbour itself what it says of unrelated texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, folder).select("doc_id", text.alias("text"))
    docs = docs.withColumn("bins", fingerprint_bins(F.col("text")))
    pairs = with_next(docs, "doc_id", ["text", "bins"])
    length = F.char_length("text")
    replaced = F.floor(length / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), length - replaced), F.substr("next.text", F.lit(1), replaced))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_bins", fingerprint_bins(F.col("edited")))
    return pairs.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        packed(F.col("bins")).alias("fingerprint"),
        packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next.bins")).alias("near_next"),
    )
