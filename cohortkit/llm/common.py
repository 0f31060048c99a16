"""Small building blocks shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.session import run_folder

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD_BREAK = r"[ \t-\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text in order; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WORD_BREAK)
    )


#: For `bytes.translate`: ASCII letters in lower case, digits and all bytes beyond ASCII
#: as they are, and everything else a space.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a UTF-8 text; only A-Z change case."""
    return (text or b"").translate(_TERM_BYTES).split()


def items_in_blocks(items: DataFrame, most_bytes: int = 32_000_000) -> Iterator[dict[object, list[list[bytes]]]]:
    """Blocks of items, each as item id to the terms of its texts, for indexes that every task gets.

    Rows that share an ``item_id`` are one item.  A block holds at most ``most_bytes``
    of text, or one item, so what is sent to the tasks at once doesn't grow with the table.
    """
    block, size = {}, 0
    rows = items.select("item_id", F.col("text").cast("binary").alias("text")).orderBy("item_id")
    for item, text in rows.toLocalIterator():
        if size + len(text or b"") > most_bytes and block and item not in block:
            yield block
            block, size = {}, 0
        block.setdefault(item, []).append(terms_of(text))
        size += len(text or b"")
    if block:
        yield block


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later jobs then read the same rows even when executors are lost, and Spark
    knows the table's real size when it chooses joins.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def block_count(rows: int) -> int:
    """Into how many blocks to cut a table so that no block outgrows one task."""
    return max(min(4096, 1 + rows // 500), rows // 1_000_000)


def running_sum(
    df: DataFrame, group: str, order: str, tie: list[str], value: Column, blocks: int, name: str
) -> DataFrame:
    """Sum of ``value`` over the rows of the same group that come earlier in the order.

    ``order`` holds 64-bit hashes.  Each group is cut into ``blocks`` ranges of the
    hash; sums within a range are added to the totals of the ranges before it, so a
    group of any size is spread over many tasks.
    """
    block, amount, before = f"{name}_block", f"{name}_value", f"{name}_before"
    placed = df.withColumn(
        block, F.floor((F.col(order) / F.lit(2.0**64) + 0.5) * blocks).cast("int")
    ).withColumn(amount, value.cast("long"))
    earlier = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(group, block).agg(F.sum(amount).alias(before))
    totals = totals.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = Window.partitionBy(group, block).orderBy(order, *tie).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return (
        summed.join(totals, [group, block])
        .withColumn(name, F.col(name) + F.col(before))
        .drop(block, amount, before)
    )
