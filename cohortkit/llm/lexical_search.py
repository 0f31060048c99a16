"""The best documents for each of many items, with the search turned round.

Instead of looking up items in an index of all documents, an index of the items' terms
goes to every task and the documents' term counts stream through it.  Each task keeps a
heap of the best documents per item; the heaps are merged in the end.  Documents are
thus never sorted, joined or indexed, however many there are.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, items_in_blocks, saved, terms_of

BEST = 10
#: How many scores (documents times items) are held at once.
_SCORES = 1_000_000
#: How many tasks' heaps are merged at a time.
_MERGED = 1000


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, number of terms, and count of each term that has a number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1).to_pylist():
                found = terms_of(text)
                known = Counter([numbers[t] for t in found if t in numbers])
                lengths.append(len(found))
                terms.append(list(known))
                counts.append(list(known.values()))
            columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n", "terms", "counts"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return source.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class _Heaps:
    """The best documents per item so far: highest score first, then smallest id, missing ids last."""

    def __init__(self, items: int, best: int):
        self.best = best
        self.heaps: list[list[tuple[int, float]]] = [[] for _ in range(items)]
        self.least = np.ones(items, np.int64)

    def offer(self, scores: np.ndarray, ids: list[int | None]) -> None:
        """Scores of some documents (rows) for all items (columns)."""
        if len(scores) > self.best:
            enough = np.partition(scores, -self.best, axis=0)[-self.best]
            good = scores >= np.maximum(self.least, enough)
        else:
            good = scores >= self.least
        for row, item in zip(*(a.tolist() for a in np.nonzero(good))):
            heap = self.heaps[item]
            entry = (int(scores[row, item]), -math.inf if ids[row] is None else -ids[row])
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.best:
                self.least[item] = heap[0][0]

    def rows(self) -> list[tuple[int, int | None, int]]:
        return [(i, None if d == -math.inf else -d, score) for i, heap in enumerate(self.heaps) for score, d in heap]


def _search_block(docs: DataFrame, items: dict[object, list[list[bytes]]], best: int) -> DataFrame:
    """Best documents per item number, for items whose index fits every task."""
    numbers: dict[bytes, int] = {}
    holders: list[list[int]] = []
    for item, texts in enumerate(items.values()):
        for term in dict.fromkeys(t for text in texts for t in text):
            if term not in numbers:
                numbers[term] = len(holders)
                holders.append([])
            holders[numbers[term]].append(item)
    counted = saved(term_counts(docs, numbers), "term-counts")
    n_docs, all_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = np.zeros(len(holders), np.int64)
    for term, df in frequency:
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    n_holders = np.array([len(h) for h in holders], np.int64)
    starts = np.append(0, np.cumsum(n_holders))
    item_of = np.array([i for h in holders for i in h], np.int64)
    n_items = len(items)
    at_once = max(1, _SCORES // max(1, n_items))

    def score(part: pa.RecordBatch) -> np.ndarray:
        terms, counts = (part.column(i).flatten().to_numpy() for i in (2, 3))
        doc = np.repeat(np.arange(len(part)), np.diff(part.column(2).offsets.to_numpy()))
        m = np.array([10 + 90 * n * n_docs // all_terms for n in part.column(1).to_pylist()], np.int64)
        value = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * m[doc]))
        # Each count meets every item that holds its term.
        fan = n_holders[terms]
        row = np.repeat(np.arange(len(terms)), fan)
        holder = np.arange(len(row)) - np.repeat(np.cumsum(fan) - fan, fan) + starts[terms][row]
        scores = np.zeros(len(part) * n_items, np.int64)
        np.add.at(scores, doc[row] * n_items + item_of[holder], value[row])
        return scores.reshape(-1, n_items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = _Heaps(n_items, best)
        for batch in batches:
            for at in range(0, len(batch), at_once):
                part = batch.slice(at, at_once)
                heaps.offer(score(part), part.column(0).to_pylist())
        columns = list(zip(*heaps.rows())) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    found = counted.where("size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    some = Window.partitionBy("item", "tasks").orderBy(*order)
    merged = found.withColumn("tasks", F.floor(F.spark_partition_id() / _MERGED)).withColumn("rank", F.row_number().over(some))
    every = Window.partitionBy("item").orderBy(*order)
    return merged.where(F.col("rank") <= best).withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= best)


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """Per item its ``best`` documents with a score above 0: item_id, rank, doc_id, score.

    A term scores more the rarer it is among the documents and the more often it occurs in
    a document, longer documents counting less.  Rows that share an ``item_id`` are one
    item; texts that are NULL or empty have no terms, and items without a match no rows.
    Repeated documents are ranked each; equal scores go by ``doc_id``, missing ids last.
    Other columns of either table are ignored.

    The items' index is sent to every task.  It is built from at most 32 MB of items; with
    more items, the documents are read again for each further block of them.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType
    out = None
    for block in items_in_blocks(items):
        names = spark.createDataFrame([(i, item) for i, item in enumerate(block)], f"item long, item_id {id_type.simpleString()}")
        found = _search_block(docs, block, best).join(names, "item").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id long, score long")
    return out


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of a folder for each benchmark item."""
    return best_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
