"""Benchmark text inside training documents, found with suffix arrays of the documents.

Each task joins some documents into a shard of numbered words and sorts the shard's
suffixes.  Every suffix of every benchmark item is then looked up by binary search.  Only
the first ten words of a suffix decide whether it counts as found, so no more are sorted;
hits that follow one another in both texts are joined into the longest match and its place.

The items' words go to every task, the documents never move, and a shard bounds the
memory of a task however long the table is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, items_in_blocks, terms_of

WINDOW = 10
#: Words of documents that are sorted together; a longer document is a shard of its own.
SHARD_WORDS = 2_000_000
#: How many pairs of equal places in documents and items are compared at once.
_PAIRS = 4_000_000

LEAKS = "struct<n_words:bigint,hits:array<struct<start:int,words:int>>,matches:array<struct<item_id:string,start:int,words:int>>>"
_RUN = pa.struct([("start", pa.int32()), ("words", pa.int32())])
_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("words", pa.int32())])
_LEAKS = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_RUN)), ("matches", pa.list_(_MATCH))])


class Suffixes:
    """Number sequences packed into 64-bit keys, so that a suffix's first words compare as few numbers."""

    def __init__(self, words: int, window: int):
        self.bits = max(1, words.bit_length())
        self.per_key = 63 // self.bits
        self.window = window

    def keys(self, text: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """Keys of the first ``window`` numbers from each place on; ``text`` ends with ``window`` zeros."""
        keys = []
        for first in range(0, self.window, self.per_key):
            key = np.zeros(len(at), np.int64)
            for k in range(first, first + self.per_key):
                key <<= self.bits
                if k < self.window:
                    key |= text[at + k]
            keys.append(key)
        return keys

    def ends(self, keys: list[np.ndarray], lengths: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Smallest and largest keys of the suffixes that start with the first ``lengths`` numbers."""
        low, high = [], []
        for i, key in enumerate(keys):
            free = self.bits * np.clip((i + 1) * self.per_key - lengths, 0, self.per_key)
            rest = (np.int64(1) << free) - 1
            low.append(key & ~rest)
            high.append(key | rest)
        return low, high


def _bisect(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """For each wanted value its place in the sorted ``values[low:high]``, before or after equal ones."""
    low, high = low.copy(), high.copy()
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        found = values[middle]
        right = found <= wanted[todo] if after else found < wanted[todo]
        low[todo[right]] = middle[right] + 1
        high[todo[~right]] = middle[~right]
        todo = todo[low[todo] < high[todo]]
    return low


class Items:
    """All benchmark suffixes that can be found: ten words, or the whole of a shorter item."""

    def __init__(self, items: dict[object, list[list[bytes]]], window: int = WINDOW):
        self.window = window
        self.names = ["" if item is None else str(item) for item in items]
        self.numbers: dict[bytes, int] = {}
        text, at, lengths, self.owner = [], [], [], []
        for i, words in ((i, words) for i, texts in enumerate(items.values()) for words in texts if words):
            n = min(window, len(words))
            at += range(len(text), len(text) + len(words) - n + 1)
            lengths += [n] * (len(words) - n + 1)
            text += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words] + [0]
            self.owner += [i] * (len(words) + 1)
        self.order = Suffixes(len(self.numbers), window)
        self.shortest = min(lengths, default=window)
        places, lengths = np.array(at, np.int64), np.array(lengths, np.int64)
        keys = self.order.keys(np.array(text + [0] * window, np.int64), places)
        low, high = self.order.ends(keys, lengths)
        # Equal windows are looked up once; `places` from `starts` on are where the items have them.
        distinct = np.unique(np.array([*low, lengths]), axis=1, return_index=True, return_inverse=True)[1:]
        first, same = distinct[0], distinct[1].reshape(-1)
        self.low, self.high, self.lengths = [k[first] for k in low], [k[first] for k in high], lengths[first]
        self.places = places[np.argsort(same, kind="stable")]
        self.times = np.bincount(same, minlength=len(first))
        self.starts = np.cumsum(self.times) - self.times
        self.owner = np.array(self.owner, np.int64)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of a shard where a window starts, and that window's number."""
        # Places with enough known words in a row; the others start no window.
        unknown = np.flatnonzero(text == 0)
        places = np.flatnonzero(text)
        places = places[unknown[np.searchsorted(unknown, places)] - places >= self.shortest]
        keys = self.order.keys(text, places)
        suffixes = np.lexsort(keys[::-1])
        left = np.zeros(len(self.lengths), np.int64)
        right = np.full(len(self.lengths), len(suffixes), np.int64)
        for key, low, high in zip(keys, self.low, self.high):
            key = key[suffixes]
            left, right = _bisect(key, low, left, right, False), _bisect(key, high, left, right, True)
        times = np.maximum(right - left, 0)
        window = np.repeat(np.arange(len(times)), times)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times)
        return places[suffixes[left[window] + nth]], window

    def longest(self, at: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, start and words of every unbroken match, from its windows' places and numbers."""
        times = self.times[window]
        here = np.repeat(at, times)
        nth = np.arange(len(here)) - np.repeat(np.cumsum(times) - times, times)
        there = self.places[np.repeat(self.starts[window], times) + nth]
        lengths = np.repeat(self.lengths[window], times)
        # Windows of one match keep the same distance between both texts.
        order = np.lexsort((here, there - here))
        here, there, lengths = here[order], there[order], lengths[order]
        opens = np.ones(len(here), bool)
        opens[1:] = (np.diff(there - here) != 0) | (np.diff(here) != 1)
        first = np.flatnonzero(opens)
        joined = np.diff(np.append(first, len(here)))
        return self.owner[there[first]], here[first], joined - 1 + lengths[first]


def _spans(covered: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Joined runs of (start, end) pairs that touch or overlap."""
    runs: list[list[int]] = []
    for start, end in sorted(covered):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [{"start": a, "words": b - a} for a, b in runs]


def _leaks_of(texts: list[list[bytes]], items: Items) -> list[tuple[list[dict], list[dict]]]:
    """Hit runs and longest matches of some documents, given as their words."""
    known = items.numbers
    ids: list[int] = []
    starts = []
    for words in texts:
        starts.append(len(ids))
        ids += [known[w] if w in known else 0 for w in words]
        ids.append(0)
    at, window = items.find(np.array(ids + [0] * items.window, np.int64))
    results: list[tuple[list[dict], list[dict]]] = [([], [])] * len(texts)
    order = np.argsort(at, kind="stable")
    at, window = at[order], window[order]
    doc = np.searchsorted(starts, at, side="right") - 1
    docs, first = np.unique(doc, return_index=True)
    ends = np.append(first[1:], len(at))
    pairs = np.append(0, np.cumsum(items.times[window]))
    a = 0
    while a < len(docs):
        b = max(a + 1, int(np.searchsorted(pairs[ends], pairs[first[a]] + _PAIRS, side="right")))
        part = slice(first[a], ends[b - 1])
        item, start, words = items.longest(at[part], window[part])
        best: dict[int, dict[int, tuple[int, int]]] = {}
        of_doc = np.searchsorted(starts, start, side="right") - 1
        for d, i, s, n in zip(of_doc.tolist(), item.tolist(), start.tolist(), words.tolist()):
            held = best.setdefault(d, {})
            held[i] = max(held.get(i, (0, 0)), (n, starts[d] - s))
        for k in range(a, b):
            d, mine = int(docs[k]), slice(first[k], ends[k])
            begin = at[mine] - starts[d]
            covered = list(zip(begin.tolist(), (begin + items.lengths[window[mine]]).tolist()))
            matches = [{"item_id": items.names[i], "start": -s, "words": n} for i, (n, s) in best[d].items()]
            results[d] = (_spans(covered), matches)
        a = b
    return results


def _merged(old: dict | None, new: tuple[list[dict], list[dict]], n_words: int) -> dict:
    """Leaks found in one block of items, joined with those of the blocks before it."""
    hits, matches = new
    if old:
        runs = [(r["start"], r["start"] + r["words"]) for r in (*old["hits"], *hits)]
        hits, matches = _spans(runs), old["matches"] + matches
    return {"n_words": n_words, "hits": hits, "matches": matches}


def find_leaks(docs: DataFrame, items: DataFrame, column: str = "leaks") -> DataFrame:
    """``docs`` plus ``column``: where each document repeats text of the benchmark ``items``.

    It holds ``n_words``, the runs of words in ``hits`` that belong to ten consecutive words
    of an item (or to all words of a shorter one), and in ``matches`` each such item with its
    longest match.  Starts count words from 0.  Words are runs of letters, digits and
    non-ASCII characters, A-Z in lower case; NULL and empty texts have none.  Rows that share
    an ``item_id`` are one item, one without an id is named by an empty text.  Every row of
    ``docs`` is kept, repeated ones too, and an older column of that name is replaced.

    At most 32 MB of items are held in a task; with more, the documents are read through
    once for each further block of items.
    """
    found = docs.drop(column).withColumn(column, F.lit(None).cast(LEAKS))
    schema = found.schema
    at_text = docs.drop(column).columns.index("text")

    def search(block: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [terms_of(t) for t in batch.column(at_text).cast(pa.binary()).to_pylist()]
                old = batch.column(batch.num_columns - 1).to_pylist()
                leaks, shard, size = [], [], 0
                for words in texts:
                    if shard and size + len(words) > SHARD_WORDS:
                        leaks += _leaks_of(shard, block)
                        shard, size = [], 0
                    shard.append(words)
                    size += len(words)
                leaks += _leaks_of(shard, block) if shard else []
                rows = [_merged(o, new, len(words)) for o, new, words in zip(old, leaks, texts)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, _LEAKS)], names=batch.schema.names)

        return run

    blocks = 0
    for block in items_in_blocks(items):
        found = found.mapInArrow(search(Items(block)), schema)
        blocks += 1
    return found if blocks else found.mapInArrow(search(Items({})), schema)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no text of the benchmark items."""
    return find_leaks(docs, items, "__leaks").where("size(__leaks.hits) = 0").drop("__leaks")


def report_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder: words, words hit, and the benchmark items found in it."""
    docs = documents(spark, folder).select("doc_id", "text")
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", "leaks.*")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["words"])
    names = F.array_sort(F.transform("matches", lambda match: match["item_id"]))
    return leaks.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
