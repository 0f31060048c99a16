"""Removal of byte strings that an earlier document already has, by bucketed suffixes.

A suffix array of the whole corpus would list every position by the text that follows
it; equal strings of 50 bytes are neighbours there.  To find equal strings their order does
not matter, so here hashes of them are sorted, one bucket at a time, and most suffixes
never enter a bucket:

1. Long ties first.  Texts are cut where their content says so, and every run of
   cuts that spans more than a window is looked up whole.  Where a smaller document has
   the same run, all windows in it are settled.
2. Cover samples.  For the positions of a difference cover modulo 31, the 20 bytes that
   follow are looked up in all texts.  Any two equal windows have such a position at the same distance
   from their starts, so a window without a sample that occurs elsewhere is unique.
3. The suffixes that remain are sorted by a hash of their 50 bytes, bucket by bucket,
   and equal ones compare document ids.

Documents lie in parts of bounded size and each step is one exchange between parts and
buckets.  A part sends each distinct string once, in sorted order, and gets back one bit
for it.  So a string that most documents share costs a bucket one entry per part.
Strings are compared by 64-bit hashes, samples by 40 bits (a false match there only
lets one more suffix into the sort).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, saved
from cohortkit.session import run_folder

WINDOW = 50
#: A difference cover: every distance modulo 31 is a difference of two of these.
COVER, PERIOD = (1, 5, 11, 24, 25, 27), 31
SAMPLE = WINDOW - PERIOD + 1
#: One position in 32 is a cut.
CUT_BELOW = 2048
PART_BYTES = 16_000_000
CHUNK_BYTES = 100_000
NO_ID = 2**63 - 1
_NO_OWNERS = np.zeros(0, np.int64)
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: One odd number without pattern per doubling.
_FACTORS = np.array(
    [0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
    np.uint64,
)

MESSAGE = "round int, bucket int, part int, strings binary, owners binary"
REPLY = "round int, bucket int, part int, found binary"


def hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at every position (at most 63), by doubling.

    Halves are mixed before they are joined: plain sums of multiples would give equal
    hashes to many texts that differ in a few digits only.
    """
    n = max(0, len(data) - length + 1)
    power, step, offset = data.astype(np.uint64) + np.uint64(1), 1, 0
    out = np.zeros(n, np.uint64)
    for factor in _FACTORS:
        if length & step:
            out ^= out >> np.uint64(32)
            out *= _MIX
            out += power[offset : offset + n]
            offset += step
        step *= 2
        if step > length:
            break
        longer = power[: -step // 2] * factor
        longer += power[step // 2 :]
        longer ^= longer >> np.uint64(32)
        longer *= _MIX
        power = longer
    out ^= out >> np.uint64(32)
    return out * np.uint64(0x9E3779B97F4A7C15)


def _cut_marks(data: np.ndarray) -> np.ndarray:
    """Positions whose next 8 bytes have a small 16-bit hash."""
    h = data.astype(np.uint16)
    for step, factor in ((1, 40503), (2, 31153), (4, 52711)):
        if len(h) <= step:
            return np.zeros(0, np.int64)
        h = h[:-step] * np.uint16(factor) + h[step:]
    return np.flatnonzero(h * np.uint16(28411) < CUT_BELOW)


def _spans(marks: np.ndarray, width: int) -> np.ndarray:
    """Positions within ``width`` after (and with) a marked one."""
    total = np.cumsum(marks, dtype=np.int32)
    total[width:] -= total[:-width].copy()
    return total > 0


class Chunk:
    """Some whole documents of a part, end to end; positions count from the chunk's start."""

    def __init__(self, texts: list[bytes]):
        self.raw = b"".join(texts)
        self.settled: np.ndarray | None = None
        self.data = np.frombuffer(self.raw, np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.whole = np.ones(len(self.data), bool)  # windows inside one document
        for start, end in zip(self.starts.tolist(), self.ends.tolist()):
            self.whole[max(start, end - WINDOW + 1) : end] = False

    def doc(self, at: np.ndarray) -> np.ndarray:
        """The number of the document that each position lies in."""
        return np.searchsorted(self.ends, at, side="right")

    @cached_property
    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, next cut and end of each run; all windows from start to next cut lie inside."""
        marks = np.zeros(len(self.data) + 1, bool)
        marks[_cut_marks(self.data)] = True
        marks[self.starts] = marks[self.ends] = True
        cuts = np.flatnonzero(marks)
        first, after = cuts[:-1], cuts[1:]
        limit = self.ends[self.doc(first)] if len(first) else first
        end = np.minimum(cuts[np.searchsorted(cuts, np.minimum(after + WINDOW - 1, limit))], limit)
        keep = end - first >= WINDOW
        return first[keep], after[keep], end[keep]

    def run_strings(self) -> tuple[np.ndarray, np.ndarray]:
        first, _, end = self.runs
        raw, digest = memoryview(self.raw), xxhash.xxh3_64_intdigest
        return first, np.fromiter((digest(raw[a:b]) for a, b in zip(first.tolist(), end.tolist())), np.uint64, len(first))

    def settle(self, found: np.ndarray) -> None:
        """Mark the windows inside the runs that a smaller document has."""
        first, after, _ = self.runs
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, first[found], 1)
        np.add.at(change, after[found], -1)
        self.settled = (np.cumsum(change[:-1]) > 0) & self.whole

    @cached_property
    def samples(self) -> np.ndarray:
        """The cover samples that an open window relies on."""
        near = _spans(self.whole & ~self.settled, PERIOD)
        sizes = (self.ends - self.starts).tolist()
        pattern = np.resize(_IN_COVER, max(sizes, default=0))
        return np.flatnonzero(near & np.concatenate([pattern[:n] for n in sizes])).astype(np.int32)

    def suffixes(self, shared: np.ndarray) -> np.ndarray:
        """The open windows that have a shared sample."""
        marks = np.zeros(len(self.data), bool)
        marks[shared] = True
        near = _spans(marks[::-1], PERIOD)[::-1]
        return np.flatnonzero(near & self.whole & ~self.settled)


class Part:
    """The documents of one part in a fixed order, and what the steps have found so far.

    ``found[step]`` tells for each string of a finished step, in the order in which
    `walk` meets them, whether it occurs in a smaller document (samples: in another).
    """

    def __init__(self, ids: list[int], texts: list[bytes], replies: list[dict]):
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.order, self.ids = order, np.array([ids[i] for i in order], np.int64)
        self.found = {r["round"]: np.frombuffer(r["found"], np.uint8).astype(bool) for r in replies if r["bucket"] < 0}
        self.replies: dict[int, list[np.ndarray]] = {}
        for r in sorted(replies, key=lambda r: r["bucket"]):
            if r["round"] not in self.found:
                self.replies.setdefault(r["round"], []).append(np.frombuffer(r["found"], np.uint8).astype(bool))
        self.chunks, group, size, first = [], [], 0, 0
        for k, i in enumerate(order):
            group.append(texts[i])
            size += len(texts[i])
            if size >= CHUNK_BYTES or k == len(order) - 1:
                self.chunks.append((first, Chunk(group)))
                group, size, first = [], 0, k + 1

    def walk(self, step: int) -> Iterator[tuple[int, Chunk, np.ndarray, np.ndarray]]:
        """Per chunk: its first document, itself, and places and hashes of the step's strings."""
        runs = samples = 0
        for first, chunk in self.chunks:
            if step == 0:
                yield first, chunk, *chunk.run_strings()
                continue
            if chunk.settled is None:
                n = len(chunk.runs[0])
                chunk.settle(self.found[0][runs : runs + n])
                runs += n
            at, length = chunk.samples, SAMPLE
            if step == 2:
                shared = at[self.found[1][samples : samples + len(at)]]
                samples += len(at)
                at, length = chunk.suffixes(shared), WINDOW
            key = hashes(chunk.data, length)[at] if len(at) else np.zeros(0, np.uint64)
            yield first, chunk, at, key & ~np.uint64(0xFFFFFF) if step == 1 else key

    def strings(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and document, by its place in the order, of all strings of a step."""
        keys, owners, self.places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], []
        for first, chunk, at, key in self.walk(step):
            self.places.append(at)
            keys.append(key)
            owners.append((first + chunk.doc(at)).astype(np.int32))
        return np.concatenate(keys), np.concatenate(owners)

    def settle(self, step: int) -> np.ndarray:
        """Turn the buckets' answers to a step's distinct strings into ``found``."""
        keys, owners = self.strings(step)
        elsewhere = np.concatenate([np.zeros(0, bool), *self.replies.pop(step, [])])
        hit, seen = np.empty(len(keys), bool), 0
        for order, starts, copies, least, most in _distinct(keys, owners):
            found = elsewhere[seen : seen + len(starts)]
            seen += len(starts)
            if step == 1:
                hit[order] = np.repeat(found | (self.ids[most] > self.ids[least]), copies)
            else:
                hit[order] = np.repeat(found, copies) | (self.ids[owners[order]] > np.repeat(self.ids[least], copies))
        self.found[step] = hit
        return self.found[step]

    def removed(self) -> Iterator[tuple[bytes, np.ndarray]]:
        """Per document, in order: its bytes and which of them go."""
        seen = 0
        for (_, chunk), at in zip(self.chunks, self.places):
            marks = chunk.settled.copy()
            marks[at[self.found[2][seen : seen + len(at)]]] = True
            seen += len(at)
            gone = _spans(marks, WINDOW)
            for a, b in zip(chunk.starts.tolist(), chunk.ends.tolist()):
                yield chunk.raw[a:b], gone[a:b]


def _distinct(keys: np.ndarray, owners: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorting order of the keys; per distinct key its start, copies, smallest and largest owner.

    Comes in sixteen ranges of keys, one after the other, so that sorting takes little memory.
    """
    for low in range(0, 1 << 64, 1 << 60):
        order = np.flatnonzero((keys >= np.uint64(low)) & (keys <= np.uint64(low + (1 << 60) - 1)))
        if len(order):
            order = order[np.argsort(keys[order])]
            ranked, owned = keys[order], owners[order]
            starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
            copies = np.diff(np.r_[starts, len(ranked)])
            yield order, starts, copies, np.minimum.reduceat(owned, starts), np.maximum.reduceat(owned, starts)


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers with equal digits side by side, which compresses well."""
    return np.ascontiguousarray(values.astype("<u8").view("<u2").reshape(-1, 4).T).tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, "<u2").reshape(4, -1).T).view("<u8").ravel()


def _record(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """The rows as a table; memory that Arrow has freed goes back, since Python workers live on."""
    pa.default_memory_pool().release_unused()
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_I, _B = pa.int32(), pa.binary()
_MESSAGE = pa.schema([("round", _I), ("bucket", _I), ("part", _I), ("strings", _B), ("owners", _B)])
_REPLY = pa.schema([("round", _I), ("bucket", _I), ("part", _I), ("found", _B)])


def _read(texts: pa.Table, replies: pa.Table) -> Part:
    found = replies.to_pylist()
    return Part(texts["id"].to_pylist(), [t or b"" for t in texts["bytes"].to_pylist()], found)


def _ask(step: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What each part asks the buckets: its distinct strings and their smallest owners.

    What the step before found goes along, under a negative bucket number.
    """

    def ask(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(texts):
            return _record([], _MESSAGE)
        part, number, rows = _read(texts, replies), texts["part"][0].as_py(), []
        if step:
            rows.append((step - 1, -1 - number, number, part.settle(step - 1).tobytes(), b""))
        keys, owners = part.strings(step)
        if len(keys):
            found = [
                (keys[order[starts]], part.ids[least] if step != 1 else _NO_OWNERS)
                for order, starts, _, least, _ in _distinct(keys, owners)
            ]
            del keys, owners
            distinct, least = (np.concatenate(c) for c in zip(*found))
            del found
            limits = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
            edges = [0, *np.searchsorted(distinct, limits).tolist(), len(distinct)]
            for b, (lo, hi) in enumerate(zip(edges, edges[1:])):
                if lo < hi:
                    gaps = np.diff(distinct[lo:hi], prepend=np.uint64(0))
                    gaps = gaps >> np.uint64(24) if step == 1 else gaps
                    rows.append((step, b, number, _planes(gaps), b"" if step == 1 else _planes(least[lo:hi])))
        return _record(rows, _MESSAGE)

    return ask


def _answer(messages: pa.Table) -> pa.Table:
    """One suffix bucket: sort the strings of all parts and tell which occur in a smaller document."""
    rows = messages.to_pylist()
    if rows[0]["bucket"] < 0:
        return _record([(r["round"], r["bucket"], r["part"], r["strings"]) for r in rows], _REPLY)
    strings = [np.cumsum(_numbers(r.pop("strings")), dtype=np.uint64) for r in rows]
    owners = [_numbers(r.pop("owners")).view(np.int64) for r in rows]
    found = [np.empty(len(s), bool) for s in strings]
    # Each part's strings are in order, so equal ones also meet when a range is taken at a time.
    longest = max(strings, key=len)
    cuts = longest[:: len(longest) // 16 + 1][1:]
    edges = [[0, *np.searchsorted(s, cuts).tolist(), len(s)] for s in strings]
    for k in range(len(cuts) + 1):
        ranges = [slice(e[k], e[k + 1]) for e in edges]
        keys = np.concatenate([s[r] for s, r in zip(strings, ranges)])
        order = np.argsort(keys)
        ranked = keys[order]
        first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        copies = np.diff(np.r_[first, len(ranked)])
        hit = np.empty(len(keys), bool)
        if rows[0]["round"] == 1:
            hit[order] = np.repeat(copies > 1, copies)
        else:
            owned = np.concatenate([o[r] for o, r in zip(owners, ranges)])[order]
            hit[order] = owned > np.repeat(np.minimum.reduceat(owned, first), copies)
        for f, r, h in zip(found, ranges, np.split(hit, np.cumsum([r.stop - r.start for r in ranges])[:-1])):
            f[r] = h
    return _record([(r["round"], r["bucket"], r["part"], f.tobytes()) for r, f in zip(rows, found)], _REPLY)


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus ``kept_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of 50 bytes around it also starts in a document with a
    smaller ``key``.  A NULL key counts as the largest; rows with equal keys do not
    match each other.  A NULL text has no bytes.  Existing columns with these names are
    replaced.
    """
    spark = docs.sparkSession
    new = ("kept_bytes", "n_removed", "n_spans")
    carried = [c for c in docs.columns if c not in (text, *new)]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = int(4 + size // PART_BYTES)
    ident = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID))
    rows = docs.select(
        F.pmod(F.xxhash64(ident), F.lit(parts)).cast("int").alias("part"),
        ident.alias("id"),
        F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in carried)).alias("row"),
        F.encode(F.col(text), "UTF-8").alias("bytes"),
    )
    # Stored by part, so that no later step moves the texts again.
    name = f"text_parts_{uuid.uuid4().hex}"
    stored = rows.repartition(parts, "part").write.bucketBy(parts, "part").sortBy("part")
    stored.option("path", run_folder(spark, "text-parts")).option("compression", "zstd").saveAsTable(name)
    table = spark.table(name)
    slim = table.select("part", "id", "bytes").groupBy("part")

    replies = spark.createDataFrame([], REPLY)
    for step in range(3):
        asked = slim.cogroup(replies.groupBy("part")).applyInArrow(_ask(step, parts), MESSAGE)
        answers = asked.groupBy("bucket").applyInArrow(_answer, REPLY)
        finished = replies.where("bucket < 0")
        replies = finished.unionByName(saved(answers, "suffix-buckets"))

    def finish(texts: pa.Table, found: pa.Table) -> pa.Table:
        order, rows = [], []
        if len(texts):
            part = _read(texts, found)
            order = part.order
            part.settle(2)
            for raw, gone in part.removed():
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if gone.any() else raw
                rows.append((kept, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
        result = _record(rows, pa.schema([("kept_bytes", _B), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))
        return pa.table([texts["row"].take(pa.array(order, pa.int64())), *result.columns], names=["row", *new])

    kind = rows.schema["row"].dataType.simpleString()
    done = table.groupBy("part").cogroup(replies.groupBy("part"))
    out = done.applyInArrow(finish, f"row {kind}, kept_bytes binary, n_removed long, n_spans long")
    spark.sql(f"DROP TABLE {name}")  # the files stay for the result
    return out.select(*(F.col("row")[c].alias(c) for c in carried), *new)


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of its text earlier documents have, and a digest of the rest."""
    out = remove_repeated_text(documents(spark, folder).select("doc_id", "text"))
    return out.select(
        "doc_id", (F.octet_length("kept_bytes") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
