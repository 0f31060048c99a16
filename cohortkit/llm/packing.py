"""Packing documents into training windows by multiway differencing.

Texts become token ids, each text followed by an end id.  A document longer than a
window fills whole windows first; what remains is one piece.  Pieces are dealt at
random into blocks, and each block is divided into windows of nearly equal length by
the Karmarkar-Karp method: partial divisions with opposing imbalances are merged,
the most uneven first, so that the fullest window of one meets the emptiest of the
other.  When a window exceeds its capacity, the block is divided again with one more.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, saved

WINDOW = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
#: Mean number of pieces that are divided together.
BLOCK_PIECES = 400

PIECES = "piece_start long, piece_length long, ids_crc32 long, doc_tokens long"


#: Words of these characters are lower-cased and split here, in the vocabulary's own
#: way: contractions, runs of letters, single digits, runs of anything else.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class WordIds:
    """Token ids of texts, as little-endian 32-bit numbers, each distinct word encoded once.

    The vocabulary drops white space and never joins ids across it, so the ids of a
    text are those of its words in order.  Words outside western European letters go
    through the whole tokenizer; for the others its model alone is several times quicker.
    """

    def __init__(self, path: str, most_words: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = str.maketrans({c: split(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"})
        self.most_words = most_words
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            tokens = self.model.tokenize(part.translate(self.letters))
            ids = self.parts[part] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return ids

    def _word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join([self._part(p) for p in _PARTS.findall(word.lower())])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self.words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > self.most_words:
                known.clear()
                self.parts.clear()
            for w in words:
                if w not in known:
                    known[w] = self._word(w)
            return b"".join([known[w] for w in words])


_LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """One encoder per Python process and vocabulary."""
    if path not in _LOADED:
        _LOADED[path] = WordIds(path)
    return _LOADED[path]


def cut_documents(
    docs: DataFrame, tokenizer_path: str, text: str = "text", window: int = WINDOW, with_ids: bool = False
) -> DataFrame:
    """``docs`` without its text, once per piece, with the columns `PIECES`.

    ``with_ids`` adds ``ids``, the piece's token ids as little-endian 32-bit numbers.
    A NULL text counts as empty; its only id is the end id.
    """
    kept = [c for c in docs.columns if c != text]
    schema = pa.schema(
        [("doc", pa.int64()), ("piece_start", pa.int64()), ("piece_length", pa.int64())]
        + [("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
    )
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_path)
        for batch in batches:
            rows = []
            for i, value in enumerate(batch.column(batch.schema.get_field_index("__text"))):
                ids = encode(value.as_py() or "") + end
                total = len(ids) // 4
                for at in range(0, total, window):
                    piece = ids[4 * at : 4 * (at + window)]
                    rows.append((i, at, len(piece) // 4, zlib.crc32(piece), total, piece if with_ids else None))
            table = pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema],
                schema=schema,
            )
            row = batch.column(batch.schema.get_field_index("__row")).take(table.column(0))
            columns = [row, *table.columns[1 : None if with_ids else -1]]
            yield pa.RecordBatch.from_arrays(columns, names=["__row", *schema.names[1 : None if with_ids else -1]])

    source = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("__row"), F.col(text).alias("__text"))
    row_type = source.schema["__row"].dataType.simpleString()
    out = source.mapInArrow(cut, f"__row {row_type}, {PIECES}" + ", ids binary" * with_ids)
    return out.select(*(F.col("__row")[c].alias(c) for c in kept if c not in out.columns), *out.columns[1:])


def divide(lengths: np.ndarray, n_windows: int) -> np.ndarray:
    """Window of each piece, by multiway differencing into ``n_windows`` near-equal sums."""
    heap = []
    for i, length in enumerate(lengths):
        sums = np.zeros(n_windows, np.int64)
        sums[0] = length
        heap.append((-int(length), i, sums, [[i]] + [[] for _ in range(n_windows - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        merged = a + b[::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order] - merged[order[-1]]
        members = [in_a[k] + in_b[-1 - k] for k in order.tolist()]
        heapq.heappush(heap, (-int(merged[0]), i, merged, members))
    window = np.empty(len(lengths), np.int64)
    for k, members in enumerate(heap[0][3]):
        window[members] = k
    return window


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Windows for the pieces of one block, as few as the method can keep within capacity."""
    n = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = divide(lengths, n)
        if np.bincount(window, lengths).max() <= capacity:
            return window
        n += 1


def pack_pieces(pieces: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``sequence_offset``, its place in that sequence.

    Every piece must fit a window.  Rows equal in every column are placed like any others.
    Pieces are stored once in the shared work folder, since they are counted before they
    are packed and cutting texts into tokens is the larger part of the work.
    """
    # Copies of a text without a key are told apart by their place, to be dealt like others.
    place = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    dealt = saved(pieces.withColumn("__deal", F.xxhash64(key, "piece_start", "ids_crc32", place)), "pieces")
    n_blocks = 1 + dealt.count() // BLOCK_PIECES

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["piece_length"].to_numpy()
        at = np.full(len(lengths), -1, np.int64)
        part = lengths < window
        if part.any():
            at[part] = fill_windows(lengths[part], window)
        at[~part] = at.max() + 1 + np.arange((~part).sum())
        order = np.argsort(at, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(at[order], at[order])
        offset = np.empty_like(at)
        offset[order] = before - before[first]
        sequence = group["__deal"].to_numpy() * (1 << 32) + at
        return group.drop_columns("__deal").append_column("sequence_id", pa.array(sequence)).append_column(
            "sequence_offset", pa.array(offset)
        )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    blocks = dealt.withColumn("__deal", F.pmod("__deal", F.lit(n_blocks))).groupBy("__deal")
    return blocks.applyInArrow(pack, f"{fields}, sequence_id long, sequence_offset long")


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece, checksum, sequence and offset for every part of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack_pieces(cut_documents(docs.select("doc_id", "text"), path))
    return packed.select(
        "doc_id", F.col("piece_start").alias("start"), F.col("piece_length").alias("length"), "ids_crc32",
        "doc_tokens", "sequence_id", F.col("sequence_offset").alias("offset"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack_texts(documents(spark, folder))
