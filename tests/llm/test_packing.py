"""Packed pieces against the tokenizer itself, and divisions into windows."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cohortkit.llm.packing import VOCABULARY, WordIds, cut_documents, divide, fill_windows, pack_pieces, pack_texts


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_word_by_word_ids_equal_those_of_whole_texts():
    rng = random.Random(4)
    whole = Tokenizer.from_file(path())
    texts = ["", "it's O'Clock", "a\x1cb\x85c\xa0d e\tf\r\ng", "<|endoftext|> a<|endoftext|>b", "é ́x ΑΣ ΣΑ İ ŸÿßẞÀ×÷", "12ab34 ª²µ"]
    letters = "abcXYZ'sdtm019 .,!|<>éÉàçßÑ\n\t–中😀́\xad"
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 120))) for _ in range(1500)]
    encode = WordIds(path(), most_words=500)
    for text in texts:
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_division_is_near_equal_and_fits():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1500, 300)
    sums = np.bincount(divide(lengths, 50), lengths, 50)
    assert sums.sum() == lengths.sum() and sums.max() - sums.min() < 250
    lengths = np.array([8, 7, 6, 5, 4])  # the method's known answer is 14 and 16
    assert sorted(np.bincount(divide(lengths, 2), lengths)) == [14, 16]
    for lengths in (np.array([60, 60, 60]), np.array([100]), np.array([1] * 250)):
        assert np.bincount(fill_windows(lengths, 100), lengths).max() <= 100


def test_every_id_lies_in_one_piece(make_docs):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(["the", "Of", "x1", "qzv", "…"]) for _ in range(rng.choice([0, 3, 900, 9000])))) for i in range(150)]
    rows += [(1000, None), (1001, "same"), (1001, "same"), (None, "no id")]
    whole = Tokenizer.from_file(path())
    expected = {i: whole.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    pieces = pack_texts(make_docs(rows)).collect()
    sequences, covered = defaultdict(list), defaultdict(int)
    for p in pieces:
        ids = np.array(expected[p.doc_id], "<u4")
        part = ids[p.start : p.start + p.length]
        assert (len(part), zlib.crc32(part.tobytes()), len(ids)) == (p.length, p.ids_crc32, p.doc_tokens)
        sequences[p.sequence_id].append((p.offset, p.length))
        covered[p.doc_id] += p.length
    assert all(covered[i] == len(expected[i]) * (2 if i == 1001 else 1) for i, _ in rows)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 4096
    assert sum(covered.values()) / (4096 * len(sequences)) > 0.9


def test_empty_table(make_docs):
    assert pack_texts(make_docs([])).count() == 0


def test_large_ids_stay_exact_beside_a_missing_one(make_docs):
    ids = [2**60 + 1, 2**60 + 3, None, None, -(2**62) - 1]
    packed = pack_texts(make_docs([(i, "some words") for i in ids])).collect()
    assert sorted(str(r.doc_id) for r in packed) == sorted(map(str, ids))
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(ids)


def test_columns_of_any_name_stay(make_docs):
    docs = make_docs([(1, "a b"), (2, None)]).withColumnRenamed("lang", "row").withColumnRenamed("source", "block")
    pieces = cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    packed = pack_pieces(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "sequence_offset"]
    assert {(r.row, r.block) for r in packed.collect()} == {("en", "web")}
