"""Removed bytes against a direct search in all smaller documents."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from cohortkit.llm.suffix_dedup import _REPLY, COVER, PERIOD, _answer, _ask, _record, remove_repeated_text


def direct(rows):
    seen, out = {}, {}
    for i, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            seen[raw[k : k + 50]] = min(i, seen.get(raw[k : k + 50], i))
    for i, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - 49):
            if seen[raw[k : k + 50]] < i:
                gone[k : k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (bytes(b for b, g in zip(raw, gone) if not g), sum(gone), spans)
    return out


def test_cover_has_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removed_bytes_match_a_direct_search(make_docs):
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [text(n) for n in (30, 48, 49, 50, 51, 80, 200, 700)]
    rows = []
    for i in range(160):
        parts = [text(rng.randint(0, 120)) + rng.choice(passages) for _ in range(rng.randint(0, 4))]
        rows.append((i * 3 - 100, "".join(parts)))
    rows += [(1000 + i, rows[rng.randrange(160)][1]) for i in range(30)]
    for i in range(30):
        old = rows[rng.randrange(160)][1]
        cut = rng.randint(0, len(old))
        rows.append((2000 + i, old[:cut] + "x" + old[cut:]))
    rows += [(3000, None), (3001, ""), (3002, "a" * 500), (3003, "a" * 60), (3004, "a" * 49)]
    rng.shuffle(rows)
    got = {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in remove_repeated_text(make_docs(rows)).collect()}
    expected = direct(rows)
    assert got.keys() == expected.keys()
    wrong = {i for i in got if got[i] != expected[i]}
    assert not wrong, (len(wrong), [(got[i][1:], expected[i][1:]) for i in list(wrong)[:5]])


def test_empty_table_repeated_rows_and_missing_keys(make_docs):
    assert remove_repeated_text(make_docs([])).count() == 0
    rows = [(1, "q" * 80), (1, "q" * 80), (None, "q" * 80), (None, None)]
    got = sorted((r.doc_id or 9, r.n_removed) for r in remove_repeated_text(make_docs(rows)).collect())
    assert got == [(1, 0), (1, 0), (9, 0), (9, 80)]


def test_numbered_texts_match_a_direct_search(make_docs):
    # Made up for this test: long rows of digits, of which only some repeat.
    rng = random.Random(5)
    number = lambda: f"{rng.randrange(10**6):06d}"
    rows = [(i, "0" * 22 + number() + "0" * 22 + number()[:2]) for i in range(6000)]
    got = {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in remove_repeated_text(make_docs(rows)).collect()}
    assert got == direct(rows)


def test_looking_up_samples_takes_little_memory():
    # Made up for this test: random letters, so that no sample is settled before.
    size, n = 20_000, 200
    letters = np.random.default_rng(3).integers(97, 123, (n, size), np.uint8)
    texts = pa.table({"part": pa.array([0] * n, pa.int32()), "id": range(n), "bytes": [row.tobytes() for row in letters]})
    replies = _answer(_ask(0, 1)(texts, _record([], _REPLY)))
    tracemalloc.start()
    asked = _ask(1, 1)(texts, replies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert asked["bucket"].to_pylist() == [-1, 0]
    assert peak < 15 * n * size
