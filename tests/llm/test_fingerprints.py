"""Fingerprint likeness against the exact share of common shingles."""

import hashlib
import random

from cohortkit.llm.fingerprints import fingerprint_documents


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_and_edited_texts(make_docs, tmp_path, spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 5) for _ in range(rng.randint(1, 900))) for _ in range(1200)]
    texts[3:8] = [None, "", " ", "é𝒳" * 40, texts[9]]
    rows = [(i * 7 - 50, t) for i, t in enumerate(texts)]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in fingerprint_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    errors = []
    for i, (doc_id, text) in enumerate(rows):
        text, other = text or "", rows[i - 1][1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles(text), shingles(edited)
        errors.append(abs(r.near_edited - len(a & b) / len(a | b)))
        assert 0 <= r.near_next <= 1 and len(r.fingerprint) == 256
    assert sum(errors) / len(errors) < 0.04 and max(errors) < 0.25
    assert got[rows[7][0]].fingerprint == got[rows[9][0]].fingerprint
    assert sum(r.near_next for r in got.values()) / len(got) < 0.05


def test_empty_table(make_docs, tmp_path, spark):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert fingerprint_documents(spark, str(tmp_path)).count() == 0
