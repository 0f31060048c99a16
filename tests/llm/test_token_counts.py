"""Token counts against trying every split."""

import math
import random

from cohortkit.llm.token_counts import TrieCounts, count_document_tokens


def best_split(word, scores, byte_score):
    options = [(0.0, 0)] if not word else []
    for end in range(1, len(word) + 1):
        rest = best_split(word[end:], scores, byte_score)
        if word[:end] in scores:
            options.append((scores[word[:end]] + rest[0], 1 + rest[1]))
        if end == 1:
            n = len(word[0].encode())
            options.append((n * byte_score + rest[0], n + rest[1]))
    return max(options)


def test_counts_match_exhaustive_search():
    rng = random.Random(8)
    pieces = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(25)}
    scores = {p: -math.log(rng.random() * 50 + 1.1) for p in sorted(pieces)}
    trie = TrieCounts(scores, most_words=100)
    for _ in range(5):
        words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 9))) for _ in range(60)}
        trie.add(words)
        for word in words:
            assert trie.counts[word] == best_split(word, scores, trie.byte_score)[1], word


def test_documents(make_docs, tmp_path, spark):
    rows = [(1, None), (2, ""), (3, " the\nthe the"), (4, "a " * 20_000), (5, "qzx中q"), (5, "qzx中q")]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in count_document_tokens(spark, str(tmp_path)).select("doc_id", "n_words", "n_tokens").orderBy("doc_id").collect()]
    assert got[:4] == [(1, 0, 0), (2, 0, 0), (3, 3, 3), (4, 20_000, 20_000)] and got[4] == got[5]
