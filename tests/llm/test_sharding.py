"""Exact sizes, gapless slots and uniformity of the shuffle into shards."""

import random
from collections import Counter
from math import comb

from cohortkit.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_draws_follow_the_hypergeometric_law():
    rng = random.Random(3)
    seen = Counter(hypergeometric(rng, 7, 9, 6) for _ in range(20_000))
    for k in range(7):
        expected = comb(7, k) * comb(9, 6 - k) / comb(16, 6)
        assert abs(seen[k] / 20_000 - expected) < 0.015
    assert abs(hypergeometric(rng, 10**11, 10**11, 10**10) - 5 * 10**9) < 10**6


def test_matrix_has_the_given_sums():
    matrix = communication_matrix([5, 0, 17, 8], [10, 10, 10], 1)
    assert [sum(r) for r in matrix] == [5, 0, 17, 8]
    assert [sum(c) for c in zip(*matrix)] == [10, 10, 10]


def test_every_row_gets_one_gapless_slot(spark):
    rows = [(i % 900, None if i % 50 == 0 else "x", 9) for i in range(2003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    got = shuffle_into_shards(docs, 5, ["doc_id"]).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((a, b) for a, b, _ in rows)
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == [0, 1, 2, 3, 4] and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())


def test_fewer_rows_than_shards_and_none(spark):
    few = spark.range(2).withColumnRenamed("id", "doc_id")
    assert {(r.shard, r.slot) for r in shuffle_into_shards(few, 4, ["doc_id"]).collect()} == {(0, 0), (1, 0)}
    assert shuffle_into_shards(few.limit(0), 4, ["doc_id"]).count() == 0
