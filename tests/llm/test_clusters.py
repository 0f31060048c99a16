"""Clusters of integer vectors, against computing every distance anew; all vectors are made up."""

import hashlib
import math
import random

import pytest

from cohortkit.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, x string"


def expected(rows, clusters, rounds, dimensions):
    kept = [
        (i, [math.floor(1024 * c) for c in v]) for i, v, *_ in rows
        if v is not None and len(v) == dimensions and all(c is not None and math.isfinite(c) for c in v)
    ]
    seeds = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in seeds]

    def assign():
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        near = assign()
        for k in range(len(centroids)):
            mine = [v for (_, v), (c, _) in zip(kept, near) if c == k]
            if mine:
                centroids[k] = [sum(part) // len(mine) for part in zip(*mine)]
    near = assign()
    total = [sum(d for c, d in near if c == k) for k in range(len(centroids))]
    sums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, total[c], sum(total), sums[c]) for (i, _), (c, d) in zip(kept, near))


@pytest.mark.parametrize("rounds", [0, 3, 30])
def test_equals_computing_every_distance(spark, rounds):
    rng = random.Random(rounds)
    rows = [(i, [rng.randrange(-40, 40) / 16 for _ in range(4)], "") for i in range(300)]
    rows += [(400 + i, [0.25, 0.5, -0.25, 0.0], "") for i in range(50)]  # copies
    rows += [
        (500, None, ""), (501, [], ""), (502, [1.0] * 5, ""), (503, [1.0, None, 1.0, 1.0], ""),
        (504, [1.0, float("nan"), 1.0, 1.0], ""), (505, [float("-inf"), 1.0, 1.0, 1.0], ""), (7, rows[7][1], ""),
    ]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 5, rounds, 4).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, 5, rounds, 4)


def test_few_vectors_and_none(spark):
    rows = [(1, [1.0, 2.0], ""), (2, [3.0, 4.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in cluster_vectors(table, 8, 10, 2).collect()) == expected(rows, 8, 10, 2)
    assert cluster_vectors(table.limit(0), 8, 10, 2).collect() == []


def test_vectors_too_large_for_exact_distances_fail(spark):
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], "")], SCHEMA), 8, 10, 2)
