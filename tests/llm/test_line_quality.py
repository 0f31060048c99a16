"""The chain model against enumeration of all labellings, and held-out accuracy."""

import os
from itertools import product

import numpy as np

from cohortkit.llm.line_quality import Chains, score_document_quality, score_texts


def test_sums_match_all_labellings():
    chains = Chains(["a b\nc\nd e f", "x", None, "one two\nthree"])
    rng = np.random.default_rng(1)
    evidence, change = rng.normal(size=len(chains.x)), rng.normal(size=(2, 2))
    totals, marginal, expected = chains.sums(evidence, change)
    pairs = np.zeros((2, 2))
    for start, size, total in zip(chains.starts, chains.sizes, totals):
        mass, good = 0.0, np.zeros(size)
        seen = np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(size)):
            score = sum(evidence[start + i] for i, y in enumerate(labels) if y)
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(score + sum(change[s] for s in steps))
            mass += weight
            good += weight * np.array(labels)
            for s in steps:
                seen[s] += weight
        assert np.isclose(np.log(mass), total) and np.allclose(good / mass, marginal[start : start + size, 1])
        pairs += seen / mass
    assert np.allclose(pairs, expected)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_document_quality(spark, folder).cache()
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad).mean() > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_odd_texts_get_a_score():
    model = {"weights": np.ones(39), "change": np.zeros((2, 2))}
    scores = score_texts([None, "", "\n\n", "a\n" * 5000, "x" * 300_000], model)
    assert ((scores >= 0) & (scores <= 1)).all() and score_texts([], model).size == 0
