"""Budgets by hand and the documents that a mix reads."""

from collections import defaultdict

from pyspark.sql import functions as F

from cohortkit.llm.mixing import divide_budget, mix_sources


def test_shortage_goes_to_siblings_before_ancestors():
    weights = [{"a": 1, "b": 1}, {"x": 1, "y": 1}]
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100, ("b", "y"): 100}
    assert divide_budget(100, weights, tokens, 1) == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 25, ("b", "y"): 25}
    tokens[("a", "y")] = 20
    assert divide_budget(100, weights, tokens, 1) == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 35, ("b", "y"): 35}


def test_documents_fill_the_budgets(make_docs):
    rows = [(i, "w " * (i % 9), "en", "big" if i % 4 else "small") for i in range(800)]
    rows += [(900, None, None, None), (901, "", "en", "big")]
    out = mix_sources(
        make_docs(rows).withColumn("key", F.lit("kept")),
        {"source": {"big": 1, "small": 1}},
        {"source": F.col("source")},
        F.size(F.filter(F.split(F.coalesce("text", F.lit("")), " "), lambda w: w != "")),
        max_epochs=2,
    ).collect()
    total = sum(len((r[1] or "").split()) for r in rows)
    small = sum(len(r[1].split()) for r in rows if r[3] == "small")
    read = defaultdict(int)
    epochs = defaultdict(set)
    for r in out:
        read[r.mix.leaf] += r.mix.tokens
        epochs[r.doc_id].add(r.mix.epoch)
        assert r.key == "kept"
    assert read["small"] == 2 * small
    assert total - 2 * small - 8 <= read["big"] <= total - 2 * small
    assert len(out) == sum(len(e) for e in epochs.values()) and 900 not in epochs


def test_empty_table(make_docs):
    out = mix_sources(make_docs([]), {"source": {"*": 1}}, {"source": F.col("source")}, F.length("text"))
    assert out.count() == 0
