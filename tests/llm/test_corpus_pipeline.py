"""The whole pipeline over the smallest tables."""

import os
import random

import pytest

from corpus_pipeline import STAGES, near_duplicates, repeated_text
from cohortkit.llm.common import saved


def test_stages_keep_columns_and_never_invent_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in STAGES[:-1]:
        kept = saved(stage(spark, docs, folder), "test-stage")
        assert kept.columns == columns
        assert 0 < kept.select("doc_id").distinct().count() <= docs.count()
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    packed = STAGES[-1][1](spark, docs, folder)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 4096


def test_near_duplicate_stage_keeps_texts_without_an_id_of_their_own(spark, make_docs):
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(8)]
    rows = [(None, prose[0]), (None, prose[1]), (None, prose[1]), (5, prose[2]), (5, prose[3]), (5, prose[3]), (6, prose[4])]
    rows += [(7, prose[4] + " end"), (8, None), (None, prose[5])]
    kept = near_duplicates(spark, make_docs(rows), "").collect()
    assert sorted(str(r.text).removesuffix(" end") for r in kept) == sorted([*prose[:6], "None"])


def test_repeated_text_stage_removes_only_what_is_cut(spark, make_docs):
    passage = "é" * 40
    rows = [
        (1, "odd \uFFFD text"), (2, passage), (3, None), (4, ""),
        (5, "x" + passage[:30] + "ê \uFFFD kept"),  # the cut ends inside the last letter but one
        (6, passage),
    ]
    kept = {r.doc_id: (r.text, r.n_chars) for r in repeated_text(spark, make_docs(rows), "").collect()}
    assert kept == {
        1: ("odd \uFFFD text", 10), 2: (passage, 40), 3: (None, None), 4: ("", 0), 5: ("x \uFFFD kept", 8),
    }


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES])
def test_every_stage_takes_odd_tables(spark, make_docs, stage):
    rows = [(None, None, None, None), (1, "", None, "web"), (1, "a b", "en", None), (2, "long " * 50_000), (2, "long " * 50_000)]
    docs = make_docs(rows)
    for name in ("group_id", "mix", "n_removed", "row", "leaf", "quality_rules"):
        docs = docs.withColumn(name + "_", docs["lang"]).withColumnRenamed(name + "_", name)
    out = stage(spark, docs, "")
    if stage is STAGES[-1][1]:
        whole = {(r.doc_id, r.doc_tokens) for r in out.where("start = 0").collect()}
        assert len(whole) == 4 and out.agg({"length": "max"}).first()[0] == 4096
    else:
        assert out.count() <= 2 * len(rows)
        assert set(out.columns) >= set(docs.columns) - {"mix", "n_removed", "quality_rules"}
    assert stage(spark, docs.limit(0), "").count() == 0
