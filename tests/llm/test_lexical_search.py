"""Best documents per item, against scoring every document for every item; all texts are made up."""

import math
import random
import re
from collections import Counter

from cohortkit.llm import common, lexical_search
from cohortkit.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    all_terms = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, mine in wanted.items():
        scored = []
        for d, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(1, all_terms)
            s = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in mine if c[t]
            )
            if s:
                scored.append((-s, d is None, d or 0))
        out += [(item, k, None if no else d, -s) for k, (s, no, d) in enumerate(sorted(scored)[:10], 1)]
    return sorted(out, key=str)


def sample():
    rng = random.Random(9)
    pick = lambda n: " ".join(rng.choice(["A", "b", "Cc", "été", "7", "dog", "x-y", f"r{rng.randrange(30)}"]) for _ in range(n))
    docs = [(i, pick(rng.randrange(40))) for i in range(150)]
    docs += [(200 + i, "dog dog cat") for i in range(15)]  # ties
    docs += [(300, None), (301, ""), (302, "?!"), (None, "cat cat été"), (303, "cat"), (303, "cat"), (304, "b " * 30_000)]
    items = [(i, pick(6)) for i in range(10)] + [(10, "cat"), (11, None), (12, "nothing here"), (13, "Dog"), (13, "ÉTÉ été"), (None, "r1 r2")]
    return docs, items


def rows_of(df):
    assert df.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted([tuple(r) for r in df.collect()], key=str)


def test_equals_scoring_everything(spark, make_docs):
    docs, items = sample()
    table = spark.createDataFrame(items, "item_id int, text string")
    assert rows_of(best_documents(make_docs(docs).repartition(5), table)) == expected(docs, items)


def test_items_in_several_blocks_and_heaps_merged_in_steps(spark, make_docs, monkeypatch):
    docs, items = sample()
    table = spark.createDataFrame(items, "item_id int, text string")
    blocks = list(common.items_in_blocks(table, 40))
    assert len(blocks) > 2
    monkeypatch.setattr(lexical_search, "items_in_blocks", lambda items: iter(blocks))
    monkeypatch.setattr(lexical_search, "_MERGED", 2)
    monkeypatch.setattr(lexical_search, "_SCORES", 50)
    assert rows_of(best_documents(make_docs(docs).repartition(5), table)) == expected(docs, items)


def test_empty_tables_and_other_columns(spark, make_docs):
    items = spark.createDataFrame([(1, "a b", 3)], "item_id int, text string, score int")
    assert best_documents(make_docs([(1, "a")]).limit(0), items).collect() == []
    assert best_documents(make_docs([(1, "a")]), items.limit(0)).collect() == []
    docs = make_docs([(1, "a")]).withColumnRenamed("lang", "terms").withColumnRenamed("source", "rank")
    assert [r.doc_id for r in best_documents(docs, items).collect()] == [1]
