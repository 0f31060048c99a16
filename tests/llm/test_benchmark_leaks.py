"""Benchmark text in documents, against a search for every window; all texts are made up."""

import random
import re

import pytest

from cohortkit.llm import benchmark_leaks, common
from cohortkit.llm.benchmark_leaks import find_leaks, without_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    """Hit words and found items by comparing every window with every place."""
    doc, hit, found = words(text), set(), {}
    for item, passage in items:
        w = words(passage)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for p in range(len(doc) - n + 1):
                if doc[p : p + n] == w[i : i + n]:
                    hit.update(range(p, p + n))
                    more = n
                    while len(w) >= 10 and p + more < len(doc) and i + more < len(w) and doc[p + more] == w[i + more]:
                        more += 1
                    found[str(item)] = max(found.get(str(item), 0), more)
    return len(doc), hit, found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    pick = lambda n, vocabulary="ab": " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, pick(rng.choice([3, 9, 10, 11, 25]), "ab")) for i in range(12)]
    items += [(20, "The  quick—brown, FOX 1 2 3 4 5 6 7 8 Émile É"), (21, ""), (22, None), (23, "Zürich"), (0, items[0][1]), (24, items[4][1])]
    long = " ".join(f"w{i}" for i in range(40))
    items.append((25, long))
    docs = [(i, pick(rng.randrange(60), "aab c".replace(" ", ""))) for i in range(40)]
    docs += [
        (50, None), (51, ""), (52, "the quick—brown fox 1 2 3 4 5 6 7 8 Émile É, in zürich"), (53, "ZÜRICH"),
        (54, "x " * 30 + long + " y " + " ".join(long.split()[5:18])), (54, "a b"), (None, "Zürich!"),
    ]
    return docs, items


def check(found, docs, items):
    rows = found.collect()
    assert len(rows) == len(docs)
    left = sorted((str(d), str(t)) for d, t in docs)
    for r in rows:
        left.remove((str(r.doc_id), str(r.text)))
        n, hit, leaked = expected(r.text, items)
        assert r.leaks.n_words == n
        assert {w for run in r.leaks.hits for w in range(run.start, run.start + run.words)} == hit
        assert {m.item_id: m.words for m in r.leaks.matches} == leaked
    assert not left


def test_equals_a_search_for_every_window(spark, make_docs, texts):
    docs, items = texts
    check(find_leaks(make_docs(docs), spark.createDataFrame(items, "item_id int, text string")), docs, items)


def test_items_in_several_blocks_and_small_shards(spark, make_docs, texts, monkeypatch):
    docs, items = texts
    table = spark.createDataFrame(items, "item_id int, text string")
    blocks = list(common.items_in_blocks(table, 100))
    assert len(blocks) > 3 and sum(len(b) for b in blocks) == len({i for i, _ in items})
    monkeypatch.setattr(benchmark_leaks, "items_in_blocks", lambda items: iter(blocks))
    check(find_leaks(make_docs(docs), table), docs, items)
    words_of = [words(t) for _, t in docs]
    whole = benchmark_leaks.Items(next(common.items_in_blocks(table)))
    together = benchmark_leaks._leaks_of(words_of, whole)
    monkeypatch.setattr(benchmark_leaks, "_PAIRS", 1)
    assert [benchmark_leaks._leaks_of([w], whole)[0] for w in words_of] == together == benchmark_leaks._leaks_of(words_of, whole)


def test_leaking_documents_go_and_columns_stay(spark, make_docs, texts):
    docs, items = texts
    table = make_docs(docs).withColumnRenamed("source", "leaks")
    kept = without_leaks(table, spark.createDataFrame(items, "item_id int, text string"))
    assert kept.columns == table.columns
    assert sorted(str(r.text) for r in kept.collect()) == sorted(str(t) for _, t in docs if not expected(t, items)[1])


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert [r.leaks.n_words for r in find_leaks(make_docs([(1, "a b")]), none).collect()] == [2]
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert find_leaks(make_docs([(1, "a")]).limit(0), items).collect() == []
