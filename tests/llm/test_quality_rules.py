"""Quality rules against plain Python counts, and rejection of planted outliers."""

import random
import re

from cohortkit.llm.quality_rules import apply_quality_rules


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words),
    }


def test_counts_match_plain_python(make_docs):
    rng = random.Random(5)
    texts = [None, "", " \t\r\n", "a", "a b c a b c", "x " * 300, "a b c\x1cd", "\n\na b\r\na b\n", "é # 𝒳 |"]
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 90))) for _ in range(40)]
    texts += ["".join(rng.choice("ab#| \n\t\x0b") for _ in range(200)) for _ in range(20)]
    texts.append(" ".join(f"w{rng.randint(0, 60)}" for _ in range(5000)))
    rows = list(enumerate(texts))
    got = {r.doc_id: r.quality_rules for r in apply_quality_rules(make_docs(rows), keep=["doc_id"]).collect()}
    for i, text in rows:
        assert {k: got[i][k] for k in expected(text)} == expected(text), text
        assert got[i].kept is (not got[i].base_failed)


def test_outliers_go_and_the_bulk_stays(make_docs):
    rng = random.Random(1)

    def prose():
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(120))

    rows = [(i, prose(), "en" if i % 2 else None, "big") for i in range(600)]
    rows += [(1000 + i, prose().replace(" ", "### "), "en", "big") for i in range(20)]
    docs = make_docs(rows)
    got = {r.doc_id: r.quality_rules.kept for r in apply_quality_rules(docs).collect()}
    assert all(got[i] for i in range(600)) and not any(got[1000 + i] for i in range(20))


def test_outliers_of_small_groups_go_too(make_docs):
    rng = random.Random(2)

    def prose():
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(120))

    for others in (100, 600):
        rows = [(i, prose(), "en", "big") for i in range(others)]
        rows += [(1000 + i, prose(), None, "rare") for i in range(10)]
        rows += [(2000 + i, prose().replace(" ", "### "), None, "rare") for i in range(10)]
        got = {r.doc_id: r.quality_rules.kept for r in apply_quality_rules(make_docs(rows)).collect()}
        assert {i for i, kept in got.items() if not kept} == set(range(2000, 2010))


def test_empty_table_and_clashing_columns(make_docs, spark):
    assert apply_quality_rules(make_docs([])).count() == 0
    odd = spark.range(3).selectExpr(
        "id doc_id", "'a b' text", "'en' lang", "'s' source", "1 grp", "2 own", "3 centre", "4 quality_rules", "5 `row`"
    )
    out = apply_quality_rules(odd)
    assert out.where("grp = 1 and own = 2 and centre = 3 and `row` = 5 and quality_rules.base_failed").count() == 3
