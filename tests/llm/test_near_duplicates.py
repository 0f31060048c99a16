"""Alignment against full dynamic programming, and groups of planted copies."""

import random

import numpy as np

from cohortkit.llm.near_duplicates import (
    SHINGLE_CLASSES,
    SIMILARITY,
    WordHashes,
    aligned_similarity,
    candidate_buckets,
    connected_groups,
    may_be_alike,
    near_duplicate_groups,
    rarest_shingles,
)


def exact(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(best[j] + 1 if x == y else max(best[j + 1], row[j]))
        best = row
    similarity = best[-1] / (len(a) + len(b) - best[-1])
    return similarity if similarity >= SIMILARITY else 0.0


def test_alignment_matches_full_dynamic_programming():
    rng = random.Random(3)
    above = 0
    for _ in range(400):
        a = [rng.randrange(rng.choice([3, 1000])) for _ in range(rng.randint(1, 90))]
        b = [x for x in a if rng.random() > 0.06]
        for _ in range(rng.randint(0, 6)):
            b.insert(rng.randint(0, len(b)), rng.randrange(1000))
        if b:
            got = aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64))
            assert got == exact(a, b), (a, b)
            above += got > 0
    assert above > 100


def test_planted_copies_are_grouped_and_others_are_not(make_docs):
    rng = random.Random(7)
    prose = lambda n: ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]
    texts, expected = [], []
    for g in range(60):
        original = prose(rng.randint(90, 400))
        for copy in range(rng.choice([1, 1, 2, 5, 40])):
            words = list(original)
            for _ in range(copy and len(words) // 90):
                words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
            expected.append(g)
    texts += [None, "", "two words", "two words", "q " * 3000]
    expected += [100, 100, 101, 101, 102]
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    rng.shuffle(rows)
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(make_docs(rows)).collect()}
    smallest = {g: min(i for i, e in zip(ids, expected) if e == g) for g in expected}
    assert got == {i: smallest[g] for i, g in zip(ids, expected)}


def test_much_copied_versions_joined_by_one_pair_are_one_group(make_docs):
    rng = random.Random(11)
    rows, expected = [], {}
    for g in range(12):
        first = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
        changed = rng.sample(range(8, 392, 8), 10)
        mix = lambda places: [f"changed{i}" if i in places else w for i, w in enumerate(first)]
        # Ten changes make texts unlike, and so do nine; only the pair in the middle has eight.
        versions = [first, mix(changed)]
        texts = versions + [[f"copy{k}", *version[1:]] for version in versions for k in range(24)]
        texts += [["other", *mix(changed[:1])[1:]], [*mix(changed[:9])[:-1], "other"]]
        for words in texts:
            expected[len(rows)] = g * len(texts)
            rows.append((len(rows), " ".join(words)))
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(make_docs(rows)).collect()}
    assert got == expected


def test_groups_of_chains_and_empty_tables(spark, make_docs):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(149, 60)]
    got = {r.node: r.grp for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 60 for i in range(100, 150)}}
    assert near_duplicate_groups(make_docs([])).count() == 0


def test_like_texts_share_one_of_their_rarest_shingles():
    rng = np.random.default_rng(3)
    counts = rng.integers(2, 50, SHINGLE_CLASSES)
    for size in [1, 4, 5, 15, 40, 200]:
        for _ in range(50):
            a = rng.integers(0, 2**63, size, np.uint64)
            b = a.copy()
            changed = rng.choice(size, int(rng.integers(0, size // 9 + 1)), replace=False)
            b[changed] = rng.integers(0, 2**63, len(changed), np.uint64)
            if aligned_similarity(a, b):
                (rare_a, left_a), (rare_b, left_b) = rarest_shingles(a, counts), rarest_shingles(b, counts)
                _, at_a, at_b = np.intersect1d(rare_a, rare_b, return_indices=True)
                assert may_be_alike(len(a), left_a[at_a], len(b), left_b[at_b]).any()


def test_short_like_texts_always_share_a_bucket():
    rng = np.random.default_rng(5)
    alike = 0
    for _ in range(3000):
        a = rng.integers(0, 2**63, int(rng.integers(4, 24)), np.uint64)
        b = a[int(rng.integers(0, 3)) : len(a) - int(rng.integers(0, 3))]
        if len(b) and aligned_similarity(a, b):
            alike += 1
            assert np.intersect1d(candidate_buckets(a), candidate_buckets(b)).size
    assert alike > 1000


def test_groups_match_a_search_of_all_pairs(make_docs):
    """Many copies of two texts with so many edits that some are alike and some are not."""
    rng = random.Random(23)
    words = WordHashes()
    texts = ["five words and one more", "five words and one more here", ""]
    for _ in range(2):
        original = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(150)]
        for copy in range(110):
            edited = list(original[: rng.randint(135, 150)])
            for place in rng.sample(range(len(edited)), rng.randint(1, 6)):
                edited[place] = f"edit{copy}x{place}"
            texts.append(" ".join(edited))
    shingles = [words.shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and aligned_similarity(shingles[i], shingles[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 20
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(make_docs(list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(group))


def test_documents_without_a_key_belong_to_groups_too(make_docs):
    rows = [(None, "some words"), (7, "some words"), (None, "alone"), (None, "alone"), (3, "other")]
    got = [(r.doc_id, r.group_id) for r in near_duplicate_groups(make_docs(rows)).collect()]
    alone = [g for d, g in got if d is None and g != 7]
    assert len(got) == 5 and sorted(g for d, g in got if d is not None) == [3, 7]
    assert len(alone) == 2 and alone[0] == alone[1] >= 2**62


def test_word_hashes_stay_few():
    words = WordHashes()
    first = words["word"]
    most = max(len(words) for i in range(300_000) if words[str(i)] >= 0)
    assert most <= 100_000 and words["word"] == first
