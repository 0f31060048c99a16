"""Mixing sources to target weights through a tree of domains, languages and sources.

A token budget is passed down the tree by weight.  No branch can take more than its
tokens times the allowed number of epochs; what it cannot take goes to its siblings
first, and only what a whole family cannot take reaches the branches above.  Each
leaf then reads its documents in seeded order, epoch after epoch, until its budget
is spent.

The driver program sees one total per leaf.  Leaves are the values named in the
weights plus one for all others at each level, so their number is set by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import block_count, documents, running_sum, saved, words_of

#: Stands for every value that a level does not name, NULL included.
OTHERS = "*"
MAX_EPOCHS = 2
SEED = 7

#: The first half of the sources is crawled, the rest is edited text.
CRAWLED = [f"src{i}" for i in range(10)]
WEIGHTS = {
    "domain": {"crawled": 5, "edited": 4},
    "lang": {"en": 12, "de": 3, "fr": 3, "es": 2, OTHERS: 1},
    "source": {"src0": 6, **{f"src{i}": 1 for i in range(1, 20)}, OTHERS: 1},
}


def domain_of(source: Column) -> Column:
    return F.when(source.isin(CRAWLED), "crawled").otherwise("edited")


def divide_budget(
    budget: int, levels: list[dict[str, float]], tokens: dict[tuple[str, ...], int], max_epochs: int
) -> dict[tuple[str, ...], int]:
    """Tokens that each leaf is to supply."""
    if not levels:
        return {(): min(budget, max_epochs * sum(tokens.values()))}
    weights, below = levels[0], levels[1:]
    branches: dict[str, dict[tuple[str, ...], int]] = {}
    for path, n in tokens.items():
        if weights.get(path[0], 0) > 0:
            branches.setdefault(path[0], {})[path[1:]] = n

    def most(names: list[dict[str, float]], leaves: dict[tuple[str, ...], int]) -> int:
        open_leaves = (n for p, n in leaves.items() if all(w.get(x, 0) > 0 for w, x in zip(names, p)))
        return max_epochs * sum(open_leaves)

    room = {name: most(below, leaves) for name, leaves in branches.items()}
    share: dict[str, int] = {}
    while room:
        total = sum(weights[name] for name in room)
        wanted = {name: int(budget * weights[name] / total) for name in room}
        full = [name for name in room if wanted[name] >= room[name]]
        if not full:
            share |= wanted
            break
        for name in full:
            share[name] = room.pop(name)
            budget -= share[name]
    return {
        (name, *path): n
        for name in share
        for path, n in divide_budget(share[name], below, branches[name], max_epochs).items()
    }


def mix_sources(
    docs: DataFrame,
    weights: dict[str, dict[str, float]],
    levels: dict[str, Column],
    tokens: Column,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    key: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """``docs`` as often as the mix reads them, with a struct column ``mix``.

    ``levels`` gives the tree from the top: a name with its value per document, and
    ``weights`` the weight of each value (`OTHERS` covers the rest; without it, or
    with weight 0, they are left out).  ``budget`` defaults to the tokens present.
    Fields of ``mix``: ``leaf`` (the path), ``epoch`` (from 0), ``tokens``.  An epoch
    that the budget ends early stops before the document that would exceed it.  Texts
    without tokens cost nothing.  Rows with equal keys are read together.
    """
    spark = docs.sparkSession
    path = [
        F.when(value.isin([n for n in weights[name] if n != OTHERS]), value).otherwise(OTHERS)
        for name, value in levels.items()
    ]
    rows = docs.select(
        F.struct("*").alias("row"), F.concat_ws("/", *path).alias("leaf"), tokens.cast("long").alias("tokens")
    )
    slim = saved(rows.select(F.col("row")[key].alias("key"), "leaf", "tokens"), "mix-tokens")
    found = slim.groupBy("leaf").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).collect()
    available = {tuple(r["leaf"].split("/")): r["tokens"] for r in found}
    total = sum(available.values()) if budget is None else budget
    budgets = divide_budget(total, [weights[name] for name in levels], available, max_epochs)
    plan = [
        ("/".join(leaf), n // max(1, available[leaf]), n % max(1, available[leaf])) for leaf, n in budgets.items()
    ]
    leaves = spark.createDataFrame(plan, "leaf string, epochs long, rest long")

    order = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("key"))
    ordered = slim.join(leaves, "leaf").withColumn("order", order)
    blocks = block_count(sum(r["n"] for r in found))
    begun = running_sum(ordered, "leaf", "order", ["key"], F.col("tokens"), blocks, "begin")
    last = begun.where("begin + tokens <= rest").groupBy("leaf").agg(F.max("order").alias("last"))
    ends = spark.createDataFrame(last.collect(), "leaf string, last long")

    taken = rows.withColumn("key", F.col("row")[key]).join(leaves, "leaf").join(ends, "leaf", "left")
    copies = F.col("epochs") + F.coalesce((order <= F.col("last")).cast("long"), F.lit(0))
    return (
        taken.withColumn("copies", copies)
        .where("copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))))
        .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "mix"), F.struct("leaf", "epoch", "tokens").alias("mix"))
    )


def mix_by_source(docs: DataFrame) -> DataFrame:
    """The production mix: domain, language and source weights over word counts."""
    levels = {"domain": domain_of(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, WEIGHTS, levels, F.size(words_of(F.col("text"))))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the production mix reads, in which epoch, with their word counts."""
    return mix_by_source(documents(spark, folder)).select("doc_id", "lang", "source", "mix.*")
