"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Every text gets a few counts (words, symbols, repeated lines, repeated phrases).
Texts that are too short or mostly repeat themselves fail fixed limits.  The
others are compared with the bulk of their own language and source: the
minimum-covariance-determinant estimate finds the centre and covariance of the
most concentrated three quarters of a group, and a text whose transformed counts
lie too far from it (Mahalanobis distance) is rejected.  Each group's estimate leans
towards that of the whole table, the more the fewer texts the group has, so groups
of every size are judged by one rule.

Everything is Spark expressions and aggregates.  Texts are read once; the
iterations run over a narrow table of numbers.  A group of any size is handled by
mergeable aggregates, so a source holding most rows is not gathered anywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import WHITE_SPACE, documents, let, saved, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Transformed statistics, with the smallest standard deviation each is given.
#: Most clean texts have no symbols and no repeated lines at all; without a floor
#: their spread would be zero and a single symbol would be an outlier.
SPREAD_FLOOR = {"word_length": 0.5, "symbol_rate": 0.1, "dup_line_share": 0.15, "repeat_share": 0.15}
FEATURES = tuple(SPREAD_FLOOR)

CORE_SHARE = 0.75
CONCENTRATION_STEPS = 3
#: Median of the chi-squared distribution with four degrees of freedom, and the
#: squared distance beyond which a text is rejected (normal data: one in a million).
CHI2_MEDIAN = 3.357
MAX_DISTANCE2 = 34.0
#: In a group's estimate, the whole table counts as so many texts of the group.
TABLE_TEXTS = 200
#: The number of the group that holds all texts.
ALL = 0


def _places(hashes: Column) -> Column:
    """Ascending positions whose hash occurs more than once."""
    ordered = F.sort_array(hashes)
    again = let(ordered, lambda o: F.array_distinct(F.filter(o, lambda h, j: (h == F.get(o, j - 1)).eqNullSafe(True))))

    def few(repeated: Column) -> Column:
        marked = F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return F.filter(marked, lambda i: i.isNotNull())

    def many() -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        paired = let(
            tagged,
            lambda t: F.filter(
                t,
                lambda g, j: (F.get(t, j - 1)["h"] == g["h"]).eqNullSafe(True)
                | (F.get(t, j + 1)["h"] == g["h"]).eqNullSafe(True),
            ),
        )
        return F.sort_array(F.transform(paired, lambda g: g["i"]))

    # Looking up a handful of hashes is quicker than sorting positions with them.
    return let(again, lambda repeated: F.when(F.size(repeated) <= 12, few(repeated)).otherwise(many()))


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word phrases that occur at least twice."""

    def total(at: Column) -> Column:
        steps = F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(w: Column) -> Column:
        phrases = F.transform(
            F.slice(w, F.lit(1), F.size(w) - 2),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
        )
        return let(
            phrases,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(_places(h), total)),
        )

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(words, count)).cast("long")


def text_statistics(text: Column) -> Column:
    """Struct of the counts behind the rules; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def counts(lines: Column, words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    written = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return let(written, lambda lines: let(words_of(text), lambda words: counts(lines, words)))


def _features(s: Column) -> dict[str, Column]:
    words = F.greatest(s["n_words"], F.lit(1))
    return {
        "word_length": s["word_chars"] / words,
        "symbol_rate": F.sqrt(s["n_symbols"] / words),
        "dup_line_share": F.sqrt(s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1))),
        "repeat_share": F.sqrt(s["n_repeat_words"] / words),
    }


def _distance2(centre: Column, factor: Column) -> Column:
    """Squared Mahalanobis distance by forward substitution with a Cholesky factor."""
    z: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - centre[name]
        for j in range(i):
            rest = rest - factor[f"l{i}{j}"] * z[j]
        z.append(rest / factor[f"l{i}{i}"])
    return reduce(lambda a, b: a + b, (x * x for x in z))


def _leaning(stats: DataFrame) -> DataFrame:
    """Numbers per group, each drawn towards that of all texts by the group's size ``n``."""
    whole = stats.where(F.col("grp") == ALL).first()
    if whole is None:
        return stats
    size = F.col("n")
    leaning = [
        ((size * F.col(c) + TABLE_TEXTS * whole[c]) / (size + TABLE_TEXTS)).alias(c)
        for c in stats.columns if c not in ("grp", "n")
    ]
    return stats.select("grp", "n", *leaning)


def _centre() -> Column:
    return F.struct(*(F.col(f"m{i}").alias(name) for i, name in enumerate(FEATURES))).alias("centre")


def _estimates(core: DataFrame) -> DataFrame:
    """Per group the mean and the Cholesky factor of the covariance of its core texts."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    stats = core.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.avg(name).alias(f"m{i}") for i, name in enumerate(FEATURES)),
        *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in pairs),
    )
    out = _leaning(saved(stats, "robust-core"))
    for i, j in pairs:
        value = F.col(f"c{i}{j}")
        if i == j:
            value = value + SPREAD_FLOOR[FEATURES[i]] ** 2
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return out.select("grp", _centre(), F.struct(*(f"l{i}{j}" for i, j in pairs)).alias("factor"))


def _robust_fit(points: DataFrame) -> DataFrame:
    """Centre, factor and distance scale per group, by concentration steps.

    The first core holds the texts nearest to the medians.  Each step refits the
    core and keeps the nearest three quarters, so the determinant never grows.
    """
    points = points.unionByName(points.withColumn("grp", F.lit(ALL).cast("long")))
    medians = points.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.percentile_approx(name, 0.5, 1000).alias(f"m{i}") for i, name in enumerate(FEATURES)),
    )
    fit = _leaning(saved(medians, "robust-medians")).select("grp", _centre())
    distance = reduce(
        lambda a, b: a + b,
        (F.pow((F.col(n) - F.col("centre")[n]) / floor, F.lit(2)) for n, floor in SPREAD_FLOOR.items()),
    )
    for _ in range(CONCENTRATION_STEPS):
        measured = points.join(saved(fit, "robust-fit"), "grp").withColumn("d2", distance)
        edges = measured.groupBy("grp").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("edge"))
        core = measured.join(saved(edges, "robust-edge"), "grp").where("d2 <= edge")
        fit, distance = _estimates(core), _distance2(F.col("centre"), F.col("factor"))
    fit = saved(fit, "robust-fit")
    scales = points.join(fit, "grp").groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"),
        F.greatest(F.lit(1.0), F.percentile_approx(distance, 0.5, 1000) / CHI2_MEDIAN).alias("scale"),
    )
    return saved(fit.join(_leaning(saved(scales, "robust-scales")).drop("n"), "grp"), "robust-fit")


def apply_quality_rules(
    docs: DataFrame,
    keep: list[str] | None = None,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) plus a struct ``quality_rules``.

    Its fields are the counts of `text_statistics`, ``base_failed``, ``distance2``
    (NULL for texts that failed the fixed limits) and ``kept``.  Repeated rows are
    judged alike.  NULL languages and sources form groups of their own.  An existing
    column named ``quality_rules`` is replaced.
    """
    carried = [c for c in (keep if keep is not None else docs.columns) if c != "quality_rules"]
    s = F.col("quality_rules")
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
    own_group = F.xxhash64(F.to_json(F.struct(F.col(lang).alias("a"), F.col(source).alias("b"))))
    measured = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carried)).alias("row") if carried else F.lit(None).alias("row"),
        own_group.alias("grp"),
        text_statistics(F.col(text)).alias("quality_rules"),
    ).withColumn("quality_rules", s.withField("base_failed", failed))
    measured = saved(measured, "text-statistics")

    points = measured.where(~s["base_failed"]).select("grp", *(c.alias(n) for n, c in _features(s).items()))
    fit = _robust_fit(points)

    names = [c.alias(n) for n, c in _features(s).items()]
    distance2 = F.when(~s["base_failed"], _distance2(F.col("centre"), F.col("factor")) / F.col("scale"))
    judged = measured.join(fit, "grp", "left").select("*", *names).withColumn("d2", distance2)
    kept = ~s["base_failed"] & F.coalesce(F.col("d2") <= MAX_DISTANCE2, F.lit(True))
    return judged.select(
        *(F.col("row")[c].alias(c) for c in carried),
        s.withField("distance2", F.col("d2")).withField("kept", kept).alias("quality_rules"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    rules = apply_quality_rules(documents(spark, folder), keep=["doc_id"])
    return rules.select("doc_id", "quality_rules.*").drop("n_lines")
