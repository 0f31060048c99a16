"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last
keep the columns of the documents table.  `run` stores each stage's result in the shared
work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import documents, saved
from cohortkit.llm.mixing import mix_by_source
from cohortkit.llm.near_duplicates import near_duplicate_groups
from cohortkit.llm.packing import pack_texts
from cohortkit.llm.quality_rules import apply_quality_rules
from cohortkit.llm.suffix_dedup import remove_repeated_text


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs).where("quality_rules.kept").drop("quality_rules")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id, and those that share one, are told apart by all their columns.
    """
    shared = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").select("doc_id")
    shared = saved(shared, "shared-ids")
    keyed = docs.withColumn("__key", F.col("doc_id"))
    if not shared.isEmpty():
        same = docs["doc_id"].eqNullSafe(shared["doc_id"])
        apart = docs.join(shared, same, "left_semi").withColumn("__key", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
        single = docs.join(shared, same, "left_anti").withColumn("__key", F.col("doc_id"))
        keyed = saved(single.unionByName(apart.dropDuplicates(["__key"])), "keyed-documents")
    first = near_duplicate_groups(keyed, "__key").where("__key = group_id").select("__key")
    return keyed.join(first, "__key", "left_semi").select(*docs.columns)


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents have; emptied ones go.

    A cut can fall inside a character; what is left of such a character goes too.
    Everything else stays, also NULL texts and replacement characters (U+FFFD) that a text
    had before; U+FDD0, which isn't a character, stands for these meanwhile.
    """
    cut = remove_repeated_text(docs.withColumn("__missing", F.col("text").isNull()))
    kept = F.col("kept_bytes").cast("string")
    had, stand_in = F.lit("\uFFFD"), F.lit("\uFDD0")
    whole = F.translate(F.make_valid_utf8(F.replace(kept, had, stand_in)), "\uFFFD", "")
    text = F.when(F.col("n_removed") > 0, F.replace(whole, stand_in, had)).when(~F.col("__missing"), kept)
    left = cut.where("n_removed = 0 OR octet_length(kept_bytes) > 0").withColumn("text", text)
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_by_source(docs).drop("mix")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
