"""Diagnosis-based cohorts: title search, sepsis cohort and diagnosis counts.

Diagnoses attach to hospital admissions, so every ICU stay of an admission
inherits all of its diagnoses.  A diagnosis row is "titled" when its exact
(code, version) pair is in the dictionary; untitled rows are ignored by every
extract here.  The dictionary is small and fixed in size, so Spark's
size-checked broadcast normally ships it to every task instead of shuffling
the diagnoses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.cohort import restrict_subjects
from cohortkit.functions.text import contains_term, is_sepsis_title

DIAGNOSIS_KEY = ["icd_code", "icd_version"]

STAY_DIAGNOSIS_COLUMNS = [
    "subject_id",
    "hadm_id",
    "icustay_id",
    "first_careunit",
    "last_careunit",
    "intime",
    "outtime",
    "los",
    "gender",
    "age_at_admission",
    "dod",
    "icd_code",
    "icd_version",
    "long_title",
]


def titled_diagnoses(diagnoses: DataFrame, dictionary: DataFrame, *columns: str) -> DataFrame:
    """Diagnosis rows found in the dictionary by exact (code, version), with the title."""
    keep = list(dict.fromkeys([*columns, *DIAGNOSIS_KEY]))
    titles = dictionary.select(*DIAGNOSIS_KEY, "long_title")
    return diagnoses.select(*keep).join(titles, DIAGNOSIS_KEY)


def diagnosis_codes_by_term(dictionary: DataFrame, term: str | None = "") -> DataFrame:
    """Dictionary rows whose title contains ``term`` (a LIKE pattern, any case)."""
    return dictionary.select(*DIAGNOSIS_KEY, "long_title").where(contains_term("long_title", term))


def stays_by_diagnosis(
    icustays: DataFrame,
    admissions: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    dictionary: DataFrame,
    term: str | None = "",
    ordered: bool = True,
) -> DataFrame:
    """ICU stays with demographics, once per diagnosis whose title contains ``term``.

    Only stays whose admission exists are kept.  Repeated diagnosis rows give
    repeated output rows.  ``age_at_admission`` is the patient's anchor age,
    not adjusted by year; patient columns are NULL when the patient is
    unknown.  The empty term matches every titled diagnosis.
    """
    matches = titled_diagnoses(diagnoses, diagnosis_codes_by_term(dictionary, term), "hadm_id")
    stays = icustays.select(
        "subject_id", "hadm_id", F.col("stay_id").alias("icustay_id"),
        "first_careunit", "last_careunit", "intime", "outtime", "los",
    ).join(admissions.select("hadm_id"), "hadm_id", "left_semi")
    people = patients.select("subject_id", "gender", F.col("anchor_age").alias("age_at_admission"), "dod")
    out = (
        stays.join(matches, "hadm_id")
        .join(people, "subject_id", "left")
        .select(*STAY_DIAGNOSIS_COLUMNS)
    )
    if ordered:
        out = out.orderBy(F.asc_nulls_last("subject_id"), F.asc_nulls_last("intime"))
    return out


def _sorted_set(column) -> F.Column:
    return F.array_sort(F.collect_set(column))


def admission_diagnosis_sets(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per admission: the number and sorted sets of its titled codes, versions and titles.

    The sets are bounded by the dictionary, however many rows an admission
    repeats, and ``collect_set`` deduplicates them in the map-side partial
    aggregate.
    """
    titled = titled_diagnoses(diagnoses, dictionary, "hadm_id")
    return titled.groupBy("hadm_id").agg(
        F.size(F.collect_set("icd_code")).cast("long").alias("num_diagnoses"),
        _sorted_set("icd_code").alias("icd_codes"),
        _sorted_set("icd_version").alias("icd_versions"),
        _sorted_set("long_title").alias("long_titles"),
    )


def sepsis_cohort(
    icustays: DataFrame,
    diagnoses: DataFrame,
    dictionary: DataFrame,
    subject_id: int | None = None,
    required_term: str | None = None,
    keep_all_diagnoses: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """ICU stays whose admission has a sepsis diagnosis and at least two distinct codes.

    A sepsis title, lower-cased, contains "sepsis" or "septicemia" or starts
    with "septic".  Codes are counted ignoring version.  The three lists are
    independent sorted sets.

    ``required_term`` also demands a titled diagnosis matching that term.  By
    default the counts and lists then keep only the matching diagnoses (so the
    sepsis code itself may be missing); ``keep_all_diagnoses=True`` keeps the
    full lists for the same stays.

    Plan: one aggregation of titled diagnoses per admission computes the
    eligibility flags and the sets together, then a join to the stays.  With
    ``subject_id`` the diagnoses are first reduced to that patient's
    admissions, since the subject filter cannot reach them otherwise.
    """
    stays = icustays.select("subject_id", "hadm_id", "stay_id")
    if subject_id is not None:
        stays = restrict_subjects(stays, int(subject_id))
    stays = stays.distinct()
    diag = diagnoses.select("hadm_id", *DIAGNOSIS_KEY)
    if subject_id is not None:
        diag = diag.join(stays.select("hadm_id"), "hadm_id", "left_semi")
    titled = titled_diagnoses(diag, dictionary, "hadm_id")

    aggs = [
        F.max(is_sepsis_title("long_title")).alias("has_sepsis"),
        F.size(F.collect_set("icd_code")).alias("n_codes"),
    ]
    trimmed = required_term is not None and not keep_all_diagnoses
    if required_term is not None:
        keep = contains_term("long_title", required_term)
        aggs.append(F.max(keep).alias("has_required"))
    if trimmed:

        def kept(column: str) -> F.Column:
            return F.when(keep, F.col(column))

        aggs += [
            F.size(F.collect_set(kept("icd_code"))).cast("long").alias("num_diagnoses"),
            _sorted_set(kept("icd_code")).alias("icd_codes"),
            _sorted_set(kept("icd_version")).alias("icd_versions"),
            _sorted_set(kept("long_title")).alias("long_titles"),
        ]
    else:
        aggs += [
            F.size(F.collect_set("icd_code")).cast("long").alias("num_diagnoses"),
            _sorted_set("icd_code").alias("icd_codes"),
            _sorted_set("icd_version").alias("icd_versions"),
            _sorted_set("long_title").alias("long_titles"),
        ]
    per_admission = titled.groupBy("hadm_id").agg(*aggs)
    qualifying = per_admission.where(F.col("has_sepsis") & (F.col("n_codes") >= 2))
    if required_term is not None:
        qualifying = qualifying.where(F.col("has_required"))
    out = stays.join(qualifying, "hadm_id").select(
        "subject_id", "hadm_id", "stay_id", "num_diagnoses", "icd_codes", "icd_versions", "long_titles"
    )
    if ordered:
        out = out.orderBy(F.asc_nulls_last("subject_id"), F.asc_nulls_last("hadm_id"))
    return out


def sepsis_admissions(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every admission (ICU or not) with a sepsis diagnosis and its number of sepsis codes."""
    sepsis_titles = dictionary.select(*DIAGNOSIS_KEY, "long_title").where(is_sepsis_title("long_title"))
    titled = titled_diagnoses(diagnoses, sepsis_titles, "subject_id", "hadm_id")
    return titled.groupBy("subject_id", "hadm_id").agg(
        F.count_distinct("icd_code").alias("n_sepsis_codes")
    )


def patients_per_diagnosis(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per dictionary diagnosis: distinct patients and admissions carrying it.

    Diagnoses are aggregated by (code, version) before the dictionary join,
    so only one row per code meets the titles.
    """
    counts = diagnoses.groupBy(*DIAGNOSIS_KEY).agg(
        F.count_distinct("subject_id").alias("n_subjects"),
        F.count_distinct("hadm_id").alias("n_admissions"),
    )
    return counts.join(dictionary.select(*DIAGNOSIS_KEY, "long_title"), DIAGNOSIS_KEY).select(
        *DIAGNOSIS_KEY, "long_title", "n_subjects", "n_admissions"
    )


def distinct_patients_by_title_approx(diagnoses: DataFrame, dictionary: DataFrame, log2_bins: int = 14) -> DataFrame:
    """Approximate distinct patients per dictionary diagnosis.

    One HyperLogLog sketch per (code, version) is merged map-side, so the shuffle
    carries a sketch per code and partition rather than the (code, patient) pairs.
    With 2^14 bins the standard error is below 1 %; a few patients are counted exactly.
    """
    counts = diagnoses.groupBy(*DIAGNOSIS_KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", F.lit(log2_bins))).alias("n_subjects_approx")
    )
    return counts.join(dictionary.select(*DIAGNOSIS_KEY, "long_title"), DIAGNOSIS_KEY).select(
        *DIAGNOSIS_KEY, "long_title", F.coalesce("n_subjects_approx", F.lit(0)).cast("long").alias("n_subjects_approx")
    )


def cohort_sizes_by_term(
    spark: SparkSession,
    icustays: DataFrame,
    admissions: DataFrame,
    diagnoses: DataFrame,
    dictionary: DataFrame,
    terms: Sequence[str],
) -> DataFrame:
    """Rows, stays and patients the diagnosis search finds, for several terms in one pass.

    Each dictionary row is tagged with the terms its title matches (a fixed,
    caller-given list), so the diagnoses and stays are scanned and joined
    once for all terms.  Terms that match nothing still get a row of zeros.
    """
    tags = F.array_compact(F.array(*[F.when(contains_term("long_title", t), F.lit(t)) for t in terms]))
    tagged = (
        dictionary.select(*DIAGNOSIS_KEY, tags.alias("terms"))
        .where(F.size("terms") > 0)
        .select(*DIAGNOSIS_KEY, F.explode("terms").alias("term"))
    )
    hits = diagnoses.select("hadm_id", *DIAGNOSIS_KEY).join(tagged, DIAGNOSIS_KEY)
    stays = icustays.select("subject_id", "hadm_id", "stay_id").join(
        admissions.select("hadm_id"), "hadm_id", "left_semi"
    )
    # Rows are first counted per (term, stay), so the distinct counts run over
    # one row per stay and term instead of one per diagnosis.
    per_stay = stays.join(hits, "hadm_id").groupBy("term", "stay_id", "subject_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    sizes = per_stay.groupBy("term").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count_distinct("stay_id").alias("n_stays"),
        F.count_distinct("subject_id").alias("n_subjects"),
    )
    wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(terms)], T.StructType([T.StructField("term", T.StringType())]))
    return wanted.join(sizes, "term", "left").select(
        "term",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_rows", "n_stays", "n_subjects")],
    )
