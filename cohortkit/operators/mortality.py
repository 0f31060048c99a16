"""ICU mortality: stays of patients with a recorded death, and days to death.

A stay qualifies when its admission is flagged as ending in death or its
patient has a date of death.  The stay's discharge time is never consulted,
so every earlier stay of a patient who died later qualifies too.  Days are
whole 24-hour periods from ICU entry to midnight of the date of death,
truncated toward zero (negative when the death date precedes entry).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.time import whole_days

MORTALITY_COLUMNS = [
    "subject_id", "hadm_id", "stay_id", "icustay_admittime", "dod", "mortality_days", "mortality_status",
]


def icu_mortality(
    icustays: DataFrame,
    admissions: DataFrame,
    patients: DataFrame,
    limit_days: int | None = None,
    subject_id: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """ICU stays with a recorded death, days from ICU entry to death and a status label.

    Stays need an admissions row; the patients row is optional.  With
    ``limit_days`` (0 is a real limit) only deaths within that many days are
    kept, negative days included and unknown days dropped, and the label reads
    "ICU Mortality within N days"; without it every recorded death is kept as
    "ICU Patient Death".  Sorted by days, unknown days last.
    """
    stays = icustays.select("subject_id", "hadm_id", "stay_id", F.col("intime").alias("icustay_admittime"))
    if subject_id is not None:
        stays = stays.where(F.col("subject_id") == F.lit(int(subject_id)).cast("long"))
    joined = stays.join(admissions.select("hadm_id", "hospital_expire_flag"), "hadm_id").join(
        patients.select("subject_id", "dod"), "subject_id", "left"
    )
    died = (F.col("hospital_expire_flag") == 1) | F.col("dod").isNotNull()
    days = F.when(F.col("dod").isNotNull(), whole_days("icustay_admittime", "dod"))
    out = joined.where(died).withColumn("mortality_days", days)
    if limit_days is None:
        status = F.lit("ICU Patient Death")
    else:
        out = out.where(F.col("mortality_days") <= F.lit(int(limit_days)))
        status = F.lit(f"ICU Mortality within {int(limit_days)} days")
    out = out.withColumn("mortality_status", status).select(*MORTALITY_COLUMNS)
    if ordered:
        out = out.orderBy(F.asc_nulls_last("mortality_days"))
    return out


def mortality_counts_by_limit(mortality: DataFrame, limits: list[int]) -> DataFrame:
    """Stays and patients with death within each limit, from one pass over ``mortality``.

    ``mortality`` is the unlimited extract.  Rows are first reduced to one per
    patient (earliest days to death and, per limit, the number of stays within
    it); a patient counts for a limit when that earliest value is within it.
    Every limit gets a row, zero included; counts never fall as the limit grows.
    """
    days = F.col("mortality_days")
    per_subject = mortality.groupBy("subject_id").agg(
        F.min(days).alias("_first"),
        *[F.count(F.when(days <= lim, F.lit(1))).alias(f"s{i}") for i, lim in enumerate(limits)],
    )
    totals = per_subject.groupBy().agg(
        *[F.coalesce(F.sum(f"s{i}"), F.lit(0)).cast("long").alias(f"s{i}") for i in range(len(limits))],
        *[
            F.count(F.when((F.col("_first") <= lim) & F.col("subject_id").isNotNull(), F.lit(1))).alias(f"p{i}")
            for i, lim in enumerate(limits)
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(int(lim)).alias("limit_days"),
                F.col(f"s{i}").cast("long").alias("n_stays"),
                F.col(f"p{i}").cast("long").alias("n_subjects"),
            )
            for i, lim in enumerate(limits)
        ]
    )
    return totals.select(F.inline(rows))


def mortality_by_gender(mortality: DataFrame, patients: DataFrame, within_days: int = 30) -> DataFrame:
    """Per patient gender (NULL when unknown): stays with a death, patients, and deaths within a limit."""
    genders = patients.select("subject_id", "gender")
    return (
        mortality.join(genders, "subject_id", "left")
        .groupBy("gender")
        .agg(
            F.count(F.lit(1)).alias("n_stays"),
            F.count_distinct("subject_id").alias("n_subjects"),
            F.count(F.when(F.col("mortality_days") <= within_days, F.lit(1))).alias("n_within_30d"),
        )
    )
