"""Restricting a table to a set of patients.

A patient set can be a single id, a Python collection of ids or a DataFrame
with a ``subject_id`` column.  A scalar is always a real filter (``0`` is a
patient id).  An empty Python collection means "everyone", as it does for the
extract functions' defaults; pass a large cohort as a DataFrame.  It is applied with a left semi
join, so it never has to pass through the driver, and an empty cohort means
nobody unless ``empty_means_all`` is set.
"""

from __future__ import annotations

import numbers
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Subjects = int | Iterable[int] | DataFrame | None


def restrict_subjects(
    df: DataFrame,
    subjects: Subjects,
    column: str = "subject_id",
    empty_means_all: bool = False,
) -> DataFrame:
    """Keep the rows of ``df`` whose ``column`` is one of ``subjects``."""
    if subjects is None:
        return df
    if isinstance(subjects, DataFrame):
        cohort = subjects.select(F.col("subject_id").alias(column)).where(F.col(column).isNotNull())
        if empty_means_all and cohort.isEmpty():
            return df
        return df.join(cohort, on=column, how="left_semi").select(*df.columns)
    if isinstance(subjects, numbers.Integral):
        return df.where(F.col(column) == F.lit(int(subjects)).cast("long"))
    ids = sorted({int(s) for s in subjects})
    if not ids:
        return df
    return df.where(F.col(column).isin(ids))
