"""Keeping a stored sepsis cohort current as diagnosis rows arrive.

``CohortStore`` keeps the diagnoses received so far and the cohort, both in buckets by
admission.  Merging a batch reads and rewrites only the buckets of the admissions it
touches: their stays are inserted, replaced or removed, and no stay appears twice.
Readers see a merge whole or not at all, and one that stops midway is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.diagnoses import sepsis_cohort
from cohortkit.sources.buckets import BucketStore
from cohortkit.sources.schemas import DIAGNOSES_ICD
from cohortkit.sources.tables import check_schema


class CohortStore:
    """A sepsis cohort table under ``root`` maintained by merging diagnosis batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        icustays: DataFrame,
        dictionary: DataFrame,
        buckets: int = 64,
        **cohort_options: object,
    ) -> None:
        self.icustays = icustays
        self.dictionary = dictionary
        self.options = cohort_options
        empty = spark.createDataFrame([], DIAGNOSES_ICD)
        schema = self._cohort(empty, icustays).schema
        self._diagnoses = BucketStore(spark, f"{root.rstrip('/')}/diagnoses", DIAGNOSES_ICD, ["hadm_id"], buckets)
        self._stays = BucketStore(spark, f"{root.rstrip('/')}/cohort", schema, ["hadm_id"], buckets)

    def _cohort(self, diagnoses: DataFrame, stays: DataFrame) -> DataFrame:
        return sepsis_cohort(stays, diagnoses, self.dictionary, ordered=False, **self.options)

    def received(self) -> DataFrame:
        """Every diagnosis row received so far."""
        return self._diagnoses.read()

    def current(self) -> DataFrame:
        """The cohort over all diagnoses received so far."""
        return self._stays.read()

    def initialize(self, diagnoses: DataFrame) -> DataFrame:
        """Store the first load and the cohort computed over it (batch number 1)."""
        return self.merge(diagnoses, batch_number=1)

    def merge(self, batch: DataFrame, batch_number: int | None = None) -> DataFrame:
        """Merge further diagnosis rows; returns the new current cohort.

        With ``batch_number``, which counts up, running the same merge again (for instance
        after a stop midway) neither stores the rows twice nor redoes finished work.
        """
        number = batch_number if batch_number is not None else self._diagnoses.number + 1
        if number <= self._stays.number:
            return self.current()
        batch = check_schema(batch, DIAGNOSES_ICD, "diagnoses_icd")
        touched = self._diagnoses.touched(batch)
        if number > self._diagnoses.number:
            self._diagnoses.replace(self._diagnoses.read(touched).unionByName(batch), touched, number)
        stays = self.icustays.where(self._stays.bucket().isin(touched))
        self._stays.replace(self._cohort(self._diagnoses.read(touched), stays), touched, number)
        return self.current()
