"""The usage shown in the README works as written."""

from __future__ import annotations

import os
import tempfile

from cohortkit import ClinicalTables
from cohortkit.operators import diagnoses, ventilation


def test_readme_batch_example(spark):
    t = ClinicalTables.from_files(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    cohort = diagnoses.sepsis_cohort(t.icustays, t.diagnoses_icd, t.d_icd_diagnoses)
    episodes = ventilation.ventilation_episodes(t.chartevents, t.d_items, rule="gap")
    out = tempfile.mkdtemp(prefix="readme-")
    cohort.write.parquet(f"{out}/sepsis_cohort")
    assert spark.read.parquet(f"{out}/sepsis_cohort").count() == cohort.count()
    assert episodes.columns[-1] == "ventilation_hours"
