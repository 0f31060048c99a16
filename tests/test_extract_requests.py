"""Extracts by one call each, and lists of requests."""

from __future__ import annotations

import tempfile

import pytest

from cohortkit.plans import extracts
from cohortkit.plans.extracts import ExtractRequest, run_requests
from golden import golden_tables


def test_each_request_has_its_own_folder(spark):
    root = tempfile.mkdtemp(prefix="requests-")
    t = golden_tables(spark)
    requests = [
        ExtractRequest(7, "stays_by_diagnosis", {"term": "pneumonia"}),
        ExtractRequest(8, "stays_by_diagnosis", {"term": "no such title"}),
        ExtractRequest(9, "vital_signs", {"label_term": "heart", "subject_id": 1}),
        ExtractRequest(10, "icu_mortality", {"limit_days": 0, "subject_id": 5}),
    ]
    sizes = {r.request_no: (r.row_count, r.n_subjects) for r in run_requests(t, requests, root).collect()}
    assert sizes == {7: (3, 2), 8: (0, 0), 9: (2, 1), 10: (1, 1)}
    assert spark.read.parquet(f"{root}/0007-stays_by_diagnosis").count() == 3


def test_bad_requests_fail_before_anything_is_written(spark):
    t = golden_tables(spark)
    for requests in (
        [ExtractRequest(1, "no_such_extract")],
        [ExtractRequest(1, "patient_gender"), ExtractRequest(1, "admission_race")],
        [],
    ):
        with pytest.raises(ValueError):
            run_requests(t, requests, "/not/written")
    with pytest.raises(TypeError):
        run_requests(t, [ExtractRequest(1, "patient_gender", {"limit_days": 3})], "/not/written")


def test_every_extract_runs_without_parameters(spark):
    t = golden_tables(spark)
    sizes = {name: extract(t).count() for name, extract in extracts.EXTRACTS.items()}
    assert sizes == {
        "admission_ages": 5, "admission_race": 6, "patient_gender": 5, "stays_by_diagnosis": 15,
        "sepsis_cohort": 4, "vital_signs": 3, "ventilation_episodes": 4, "icu_mortality": 5,
    }
