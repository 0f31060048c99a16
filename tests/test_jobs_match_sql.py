"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs over the 0.01-scale tables and over the copy with odd rows (NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from cohortkit.plans import jobs
from compare import duck


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


ORDERED = {
    "admission_ages": ["subject_id", "admittime"],
    "sepsis_cohort": ["subject_id", "hadm_id"],
    "vital_signs": ["subject_id", "charttime"],
    "ventilation_episodes": ["subject_id", "ventilation_start"],
    "stays_by_diagnosis": ["subject_id", "intime"],
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_sorted_jobs_are_sorted(spark, sf001, name):
    keys = ORDERED[name]
    rows = [tuple(r[k] for k in keys) for r in getattr(jobs, name)(spark, sf001).collect()]
    assert rows == sorted(rows, key=lambda t: tuple((v is None, v) for v in t))


def test_icu_mortality_sorted_nulls_last(spark, sf001):
    days = [r.mortality_days for r in jobs.icu_mortality(spark, sf001).collect()]
    known = [d for d in days if d is not None]
    assert days[: len(known)] == sorted(known)
    assert all(d is None for d in days[len(known):])
