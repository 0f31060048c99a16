"""Cross-fitted risk scores against a direct minimisation, and their corner cases.

All rows are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortkit.operators.risk import RISK_INPUTS, area_under_roc, mortality_risk_scores

COLUMNS = (
    "subject_id long, stay_id long, age_admission int, heart_rate_max double, mean_bp_min double, "
    "spo2_min double, temperature_max double, ventilated boolean, died_30d boolean"
)


def stays(n: int, seed: int = 3) -> list[tuple]:
    """Older and ventilated patients die more often; one input is constant and some values are missing."""
    rng, rows = random.Random(seed), []
    for stay in range(n):
        age, ventilated = rng.randint(18, 91), rng.random() < 0.4
        maybe = [rng.choice([None, float("nan"), rng.gauss(m, 9), rng.gauss(m, 9)]) for m in (110, 60, 90)]
        died = rng.random() < 1 / (1 + math.exp(4 - age / 20 - ventilated))
        rows.append((stay // 2, stay, rng.choice([None, age, age]), *maybe, rng.choice([None, 37.1]), ventilated, died))
    return rows


def direct(rows: list[tuple], fold: int) -> dict[int, float]:
    """Newton's method on the penalised mean log loss over the rows of other folds."""
    x = np.array([[np.nan if v is None else float(v) for v in r[2:8]] for r in rows])
    y = np.array([float(r[8]) for r in rows])
    train = np.array([r[0] % 5 != fold for r in rows])
    x = np.where(np.isnan(x), np.nanmean(x[train], axis=0), x)
    x = np.delete(x, RISK_INPUTS.index("temperature_max"), axis=1)
    x = (x - x[train].mean(axis=0)) / x[train].std(axis=0, ddof=1)
    x = np.c_[np.ones(len(x)), x]
    ridge = np.diag([0.0] + [0.01] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x[train] @ w))
        slope = x[train].T @ (p - y[train]) / train.sum() + ridge @ w
        w -= np.linalg.solve((x[train].T * (p * (1 - p))) @ x[train] / train.sum() + ridge, slope)
    return {r[1]: 1 / (1 + np.exp(-v)) for r, v, t in zip(rows, x @ w, train) if not t}


def test_scores_match_a_direct_minimisation(spark):
    rows = stays(300)
    scores = mortality_risk_scores(spark.createDataFrame(rows, COLUMNS))
    got = {r.stay_id: r for r in scores.collect()}
    expected = {stay: risk for fold in range(5) for stay, risk in direct(rows, fold).items()}
    assert got.keys() == expected.keys() and len(got) == 300
    assert all(r.fold == r.subject_id % 5 for r in got.values())
    for stay, risk in expected.items():
        assert got[stay].death_risk == pytest.approx(risk, abs=1e-6), stay

    died = [got[r[1]].death_risk for r in rows if r[8]]
    lived = [got[r[1]].death_risk for r in rows if not r[8]]
    wins = sum((a > b) + (a == b) / 2 for a in died for b in lived)
    assert area_under_roc(scores) == pytest.approx(wins / len(died) / len(lived))


def test_training_stays_with_one_outcome_or_without_inputs(spark):
    def risks(rows):
        return {r.stay_id: r.death_risk for r in mortality_risk_scores(spark.createDataFrame(rows, COLUMNS)).collect()}

    known = (70, 90.0, 60.0, 95.0, 37.0)
    one_death = [(k, k, *known, False, k == 0) for k in range(5)]
    # The patient who died is scored by models that saw no death; the others' inputs are all alike.
    assert risks(one_death) == {0: 0.0, **{k: 0.25 for k in range(1, 5)}}
    assert risks([(k, k, *known, k == 1, True) for k in range(5)]) == {k: 1.0 for k in range(5)}
    assert risks([(5, 1, *known, True, True)]) == {1: 0.0}  # no other patient to learn from
    assert risks([]) == {}
    assert area_under_roc(mortality_risk_scores(spark.createDataFrame([], COLUMNS))) is None
