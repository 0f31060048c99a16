"""Risk of death predicted from first-day features, each patient by a model that never saw them."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RISK_INPUTS = ("age_admission", "heart_rate_max", "mean_bp_min", "spo2_min", "temperature_max", "ventilated")


def _risk(train: DataFrame, scored: DataFrame, penalty: float) -> DataFrame:
    """``scored`` with ``death_risk`` by a logistic regression trained on ``train``."""
    extremes = [f(c).alias(f"{name}_{c}") for c in RISK_INPUTS for name, f in (("low", F.min), ("high", F.max))]
    seen = train.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("died"), F.lit(0.0)).alias("deaths"), *extremes).first()
    # A missing value takes the mean, so an input that is always the same or missing tells nothing.
    inputs = [c for c in RISK_INPUTS if seen[f"low_{c}"] is not None and seen[f"low_{c}"] < seen[f"high_{c}"]]
    if seen["deaths"] in (0, seen["n"]) or not inputs:
        return scored.withColumn("death_risk", F.lit(seen["deaths"] / max(seen["n"], 1)))
    filled = [f"{c}_filled" for c in inputs]
    model = Pipeline(stages=[
        Imputer(strategy="mean", inputCols=inputs, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="assembled"),
        StandardScaler(withMean=True, withStd=True, inputCol="assembled", outputCol="features"),
        # Spark halves the squared weights, hence twice the penalty.
        LogisticRegression(labelCol="died", regParam=2 * penalty, standardization=False, maxIter=200, tol=1e-12),
    ]).fit(train)
    return model.transform(scored).withColumn("death_risk", vector_to_array("probability")[1])


def mortality_risk_scores(first_day_features: DataFrame, folds: int = 5, penalty: float = 0.005) -> DataFrame:
    """``death_risk`` per ICU stay: the probability of death within 30 days of ICU entry.

    Patients are dealt into ``folds`` by ``subject_id``; the stays of a fold are scored by
    a logistic regression trained on all others.  Missing inputs take the mean of the
    training stays, and inputs are standardised by their figures.  ``penalty`` times the
    sum of squared weights is added to the mean log loss.  Without a death among the
    training stays the risk is 0; if all of them died, it is 1.

    ``first_day_features`` is read several times per fold, so pass a stored table.
    """

    def number(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value), value).alias(name)

    rows = first_day_features.select(
        "subject_id", "stay_id", F.pmod("subject_id", F.lit(folds)).cast("int").alias("fold"), "died_30d",
        F.col("died_30d").cast("double").alias("died"), *[number(c) for c in RISK_INPUTS],
    )
    result = ["subject_id", "stay_id", "fold", "died_30d", "death_risk"]
    scored = [_risk(rows.where(F.col("fold") != k), rows.where(F.col("fold") == k), penalty) for k in range(folds)]
    return reduce(DataFrame.unionByName, [s.select(*result) for s in scored])


def area_under_roc(scores: DataFrame) -> float | None:
    """How often a stay with a death has a higher ``death_risk`` than one without; ties count half.

    None if all stays had the same outcome.
    """
    labelled = scores.select("death_risk", F.col("died_30d").cast("double").alias("died"))
    if labelled.agg(F.count_distinct("died")).first()[0] < 2:
        return None
    # No bins: every distinct risk is a threshold of its own.
    return BinaryClassificationEvaluator(rawPredictionCol="death_risk", labelCol="died", numBins=0).evaluate(labelled)
