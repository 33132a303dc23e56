"""Callers about to fall silent."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_HOURS = 168
RECENT_HOURS = (24, 72, 168, 336)
FEATURES = ["log_idle", "log_calls", "log_days", *[f"log_calls_{h}h" for h in RECENT_HOURS]]


def activity_before(calls: DataFrame, cut: datetime) -> DataFrame:
    """One row per caller with calls up to ``cut``: how long ago the last one was, and recent volumes.

    Only the last two weeks before ``cut`` are told apart, so that a caller looks the
    same whether the data before ``cut`` is long or short.
    """
    hours_ago = (F.lit(cut).cast("timestamp").cast("double") - F.col("timestamp").cast("double")) / 3600
    rows = calls.where(F.col("timestamp") <= F.lit(cut)).select("caller_number", hours_ago.alias("ago"))
    recent = F.col("ago") < RECENT_HOURS[-1]
    return rows.groupBy("caller_number").agg(
        F.log1p(F.least(F.min("ago"), F.lit(float(RECENT_HOURS[-1])))).alias("log_idle"),
        F.log1p(F.count_if(recent)).alias("log_calls"),
        F.log1p(F.count_distinct(F.when(recent, F.floor(F.col("ago") / 24)))).alias("log_days"),
        *[F.log1p(F.count_if(F.col("ago") < h)).alias(f"log_calls_{h}h") for h in RECENT_HOURS])


def _probability(scaler: StandardScalerModel, regression: LogisticRegressionModel) -> Column:
    """The regression's probability as an expression of the features.

    Tasks then need numbers only. A fitted model can hold on to its session, which can't be sent to them.
    """
    margin = F.lit(regression.intercept)
    fitted = [v.toArray().tolist() for v in (scaler.mean, scaler.std, regression.coefficients)]
    for name, mean, deviation, weight in zip(FEATURES, *fitted, strict=True):
        if deviation:  # a feature that never varied tells nothing
            margin += (F.col(name) - mean) / deviation * weight
    return 1 / (1 + F.exp(-margin))


def inactivity_risk(clean: DataFrame) -> DataFrame:
    """Each caller's probability of placing no calls in the week after the last record.

    A logistic regression learns from the callers known a week before the end: their
    activity up to then, and whether they called in the last week. It is applied to the
    activity up to the end. If all or none of those callers fell silent, or none is
    known, their share of silent callers (0.5 if none is known) is everyone's risk.
    Rows without caller or time are left out.
    """
    calls = clean.where(F.col("caller_number").isNotNull() & F.col("timestamp").isNotNull()).select("caller_number", "timestamp")
    end = calls.agg(F.max("timestamp")).first()[0]
    if end is None:
        return calls.select("caller_number", F.lit(0.0).alias("inactivity_risk"))
    cut = end - timedelta(hours=HORIZON_HOURS)
    active = calls.where(F.col("timestamp") > F.lit(cut)).select("caller_number").distinct().withColumn("silent", F.lit(0.0))
    known = activity_before(calls, cut).join(active, "caller_number", "left").fillna(1.0, ["silent"]).checkpoint()
    share = known.agg(F.avg("silent")).first()[0]
    now = activity_before(calls, end)
    if share in (None, 0.0, 1.0):
        return now.select("caller_number", F.lit(0.5 if share is None else share).alias("inactivity_risk"))
    _, scaler, regression = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="silent", regParam=0.001, maxIter=50),
    ]).fit(known).stages
    return now.select("caller_number", _probability(scaler, regression).alias("inactivity_risk"))
