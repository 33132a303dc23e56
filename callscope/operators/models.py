"""Learned models over caller features: fraud scoring and usage segments.

Training and scoring run on Spark ML, so both spread over the cluster. The
feature table is checkpointed once and read by every fit, which keeps each
fit's lineage short.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.features import FEATURE_COLUMNS

FOLDS = 5
SEED = 7


def fraud_pipeline(seed: int = SEED) -> Pipeline:
    """Gradient-boosted trees on the caller features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=3, seed=seed),
    ])


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        "caller_number", vector_to_array("probability")[1].alias("fraud_score"))


def _fit_or_prior(train: DataFrame, seed: int):
    """A fitted model, or the positive share when the training labels hold
    one class only (nothing to learn)."""
    classes = train.agg(F.count_distinct("label").alias("k"), F.avg("label").alias("p")).first()
    if classes["k"] < 2:
        return None, float(classes["p"] or 0.0)
    return fraud_pipeline(seed).fit(train), None


def fraud_scores(features: DataFrame, labels: DataFrame, folds: int = FOLDS, seed: int = SEED,
                 model_path: str | None = None, parallelism: int = FOLDS + 1) -> DataFrame:
    """Fraud probability for every caller in ``features``.

    Labeled callers are scored out of fold: callers are split into ``folds``
    groups by a hash of their number and each group is scored by a model
    trained on the others, so no score comes from a model that saw its own
    label. Unlabeled callers are scored by a model trained on every label,
    which is saved to ``model_path`` for scoring new callers. The fold
    models and the full model are independent and are fitted concurrently
    (``parallelism`` Spark jobs at a time), as Spark ML's cross-validator does.
    """
    targets = labels.select("caller_number", F.col("is_fraud").cast("double").alias("label"))
    labeled = features.join(targets, "caller_number").withColumn(
        "fold", F.pmod(F.xxhash64("caller_number"), F.lit(folds)))
    unlabeled = features.join(targets, "caller_number", "left_anti")
    trainings = [labeled.where(F.col("fold") != k) for k in range(folds)] + [labeled]
    with ThreadPool(min(parallelism, len(trainings))) as pool:
        fitted = pool.map(lambda train: _fit_or_prior(train, seed), trainings)
    parts = []
    for k, (model, prior) in enumerate(fitted[:folds]):
        held_out = labeled.where(F.col("fold") == k)
        parts.append(_score(model, held_out) if model is not None else
                     held_out.select("caller_number", F.lit(prior).alias("fraud_score")))
    full, prior = fitted[folds]
    if full is not None:
        if model_path:
            full.write().overwrite().save(model_path)
        parts.append(_score(full, unlabeled))
    else:
        parts.append(unlabeled.select("caller_number", F.lit(prior).alias("fraud_score")))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    return scored


def score_new_callers(model_path: str, features: DataFrame) -> DataFrame:
    """Score callers with a saved fraud model."""
    return _score(PipelineModel.load(model_path), features)


SEGMENT_FEATURES = [
    "log_calls", "voice_share", "sms_share", "data_share", "night_share",
    "mean_duration", "mean_cost", "log_data_kb", "offnet_share", "callee_spread",
]


def usage_segments(features: DataFrame, k: int = 6, seed: int = SEED) -> tuple[DataFrame, PipelineModel]:
    """K-means segments of callers on standardised usage features: type mix,
    volume, timing, spend and reach. Returns the assignments and the model."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(features)
    assigned = model.transform(features).select(
        "caller_number", F.col("cluster").cast("int").alias("cluster"), "total_calls",
        "voice_share", "sms_share", "data_share", "night_share", "mean_cost",
    )
    return assigned, model
