"""Modelling jobs: fraud scores, usage segments, anomaly scores, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import anomalies, forecast, models
from callscope.operators.clean import clean_calls
from callscope.operators.features import caller_features
from callscope.session import checkpoint_base, new_work_dir, settings, use_utc
from callscope.sources import tables

# Counting distinct callees and days keeps up to three groups per record in
# memory, many times a stored record's size, so a task reads less than usual.
FEATURE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
RECORDS_IN_PARTITION = 250_000


def _feature_settings(spark: SparkSession, records: int) -> dict[str, str]:
    """Adaptive execution joins small partitions but never splits one that is
    grouped, so a larger table is dealt over more of them from the start."""
    partitions = -(-records // RECORDS_IN_PARTITION)
    if partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return FEATURE_SETTINGS
    return FEATURE_SETTINGS | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    records = tables.call_records(spark, data_dir)
    features = caller_features(clean_calls(records), tables.number_prefixes(spark, data_dir))
    checkpoint_base(spark)
    with settings(spark, _feature_settings(spark, records.count())):
        return features.checkpoint(eager=True)


def fraud_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fraud score for every caller, learned from ``caller_labels``; the model
    trained on all labels is saved to ``model_path`` (by default a new folder
    under the checkpoint folder)."""
    features = _features(spark, data_dir)
    path = model_path or new_work_dir(spark, "fraud_model")
    return models.fraud_scores(features, tables.caller_labels(spark, data_dir), model_path=path)


def caller_usage_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Usage segment of every caller."""
    assigned, _ = models.usage_segments(_features(spark, data_dir), k)
    return assigned


def usage_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return anomalies.usage_anomaly_scores(clean_calls(tables.call_records(spark, data_dir)))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return forecast.hourly_volume_forecast(clean_calls(tables.call_records(spark, data_dir)))
