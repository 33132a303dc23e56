"""The interactive analysis session as one job.

Cleans the feed, registers the raw and clean records as SQL views
(``cdr_data`` and ``processed_cdr_data``) and runs the session's overview,
distribution, top-k and edge queries, three of them as SQL. Each step's result
is small (a distribution, a top-k, a bounded edge sample); the job returns one
row per step with its row count and its rows as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import ranking, reports
from callscope.operators.clean import clean_calls
from callscope.session import use_utc
from callscope.sources import tables

RAW_VIEW = "cdr_data"
CLEAN_VIEW = "processed_cdr_data"

# The session's SQL, over the clean view.
CALL_TYPE_COUNTS_SQL = f"SELECT call_type, count(*) AS count FROM {CLEAN_VIEW} GROUP BY call_type"
TOP_SPENDERS_SQL = f"""
SELECT caller_number, CAST(sum(CAST(round(cost * 100) AS BIGINT)) / 100.0 AS DOUBLE) AS total_cost,
       count(*) AS total_calls,
       CAST(sum(CAST(round(cost * 100) AS BIGINT)) / 100.0 AS DOUBLE) / count(*) AS avg_cost_per_call
FROM {CLEAN_VIEW} GROUP BY caller_number
ORDER BY total_cost DESC NULLS LAST, caller_number ASC NULLS FIRST LIMIT 5
"""
DURATION_BY_TYPE_SQL = f"""
SELECT call_type, count(*) AS total_calls, avg(duration) AS avg_duration,
       min(duration) AS min_duration, max(duration) AS max_duration
FROM {CLEAN_VIEW} GROUP BY call_type
"""

EDGE_SAMPLE = 100


def _summarise(step: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(step).alias("step"),
        F.count(F.lit(1)).alias("rows"),
        F.to_json(F.collect_list(F.struct(*df.columns))).alias("result_json"),
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``cdr_data`` (raw) and ``processed_cdr_data`` (clean); return
    the clean records."""
    use_utc(spark)
    raw = tables.call_records(spark, data_dir)
    clean = clean_calls(raw)
    raw.createOrReplaceTempView(RAW_VIEW)
    clean.createOrReplaceTempView(CLEAN_VIEW)
    return clean


def notebook_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session's steps; one row per step: step, rows, result_json."""
    clean = register_views(spark, data_dir)
    activity = reports.user_activity(clean)
    steps = [
        ("dataset_overview", reports.dataset_overview(clean)),
        ("raw_call_types", spark.sql(
            f"SELECT call_type, count(*) AS count FROM {RAW_VIEW} GROUP BY call_type")),
        ("call_types", spark.sql(CALL_TYPE_COUNTS_SQL)),
        ("statuses", reports.status_distribution(clean)),
        ("user_activity_top10", ranking.top_users_by_calls(activity, 10).select(
            "caller_number", "total_calls", "total_duration_seconds", "total_cost", "call_success_rate")),
        ("hourly_volume", reports.hourly_patterns(clean).select("call_hour", "total_calls")),
        ("operator_success", reports.operator_performance(clean).select(
            "caller_operator", "total_calls", "success_rate")),
        ("top_spenders", spark.sql(TOP_SPENDERS_SQL)),
        ("duration_by_type", spark.sql(DURATION_BY_TYPE_SQL)),
        ("call_edges_sample", ranking.call_edges(clean, EDGE_SAMPLE)),
    ]
    result = None
    for step, df in steps:
        one = _summarise(step, df)
        result = one if result is None else result.unionByName(one)
    return result
