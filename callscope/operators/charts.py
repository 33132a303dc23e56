"""Chart-ready tables derived from the traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.time import weekday_name


def hourly_type_stack(hourly_patterns: DataFrame) -> DataFrame:
    """Hourly volume with cumulative voice, SMS, data stack bases."""
    return hourly_patterns.select(
        "call_hour", "total_calls", "voice_calls", "sms_count", "data_sessions",
        F.col("voice_calls").alias("sms_base"),
        (F.col("voice_calls") + F.col("sms_count")).alias("data_base"),
    ).orderBy(F.asc_nulls_first("call_hour"))


def weekday_series(daily_patterns: DataFrame) -> DataFrame:
    """Volume and mean call minutes per named weekday, Sunday to Saturday."""
    return daily_patterns.select(
        "day_of_week",
        weekday_name(F.col("day_of_week")).alias("day_name"),
        "total_calls",
        (F.col("avg_duration_seconds") / F.lit(60.0)).alias("avg_duration_minutes"),
    ).orderBy(F.asc_nulls_first("day_of_week"))


def operator_scorecard(operator_performance: DataFrame) -> DataFrame:
    """Volume and success percentage per calling carrier."""
    return operator_performance.select(
        "caller_operator", "total_calls",
        (F.col("success_rate") * F.lit(100.0)).alias("success_rate_pct"),
    )
