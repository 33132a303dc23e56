"""Cleaning: from mediated records to clean call records.

Each step is a small DataFrame transform; ``clean_calls`` composes them with
``DataFrame.transform``. Catalyst collapses the projections into one and
pushes the duration filter into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from callscope.functions.time import parse_event_time
from callscope.schema import ANSWERED, CALL_RECORD_COLUMNS


def negative_duration_metrics() -> list:
    """Metrics observed on raw rows before cleaning drops them."""
    return [
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(F.col("duration") < 0).alias("negative_durations"),
    ]


def drop_negative_durations(df: DataFrame) -> DataFrame:
    """Keep rows whose duration is at least 0 (NULL durations go too)."""
    return df.where(F.col("duration") >= 0)


def parse_timestamp(df: DataFrame) -> DataFrame:
    """Replace the event-time text by a UTC timestamp, NULL when the text is
    not exactly ``yyyy-MM-dd HH:mm:ss`` and a real time; the row stays."""
    return df.withColumn("timestamp", parse_event_time(F.col("timestamp")))


def fill_data_usage(df: DataFrame) -> DataFrame:
    """NULL data usage becomes 0; cost is left as it is."""
    return df.withColumn("data_usage_kb", F.coalesce(F.col("data_usage_kb"), F.lit(0)))


def call_success(status: Column) -> Column:
    """1 when the status is exactly ``ANSWERED``, else 0 (NULL included)."""
    return F.when(status == F.lit(ANSWERED), 1).otherwise(0)


def effective_duration(success: Column, duration: Column) -> Column:
    """The duration of answered calls, 0 for the others, for every call type."""
    return F.when(success == 1, duration).otherwise(0)


def time_parts(df: DataFrame) -> DataFrame:
    """Append the calendar date and the hour (0..23) of the parsed time."""
    return df.withColumns({
        "call_date": F.to_date("timestamp"),
        "call_hour": F.hour("timestamp"),
    })


def outcome(df: DataFrame) -> DataFrame:
    """Append the success flag and the effective duration."""
    flagged = df.withColumn("call_success", call_success(F.col("status")))
    return flagged.withColumn(
        "effective_duration", effective_duration(F.col("call_success"), F.col("duration")))


def clean_calls(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Clean call records, one row per raw row with a duration of at least 0.

    Repeated deliveries stay. ``timestamp`` becomes a UTC timestamp when its
    text is exactly ``yyyy-MM-dd HH:mm:ss`` and a real time, else NULL (the row
    stays); ``call_date`` and ``call_hour`` follow it. NULL ``data_usage_kb``
    becomes 0; ``cost`` is not filled. ``call_success`` is 1 only for status
    exactly ``ANSWERED``, and ``effective_duration`` is the duration of
    answered calls, else 0. Other columns are copied as they are. Rows parsed
    from CSV exports, which have no ``record_id`` or ``received_at``, will do.

    With an ``observation``, the raw row count and the number of negative
    durations are recorded as the rows stream past, before they are dropped.
    """
    if observation is not None:
        raw = raw.observe(observation, *negative_duration_metrics())
    return (
        raw.select(*[c for c in CALL_RECORD_COLUMNS if c in raw.columns],
                   *[c for c in raw.columns if c not in CALL_RECORD_COLUMNS])
        .transform(drop_negative_durations)
        .transform(parse_timestamp)
        .transform(fill_data_usage)
        .transform(time_parts)
        .transform(outcome)
    )
