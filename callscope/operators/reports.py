"""Grouped traffic reports over clean call records.

All group keys are compared as exact text: case, spaces and a ``+`` prefix make
separate groups and NULL forms a group of its own. Every report is one hash
aggregation with a partial (map-side) phase, so a hot key such as a
machine-to-machine platform number is collapsed inside each task before the
shuffle and cannot overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import measures as M
from callscope.functions.time import weekday
from callscope.schema import DURATION_BUCKETS, DURATION_OVERFLOW_BUCKET


def user_activity(clean: DataFrame) -> DataFrame:
    """Per caller: volume, effective duration, successes, spend, type mix,
    data use and success rate."""
    return (
        clean.groupBy("caller_number")
        .agg(M.total_calls(), M.total_duration_seconds(), M.avg_duration_seconds(),
             M.successful_calls(), M.total_cost(), *M.type_mix(), M.total_data_usage_kb())
        .withColumn("call_success_rate", M.ratio("successful_calls", "total_calls"))
    )


def hourly_patterns(clean: DataFrame) -> DataFrame:
    """Per hour of day, pooled over dates: volume, effective duration, type mix."""
    return clean.groupBy("call_hour").agg(
        M.total_calls(), M.total_duration_seconds(), M.avg_duration_seconds(), *M.type_mix())


def operator_performance(clean: DataFrame) -> DataFrame:
    """Per calling carrier text: volume, duration, successes, failures (anything
    not answered) and success rate."""
    return (
        clean.groupBy("caller_operator")
        .agg(M.total_calls(), M.total_duration_seconds(), M.successful_calls())
        .withColumn("failed_calls", F.col("total_calls") - F.col("successful_calls"))
        .withColumn("success_rate", M.ratio("successful_calls", "total_calls"))
    )


def daily_patterns(clean: DataFrame) -> DataFrame:
    """Per day of week (1 = Sunday .. 7 = Saturday), pooled over weeks."""
    return clean.groupBy(weekday(F.col("timestamp")).alias("day_of_week")).agg(
        M.total_calls(), M.total_duration_seconds(), M.avg_duration_seconds(), *M.type_mix(),
        M.total_data_usage_kb(), M.total_cost())


def hourly_by_type(clean: DataFrame) -> DataFrame:
    """Per hour of day and call type text: volume, duration, data and spend."""
    return clean.groupBy("call_hour", "call_type").agg(
        M.total_calls(), M.total_duration_seconds(), M.avg_duration_seconds(),
        M.total_data_usage_kb(), M.total_cost())


# Keys of the reports that have few groups each. ``call_type_key`` is a copy of
# ``call_type``, which the measures need on every row.
TRAFFIC_KEYS = ["call_hour", "call_type_key", "caller_operator", "day_of_week"]
TRAFFIC_REPORTS = {
    "hourly_patterns": ["call_hour"],
    "hourly_by_type": ["call_hour", "call_type_key"],
    "operator_performance": ["caller_operator"],
    "daily_patterns": ["day_of_week"],
}


def traffic_reports(clean: DataFrame) -> DataFrame:
    """The rows of all ``TRAFFIC_REPORTS``, from one pass over the records.

    Each row holds every measure for one group of one report; ``grouping`` tells which
    report. ``pick_report`` takes one out.
    """
    rows = clean.withColumns({"day_of_week": weekday(F.col("timestamp")), "call_type_key": F.col("call_type")})
    return rows.groupingSets(list(TRAFFIC_REPORTS.values()), *TRAFFIC_KEYS).agg(
        F.grouping_id().alias("grouping"), M.total_calls(), M.total_duration_seconds(), M.avg_duration_seconds(),
        M.successful_calls(), *M.type_mix(), M.total_data_usage_kb(), M.total_cost())


def pick_report(traffic: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One report of ``traffic_reports`` with the given columns."""
    # Keys outside the grouping have their bit set; the first key's bit is the highest.
    grouping = int("".join(str(int(key not in TRAFFIC_REPORTS[name])) for key in TRAFFIC_KEYS), 2)
    return (
        traffic.where(F.col("grouping") == grouping).withColumnRenamed("call_type_key", "call_type")
        .withColumn("failed_calls", F.col("total_calls") - F.col("successful_calls"))
        .withColumn("success_rate", M.ratio("successful_calls", "total_calls"))
        .select(*columns)
    )


def duration_bucket(duration: F.Column) -> F.Column:
    expr = None
    for bound, label in DURATION_BUCKETS:
        expr = (F.when(duration < bound, label) if expr is None
                else expr.when(duration < bound, label))
    return expr.otherwise(DURATION_OVERFLOW_BUCKET)


def duration_buckets(clean: DataFrame) -> DataFrame:
    """Histogram of raw duration over VOICE rows of any status."""
    return (
        clean.where(F.col("call_type") == "VOICE")
        .groupBy(duration_bucket(F.col("duration")).alias("duration_bucket"))
        .agg(F.count(F.lit(1)).alias("num_calls"))
    )


def call_type_distribution(df: DataFrame) -> DataFrame:
    """Rows per call type text; works on raw or clean records."""
    return df.groupBy("call_type").agg(F.count(F.lit(1)).alias("count"))


def status_distribution(clean: DataFrame) -> DataFrame:
    """Rows per status text and their share of all rows in percent, rounded
    half up to one decimal with exact integer arithmetic. The total is summed
    over the few grouped rows, not the records."""
    counts = clean.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    with_total = counts.withColumn("all_rows", F.sum("count").over(Window.partitionBy()))
    tenths = F.expr("(`count` * 2000 + all_rows) div (all_rows * 2)")
    return with_total.select("status", "count", (tenths / F.lit(10.0)).alias("share_pct"))


def dataset_overview(clean: DataFrame) -> DataFrame:
    """Record count and exact distinct callers and callees (NULL excluded)."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("caller_number").alias("unique_callers"),
        F.count_distinct("callee_number").alias("unique_callees"),
    )


def duration_stats_by_type(clean: DataFrame) -> DataFrame:
    """Per call type: count, mean, minimum and maximum raw duration."""
    return clean.groupBy("call_type").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.avg("duration").alias("avg_duration"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )


def daily_traffic_by_date(clean: DataFrame) -> DataFrame:
    """Per calendar date: volume, effective duration, successes, spend and
    distinct active callers."""
    return clean.groupBy("call_date").agg(
        M.total_calls(), M.total_duration_seconds(), M.successful_calls(), M.total_cost(),
        F.count_distinct("caller_number").alias("unique_callers"))


def callee_activity(clean: DataFrame) -> DataFrame:
    """Per called number: calls received, answered, effective time and
    distinct callers."""
    return clean.groupBy("callee_number").agg(
        F.count(F.lit(1)).alias("calls_received"),
        F.sum("call_success").cast("bigint").alias("answered_calls"),
        M.total_duration_seconds(),
        F.count_distinct("caller_number").alias("distinct_callers"))


def interconnect_matrix(clean: DataFrame) -> DataFrame:
    """Traffic per (caller carrier, callee carrier) text pair."""
    return clean.groupBy("caller_operator", "callee_operator").agg(
        M.total_calls(), M.total_duration_seconds(), M.total_cost())


def carrier_hourly_success(clean: DataFrame) -> DataFrame:
    """Success rate of each calling carrier text in each hour of day."""
    return (
        clean.groupBy("caller_operator", "call_hour")
        .agg(M.total_calls(), M.successful_calls())
        .withColumn("success_rate", M.ratio("successful_calls", "total_calls"))
    )


def weekday_hour_heatmap(clean: DataFrame) -> DataFrame:
    """Volume and mean effective duration per (weekday, hour); rows with no
    parsed time are left out."""
    return (
        clean.where(F.col("timestamp").isNotNull())
        .groupBy(weekday(F.col("timestamp")).alias("day_of_week"), "call_hour")
        .agg(M.total_calls(), M.avg_duration_seconds())
    )


def data_usage_by_carrier(clean: DataFrame) -> DataFrame:
    """Data sessions (call type exactly DATA) and volume per calling carrier."""
    return (
        clean.where(F.col("call_type") == "DATA")
        .groupBy("caller_operator")
        .agg(F.count(F.lit(1)).alias("data_sessions"),
             M.total_data_usage_kb(),
             F.max("data_usage_kb").alias("max_kb"))
        .select("caller_operator", "data_sessions", "total_data_usage_kb",
                M.ratio("total_data_usage_kb", "data_sessions").alias("avg_kb_per_session"),
                "max_kb")
    )


def caller_first_last_seen(clean: DataFrame) -> DataFrame:
    """Each caller's first and last call time and number of active days, over
    rows with a parsed time."""
    return (
        clean.where(F.col("caller_number").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("caller_number")
        .agg(F.min("timestamp").alias("first_call_at"),
             F.max("timestamp").alias("last_call_at"),
             F.count_distinct("call_date").alias("active_days"),
             F.count(F.lit(1)).alias("total_calls"))
    )


def revenue_by_date_and_carrier(clean: DataFrame) -> DataFrame:
    """Charged revenue per (calendar date, calling carrier text)."""
    return clean.groupBy("call_date", "caller_operator").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("cost").alias("priced_records"),
        M.sum_money(F.col("cost")).alias("revenue"))


def late_arriving_records(clean: DataFrame) -> DataFrame:
    """Per event date: records, those more than 1 h and 24 h late at mediation,
    and the worst delay in whole seconds (truncated)."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return (
        clean.where(F.col("timestamp").isNotNull())
        .select("call_date", delay_us.alias("delay_us"))
        .groupBy("call_date")
        .agg(F.count(F.lit(1)).alias("records"),
             F.count_if(F.col("delay_us") > 3600 * 1_000_000).alias("late_1h"),
             F.count_if(F.col("delay_us") > 86400 * 1_000_000).alias("late_24h"),
             F.max("delay_us").alias("max_delay_us"))
        .select("call_date", "records", "late_1h", "late_24h",
                F.expr("max_delay_us div 1000000").alias("max_delay_seconds"))
    )
