"""Report queries over the stored tables of a data folder.

Each function takes a session and the folder holding the Parquet tables, and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from callscope.operators import charts, graph, pricing, quantiles, ranking, records, reports
from callscope.operators.clean import clean_calls as clean_operator
from callscope.operators.quality import quality_report
from callscope.session import checkpoint_base, use_utc
from callscope.sources import tables


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.call_records(spark, data_dir)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_operator(raw_records(spark, data_dir))


def clean_calls_observed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Observation]:
    """Clean call records and an observation that holds, once the records
    have been read, the raw row count and the negative durations dropped."""
    seen = Observation("clean_calls")
    return clean_operator(raw_records(spark, data_dir), seen), seen


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean call records (see ``callscope.operators.clean.clean_calls``),
    counting negative durations as they are dropped."""
    return clean_calls_observed(spark, data_dir)[0]


def quality_report_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs per column, invalid call types and negative durations of the
    raw records."""
    return quality_report(raw_records(spark, data_dir), include_negative_durations=True)


def quality_report_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs per column (derived columns included) and invalid call types
    of the clean records."""
    return quality_report(clean_records(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_activity(clean_records(spark, data_dir))


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_patterns(clean_records(spark, data_dir))


def operator_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.operator_performance(clean_records(spark, data_dir))


def daily_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_patterns(clean_records(spark, data_dir))


def hourly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_by_type(clean_records(spark, data_dir))


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_buckets(clean_records(spark, data_dir))


def call_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.call_type_distribution(clean_records(spark, data_dir))


def raw_call_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.call_type_distribution(raw_records(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_distribution(clean_records(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_overview(clean_records(spark, data_dir))


def duration_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_stats_by_type(clean_records(spark, data_dir))


def high_usage_users(spark: SparkSession, data_dir: str, threshold_minutes: float = 120) -> DataFrame:
    return ranking.high_usage_users(user_activity(spark, data_dir), threshold_minutes)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.peak_hours(clean_records(spark, data_dir))


def top_users_by_calls(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_users_by_calls(user_activity(spark, data_dir), n)


def top_users_by_duration(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_users_by_duration(user_activity(spark, data_dir), n)


def top_callers_by_cost(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ranking.top_callers_by_cost(clean_records(spark, data_dir), n)


def hourly_type_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.hourly_type_stack(hourly_patterns(spark, data_dir))


def weekday_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.weekday_series(daily_patterns(spark, data_dir))


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.operator_scorecard(operator_performance(spark, data_dir))


def call_edges(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    return ranking.call_edges(clean_records(spark, data_dir), n)


def daily_traffic_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_traffic_by_date(clean_records(spark, data_dir))


def callee_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.callee_activity(clean_records(spark, data_dir))


def interconnect_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.interconnect_matrix(clean_records(spark, data_dir))


def carrier_hourly_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_hourly_success(clean_records(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_heatmap(clean_records(spark, data_dir))


def data_usage_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_usage_by_carrier(clean_records(spark, data_dir))


def caller_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.caller_first_last_seen(clean_records(spark, data_dir))


def revenue_by_date_and_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_date_and_carrier(clean_records(spark, data_dir))


def late_arriving_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arriving_records(clean_records(spark, data_dir))


def top_callers_per_carrier(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return ranking.top_callers_per_carrier(clean_records(spark, data_dir), n)


def top_contacts_per_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_contacts_per_caller(clean_records(spark, data_dir))


def duplicate_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.duplicate_delivery_stats(raw_records(spark, data_dir))


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.value_profile(raw_records(spark, data_dir))


def rate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.rate_calls(raw_records(spark, data_dir))


def carrier_prefix_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.carrier_prefix_mismatches(
        clean_records(spark, data_dir), tables.number_prefixes(spark, data_dir))


def _rerated(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.rerate_with_tariffs(
        clean_records(spark, data_dir), tables.number_prefixes(spark, data_dir),
        tables.tariff_rates(spark, data_dir))


def rerate_with_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.rerate_report(_rerated(spark, data_dir))


def billing_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.billing_discrepancies(_rerated(spark, data_dir))


def duration_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.duration_percentiles_exact(clean_records(spark, data_dir))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.reciprocal_pairs(clean_records(spark, data_dir))


def call_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.call_graph_degrees(clean_records(spark, data_dir))


def call_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_base(spark)
    return graph.call_graph_components(clean_records(spark, data_dir))


def subscriber_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_base(spark)
    return graph.subscriber_pagerank(clean_records(spark, data_dir))
