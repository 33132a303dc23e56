"""Every report query against its reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from callscope.plans import maintenance as M
from callscope.plans import queries as Q
from callscope.plans import reference_sql as R
from tests.compare import assert_same

CASES = {
    "clean_calls": (Q.clean_calls, R.CLEAN_CALLS_SQL, False),
    "quality_report_raw": (Q.quality_report_raw, R.QUALITY_REPORT_RAW_SQL, False),
    "quality_report_clean": (Q.quality_report_clean, R.QUALITY_REPORT_CLEAN_SQL, False),
    "user_activity": (Q.user_activity, R.USER_ACTIVITY_SQL, False),
    "hourly_patterns": (Q.hourly_patterns, R.HOURLY_PATTERNS_SQL, False),
    "operator_performance": (Q.operator_performance, R.OPERATOR_PERFORMANCE_SQL, False),
    "daily_patterns": (Q.daily_patterns, R.DAILY_PATTERNS_SQL, False),
    "hourly_by_type": (Q.hourly_by_type, R.HOURLY_BY_TYPE_SQL, False),
    "duration_buckets": (Q.duration_buckets, R.DURATION_BUCKETS_SQL, False),
    "call_type_distribution": (Q.call_type_distribution, R.CALL_TYPE_DISTRIBUTION_SQL, False),
    "raw_call_type_distribution": (Q.raw_call_type_distribution, R.RAW_CALL_TYPE_DISTRIBUTION_SQL, False),
    "status_distribution": (Q.status_distribution, R.STATUS_DISTRIBUTION_SQL, False),
    "dataset_overview": (Q.dataset_overview, R.DATASET_OVERVIEW_SQL, False),
    "duration_stats_by_type": (Q.duration_stats_by_type, R.DURATION_STATS_BY_TYPE_SQL, False),
    "high_usage_users": (Q.high_usage_users, R.HIGH_USAGE_USERS_SQL, True),
    "peak_hours": (Q.peak_hours, R.PEAK_HOURS_SQL, True),
    "top_users_by_calls": (Q.top_users_by_calls, R.TOP_USERS_BY_CALLS_SQL, True),
    "top_users_by_duration": (Q.top_users_by_duration, R.TOP_USERS_BY_DURATION_SQL, True),
    "top_callers_by_cost": (Q.top_callers_by_cost, R.TOP_CALLERS_BY_COST_SQL, True),
    "hourly_type_stack": (Q.hourly_type_stack, R.HOURLY_TYPE_STACK_SQL, True),
    "weekday_series": (Q.weekday_series, R.WEEKDAY_SERIES_SQL, True),
    "operator_scorecard": (Q.operator_scorecard, R.OPERATOR_SCORECARD_SQL, False),
    "call_edges": (Q.call_edges, R.CALL_EDGES_SQL, False),
    "daily_traffic_by_date": (Q.daily_traffic_by_date, R.DAILY_TRAFFIC_BY_DATE_SQL, False),
    "callee_activity": (Q.callee_activity, R.CALLEE_ACTIVITY_SQL, False),
    "interconnect_matrix": (Q.interconnect_matrix, R.INTERCONNECT_MATRIX_SQL, False),
    "carrier_hourly_success": (Q.carrier_hourly_success, R.CARRIER_HOURLY_SUCCESS_SQL, False),
    "weekday_hour_heatmap": (Q.weekday_hour_heatmap, R.WEEKDAY_HOUR_HEATMAP_SQL, False),
    "data_usage_by_carrier": (Q.data_usage_by_carrier, R.DATA_USAGE_BY_CARRIER_SQL, False),
    "caller_first_last_seen": (Q.caller_first_last_seen, R.CALLER_FIRST_LAST_SEEN_SQL, False),
    "revenue_by_date_and_carrier": (Q.revenue_by_date_and_carrier, R.REVENUE_BY_DATE_AND_CARRIER_SQL, False),
    "late_arriving_records": (Q.late_arriving_records, R.LATE_ARRIVING_RECORDS_SQL, False),
    "top_callers_per_carrier": (Q.top_callers_per_carrier, R.TOP_CALLERS_PER_CARRIER_SQL, False),
    "top_contacts_per_caller": (Q.top_contacts_per_caller, R.TOP_CONTACTS_PER_CALLER_SQL, False),
    "duplicate_delivery_stats": (Q.duplicate_delivery_stats, R.DUPLICATE_DELIVERY_STATS_SQL, False),
    "value_profile": (Q.value_profile, R.VALUE_PROFILE_SQL, False),
    "rate_calls": (Q.rate_calls, R.RATE_CALLS_SQL, False),
    "carrier_prefix_mismatches": (Q.carrier_prefix_mismatches, R.CARRIER_PREFIX_MISMATCHES_SQL, False),
    "rerate_with_tariffs": (Q.rerate_with_tariffs, R.RERATE_WITH_TARIFFS_SQL, False),
    "billing_discrepancies": (Q.billing_discrepancies, R.BILLING_DISCREPANCIES_SQL, False),
    "dedup_call_records": (M.dedup_call_records, R.DEDUP_CALL_RECORDS_SQL, False),
    "validate_and_quarantine": (M.validate_and_quarantine, R.QUARANTINED_RECORDS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    query, sql, ordered = CASES[name]
    assert_same(query(spark, sf001), sf001, sql, ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    query, sql, ordered = CASES[name]
    assert_same(query(spark, odd_dir), odd_dir, sql, ordered)


def test_clean_calls_counts_negative_durations(spark, odd_dir):
    from tests.compare import duckdb_rows

    clean, seen = Q.clean_calls_observed(spark, odd_dir)
    kept = clean.count()
    _, expected = duckdb_rows(odd_dir, "SELECT count(*), count(*) FILTER (WHERE duration < 0), "
                                       "count(*) FILTER (WHERE duration >= 0) FROM call_records")
    assert seen.get["raw_records"] == expected[0][0]
    assert seen.get["negative_durations"] == expected[0][1]
    assert kept == expected[0][2]


def test_valid_and_quarantined_rows_add_up(spark, odd_dir, tmp_path):
    quarantined = M.validate_and_quarantine(spark, odd_dir, str(tmp_path))
    valid = spark.read.parquet(f"{tmp_path}/valid")
    assert quarantined.count() > 0 and valid.count() > 0
    assert valid.count() + quarantined.count() == spark.read.parquet(f"{odd_dir}/call_records.parquet").count()
    assert valid.exceptAll(Q.clean_calls(spark, odd_dir).select(*valid.columns)).isEmpty()
    assert valid.where("caller_number is null or duration is null or duration < 0 "
                       "or call_type not in ('VOICE', 'SMS', 'DATA')").isEmpty()
