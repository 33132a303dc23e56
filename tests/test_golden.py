"""Golden rows on bucket, threshold, midnight and weekday boundaries, and
plan-shape checks on the report queries."""

from __future__ import annotations

import datetime as dt

import pytest

from callscope.operators import ranking, reports
from callscope.operators.clean import clean_calls
from callscope.plans import queries as Q
from callscope.schema import CALL_RECORDS_SCHEMA

# Ten made-up records: durations on the bucket edges, callers at exactly 7200 s
# and at 7201 s, the first and last second of a day, a Sunday and a Saturday, a
# number with a leading zero and a caller whose only cost is NULL.
GOLDEN = [
    ("7011000001", "8011000002", "2024-01-07 00:00:00", "VOICE", 3600, "ANSWERED", "Operator A", "Operator B", 0, 36.0),
    ("7011000001", "9011000003", "2024-01-07 09:15:00", "DATA", 3601, "ANSWERED", "Operator A", "Operator C", 1000, 5.0),
    ("7011000001", "8011000002", "2024-01-08 09:30:00", "VOICE", 59, "FAILED", "Operator A", "Operator B", 0, 0.59),
    ("7011000001", "8011000002", "2024-01-08 23:59:59", "SMS", 2, "BUSY", "Operator A", "Operator B", 0, 0.5),
    ("8011000002", "7011000001", "2024-01-08 09:00:00", "DATA", 7200, "ANSWERED", "Operator B", "Operator A", 200, 1.0),
    ("8011000002", "9011000003", "2024-01-13 18:00:00", "VOICE", 60, "BUSY", "Operator B", "Operator C", 0, 0.6),
    ("9011000003", "7011000001", "2024-01-13 18:05:00", "VOICE", 300, "ANSWERED", "Operator C", "Operator A", 0, 3.0),
    ("9011000003", "7011000001", "2024-01-13 18:10:00", "VOICE", 600, "ANSWERED", "Operator C", "Operator A", 0, 6.0),
    ("9011000003", "8011000002", "2024-01-07 09:45:00", "VOICE", 1800, "FAILED", "Operator C", "Operator B", 0, 18.0),
    ("0701000004", "7011000001", "2024-01-08 00:30:00", "SMS", 4, "ANSWERED", "Operator A", "Operator A", None, None),
]


@pytest.fixture(scope="module")
def clean(spark):
    arrived = dt.datetime(2024, 1, 14)
    rows = [(i + 1, *r, arrived) for i, r in enumerate(GOLDEN)]
    return clean_calls(spark.createDataFrame(rows, CALL_RECORDS_SCHEMA))


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_user_activity(clean):
    got = as_dict(reports.user_activity(clean), "caller_number")
    assert got["7011000001"] == dict(
        caller_number="7011000001", total_calls=4, total_duration_seconds=7201,
        avg_duration_seconds=1800.25, successful_calls=2, total_cost=42.09, voice_calls=2,
        sms_count=1, data_sessions=1, total_data_usage_kb=1000, call_success_rate=0.5)
    assert got["0701000004"]["total_cost"] is None and got["0701000004"]["total_data_usage_kb"] == 0
    assert got["9011000003"]["call_success_rate"] == pytest.approx(2 / 3)


def test_hourly_and_daily(clean):
    hourly = as_dict(reports.hourly_patterns(clean), "call_hour")
    assert sorted(hourly) == [0, 9, 18, 23]
    assert hourly[9]["total_duration_seconds"] == 10801 and hourly[9]["data_sessions"] == 2
    daily = as_dict(reports.daily_patterns(clean), "day_of_week")
    assert sorted(daily) == [1, 2, 7]
    assert daily[1]["total_cost"] == 59.0 and daily[2]["total_cost"] == 2.09
    assert daily[7]["total_cost"] == 9.6


def test_buckets_and_stats(clean):
    buckets = {r.duration_bucket: r.num_calls for r in reports.duration_buckets(clean).collect()}
    assert buckets == {"< 1 min": 1, "1-5 mins": 1, "5-10 mins": 1, "10-30 mins": 1, "> 30 mins": 2}
    stats = as_dict(reports.duration_stats_by_type(clean), "call_type")
    assert stats["VOICE"]["min_duration"] == 59 and stats["DATA"]["avg_duration"] == 5400.5
    overview = reports.dataset_overview(clean).first()
    assert (overview.total_records, overview.unique_callers, overview.unique_callees) == (10, 4, 3)


def test_rankings(clean):
    activity = reports.user_activity(clean)
    assert [r.caller_number for r in ranking.high_usage_users(activity).collect()] == ["7011000001"]
    assert [(r.call_hour, r.call_volume) for r in ranking.peak_hours(clean).collect()] == \
        [(9, 4), (18, 3), (0, 2), (23, 1)]
    top = [(r.caller_number, r.total_cost) for r in ranking.top_callers_by_cost(clean).collect()]
    assert top == [("7011000001", 42.09), ("9011000003", 27.0), ("8011000002", 1.6), ("0701000004", None)]
    perf = as_dict(reports.operator_performance(clean), "caller_operator")
    assert perf["Operator A"]["failed_calls"] == 2 and perf["Operator A"]["success_rate"] == 0.6


def test_status_shares(clean):
    shares = {r.status: (r["count"], r.share_pct) for r in reports.status_distribution(clean).collect()}
    assert shares == {"ANSWERED": (6, 60.0), "BUSY": (2, 20.0), "FAILED": (2, 20.0)}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, sf0001):
    top = executed_plan(Q.top_users_by_calls(spark, sf0001))
    assert "TakeOrderedAndProject" in top
    activity = executed_plan(Q.user_activity(spark, sf0001))
    assert "GreaterThanOrEqual(duration,0)" in activity and "partial_count" in activity
    read_schema = activity.split("ReadSchema: ")[1].split("\n")[0]
    assert "received_at" not in read_schema and "callee_number" not in read_schema
    per_carrier = executed_plan(Q.top_callers_per_carrier(spark, sf0001))
    assert "WindowGroupLimit" in per_carrier


def test_building_a_query_runs_no_job(spark, sf0001):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    for name in ["user_activity", "hourly_patterns", "high_usage_users", "top_callers_by_cost",
                 "interconnect_matrix", "top_contacts_per_caller", "reciprocal_pairs"]:
        getattr(Q, name)(spark, sf0001)
    assert set(tracker.getJobIdsForGroup(None)) == before
