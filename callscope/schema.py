"""Schemas and value domains of call detail records (CDRs) and their reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of a raw CDR export, in file order.
RAW_FIELDS = [
    T.StructField("caller_number", T.StringType()),
    T.StructField("callee_number", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("caller_operator", T.StringType()),
    T.StructField("callee_operator", T.StringType()),
    T.StructField("data_usage_kb", T.IntegerType()),
    T.StructField("cost", T.DoubleType()),
]
RAW_COLUMNS = [f.name for f in RAW_FIELDS]
CSV_SCHEMA = T.StructType(RAW_FIELDS)

# The mediated record feed: the raw columns between a switch sequence number
# and the arrival time at mediation.
CALL_RECORDS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + RAW_FIELDS
    + [T.StructField("received_at", T.TimestampType())]
)
CALL_RECORD_COLUMNS = CALL_RECORDS_SCHEMA.fieldNames()

# Columns appended by cleaning.
CLEAN_EXTRA_COLUMNS = ["call_date", "call_hour", "call_success", "effective_duration"]
CLEAN_COLUMNS = CALL_RECORD_COLUMNS + CLEAN_EXTRA_COLUMNS

# Value domains.
VALID_CALL_TYPES = ["VOICE", "SMS", "DATA"]
VALID_STATUSES = ["ANSWERED", "FAILED", "BUSY"]
ANSWERED = "ANSWERED"

# Text layout of a well-formed event time.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# The header line of a CDR export file.
CSV_HEADER = ",".join(RAW_COLUMNS)

# Short weekday names for day_of_week 1 (Sunday) to 7 (Saturday).
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Voice duration histogram: (upper bound in seconds, exclusive; label), then the
# label for everything at or above the last bound.
DURATION_BUCKETS = [(60, "< 1 min"), (300, "1-5 mins"), (600, "5-10 mins"), (1800, "10-30 mins")]
DURATION_OVERFLOW_BUCKET = "> 30 mins"

USER_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("caller_number", T.StringType()),
    T.StructField("total_calls", T.LongType()),
    T.StructField("total_duration_seconds", T.LongType()),
    T.StructField("avg_duration_seconds", T.DoubleType()),
    T.StructField("successful_calls", T.LongType()),
    T.StructField("total_cost", T.DoubleType()),
    T.StructField("voice_calls", T.LongType()),
    T.StructField("sms_count", T.LongType()),
    T.StructField("data_sessions", T.LongType()),
    T.StructField("total_data_usage_kb", T.LongType()),
    T.StructField("call_success_rate", T.DoubleType()),
])

HOURLY_PATTERNS_SCHEMA = T.StructType([
    T.StructField("call_hour", T.IntegerType()),
    T.StructField("total_calls", T.LongType()),
    T.StructField("total_duration_seconds", T.LongType()),
    T.StructField("avg_duration_seconds", T.DoubleType()),
    T.StructField("voice_calls", T.LongType()),
    T.StructField("sms_count", T.LongType()),
    T.StructField("data_sessions", T.LongType()),
])

OPERATOR_PERFORMANCE_SCHEMA = T.StructType([
    T.StructField("caller_operator", T.StringType()),
    T.StructField("total_calls", T.LongType()),
    T.StructField("total_duration_seconds", T.LongType()),
    T.StructField("successful_calls", T.LongType()),
    T.StructField("failed_calls", T.LongType()),
    T.StructField("success_rate", T.DoubleType()),
])

DAILY_PATTERNS_SCHEMA = T.StructType([
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("total_calls", T.LongType()),
    T.StructField("total_duration_seconds", T.LongType()),
    T.StructField("avg_duration_seconds", T.DoubleType()),
    T.StructField("voice_calls", T.LongType()),
    T.StructField("sms_count", T.LongType()),
    T.StructField("data_sessions", T.LongType()),
    T.StructField("total_data_usage_kb", T.LongType()),
    T.StructField("total_cost", T.DoubleType()),
])

HOURLY_BY_TYPE_SCHEMA = T.StructType([
    T.StructField("call_hour", T.IntegerType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("total_calls", T.LongType()),
    T.StructField("total_duration_seconds", T.LongType()),
    T.StructField("avg_duration_seconds", T.DoubleType()),
    T.StructField("total_data_usage_kb", T.LongType()),
    T.StructField("total_cost", T.DoubleType()),
])

PEAK_HOURS_SCHEMA = T.StructType([
    T.StructField("call_hour", T.IntegerType()),
    T.StructField("call_volume", T.LongType()),
])

# Saved reports and the schema each is read back with.
REPORT_SCHEMAS = {
    "user_activity": USER_ACTIVITY_SCHEMA,
    "hourly_patterns": HOURLY_PATTERNS_SCHEMA,
    "operator_performance": OPERATOR_PERFORMANCE_SCHEMA,
    "daily_patterns": DAILY_PATTERNS_SCHEMA,
    "hourly_by_type": HOURLY_BY_TYPE_SCHEMA,
    "high_usage_users": USER_ACTIVITY_SCHEMA,
    "peak_hours": PEAK_HOURS_SCHEMA,
}
