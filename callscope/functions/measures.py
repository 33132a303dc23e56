"""The report measures, each defined once and shared by every report.

Money is summed as whole cents in 64-bit integers: exact, independent of
partitioning and inside whole-stage code generation (a decimal sum of wide
precision is not). Charged costs are whole cents; ``round`` guards against the
binary fraction of a double such as 0.29.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """Dollar amount (double) as whole cents (bigint); NULL stays NULL."""
    return F.round(amount * 100).cast("bigint")


def sum_money(amount: Column) -> Column:
    """Exact sum of non-NULL dollar amounts, as double; NULL if all are NULL."""
    return F.sum(cents(amount)) / F.lit(100.0)


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_type(call_type: str) -> Column:
    """Rows whose call_type is exactly the given text (case and spaces matter)."""
    return F.count_if(F.col("call_type") == F.lit(call_type))


def total_calls() -> Column:
    return count_rows().alias("total_calls")


def total_duration_seconds() -> Column:
    return F.sum("effective_duration").cast("bigint").alias("total_duration_seconds")


def avg_duration_seconds() -> Column:
    return F.avg("effective_duration").alias("avg_duration_seconds")


def successful_calls() -> Column:
    return F.sum("call_success").cast("bigint").alias("successful_calls")


def total_cost() -> Column:
    return sum_money(F.col("cost")).alias("total_cost")


def type_mix() -> list[Column]:
    return [
        count_type("VOICE").alias("voice_calls"),
        count_type("SMS").alias("sms_count"),
        count_type("DATA").alias("data_sessions"),
    ]


def total_data_usage_kb() -> Column:
    return F.sum("data_usage_kb").cast("bigint").alias("total_data_usage_kb")


def ratio(numerator: str, denominator: str) -> Column:
    return F.col(numerator) / F.col(denominator)
