"""Exact nearest-rank quantiles.

Durations are first counted per (group, value), which is bounded by the range
of values rather than the number of records; a running sum over that
histogram then locates the value at rank ceil(q * n) exactly, using integer
arithmetic for the rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rank_of(percent: int) -> F.Column:
    """ceil(percent / 100 * n) on integers."""
    return F.expr(f"(n * {percent} + 99) div 100")


def _value_at(rank: F.Column) -> F.Column:
    """The histogram value whose cumulative range holds ``rank``."""
    holds = (F.col("before") < rank) & (rank <= F.col("upto"))
    return F.max(F.when(holds, F.col("duration")))


def duration_percentiles_exact(clean: DataFrame, group: str = "call_type") -> DataFrame:
    """Per group: n, and the nearest-rank median and 95th percentile of raw
    duration."""
    histogram = clean.groupBy(group, "duration").agg(F.count(F.lit(1)).alias("cnt"))
    running = Window.partitionBy(group).orderBy("duration").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = histogram.select(
        group, "duration", "cnt",
        F.sum("cnt").over(running).alias("upto"),
        F.sum("cnt").over(Window.partitionBy(group)).alias("n"),
    ).withColumn("before", F.col("upto") - F.col("cnt"))
    return cumulative.groupBy(group).agg(
        F.first("n").alias("total_calls"),
        _value_at(_rank_of(50)).alias("median_duration"),
        _value_at(_rank_of(95)).alias("p95_duration"),
    )
