"""Caller-hour anomaly scores against each caller's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A caller-hour is flagged when its calls lie this many standard deviations
# above the caller's hourly mean and reach at least this many calls.
Z_THRESHOLD = 4.0
MIN_CALLS = 5


def usage_anomaly_scores(clean: DataFrame, z_threshold: float = Z_THRESHOLD,
                         min_calls: int = MIN_CALLS) -> DataFrame:
    """Per caller and clock hour with calls: calls in that hour, the caller's
    mean and standard deviation per hour over the whole observed period
    (silent hours count as zero), the z-score, and a flag.

    Silent hours are never materialised: the mean and variance come from the
    sums of counts and squared counts divided by the number of hours in the
    period, which is one scalar for all callers. The sums are a window over
    each caller's hourly rows, so the hourly table is shuffled once by caller
    and never joined back; a caller has at most one row per hour of the
    period, so even the busiest caller's partition stays small.
    """
    timed = clean.where(F.col("caller_number").isNotNull() & F.col("timestamp").isNotNull())
    hourly = (
        timed.groupBy("caller_number", F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    span = timed.agg(F.min(F.unix_micros("timestamp")).alias("lo"),
                     F.max(F.unix_micros("timestamp")).alias("hi")).first()
    hours = 1 if span["lo"] is None else (span["hi"] // 3_600_000_000 - span["lo"] // 3_600_000_000) + 1
    caller = Window.partitionBy("caller_number")
    scored = (
        hourly.withColumns({
            "mean_calls": F.sum("calls").over(caller) / hours,
            "mean_square": F.sum(F.col("calls") * F.col("calls")).over(caller) / hours,
        })
        .withColumn("std_calls", F.sqrt(F.greatest(
            F.col("mean_square") - F.col("mean_calls") * F.col("mean_calls"), F.lit(0.0))))
        .withColumn("z_score", F.when(
            F.col("std_calls") > 0,
            (F.col("calls") - F.col("mean_calls")) / F.col("std_calls")).otherwise(F.lit(0.0)))
    )
    return scored.select(
        "caller_number", "hour_start", "calls", "mean_calls", "std_calls", "z_score",
        ((F.col("z_score") >= z_threshold) & (F.col("calls") >= min_calls)).alias("is_anomaly"),
    )
