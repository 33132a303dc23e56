"""Calls in progress at the same time, for planning network capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
SLICE_SECONDS = 3_600


def call_events(calls: DataFrame) -> DataFrame:
    """Starts (+1) and ends (-1) of answered voice calls per carrier and second of the day.

    A call over midnight is cut into one part per date. A part that lasts until the end
    of its date has no end event, as counts start anew on each date. ``seconds`` is the
    length of the parts that start at the event. There are at most 86,400 rows per carrier and date.
    """
    start = F.unix_timestamp("timestamp")
    days = F.sequence(F.expr("start div 86400"), F.expr("(start + duration - 1) div 86400"))
    parts = (
        calls.where((F.col("call_type") == "VOICE") & (F.col("call_success") == 1) & (F.col("duration") > 0)
                    & F.col("timestamp").isNotNull())
        .select("caller_operator", start.alias("start"), F.col("duration").cast("long").alias("duration"))
        .withColumn("day", F.explode(days))
        .select("caller_operator", "day",
                F.greatest(F.col("start") - F.col("day") * DAY, F.lit(0)).alias("since"),
                F.least(F.col("start") + F.col("duration") - F.col("day") * DAY, F.lit(DAY)).alias("until"))
    )
    event = lambda second, change, seconds: F.struct(second.alias("second"), F.lit(change).alias("change"), seconds.alias("seconds"))
    events = F.array(event(F.col("since"), 1, F.col("until") - F.col("since")), event(F.col("until"), -1, F.lit(0).cast("long")))
    return (
        parts.select("caller_operator", "day", F.inline(events)).where(F.col("second") < DAY)
        .groupBy("caller_operator", "day", "second")
        .agg(F.sum("change").alias("change"), F.sum("seconds").alias("seconds"))
    )


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Per carrier and date: the most calls in progress at once, when first, and all seconds of calls.

    Running sums are taken within hours of a carrier's date, and the calls in progress at
    the start of each hour follow from the sums of the hours before. No task needs a
    carrier's whole date second by second.
    """
    key = ["caller_operator", "day"]
    in_slice = Window.partitionBy(*key, "slice").orderBy("second")
    running = (
        call_events(calls).withColumn("slice", F.expr(f"second div {SLICE_SECONDS}"))
        .withColumn("in_progress", F.sum("change").over(in_slice))
    )
    # The largest count and, among equal ones, the earliest second.
    best = lambda count: F.max(F.struct(count.alias("calls"), (-F.col("second")).alias("before")))
    slices = running.groupBy(*key, "slice").agg(
        best(F.col("in_progress")).alias("peak"), F.sum("change").alias("change"), F.sum("seconds").alias("seconds"))
    earlier = Window.partitionBy(*key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peak = F.struct((F.col("peak.calls") + carried).alias("calls"), F.col("peak.before").alias("before"))
    return (
        slices.withColumn("peak", peak).groupBy(*key)
        .agg(F.max("peak").alias("peak"), F.sum("seconds").alias("traffic_seconds"))
        .select("caller_operator", F.date_from_unix_date(F.col("day").cast("int")).alias("traffic_date"),
                F.col("peak.calls").alias("peak_calls"),
                F.timestamp_seconds(F.col("day") * DAY - F.col("peak.before")).alias("peak_at"), "traffic_seconds")
    )
