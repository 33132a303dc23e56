"""What became of unanswered calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def missed_call_follow_up(calls: DataFrame) -> DataFrame:
    """Per unanswered voice call: when the called party first rang back and when the two first got through.

    Both lie after the missed call and at most 24 hours later, so each is the earliest
    later event on the same date or the first event of the next one. Events are found by
    a running minimum over each pair of numbers and date, from the last call to the
    first: no call is compared with all others, and a busy pair is split by date.
    """
    low, high = F.least("caller_number", "callee_number"), F.greatest("caller_number", "callee_number")
    voice = (
        calls.where((F.col("call_type") == "VOICE") & F.col("timestamp").isNotNull()
                    & (F.col("caller_number") != F.col("callee_number")))
        .select("record_id", "caller_number", "callee_number", "timestamp", "call_success", low.alias("low"), high.alias("high"),
                F.unix_timestamp("timestamp").alias("at"))
        .withColumn("day", F.expr(f"at div {DAY}"))
    )
    events = {
        "from_low": F.when(F.col("caller_number") == F.col("low"), F.col("at")),
        "from_high": F.when(F.col("caller_number") == F.col("high"), F.col("at")),
        "connected": F.when(F.col("call_success") == 1, F.col("at")),
    }
    pair_day = ["low", "high", "day"]
    later = Window.partitionBy(*pair_day).orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    same_date = voice.withColumns({name: F.min(at).over(later) for name, at in events.items()}).where(F.col("call_success") == 0)
    next_date = voice.groupBy(*pair_day).agg(*[F.min(at).alias(f"next_{name}") for name, at in events.items()])
    next_date = next_date.withColumn("day", F.col("day") - 1)

    def first(name: str) -> Column:
        return F.coalesce(F.col(name), F.col(f"next_{name}"))

    def within_a_day(at: Column) -> Column:
        return F.when(at <= F.col("at") + DAY, F.timestamp_seconds(at))

    returned = F.when(F.col("caller_number") == F.col("low"), first("from_high")).otherwise(first("from_low"))
    return same_date.join(next_date, pair_day, "left").select(
        "record_id", "caller_number", "callee_number", F.col("timestamp").alias("missed_at"),
        within_a_day(returned).alias("returned_at"), within_a_day(first("connected")).alias("connected_at"))
