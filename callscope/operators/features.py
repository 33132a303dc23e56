"""Per-caller behaviour features for scoring and segmentation.

One aggregation over clean records keyed by caller, with a map-side phase;
the numbering plan is a broadcast lookup of at most 1,000 rows. Every feature
is a count, a share or a mean, so callers of any volume are comparable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.carriers import number_prefix
from callscope.functions.measures import cents

FEATURE_COLUMNS = [
    "log_calls", "log_distinct_callees", "callee_spread", "offnet_share", "short_call_share",
    "voice_share", "sms_share", "data_share", "success_rate", "night_share",
    "mean_duration", "mean_cost", "log_data_kb", "calls_per_active_day",
]


def caller_features(clean: DataFrame, prefixes: DataFrame) -> DataFrame:
    """One row per non-NULL caller: raw counts and the model features.

    A callee is off-net when its number's prefix is not in the numbering
    plan; a short call is a VOICE call under 10 seconds; night is 00:00 to
    05:59 UTC.
    """
    plan = F.broadcast(
        prefixes.where(F.col("prefix").rlike(r"^[0-9]{3}$"))
        .select(F.col("prefix").alias("callee_prefix"), F.lit(True).alias("onnet"))
    )
    rows = (
        clean.where(F.col("caller_number").isNotNull())
        .withColumn("callee_prefix", number_prefix(F.col("callee_number")))
        .join(plan, "callee_prefix", "left")
    )
    voice = F.col("call_type") == "VOICE"
    counts = rows.groupBy("caller_number").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_distinct("callee_number").alias("distinct_callees"),
        F.count_if(F.col("onnet").isNull()).alias("offnet_calls"),
        F.count_if(voice & (F.col("duration") < 10)).alias("short_calls"),
        F.count_if(voice).alias("voice_calls"),
        F.count_if(F.col("call_type") == "SMS").alias("sms_calls"),
        F.count_if(F.col("call_type") == "DATA").alias("data_calls"),
        F.sum("call_success").alias("successes"),
        F.count_if(F.col("call_hour") < 6).alias("night_calls"),
        F.avg("duration").alias("mean_duration"),
        (F.sum(cents(F.col("cost"))) / 100.0).alias("spend"),
        F.sum("data_usage_kb").alias("data_kb"),
        F.count_distinct("call_date").alias("active_days"),
    )
    n = F.col("total_calls")
    return counts.select(
        "caller_number", "total_calls", "distinct_callees", "spend",
        F.log1p(n).alias("log_calls"),
        F.log1p("distinct_callees").alias("log_distinct_callees"),
        (F.col("distinct_callees") / n).alias("callee_spread"),
        (F.col("offnet_calls") / n).alias("offnet_share"),
        (F.col("short_calls") / n).alias("short_call_share"),
        (F.col("voice_calls") / n).alias("voice_share"),
        (F.col("sms_calls") / n).alias("sms_share"),
        (F.col("data_calls") / n).alias("data_share"),
        (F.col("successes") / n).alias("success_rate"),
        (F.col("night_calls") / n).alias("night_share"),
        F.coalesce(F.col("mean_duration"), F.lit(0.0)).alias("mean_duration"),
        F.coalesce(F.col("spend") / n, F.lit(0.0)).alias("mean_cost"),
        F.log1p(F.coalesce(F.col("data_kb"), F.lit(0))).alias("log_data_kb"),
        (n / F.greatest(F.col("active_days"), F.lit(1))).alias("calls_per_active_day"),
    )
