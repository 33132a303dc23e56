"""Sorted reports and top-k selections.

Every ordering has a full tie-break on the group key (ascending, NULL first),
so results do not depend on partitioning. A sort next to a limit plans as a
``TakeOrderedAndProject``: each task keeps its own top k and only k rows per
task reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions import measures as M


def high_usage_users(user_activity: DataFrame, threshold_minutes: float = 120) -> DataFrame:
    """Callers whose total effective time is strictly above the threshold,
    longest first."""
    return (
        user_activity.where(F.col("total_duration_seconds") > F.lit(60 * threshold_minutes))
        .orderBy(F.desc("total_duration_seconds"), F.asc_nulls_first("caller_number"))
    )


def peak_hours(clean: DataFrame) -> DataFrame:
    """Every hour of day by number of records, busiest first."""
    return busiest_first(clean.groupBy("call_hour").agg(F.count(F.lit(1)).alias("call_volume")))


def busiest_first(hours: DataFrame) -> DataFrame:
    """Hours of day with their ``call_volume``, in the order of the report."""
    return hours.select("call_hour", "call_volume").orderBy(F.desc("call_volume"), F.asc_nulls_first("call_hour"))


def top_users_by_calls(user_activity: DataFrame, n: int = 10) -> DataFrame:
    """The n callers with the most records."""
    return user_activity.orderBy(F.desc("total_calls"), F.asc_nulls_first("caller_number")).limit(n)


def top_users_by_duration(user_activity: DataFrame, n: int = 10) -> DataFrame:
    """The n callers with the longest total effective time, in seconds and minutes."""
    return (
        user_activity.orderBy(F.desc("total_duration_seconds"), F.asc_nulls_first("caller_number"))
        .limit(n)
        .select("caller_number", "total_duration_seconds",
                (F.col("total_duration_seconds") / F.lit(60.0)).alias("total_duration_minutes"))
    )


def top_callers_by_cost(clean: DataFrame, n: int = 5) -> DataFrame:
    """The n callers who spent the most, with call count and cost per call."""
    return (
        clean.groupBy("caller_number")
        .agg(M.total_cost(), M.total_calls())
        .orderBy(F.desc_nulls_last("total_cost"), F.asc_nulls_first("caller_number"))
        .limit(n)
        .withColumn("avg_cost_per_call", M.ratio("total_cost", "total_calls"))
    )


def top_callers_per_carrier(clean: DataFrame, n: int = 3) -> DataFrame:
    """Within each calling carrier text, the n callers with most records.

    Filtering a ``row_number`` on its rank lets Spark insert a partial
    per-task group limit before the shuffle, so even a carrier holding a third
    of all callers sends only n rows per task to its reducer.
    """
    per_caller = (
        clean.where(F.col("caller_number").isNotNull())
        .groupBy("caller_operator", "caller_number")
        .agg(F.count(F.lit(1)).alias("total_calls"))
    )
    order = Window.partitionBy("caller_operator").orderBy(
        F.desc("total_calls"), F.asc("caller_number"))
    return (
        per_caller.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("caller_operator", "rank", "caller_number", "total_calls")
    )


def top_contacts_per_caller(clean: DataFrame) -> DataFrame:
    """Each caller's most called number (ties to the smallest number text),
    its call count, and the caller's calls with a callee.

    Two aggregations, both with map-side combining; the arg-max is a ``min`` of
    a (negated count, callee) struct, so no per-caller list is ever built.
    """
    pairs = (
        clean.where(F.col("caller_number").isNotNull() & F.col("callee_number").isNotNull())
        .groupBy("caller_number", "callee_number")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    best = (
        pairs.groupBy("caller_number")
        .agg(F.min(F.struct((-F.col("calls")).alias("neg_calls"),
                            F.col("callee_number").alias("callee"))).alias("best"),
             F.sum("calls").alias("total_calls"))
    )
    return best.select(
        "caller_number",
        F.col("best.callee").alias("callee_number"),
        (-F.col("best.neg_calls")).alias("calls"),
        "total_calls",
    )


def call_edges(clean: DataFrame, n: int | None = None) -> DataFrame:
    """Caller-to-callee edge list, one edge per clean record with raw duration.
    With ``n``, only the first n edges by caller, callee and duration."""
    edges = clean.select("caller_number", "callee_number", "duration")
    if n is None:
        return edges
    return edges.orderBy(F.asc_nulls_first("caller_number"), F.asc_nulls_first("callee_number"),
                         F.asc_nulls_first("duration")).limit(n)


def reciprocal_pairs(clean: DataFrame) -> DataFrame:
    """Unordered number pairs with calls in both directions, counted each way.

    One aggregation keyed by the ordered pair (smaller text, larger text)
    counts both directions at once, so no self-join of the call graph is
    needed.
    """
    a = F.least("caller_number", "callee_number")
    b = F.greatest("caller_number", "callee_number")
    forward = F.col("caller_number") == a
    return (
        clean.where(F.col("caller_number").isNotNull() & F.col("callee_number").isNotNull()
                    & (F.col("caller_number") != F.col("callee_number")))
        .groupBy(a.alias("number_a"), b.alias("number_b"))
        .agg(F.count_if(forward).alias("calls_a_to_b"), F.count_if(~forward).alias("calls_b_to_a"))
        .where((F.col("calls_a_to_b") > 0) & (F.col("calls_b_to_a") > 0))
    )
