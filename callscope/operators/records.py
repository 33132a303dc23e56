"""Record-level hygiene: repeated deliveries, validation and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.time import parse_event_time
from callscope.schema import CALL_RECORD_COLUMNS, VALID_CALL_TYPES, VALID_STATUSES


def dedup_call_records(records: DataFrame, keep: dict[str, F.Column] | None = None) -> DataFrame:
    """One row per ``record_id``: the delivery with the smallest ``received_at``.

    Rows with equal record_id and received_at are identical, so the arg-min of
    a (received_at, row) struct is exact. The aggregation sorts whole records,
    so stored ones are dealt out by record id first: a task sorts one adaptively
    sized partition, not all that it read of the input. Running it
    on its own output changes nothing. ``keep`` adds further aggregates per
    record id, as named columns after the record's own.
    """
    keep = keep or {}
    if not records.isStreaming:
        records = records.repartition("record_id")
    others = [c for c in CALL_RECORD_COLUMNS if c not in ("record_id", "received_at")]
    first = F.min(F.struct("received_at", *others)).alias("first")
    return (
        records.groupBy("record_id").agg(first, *[agg.alias(name) for name, agg in keep.items()])
        .select("record_id", *[F.col(f"first.{c}").alias(c) for c in others],
                F.col("first.received_at").alias("received_at"), *keep)
    )


def duplicate_delivery_stats(records: DataFrame) -> DataFrame:
    """Record ids delivered more than once: deliveries, distinct arrival times
    and the arrival spread. One shuffle on record_id."""
    return (
        records.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("deliveries"),
             F.count_distinct("received_at").alias("distinct_arrivals"),
             F.min("received_at").alias("first_received_at"),
             F.max("received_at").alias("last_received_at"))
        .where(F.col("deliveries") > 1)
    )


def validation_rules() -> list[tuple[str, F.Column]]:
    """Validation rules in the order they are checked, each with the reason
    recorded for the first one a record breaks."""
    return [
        ("null_caller", F.col("caller_number").isNull()),
        ("null_duration", F.col("duration").isNull()),
        ("negative_duration", F.col("duration") < 0),
        ("bad_timestamp", parse_event_time(F.col("timestamp")).isNull()),
        ("bad_call_type", ~F.coalesce(F.col("call_type").isin(VALID_CALL_TYPES), F.lit(False))),
        ("bad_status", ~F.coalesce(F.col("status").isin(VALID_STATUSES), F.lit(False))),
    ]


def first_broken_rule(rules=None) -> F.Column:
    """Reason of the first rule a record breaks, NULL if it breaks none."""
    expr = None
    for reason, broken in rules or validation_rules():
        expr = F.when(broken, reason) if expr is None else expr.when(broken, reason)
    return expr


def tag_records(records: DataFrame) -> DataFrame:
    """Records with a ``reason`` column: the first broken rule or NULL."""
    return records.withColumn("reason", first_broken_rule())


def valid_records(records: DataFrame) -> DataFrame:
    return tag_records(records).where(F.col("reason").isNull()).drop("reason")


def quarantined_records(records: DataFrame) -> DataFrame:
    return (
        tag_records(records).where(F.col("reason").isNotNull())
        .select("record_id", "received_at", "reason")
    )


def value_profile(records: DataFrame) -> DataFrame:
    """Distinct call_type and status texts (NULL included) with their record
    counts and whether each lies in its valid set. One scan and one
    aggregation over (column_name, value) pairs."""
    pairs = F.explode(F.array(
        F.struct(F.lit("call_type").alias("column_name"), F.col("call_type").alias("value")),
        F.struct(F.lit("status").alias("column_name"), F.col("status").alias("value")),
    )).alias("pair")
    counted = (
        records.select(pairs).select("pair.*")
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records"))
    )
    valid = F.when(F.col("column_name") == "call_type", F.col("value").isin(VALID_CALL_TYPES)) \
        .otherwise(F.col("value").isin(VALID_STATUSES))
    return counted.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
