"""Synthetic feed generation sized and shaped after a stored feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.session import use_utc
from callscope.sources import tables
from callscope.sources.generator import generate_calls as generate

SUBSCRIBER_NETWORKS = ["mobile", "mvno"]


def generate_calls(spark: SparkSession, data_dir: str, seed: int = 42, days: int = 28) -> DataFrame:
    """A synthetic feed as large as the stored ``call_records``, over the
    subscriber prefixes of the stored numbering plan, with as many
    subscribers as the feed has callers (estimated), starting on the day of
    its first arrival."""
    use_utc(spark)
    records = tables.call_records(spark, data_dir)
    stats = records.agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("caller_number").alias("callers"),
        F.min("received_at").alias("first"),
    ).first()
    # Prefixes are unique three-digit codes, so the plan has at most 1,000 rows.
    plan = (
        tables.number_prefixes(spark, data_dir)
        .where(F.col("prefix").rlike(r"^[0-9]{3}$") & F.col("network_type").isin(SUBSCRIBER_NETWORKS))
        .orderBy("prefix").collect()
    )
    first = stats["first"] or dt.datetime(2026, 3, 2)
    start = dt.datetime(first.year, first.month, first.day)
    return generate(spark, int(stats["n"]), [(r.prefix, r.carrier) for r in plan], seed=seed,
                    start=start, days=days, num_subscribers=max(int(stats["callers"]), 1))
