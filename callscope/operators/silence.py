"""Carriers whose records stop arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.carriers import carrier_key
from callscope.operators.pricing import carrier_names

# Per carrier, and once without a carrier for all other rows: the latest arrival, and
# whether the silence after it was reported. Alerts carry ``silent_since`` as well.
STATE = "carrier string, silent_since timestamp, last_at timestamp, reported boolean"


def carrier_arrivals(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """When a record of which carrier arrived; every row counts, whatever it holds."""
    names = carrier_names(prefixes)
    return (records.select(carrier_key(F.col("caller_operator")).alias("carrier_key"), "received_at")
            .join(F.broadcast(names), "carrier_key", "left").select("carrier", "received_at"))


def find_silences(arrivals: DataFrame, state: DataFrame, limit_minutes: float = 60) -> DataFrame:
    """New silences longer than the limit, and the state to go on from (rows of ``STATE``).

    Time is the latest arrival of any record, so a silence is found while it lasts. Rows
    of one carrier within a span as long as the limit can't hide a silence: only the first
    and the last of each span are compared, few rows however many arrive.
    """
    limit = int(limit_minutes * 60_000_000)
    at = F.unix_micros("received_at")
    spans = (
        arrivals.groupBy("carrier", F.floor(at / limit).alias("span")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
        .select("carrier", "first", "last", F.lit(False).alias("reported"))
        .unionByName(state.where("last_at is not null").select(
            "carrier", F.unix_micros("last_at").alias("first"), F.unix_micros("last_at").alias("last"), "reported"))
    )
    following = F.lead("first").over(Window.partitionBy("carrier").orderBy("first", "last", F.desc("reported")))
    ordered = spans.withColumns({"next": following, "now": F.max("last").over(Window.partitionBy())})
    silent = F.col("carrier").isNotNull() & (F.coalesce("next", "now") - F.col("last") > limit)
    last = F.timestamp_micros("last")
    none = F.lit(None).cast("timestamp")
    alert = F.when(silent & ~F.col("reported"), F.struct("carrier", last.alias("silent_since"), none.alias("last_at"), F.lit(True).alias("reported")))
    latest = F.when(F.col("next").isNull(), F.struct("carrier", none.alias("silent_since"), last.alias("last_at"), (silent | F.col("reported")).alias("reported")))
    return ordered.select(F.explode(F.array_compact(F.array(alert, latest))).alias("row")).select("row.*")
