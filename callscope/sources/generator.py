"""A synthetic call-record source of any size.

Rows come from ``spark.range``, so generation runs on the executors and scales
with the cluster. Every value is drawn from a 64-bit hash of (seed, field, row
id or subscriber id): the same seed gives the same rows whatever the number of
partitions, and no state is shared between rows.

Value distributions follow the project's generator: call types equally
likely; VOICE lasts 0..3600 s, SMS 1..5 s, DATA 60..7200 s; status ANSWERED
80%, FAILED 15%, BUSY 5%; DATA uses 1..1000 KB and other types 0 KB; event
times are uniform over the period; cost is the fixed tariff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.rating import fixed_tariff_cost
from callscope.schema import CALL_RECORD_COLUMNS

# First switch sequence number of generated records.
RECORD_ID_BASE = 900_000_000_000


def draw(seed: int, field: str, key: Column, modulus: int) -> Column:
    """Uniform integer in [0, modulus) from the hash of (seed, field, key)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), key), F.lit(modulus))


def _pick(options: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (index + 1).cast("int"))


def generate_calls(spark: SparkSession, num_records: int, prefixes: list[tuple[str, str]],
                   seed: int = 42, start: dt.datetime = dt.datetime(2026, 3, 2),
                   days: int = 7, num_subscribers: int | None = None,
                   partitions: int | None = None) -> DataFrame:
    """``num_records`` call records in the mediated-feed schema.

    ``prefixes`` lists (three-digit prefix, carrier) pairs of the numbering
    plan; each subscriber keeps one prefix, so a number's carrier is
    consistent. With ``num_subscribers`` callers and callees come from a pool
    of that size; otherwise from all seven-digit line numbers of each prefix.
    Records arrive at mediation 1 to 600 seconds after their event.
    """
    if not prefixes:
        raise ValueError("the numbering plan has no prefixes")
    codes = [p for p, _ in prefixes]
    carriers = [c for _, c in prefixes]
    pool = num_subscribers or len(codes) * 9_000_000
    ids = spark.range(0, num_records, numPartitions=partitions)
    row = F.col("id")

    def subscriber(side: str) -> tuple[Column, Column]:
        who = draw(seed, side, row, pool)
        slot = draw(seed, "prefix", who, len(codes))
        line = F.lit(1_000_000) + draw(seed, "line", who, 9_000_000)
        return F.concat(_pick(codes, slot), line.cast("string")), _pick(carriers, slot)

    caller, caller_carrier = subscriber("caller")
    callee, callee_carrier = subscriber("callee")
    call_type = _pick(["VOICE", "SMS", "DATA"], draw(seed, "type", row, 3))
    duration = (
        F.when(call_type == "VOICE", draw(seed, "voice", row, 3601))
        .when(call_type == "SMS", F.lit(1) + draw(seed, "sms", row, 5))
        .otherwise(F.lit(60) + draw(seed, "data", row, 7141))
    ).cast("int")
    status_roll = draw(seed, "status", row, 100)
    status = (F.when(status_roll < 80, "ANSWERED").when(status_roll < 95, "FAILED")
              .otherwise("BUSY"))
    usage = F.when(call_type == "DATA", F.lit(1) + draw(seed, "usage", row, 1000)).otherwise(0)
    origin = F.to_timestamp(F.lit(start.strftime("%Y-%m-%d %H:%M:%S")))
    event = F.timestamp_add("SECOND", draw(seed, "time", row, days * 86_400), origin)
    lag_us = F.lit(1_000_000) + draw(seed, "lag", row, 599_000_000)
    generated = ids.select(
        (F.lit(RECORD_ID_BASE) + row).alias("record_id"),
        caller.alias("caller_number"),
        callee.alias("callee_number"),
        F.date_format(event, "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        call_type.alias("call_type"),
        duration.alias("duration"),
        status.alias("status"),
        caller_carrier.alias("caller_operator"),
        callee_carrier.alias("callee_operator"),
        usage.cast("int").alias("data_usage_kb"),
        F.timestamp_micros(F.unix_micros(event) + lag_us).alias("received_at"),
    )
    priced = generated.withColumn(
        "cost", fixed_tariff_cost(F.col("call_type"), F.col("duration"), F.col("data_usage_kb")))
    return priced.select(*CALL_RECORD_COLUMNS)
