"""Daily loads: each date's deliveries are added to the trusted table as they arrive.

A table folder holds, with one partition for each load:

- ``calls``: the trusted call table, as ``conform.conformed_calls`` defines it;
- ``known_records``: the id of every record seen, kept or dropped;
- ``caller_days``: traffic by event date and caller, from which totals are mended;
- ``loads``: one row for each finished load, written last;

and ``daily_totals``, with one partition for each event date. A load reads its own
deliveries, the known ids and the caller days of the dates it changes, never earlier
deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions import measures as M
from callscope.operators import conform
from callscope.operators.clean import clean_calls
from callscope.operators.records import dedup_call_records
from callscope.session import new_work_dir, use_utc
from callscope.sources import tables
from callscope.streaming.sinks import already_written, table_exists

LOAD = "load_date"
KNOWN_SCHEMA = f"record_id bigint, {LOAD} date"
CALLER_DAYS_SCHEMA = ("caller_number string, total_calls bigint, total_duration_seconds bigint, "
                      f"successful_calls bigint, cost_cents bigint, {LOAD} date, call_date date")
TOTALS_SCHEMA = ("call_date date, total_calls bigint, total_duration_seconds bigint, successful_calls bigint, "
                 "total_cost double, unique_callers bigint")
LOADS_SCHEMA = f"{LOAD} date, delivered bigint, new_records bigint, loaded bigint, changed_dates bigint"


def read_stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A stored table with its columns in the order of ``schema``; no rows before the first load."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*(schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)).names)


def caller_days(calls: DataFrame) -> DataFrame:
    """Traffic by event date and caller; sums of it over loads stay exact."""
    return calls.groupBy("call_date", "caller_number").agg(
        M.total_calls(), M.total_duration_seconds(), M.successful_calls(), F.sum(M.cents(F.col("cost"))).alias("cost_cents"))


def daily_totals(by_caller: DataFrame) -> DataFrame:
    """Totals of each event date from its caller days, whatever number of loads they come from."""
    return by_caller.groupBy("call_date").agg(
        *[F.sum(c).alias(c) for c in ("total_calls", "total_duration_seconds", "successful_calls")],
        (F.sum("cost_cents") / F.lit(100.0)).alias("total_cost"),
        F.count_distinct("caller_number").alias("unique_callers"))


def load_deliveries(spark: SparkSession, deliveries: DataFrame, prefixes: DataFrame, table_dir: str, date: dt.date) -> None:
    """Add the raw ``deliveries`` of one date of arrival to the tables in ``table_dir``.

    Records that an earlier load has seen change nothing. A finished load is not run
    again; one that failed half-way replaces its own partitions. Dates must come in
    order, since a record's first delivery decides: an earlier date than the last
    finished one raises ValueError.
    """
    finished = read_stored(spark, f"{table_dir}/loads", LOADS_SCHEMA).agg(
        F.max(LOAD), F.count_if(F.col(LOAD) == F.lit(date))).first()
    if finished[1]:
        return
    if finished[0] is not None and finished[0] > date:
        raise ValueError(f"cannot load {date}: {finished[0]} is loaded already")

    def save(rows: DataFrame, table: str, *partitions: str) -> DataFrame:
        path = f"{table_dir}/{table}/{LOAD}={date}"
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    known = read_stored(spark, f"{table_dir}/known_records", KNOWN_SCHEMA).where(F.col(LOAD) < F.lit(date))
    new = dedup_call_records(deliveries).join(already_written(known, deliveries, "record_id"), "record_id", "left_anti").persist()
    try:
        ids = save(new.select("record_id"), "known_records")
        calls = save(clean_calls(conform.conform_records(new, prefixes)), "calls")
    finally:
        new.unpersist()
    save(caller_days(calls), "caller_days", "call_date")
    changed = dict(map(tuple, calls.groupBy("call_date").count().collect()))
    if changed:
        dates = F.col("call_date").isin([d for d in changed if d is not None])
        stored = read_stored(spark, f"{table_dir}/caller_days", CALLER_DAYS_SCHEMA).where(
            dates | F.col("call_date").isNull() if None in changed else dates)
        (daily_totals(stored).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("call_date").parquet(f"{table_dir}/daily_totals"))
    counts = {"delivered": deliveries.count(), "new_records": ids.count(), "loaded": sum(changed.values()),
              "changed_dates": sum(d is not None for d in changed)}
    save(spark.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()]), "loads")


def trusted_calls(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trusted call table that the loads have built, with ``load_date`` as its last column."""
    return spark.read.parquet(f"{table_dir}/calls")


def traffic_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Traffic by event date over all loads."""
    return read_stored(spark, f"{table_dir}/daily_totals", TOTALS_SCHEMA)


def daily_incremental_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load every date of arrival that ``table_dir`` does not hold yet; one row for each load.

    The feed is dealt out by date once, so that a load reads no other date's deliveries.
    """
    use_utc(spark)
    base, landing = table_dir or new_work_dir(spark, "daily_load"), new_work_dir(spark, "deliveries")
    records, prefixes = tables.call_records(spark, data_dir), tables.number_prefixes(spark, data_dir)
    arrived = records.withColumn(LOAD, F.to_date("received_at"))
    finished = {date for (date,) in read_stored(spark, f"{base}/loads", LOADS_SCHEMA).select(LOAD).collect()}
    dates = [date for (date,) in arrived.select(LOAD).distinct().orderBy(LOAD).collect() if date not in finished]
    if None in dates:
        raise ValueError("records without a time of arrival belong to no load")
    if dates:
        arrived.where(F.col(LOAD).isin(dates)).hint("rebalance", LOAD).write.partitionBy(LOAD).parquet(landing)
    for date in dates:
        load_deliveries(spark, spark.read.schema(records.schema).parquet(f"{landing}/{LOAD}={date}"), prefixes, base, date)
    return read_stored(spark, f"{base}/loads", LOADS_SCHEMA)
