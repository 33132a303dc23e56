"""Streaming jobs over the record feed and the export files.

Each ``start_*`` function starts a query with an available-now trigger: it
processes whatever has landed since its checkpoint and stops, which suits a
scheduled run; ``run_available`` waits for it. Each ``read_*`` function
returns the job's table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callscope.functions import measures as M
from callscope.operators import records, reports, silence
from callscope.operators.clean import clean_calls
from callscope.schema import (CALL_RECORDS_SCHEMA, HOURLY_PATTERNS_SCHEMA,
                              OPERATOR_PERFORMANCE_SCHEMA, USER_ACTIVITY_SCHEMA)
from callscope.session import use_utc
from callscope.sources.csv_lines import parse_cdr_lines
from callscope.streaming import sinks, sources

# Running reports kept current as records arrive: report builder, key columns
# and schema of the upserted table.
RUNNING_REPORTS = {
    "user_activity": (reports.user_activity, ["caller_number"], USER_ACTIVITY_SCHEMA),
    "hourly_patterns": (reports.hourly_patterns, ["call_hour"], HOURLY_PATTERNS_SCHEMA),
    "operator_performance": (reports.operator_performance, ["caller_operator"],
                             OPERATOR_PERFORMANCE_SCHEMA),
}
ALERTS_SCHEMA = T.StructType([T.StructField("caller_number", T.StringType())])


def start_clean_append(spark: SparkSession, landing_dir: str, table_dir: str,
                       checkpoint_dir: str) -> StreamingQuery:
    """Clean arriving records exactly as the batch cleaning does and append
    the kept rows to the clean table."""
    use_utc(spark)
    stream = clean_calls(sources.record_stream(spark, landing_dir))
    return sinks.append_files(stream, table_dir, checkpoint_dir)


def start_ingest_csv(spark: SparkSession, landing_dir: str, table_dir: str,
                     checkpoint_dir: str, raw_text: bool = False) -> StreamingQuery:
    """Parse arriving export files with the batch line rules and append the
    typed records. ``raw_text`` reads CSV files as they are; otherwise the
    landing folder holds export lines as Parquet rows."""
    lines = (sources.export_text_stream(spark, landing_dir) if raw_text
             else sources.export_line_stream(spark, landing_dir))
    return sinks.append_files(parse_cdr_lines(lines), table_dir, checkpoint_dir)


def start_dedup(spark: SparkSession, landing_dir: str, table_dir: str,
                checkpoint_dir: str) -> StreamingQuery:
    """Pass each record id once, with its earliest delivery.

    The state store keeps, per record id, its earliest delivery and the
    times of the first and the latest micro-batch that carried it.
    ``current_timestamp()`` in a stream is the batch's own time, saved with
    its offsets, so a replayed batch sees the same value. The aggregation runs
    in update mode: each batch receives only the ids it touched, and an id is
    new exactly when its first batch is its latest. A batch therefore costs
    work in proportion to its own size, never to the table written so far.
    Records arrive in delivery order, so an id's earliest delivery is in its
    first batch.
    """
    use_utc(spark)
    stream = sources.record_stream(spark, landing_dir).withColumn("batch_time", F.current_timestamp())
    firsts = records.dedup_call_records(stream, {
        "first_batch": F.min("batch_time"), "latest_batch": F.max("batch_time")})

    def first_deliveries(batch: DataFrame, epoch: int) -> DataFrame:
        return (
            batch.where(F.col("first_batch") == F.col("latest_batch"))
            .drop("first_batch", "latest_batch")
        )

    return sinks.per_epoch_batches(firsts, table_dir, checkpoint_dir, first_deliveries)


def start_running_report(spark: SparkSession, report: str, landing_dir: str, table_dir: str,
                         checkpoint_dir: str) -> StreamingQuery:
    """Keep a grouped report current: the aggregation state lives in the
    state store, and each batch upserts the groups it changed."""
    use_utc(spark)
    build, keys, _ = RUNNING_REPORTS[report]
    stream = build(clean_calls(sources.record_stream(spark, landing_dir)))
    return sinks.upsert_batches(stream, table_dir, checkpoint_dir, keys)


def read_running_report(spark: SparkSession, report: str, table_dir: str) -> DataFrame:
    _, _, schema = RUNNING_REPORTS[report]
    return read_epoch_table(spark, table_dir, schema)


def start_high_usage_alerts(spark: SparkSession, landing_dir: str, table_dir: str,
                            checkpoint_dir: str, threshold_minutes: float = 120) -> StreamingQuery:
    """Alert once per caller when their running effective call time first
    exceeds the threshold. Totals only grow, so a caller alerted once stays
    above it; callers already alerted by earlier batches are skipped."""
    use_utc(spark)
    totals = (
        clean_calls(sources.record_stream(spark, landing_dir))
        .groupBy("caller_number").agg(M.total_duration_seconds())
    )

    def new_alerts(batch: DataFrame, epoch: int) -> DataFrame:
        over = batch.where(F.col("total_duration_seconds") > F.lit(60 * threshold_minutes))
        seen = sinks.earlier_epochs(spark, table_dir, epoch, ALERTS_SCHEMA)
        known = sinks.already_written(seen, over, "caller_number").withColumnRenamed(
            "caller_number", "alerted")
        return (
            over.join(known, over["caller_number"].eqNullSafe(known["alerted"]), "left_anti")
            .select("caller_number")
        )

    return sinks.per_epoch_batches(totals, table_dir, checkpoint_dir, new_alerts)


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    if not sinks.table_exists(spark, table_dir):
        return spark.createDataFrame([], ALERTS_SCHEMA)
    return spark.read.parquet(table_dir).select("caller_number")


def start_silent_carrier_alerts(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                                prefixes: DataFrame, limit_minutes: float = 60) -> StreamingQuery:
    """Alert when a carrier's records stop arriving for longer than the limit.

    Each batch reads the few rows of state that the batch before left in the table and
    writes its alerts with the new state in one step, so a replayed batch gives the same
    alerts once. A silence is reported as soon as other records show that the limit has
    passed, not when the carrier returns.
    """
    use_utc(spark)
    arrivals = silence.carrier_arrivals(sources.record_stream(spark, landing_dir), prefixes)

    def new_silences(batch: DataFrame, epoch: int) -> DataFrame:
        before = f"{table_dir}/{sinks.EPOCH}={epoch - 1}"
        state = (spark.read.schema(silence.STATE).parquet(before) if sinks.table_exists(spark, before)
                 else spark.createDataFrame([], silence.STATE))
        return silence.find_silences(batch, state, limit_minutes)

    return sinks.per_epoch_batches(arrivals, table_dir, checkpoint_dir, new_silences, "append")


def read_silent_carrier_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = read_epoch_table(spark, table_dir, T.StructType.fromDDL(silence.STATE))
    return rows.where("silent_since is not null").select("carrier", "silent_since")


def read_epoch_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    if not sinks.table_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).select(*schema.fieldNames())


WINDOW = "15 minutes"
LATENESS = "2 hours"


def start_event_windows(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        window: str = WINDOW, lateness: str = LATENESS) -> StreamingQuery:
    """Traffic per event-time window. A window is written once the event
    time seen so far passes its end by the lateness limit; records that
    arrive after their window was written are dropped. Records without a
    parsed event time cannot be placed and are left out."""
    use_utc(spark)
    events = (
        clean_calls(sources.record_stream(spark, landing_dir))
        .where(F.col("timestamp").isNotNull())
        .withWatermark("timestamp", lateness)
    )
    counts = events.groupBy(F.window("timestamp", window).alias("w")).agg(
        M.total_calls(), *M.type_mix(), M.successful_calls(), M.total_duration_seconds())
    flat = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "total_calls", "voice_calls", "sms_count", "data_sessions",
                         "successful_calls", "total_duration_seconds")
    return sinks.append_files(flat, table_dir, checkpoint_dir)
