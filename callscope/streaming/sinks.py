"""Streaming sinks and helpers to run a query to the end of its input."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callscope.session import STATE_SETTINGS, checkpoint_base, settings

EPOCH = "epoch_id"


def start(stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps its state on disk, whatever the session's own
    setting: Spark's default store holds all keys in the executors' heap. A
    query keeps the settings it was started with."""
    with settings(stream.sparkSession, STATE_SETTINGS):
        return writer.trigger(availableNow=True).start()


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an available-now trigger has processed
    everything that had landed, and re-raise any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_files(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                 name: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet table. The file sink commits each batch in
    its own log, so a replayed batch is never written twice."""
    writer = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    return start(stream, writer)


def per_epoch_batches(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                      transform: Callable[[DataFrame, int], DataFrame],
                      output_mode: str = "update") -> StreamingQuery:
    """Write ``transform(batch, epoch)`` of every micro-batch to
    ``<table_dir>/epoch_id=<epoch>``, replacing that folder. A batch replayed
    after a failure rewrites the same folder, so each batch lands once."""
    def write(batch: DataFrame, epoch: int) -> None:
        transform(batch, epoch).write.mode("overwrite").parquet(f"{table_dir}/{EPOCH}={epoch}")

    return start(stream, stream.writeStream.outputMode(output_mode).foreachBatch(write)
                 .option("checkpointLocation", checkpoint_dir))


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def earlier_epochs(spark: SparkSession, table_dir: str, epoch: int, schema) -> DataFrame:
    """Rows written by batches before ``epoch`` (none if the table is new)."""
    if not table_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).where(F.col(EPOCH) < epoch).drop(EPOCH)


def already_written(written: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Keys of ``batch`` that ``written`` already holds (NULL matches NULL).

    The table is probed with a semi-join against the batch's keys rather than
    anti-joined whole: the batch is the small side, so the planner can build
    it once and stream the table's key column past it without shuffling the
    table, and the result is no larger than the batch.
    """
    keys = batch.select(F.col(key).alias("probe")).distinct()
    return (
        written.select(key)
        .join(keys, F.col(key).eqNullSafe(F.col("probe")), "left_semi")
        .distinct()
    )


BUCKET, BUCKETS = "key_bucket", 32


def upsert_batches(stream: DataFrame, table_dir: str, checkpoint_dir: str, keys: list[str]) -> StreamingQuery:
    """Keep a table with one row per key: each micro-batch replaces the rows of
    the keys it brings. The table is partitioned by a hash of the key, and only
    the partitions that a batch touches are rewritten. A batch replayed after a
    failure brings the same rows again, which changes nothing."""
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        checkpoint_base(spark)
        changed = batch.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")).checkpoint()
        touched = [row[0] for row in changed.select(BUCKET).distinct().collect()]
        if not touched:
            return
        current = changed
        if table_exists(spark, table_dir):
            stored = spark.read.parquet(table_dir).where(F.col(BUCKET).isin(touched))
            brought = changed.select(*[F.col(k).alias(f"new_{k}") for k in keys])
            same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys])
            # Read in full before its partitions are replaced.
            current = stored.join(brought, same, "left_anti").unionByName(changed).checkpoint()
        (current.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(table_dir))

    return start(stream, stream.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint_dir))
