"""Jobs that write cleaned-up copies of the record feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import records
from callscope.operators.clean import clean_calls
from callscope.schema import CALL_RECORDS_SCHEMA
from callscope.session import new_work_dir, use_utc
from callscope.sources import tables
from callscope.sources.sinks import read_parquet, write_parquet


def dedup_call_records(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the feed with repeated deliveries removed (earliest arrival kept)
    and return the written table."""
    use_utc(spark)
    path = output_path or new_work_dir(spark, "dedup_call_records")
    write_parquet(records.dedup_call_records(tables.call_records(spark, data_dir)), path)
    return read_parquet(spark, path, CALL_RECORDS_SCHEMA)


def validate_and_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split the feed: valid records, cleaned, go to ``<output_dir>/valid``;
    the others, with the first rule each breaks, to
    ``<output_dir>/quarantine``. Returns the quarantine table.

    Each output is one scan of the feed reading only the columns it needs;
    every input row lands in exactly one of the two tables.
    """
    use_utc(spark)
    base = output_dir or new_work_dir(spark, "validate_and_quarantine")
    feed = tables.call_records(spark, data_dir)
    write_parquet(clean_calls(records.valid_records(feed)), f"{base}/valid")
    write_parquet(records.quarantined_records(feed), f"{base}/quarantine")
    return read_parquet(spark, f"{base}/quarantine")
