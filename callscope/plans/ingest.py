"""Batch ingest of raw CDR export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.session import new_work_dir
from callscope.sources import csv_lines, tables
from callscope.sources.sinks import read_parquet, write_parquet


def ingest_cdr_csv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Parse the export lines of ``cdr_lines`` into typed records, write them
    as a Parquet table and return it."""
    path = output_path or new_work_dir(spark, "ingested_cdrs")
    write_parquet(csv_lines.parse_cdr_lines(tables.cdr_lines(spark, data_dir)), path)
    return read_parquet(spark, path)


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines read, header, blank and malformed lines, records."""
    return csv_lines.malformed_line_report(tables.cdr_lines(spark, data_dir))
