"""Streaming sources: the mediated record feed and CDR export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.schema import CALL_RECORDS_SCHEMA
from callscope.sources.csv_lines import split_file_text
from callscope.sources.tables import CDR_LINES_SCHEMA


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def record_stream(spark: SparkSession, landing_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Call records landing as Parquet files, oldest files first."""
    return _reader(spark, max_files_per_trigger).schema(CALL_RECORDS_SCHEMA).parquet(landing_dir)


def export_line_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Export-file lines (file_name, line_no, line) landing as Parquet files,
    each export file's lines inside one landed file."""
    return _reader(spark, max_files_per_trigger).schema(CDR_LINES_SCHEMA).parquet(landing_dir)


def export_text_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw CSV export files landing as they are: one row per line with the
    file's own name and 1-based line number. Each file is read whole by one
    task, which keeps its line numbers; export files are bounded in size."""
    files = (
        _reader(spark, max_files_per_trigger).format("text").option("wholetext", "true")
        .load(landing_dir)
        .select(F.col("_metadata.file_name").alias("file_name"), "value")
    )
    return split_file_text(files)
