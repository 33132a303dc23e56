"""Readers for the stored tables, each with a fixed schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callscope.schema import CALL_RECORDS_SCHEMA

CDR_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CALLER_LABELS_SCHEMA = T.StructType([
    T.StructField("caller_number", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("labeled_at", T.TimestampType()),
])

NUMBER_PREFIXES_SCHEMA = T.StructType([
    T.StructField("prefix", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("network_type", T.StringType()),
    T.StructField("active_from", T.DateType()),
])

TARIFF_RATES_SCHEMA = T.StructType([
    T.StructField("tariff_id", T.LongType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("rate", T.DecimalType(8, 4)),
    T.StructField("valid_from", T.DateType()),
])

TABLE_SCHEMAS = {
    "call_records": CALL_RECORDS_SCHEMA,
    "cdr_lines": CDR_LINES_SCHEMA,
    "caller_labels": CALLER_LABELS_SCHEMA,
    "number_prefixes": NUMBER_PREFIXES_SCHEMA,
    "tariff_rates": TARIFF_RATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_records")


def cdr_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdr_lines")


def caller_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "caller_labels")


def number_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_prefixes")


def tariff_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tariff_rates")
