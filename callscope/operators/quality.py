"""Data-quality counts over raw or clean call records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.schema import VALID_CALL_TYPES


def null_counts(df: DataFrame, columns: list[str] | None = None) -> list:
    """``null_<column>`` counts for each column (all by default)."""
    return [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in (columns or df.columns)]


def invalid_call_types() -> F.Column:
    """Non-NULL call types other than exactly VOICE, SMS or DATA."""
    return F.count_if(~F.col("call_type").isin(VALID_CALL_TYPES)).alias("invalid_call_types")


def negative_durations() -> F.Column:
    return F.count_if(F.col("duration") < 0).alias("negative_durations")


def quality_report(df: DataFrame, include_negative_durations: bool = False) -> DataFrame:
    """One row: total_records, null_<column> for every column, invalid_call_types
    and, optionally, negative_durations. One scan, one global aggregate; empty
    input gives zeros."""
    aggs = [F.count(F.lit(1)).alias("total_records"), *null_counts(df), invalid_call_types()]
    if include_negative_durations:
        aggs.append(negative_durations())
    return df.agg(*aggs)
