"""Saved reports: CSV folders of part files with a header line.

Writing keeps text exactly (no trimming of leading or trailing spaces), writes
NULL as an empty field and empty text as ``""`` so the two stay distinct, and
replaces any earlier folder completely. Reading uses an explicit schema over
every part file and fails on a row or a header that does not fit instead of
turning it into NULLs, whichever columns are used afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}
# An unquoted empty field is NULL; a quoted empty field ("") is empty text. The
# reader hands unquoted empty fields over as its null marker, so the marker is
# set to a character that never occurs in reports.
_READ_OPTIONS = {"header": "true", "mode": "FAILFAST", "quote": '"', "escape": '"',
                 "nullValue": "\u0000", "emptyValue": "",
                 # All columns are parsed and the header checked; text may hold line breaks.
                 "columnPruning": "false", "enforceSchema": "false", "multiLine": "true"}


def write_report(df: DataFrame, path: str) -> None:
    """Save ``df`` as a CSV folder at ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load every part file of a saved report with its explicit schema."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
