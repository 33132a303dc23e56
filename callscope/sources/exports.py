"""Raw call records as CSV export files that keep every text exactly.

All fields are quoted, so commas, quotes, backslashes, line breaks and outer white
space come back as they were. An empty field stands for NULL, empty text included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.schema import RAW_COLUMNS, RAW_FIELDS

_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Files whose fields may hold line breaks are read by one task each, so their size is limited.
RECORDS_PER_FILE = 1_000_000


def write_calls(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Save the ten raw columns as a folder of CSV files with a header each, replacing earlier output."""
    (records.select(*RAW_COLUMNS).write.mode("overwrite")
     .options(**_FORMAT, quoteAll="true", emptyValue="", maxRecordsPerFile=records_per_file).csv(path))


def read_calls(spark: SparkSession, path: str) -> DataFrame:
    """Load every file of a folder that ``write_calls`` saved; a row that doesn't fit fails the job."""
    texts = T.StructType([T.StructField(f.name, f.dataType) for f in RAW_FIELDS])
    rows = spark.read.schema(texts).options(**_FORMAT, multiLine="true", mode="FAILFAST", columnPruning="false").csv(path)
    return rows.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in RAW_FIELDS])
