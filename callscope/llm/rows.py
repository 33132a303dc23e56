"""Keys for rows, so that joins keep repeated rows apart and rows without an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope.session import new_work_dir

ROW_KEY = "_row_key"


def row_schema(rows: DataFrame, fields: str) -> StructType:
    """The schema of ``rows``' column ``row``, whatever its fields are named, followed by ``fields``."""
    return StructType([rows.schema["row"], *StructType.fromDDL(fields).fields])


def with_row_keys(rows: DataFrame) -> DataFrame:
    """Add a unique ``ROW_KEY``. The rows are written with it, so that each later read finds the same keys."""
    path = new_work_dir(rows.sparkSession, "keyed-rows")
    rows.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)
