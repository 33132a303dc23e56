"""Parsing raw CDR export files, given as one row per line.

Each file's lines, in ``line_no`` order, form one CSV file: comma separated,
double quotes quote a field (a doubled quote inside is a literal quote), and a
carriage return ending a line belongs to the line ending. Records never span
lines, so every line is parsed on its own: the work is a pure map with no
shuffle, whatever the number or size of the files.

A line is one of:

- ``blank``: empty once a trailing carriage return is removed;
- ``header``: the column header, with or without a byte-order mark;
- ``malformed``: not exactly ten fields, or a quote left open, a ``duration`` or ``data_usage_kb``
  that is not a plain 32-bit integer, or a ``cost`` that is not a decimal
  number (empty fields are fine and become NULL);
- ``record``: anything else, typed into the ten-column raw schema. Text is
  kept exactly, spaces and case included; the event time stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.schema import CSV_HEADER, RAW_COLUMNS, RAW_FIELDS
from callscope.session import new_work_dir
from callscope.sources.sinks import read_parquet, write_parquet

# RFC 4180 quoting; every field is read as text and typed afterwards. The parser
# copies a line that isn't exactly one record of ten fields to its own column.
_BROKEN = "broken_line"
_TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in [*RAW_COLUMNS, _BROKEN])
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "columnNameOfCorruptRecord": _BROKEN}
_INTEGER_TEXT = r"^-?[0-9]+$"
_DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _strip_line_ending(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def _integer_or_bad(text: Column) -> tuple[Column, Column]:
    """(value, bad) for a field that must be empty or a plain 32-bit integer."""
    value = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))
    bad = text.isNotNull() & value.isNull()
    return value, bad


def _decimal_or_bad(text: Column) -> tuple[Column, Column]:
    value = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    bad = text.isNotNull() & value.isNull()
    return value, bad


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with their ``kind`` and, for records, the ten typed fields.

    Input columns: ``file_name``, ``line_no``, ``line``. Each line is parsed
    exactly once: the parse sits behind a one-row generator, which keeps the
    optimizer from copying the parser into the filters placed above it.
    """
    text = _strip_line_ending(F.col("line"))
    parsed = F.from_csv(text, _TEXT_SCHEMA, _CSV_OPTIONS)
    staged = lines.select(
        "file_name", "line_no",
        F.inline(F.array(F.struct(
            text.alias("text"),
            parsed.alias("csv"),
        ))),
    )
    cols = {c: _empty_to_null(F.col(f"csv.{c}")) for c in RAW_COLUMNS}
    duration, bad_duration = _integer_or_bad(cols["duration"])
    usage, bad_usage = _integer_or_bad(cols["data_usage_kb"])
    cost, bad_cost = _decimal_or_bad(cols["cost"])
    typed = {**cols, "duration": duration, "data_usage_kb": usage, "cost": cost}
    kind = (
        F.when(F.col("text") == "", "blank")
        .when(F.regexp_replace(F.col("text"), r"^\uFEFF", "") == CSV_HEADER, "header")
        .when(F.col(f"csv.{_BROKEN}").isNotNull() | bad_duration | bad_usage | bad_cost,
              "malformed")
        .otherwise("record")
    )
    return staged.select(
        "file_name", "line_no", kind.alias("kind"),
        *[typed[f.name].cast(f.dataType).alias(f.name) for f in RAW_FIELDS],
    )


def parse_cdr_lines(lines: DataFrame) -> DataFrame:
    """Typed records of the kept lines: file_name, line_no, then the ten
    fields in header order. Blank, header and malformed lines are dropped."""
    return classify_lines(lines).where(F.col("kind") == "record").drop("kind")


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Per export file: lines read, header, blank and malformed lines, and
    records parsed. The four kinds add up to the lines read."""
    kinds = classify_lines(lines).select("file_name", "kind")
    return kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
        F.count_if(F.col("kind") == "record").alias("parsed_rows"),
    )


def split_file_text(files: DataFrame) -> DataFrame:
    """Lines of whole files: ``file_name`` and ``value`` (the file's text) to
    ``file_name``, ``line_no`` (1-based) and ``line``. The text after the last
    newline is a line only when it is not empty."""
    pieces = files.select(
        "file_name",
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
        F.size(F.split(F.col("value"), "\n")).alias("pieces"),
    )
    return (
        pieces.where((F.col("pos") < F.col("pieces") - 1) | (F.col("line") != ""))
        .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )


def read_export_files(spark, path: str) -> DataFrame:
    """Lines of the raw CSV export files under ``path``: one row per line with the
    file's own name and 1-based line number.

    Large files are read in splits by several tasks. Spark numbers the rows of each
    task in order, which gives a line's place within its split; the lines of the splits
    before it in the file are added from a table with one row per split. The lines are
    written before they are counted, since a second read could be split in other places.
    A byte-order mark at the start of a file is left out.
    """
    base = new_work_dir(spark, "export_lines")
    write_parquet(
        spark.read.option("lineSep", "\n").text(path)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
                F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"),
                F.col("value").alias("line")), f"{base}/lines")
    lines = read_parquet(spark, f"{base}/lines")
    before = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    write_parquet(
        lines.groupBy("file_path", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))), f"{base}/splits")
    number = F.col("before") + F.col("row") - F.col("first") + 1
    return (lines.join(read_parquet(spark, f"{base}/splits"), ["file_path", "split"])
            .select("file_name", number.cast("int").alias("line_no"), "line"))


def ingest_export_files(spark, path: str) -> DataFrame:
    """Typed records of the raw CSV export files under ``path``."""
    return parse_cdr_lines(read_export_files(spark, path))
