"""The batch report job, the chart-table job and the report round trip.

The batch job reads the record feed with its fixed schema twice. One pass builds
every report with few groups by grouping sets and measures data quality on the raw
and clean rows as they flow by; the other builds the per-caller reports. The seven
standard reports are saved as CSV folders, and no clean copy of the feed is
written. Row counts are observed as rows flow to each writer, so no report is
computed twice. Any error fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.operators import charts, quality, ranking, reports
from callscope.operators.clean import clean_calls
from callscope.schema import CALL_RECORD_COLUMNS, CLEAN_COLUMNS, RAW_COLUMNS, REPORT_SCHEMAS, USER_ACTIVITY_SCHEMA
from callscope.session import new_work_dir, use_utc
from callscope.sources import tables
from callscope.sources.csv_lines import ingest_export_files, parse_cdr_lines
from callscope.sources.reports import read_report, write_report
from callscope.sources.sinks import read_parquet, write_parquet

REPORT_NAMES = [
    "user_activity", "hourly_patterns", "operator_performance", "daily_patterns",
    "hourly_by_type", "high_usage_users", "peak_hours",
]
CHART_NAMES = [
    "hourly_type_stack", "weekday_series", "operator_scorecard",
    "top_users_by_calls", "top_users_by_duration",
]
MANIFEST_SCHEMA = "report string, row_count bigint"
CHART_MANIFEST_SCHEMA = "chart string, row_count bigint"


@dataclass
class ReportJobResult:
    """What one run of the batch job produced."""

    output_dir: str
    row_counts: dict[str, int]
    call_counts: dict[str, int] = field(default_factory=dict)
    quality_raw: dict[str, int] = field(default_factory=dict)
    quality_clean: dict[str, int] = field(default_factory=dict)


def report_path(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}.csv"


def _quality_metrics(columns: list[str], negative: bool) -> list:
    metrics = [F.count(F.lit(1)).alias("total_records"),
               *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
               quality.invalid_call_types()]
    if negative:
        metrics.append(quality.negative_durations())
    return metrics


def _write_counted(df: DataFrame, path: str, name: str) -> tuple[int, int]:
    """Save a report; returns its rows and the calls they add up to."""
    seen = Observation(f"rows_{name}")
    calls = [F.sum(c) for c in ("total_calls", "call_volume") if c in df.columns]
    write_report(df.observe(seen, F.count(F.lit(1)).alias("rows"), F.coalesce(*calls, F.lit(0)).alias("calls")), path)
    return int(seen.get["rows"]), int(seen.get["calls"])


def run_report_job(spark: SparkSession, data_dir: str | None, output_dir: str,
                   threshold_minutes: float = 120, work_dir: str | None = None,
                   csv_dir: str | None = None, records: DataFrame | None = None) -> ReportJobResult:
    """Clean and check the feed under ``data_dir``, the raw CSV export files under
    ``csv_dir`` or the given raw ``records``, and save the seven reports as
    ``<output_dir>/<report>.csv`` folders; a rerun replaces them."""
    use_utc(spark)
    work = work_dir or new_work_dir(spark, "report_job")
    raw_quality = Observation("quality_report_raw")
    clean_quality = Observation("quality_report_clean")
    if records is None:
        records = ingest_export_files(spark, csv_dir) if csv_dir else tables.call_records(spark, data_dir)
    present = lambda columns, df: [c for c in columns if c in df.columns]
    raw = records.observe(raw_quality, *_quality_metrics(present(CALL_RECORD_COLUMNS, records), negative=True))
    clean = clean_calls(raw)
    clean = clean.observe(clean_quality, *_quality_metrics(present(CLEAN_COLUMNS, clean), negative=False))
    traffic = read_parquet(spark, write_parquet(reports.traffic_reports(clean), f"{work}/traffic"))  # one row per group
    result = ReportJobResult(output_dir, {}, {}, dict(raw_quality.get), dict(clean_quality.get))

    activity = reports.user_activity(clean_calls(records)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        built = {
            "user_activity": activity,
            "high_usage_users": ranking.high_usage_users(activity, threshold_minutes),
            **{name: reports.pick_report(traffic, name, REPORT_SCHEMAS[name].fieldNames()) for name in reports.TRAFFIC_REPORTS},
        }
        built["peak_hours"] = ranking.busiest_first(built["hourly_patterns"].withColumnRenamed("total_calls", "call_volume"))
        for name in REPORT_NAMES:
            result.row_counts[name], result.call_counts[name] = _write_counted(built[name], report_path(output_dir, name), name)
    finally:
        activity.unpersist()
    return result


def manifest(spark: SparkSession, counts: dict[str, int], schema: str = MANIFEST_SCHEMA) -> DataFrame:
    return spark.createDataFrame([(k, v) for k, v in counts.items()], schema)


def report_batch_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch job; returns its manifest (report, row_count)."""
    out = output_dir or new_work_dir(spark, "reports")
    return manifest(spark, run_report_job(spark, data_dir, out).row_counts)


def export_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch job on the CSV export files stored line by line in ``cdr_lines``;
    returns each report's rows and the calls they add up to."""
    parsed = parse_cdr_lines(tables.cdr_lines(spark, data_dir)).select(*RAW_COLUMNS)
    result = run_report_job(spark, None, output_dir or new_work_dir(spark, "export_reports"), records=parsed)
    rows = [(name, count, result.call_counts[name]) for name, count in result.row_counts.items()]
    return spark.createDataFrame(rows, "report string, row_count bigint, total_records bigint")


def run_chart_job(spark: SparkSession, reports_dir: str, output_dir: str) -> dict[str, int]:
    """Read the saved reports back and save every chart table as
    ``<output_dir>/<chart>.csv``. A missing or unreadable report fails."""
    def load(name: str) -> DataFrame:
        return read_report(spark, report_path(reports_dir, name), REPORT_SCHEMAS[name])

    activity = load("user_activity")
    built = {
        "hourly_type_stack": charts.hourly_type_stack(load("hourly_patterns")),
        "weekday_series": charts.weekday_series(load("daily_patterns")),
        "operator_scorecard": charts.operator_scorecard(load("operator_performance")),
        "top_users_by_calls": ranking.top_users_by_calls(activity),
        "top_users_by_duration": ranking.top_users_by_duration(activity),
    }
    return {name: _write_counted(built[name], report_path(output_dir, name), name)[0]
            for name in CHART_NAMES}


def chart_tables_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch job, then build the chart tables from its saved reports;
    returns (chart, row_count)."""
    base = output_dir or new_work_dir(spark, "charts")
    run_report_job(spark, data_dir, f"{base}/reports")
    counts = run_chart_job(spark, f"{base}/reports", f"{base}/charts")
    return manifest(spark, counts, CHART_MANIFEST_SCHEMA)


def read_chart(spark: SparkSession, charts_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return read_report(spark, report_path(charts_dir, name), schema)


# Rows per part file when saving a report for the round trip.
ROUND_TRIP_ROWS_PER_FILE = 1_000_000


def report_round_trip(spark: SparkSession, data_dir: str, output_path: str | None = None,
                      rows_per_file: int = ROUND_TRIP_ROWS_PER_FILE, min_files: int = 2) -> DataFrame:
    """Save ``user_activity`` as CSV part files (at least ``min_files``) and
    load every part back with the explicit schema."""
    use_utc(spark)
    path = output_path or new_work_dir(spark, "user_activity.csv")
    activity = reports.user_activity(clean_calls(tables.call_records(spark, data_dir)))
    activity = activity.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files = max(min_files, -(-activity.count() // rows_per_file))
        write_report(activity.repartition(files, "caller_number"), path)
    finally:
        activity.unpersist()
    return read_report(spark, path, USER_ACTIVITY_SCHEMA)
