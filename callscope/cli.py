"""Command-line entry for ``spark-submit``.

Ship the package with the job and submit this file::

    zip -r callscope.zip callscope
    spark-submit --py-files callscope.zip callscope/cli.py report-job --data-dir s3a://cdr/feed --output-dir s3a://cdr/reports
    spark-submit --py-files callscope.zip callscope/cli.py chart-job --reports-dir s3a://cdr/reports --output-dir s3a://cdr/charts
    spark-submit --py-files callscope.zip callscope/cli.py query user_activity --data-dir s3a://cdr/feed --output s3a://cdr/out/ua

Locally, from the folder holding the package: ``python -m callscope.cli query ...``.
The data folder holds the stored tables as ``<name>.parquet``. Cluster jobs
need ``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import json

from callscope.plans import analytics, daily_load, generate, ingest, maintenance, notebook, queries, report_jobs, trusted
from callscope.session import make_session
from callscope.streaming import jobs
from callscope.streaming.sinks import run_available

STREAM_JOBS = {
    "clean-append": jobs.start_clean_append,
    "ingest-csv": lambda s, l, t, c: jobs.start_ingest_csv(s, l, t, c, raw_text=True),
    "dedup": jobs.start_dedup,
    "user-activity": lambda s, l, t, c: jobs.start_running_report(s, "user_activity", l, t, c),
    "hourly-patterns": lambda s, l, t, c: jobs.start_running_report(s, "hourly_patterns", l, t, c),
    "operator-performance": lambda s, l, t, c: jobs.start_running_report(
        s, "operator_performance", l, t, c),
    "high-usage-alerts": jobs.start_high_usage_alerts,
    "event-windows": jobs.start_event_windows,
}
QUERY_MODULES = [queries, maintenance, ingest, analytics, generate, notebook, report_jobs, trusted, daily_load]


def find_query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="callscope")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("report-job", help="clean, check and save the seven standard reports")
    feed = job.add_mutually_exclusive_group(required=True)
    feed.add_argument("--data-dir", help="folder with call_records.parquet")
    feed.add_argument("--csv-dir", help="folder with raw CSV export files")
    job.add_argument("--output-dir", required=True)
    job.add_argument("--threshold-minutes", type=float, default=120)
    charts = sub.add_parser("chart-job", help="build chart tables from saved reports")
    charts.add_argument("--reports-dir", required=True)
    charts.add_argument("--output-dir", required=True)
    stream = sub.add_parser("stream", help="process what has landed since the last run")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--landing-dir", required=True)
    stream.add_argument("--table-dir", required=True)
    stream.add_argument("--checkpoint-dir", required=True)
    one = sub.add_parser("query", help="run one query and save its result as Parquet")
    one.add_argument("name")
    one.add_argument("--data-dir", required=True)
    one.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = make_session(app_name=f"callscope-{args.command}")
    if args.command == "report-job":
        result = report_jobs.run_report_job(spark, args.data_dir, args.output_dir,
                                            args.threshold_minutes, csv_dir=args.csv_dir)
        print(json.dumps({"reports": result.row_counts, "quality_raw": result.quality_raw,
                          "quality_clean": result.quality_clean}))
    elif args.command == "chart-job":
        print(json.dumps(report_jobs.run_chart_job(spark, args.reports_dir, args.output_dir)))
    elif args.command == "stream":
        run_available(STREAM_JOBS[args.job](spark, args.landing_dir, args.table_dir,
                                            args.checkpoint_dir))
    else:
        find_query(args.name)(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
