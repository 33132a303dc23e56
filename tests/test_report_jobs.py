"""The batch report job, the chart-table job and the CSV round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from callscope.operators import reports
from callscope.operators.clean import clean_calls
from callscope.plans import queries as Q
from callscope.plans import report_jobs as J
from callscope.schema import CSV_HEADER, REPORT_SCHEMAS, USER_ACTIVITY_SCHEMA
from callscope.sources import tables
from callscope.sources.csv_lines import parse_cdr_lines
from callscope.sources.reports import read_report, write_report
from tests.compare import normalise

ORDERED = {"high_usage_users", "peak_hours"}


def rows(df, ordered=False):
    return normalise([tuple(r) for r in df.collect()], ordered)


@pytest.fixture(scope="module")
def job_run(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="callscope-reports-")
    return J.run_report_job(spark, odd_dir, out), out


def test_reports_equal_their_queries(spark, odd_dir, job_run):
    result, out = job_run
    assert list(result.row_counts) == J.REPORT_NAMES
    for name in J.REPORT_NAMES:
        saved = read_report(spark, J.report_path(out, name), REPORT_SCHEMAS[name])
        query = getattr(Q, name)(spark, odd_dir)
        assert result.row_counts[name] == query.count()
        assert rows(saved, name in ORDERED) == rows(query, name in ORDERED), name
        parts = [f for f in os.listdir(J.report_path(out, name)) if f.startswith("part-")]
        assert parts, name


def test_one_pass_reports_equal_their_own(spark, odd_dir):
    clean = Q.clean_records(spark, odd_dir)
    traffic = reports.traffic_reports(clean).cache()
    for name in reports.TRAFFIC_REPORTS:
        own = getattr(reports, name)(clean)
        assert rows(reports.pick_report(traffic, name, own.columns)) == rows(own), name


def test_reports_from_export_lines(spark, odd_dir):
    found = {r.report: r for r in J.export_report_job(spark, odd_dir).collect()}
    clean = clean_calls(parse_cdr_lines(tables.cdr_lines(spark, odd_dir)))
    assert list(found) == J.REPORT_NAMES
    assert {r.total_records for name, r in found.items() if name != "high_usage_users"} == {clean.count()}
    assert found["user_activity"].row_count == reports.user_activity(clean).count()


def test_quality_counts_match_queries(spark, odd_dir, job_run):
    result, _ = job_run
    raw = Q.quality_report_raw(spark, odd_dir).first().asDict()
    clean = Q.quality_report_clean(spark, odd_dir).first().asDict()
    assert result.quality_raw == raw
    assert result.quality_clean == clean


def test_rerun_replaces_output(spark, sf0001, job_run):
    _, out = job_run
    stray = os.path.join(J.report_path(out, "peak_hours"), "part-99999-stray.csv")
    with open(stray, "w") as fh:
        fh.write("call_hour,call_volume\n1,1\n")
    second = J.run_report_job(spark, sf0001, out)
    assert not os.path.exists(stray)
    saved = read_report(spark, J.report_path(out, "user_activity"), USER_ACTIVITY_SCHEMA)
    assert saved.count() == second.row_counts["user_activity"]


def test_chart_tables_equal_queries(spark, sf001):
    base = tempfile.mkdtemp(prefix="callscope-charts-")
    J.run_report_job(spark, sf001, f"{base}/reports")
    counts = J.run_chart_job(spark, f"{base}/reports", f"{base}/charts")
    assert list(counts) == J.CHART_NAMES
    for name in J.CHART_NAMES:
        query = getattr(Q, name)(spark, sf001)
        saved = J.read_chart(spark, f"{base}/charts", name, query.schema)
        ordered = name != "operator_scorecard"
        assert rows(saved, ordered) == rows(query, ordered), name
        assert counts[name] == query.count()


def test_missing_report_fails(spark):
    base = tempfile.mkdtemp(prefix="callscope-missing-")
    with pytest.raises(Exception):
        J.run_chart_job(spark, f"{base}/none", f"{base}/charts")


def test_round_trip_is_lossless(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="callscope-rt-"), "user_activity.csv")
    back = J.report_round_trip(spark, odd_dir, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) >= 2
    assert back.schema == USER_ACTIVITY_SCHEMA
    assert rows(back) == rows(Q.user_activity(spark, odd_dir))


def test_round_trip_keeps_odd_text(spark):
    # Made-up caller numbers with spaces, a plus sign, leading zeros, an
    # empty text and a NULL, for the test only.
    data = [(" 0701 ", 1, 2, 2.0, 1, None, 1, 0, 0, 0, 0.1234567890123),
            ("+16130000002", 3, 4, 1.3333333333333333, 1, 42.09, 1, 1, 1, 5, 1 / 3),
            ("", 1, 0, 0.0, 0, 0.0, 0, 0, 0, 0, 0.0),
            (None, 2, 0, 0.0, 0, None, 0, 0, 0, 0, 0.0)]
    df = spark.createDataFrame(data, USER_ACTIVITY_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="callscope-rt-"), "ua.csv")
    write_report(df.repartition(2), path)
    back = read_report(spark, path, USER_ACTIVITY_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(data, key=str)


def test_report_not_fitting_schema_fails(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="callscope-bad-"), "bad.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-00000.csv"), "w") as fh:
        fh.write("call_hour,call_volume\nnot-a-number,3\n")
    with pytest.raises(Exception):
        read_report(spark, path, REPORT_SCHEMAS["peak_hours"]).collect()


def test_notebook_session(spark, sf001):
    from callscope.plans import notebook

    result = {r.step: r for r in notebook.notebook_analysis(spark, sf001).collect()}
    assert result["top_spenders"].rows == 5
    assert result["call_edges_sample"].rows == 100
    assert spark.catalog.tableExists("processed_cdr_data")
    total = sum(r["count"] for r in spark.sql("SELECT * FROM processed_cdr_data")
                .groupBy("call_type").count().collect())
    assert total == Q.clean_calls(spark, sf001).count()


def test_reports_from_csv_exports(spark, tmp_path):
    """Made-up export file: two calls of one caller, one broken line."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join([
        CSV_HEADER, "6120000001,6130000002,2026-03-02 10:00:00,VOICE,60,ANSWERED,Aster,Aster,0,0.60",
        "6120000001,6130000002,2026-03-02 11:00:00,SMS,1,FAILED,Aster,Aster,,0.50", "broken"]) + "\n")
    result = J.run_report_job(spark, None, str(tmp_path / "out"), csv_dir=str(tmp_path / "in"))
    assert set(result.row_counts) == set(J.REPORT_NAMES) and result.quality_raw["total_records"] == 2
    activity = read_report(spark, str(tmp_path / "out" / "user_activity.csv"), USER_ACTIVITY_SCHEMA).collect()
    assert [(r.caller_number, r.total_calls, r.total_duration_seconds) for r in activity] == [("6120000001", 2, 60)]


def test_reading_reports_is_strict(spark, tmp_path):
    """Made-up reports: a short row and swapped columns fail, text with a line break comes back."""
    kind = StructType.fromDDL("name string, calls int, cost int")
    good = [("a\nb", 1, 2), (None, 3, 4), ("", 5, 6)]
    write_report(spark.createDataFrame(good, kind), str(tmp_path / "good"))
    assert sorted(map(str, map(tuple, read_report(spark, str(tmp_path / "good"), kind).collect()))) == sorted(map(str, good))
    for name, text in (("short", "name,calls,cost\nx,1\n"), ("swapped", "name,cost,calls\nx,1,2\n")):
        (tmp_path / f"{name}.csv").write_text(text)
        with pytest.raises(Exception):
            read_report(spark, str(tmp_path / f"{name}.csv"), kind).select("calls").collect()
