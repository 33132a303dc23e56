"""Raw export files in batch and as a stream, and the streaming jobs on small
made-up feeds with a stop and restart between deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from callscope.operators import ranking, records, reports
from callscope.operators.clean import clean_calls
from callscope.schema import CALL_RECORDS_SCHEMA, CSV_HEADER
from callscope.session import settings
from callscope.sources.csv_lines import ingest_export_files, parse_cdr_lines, read_export_files
from callscope.streaming import jobs
from callscope.streaming.sinks import run_available
from tests.compare import normalise

# Made-up export files: a BOM header with CRLF endings, a quoted carrier with a
# comma, a repeated header, a blank line, a malformed duration and a short line.
FILES = {
    "sw01_a.csv": ("\ufeff" + CSV_HEADER + "\r\n"
                   "6120000001,6130000002,2026-03-02 10:00:00,VOICE,10,ANSWERED,Aster Mobile,Aster Mobile,0,0.10\r\n"
                   '6120000001,7350000003,2026-03-02 11:00:00,DATA,100,FAILED,"Aster Mobile, Ltd",Boreal Tel,3,0.02\r\n'
                   "\r\n"),
    "sw02_b.csv": (CSV_HEADER + "\n"
                   "7350000003,6120000001,2026-03-03 12:00:00,SMS,2,BUSY,Boreal Tel,Aster Mobile,,0.50\n"
                   + CSV_HEADER + "\n"
                   "7350000003,6120000001,2026-03-03 12:00:00,SMS,2s,BUSY,Boreal Tel,Aster Mobile,,0.50\n"
                   "7350000003,6120000001\n"),
}


def write_files(folder: str, names) -> None:
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(FILES[name])


def expected_lines(spark):
    rows = []
    for name, text in FILES.items():
        parts = text.split("\n")
        if parts[-1] == "":
            parts = parts[:-1]
        rows += [(name, i + 1, line) for i, line in enumerate(parts)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_export_files_match_their_lines(spark):
    folder = tempfile.mkdtemp(prefix="callscope-exports-")
    write_files(folder, FILES)
    got = ingest_export_files(spark, folder)
    expected = parse_cdr_lines(expected_lines(spark))
    assert normalise(map(tuple, got.collect()), False) == normalise(map(tuple, expected.collect()), False)
    assert got.count() == 3
    quoted = got.where(F.col("line_no") == 3).first()
    assert quoted.caller_operator == "Aster Mobile, Ltd" and quoted.cost == 0.02


def test_lines_of_large_files_are_numbered_across_splits(spark):
    """Made-up files of unequal lines, each read by several tasks."""
    folder = tempfile.mkdtemp(prefix="callscope-large-")
    expected = set()
    for k, size in enumerate((30_000, 2, 12_000, 0)):
        lines = [f"{k}-{i} " + "x" * (i * 7 % 90) + ("\r" if k else "") if i % 11 else "" for i in range(size)]
        with open(f"{folder}/export-{k}.csv", "w", newline="") as file:
            file.write("\n".join(lines) + "\n" * (k == 2))
        expected |= {(f"export-{k}.csv", i, line) for i, line in enumerate(lines, 1)}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000", "spark.sql.files.openCostInBytes": "1000"}):
        assert spark.read.text(folder).select(F.spark_partition_id()).distinct().count() > 10
        found = [tuple(r) for r in read_export_files(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_streamed_export_files_restart(spark):
    base = tempfile.mkdtemp(prefix="callscope-stream-exports-")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    write_files(landing, ["sw01_a.csv"])
    run_available(jobs.start_ingest_csv(spark, landing, table, ckpt, raw_text=True))
    write_files(landing, ["sw02_b.csv"])
    run_available(jobs.start_ingest_csv(spark, landing, table, ckpt, raw_text=True))
    run_available(jobs.start_ingest_csv(spark, landing, table, ckpt, raw_text=True))
    got = spark.read.parquet(table)
    expected = parse_cdr_lines(expected_lines(spark))
    assert normalise(map(tuple, got.collect()), False) == normalise(map(tuple, expected.collect()), False)


def record(rid, caller, ts, call_type, duration, status, arrived, cost=1.0):
    # Made-up call records for the test only.
    return (rid, caller, "6139999999", ts, call_type, duration, status, "Aster Mobile",
            "Aster Mobile", 0, cost, arrived)


T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
DELIVERIES = [
    [record(1, "6120000001", "2026-03-02 09:00:00", "VOICE", 4000, "ANSWERED", T0),
     record(2, "6120000002", "2026-03-02 09:30:00", "SMS", 2, "ANSWERED", T0),
     record(2, "6120000002", "2026-03-02 09:30:00", "SMS", 2, "ANSWERED", T0 + dt.timedelta(minutes=5)),
     record(3, None, "2026-03-02 09:40:00", "VOICE", 8000, "ANSWERED", T0)],
    [record(2, "6120000002", "2026-03-02 09:30:00", "SMS", 2, "ANSWERED", T0 + dt.timedelta(hours=5)),
     record(4, "6120000001", "bad", "VOICE", 3300, "ANSWERED", T0 + dt.timedelta(hours=6)),
     record(5, "6120000003", "2026-03-02 11:00:00", "DATA", -1, "FAILED", T0 + dt.timedelta(hours=6))],
    [record(6, "6120000001", "2026-03-03 09:00:00", "VOICE", 60, "BUSY", T0 + dt.timedelta(days=1)),
     record(1, "6120000001", "2026-03-02 09:00:00", "VOICE", 4000, "ANSWERED", T0 + dt.timedelta(days=2))],
]


def replay(spark, start, read):
    base = tempfile.mkdtemp(prefix="callscope-stream-")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    for rows in DELIVERIES:
        spark.createDataFrame(rows, CALL_RECORDS_SCHEMA).write.mode("append").parquet(landing)
        run_available(start(spark, landing, table, ckpt))
    return read(table)


def all_records(spark):
    return spark.createDataFrame([r for rows in DELIVERIES for r in rows], CALL_RECORDS_SCHEMA)


def same(a, b):
    return normalise(map(tuple, a.collect()), False) == normalise(map(tuple, b.collect()), False)


def test_stream_dedup_keeps_first_arrivals(spark):
    got = replay(spark, jobs.start_dedup,
                 lambda t: jobs.read_epoch_table(spark, t, CALL_RECORDS_SCHEMA))
    assert got.count() == 6
    assert same(got, records.dedup_call_records(all_records(spark)))


def test_stream_state_lies_on_disk_whatever_the_session_says(spark):
    base = tempfile.mkdtemp(prefix="callscope-state-")
    all_records(spark).write.parquet(f"{base}/landing")
    heap = {"spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"}
    with settings(spark, heap):
        query = run_available(jobs.start_dedup(spark, f"{base}/landing", f"{base}/table", f"{base}/checkpoint"))
        assert spark.conf.get(*heap) == heap[next(iter(heap))]
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])


def test_stream_dedup_replayed_batch_writes_once(spark):
    """A batch whose output was written but whose commit was lost (a crash
    between the two) runs again on restart and lands once."""
    base = tempfile.mkdtemp(prefix="callscope-stream-replay-")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    for rows in DELIVERIES:
        spark.createDataFrame(rows, CALL_RECORDS_SCHEMA).write.mode("append").parquet(landing)
        run_available(jobs.start_dedup(spark, landing, table, ckpt))
    before = jobs.read_epoch_table(spark, table, CALL_RECORDS_SCHEMA)
    expected = normalise(map(tuple, before.collect()), False)
    commits = os.path.join(ckpt, "commits")
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_available(jobs.start_dedup(spark, landing, table, ckpt))
    after = jobs.read_epoch_table(spark, table, CALL_RECORDS_SCHEMA)
    assert normalise(map(tuple, after.collect()), False) == expected
    assert after.count() == 6


def test_stream_running_report_equals_batch(spark):
    got = replay(spark, lambda s, l, t, c: jobs.start_running_report(s, "user_activity", l, t, c),
                 lambda t: jobs.read_running_report(spark, "user_activity", t))
    assert same(got, reports.user_activity(clean_calls(all_records(spark))))


def test_stream_alerts_once_per_caller(spark):
    got = replay(spark, jobs.start_high_usage_alerts, lambda t: jobs.read_alerts(spark, t))
    expected = ranking.high_usage_users(reports.user_activity(clean_calls(all_records(spark))))
    assert sorted(r.caller_number or "" for r in got.collect()) == \
        sorted(r.caller_number or "" for r in expected.collect())
    assert got.count() == 2


def test_stream_clean_append_equals_batch(spark):
    got = replay(spark, jobs.start_clean_append, lambda t: spark.read.parquet(t))
    assert same(got, clean_calls(all_records(spark)))


# Made-up feed for the event-time windows: the second delivery moves the latest
# event time to 13:00 and also brings an early record that is still in time;
# the third brings a 10:10 record more than two hours behind it, which is late.
WINDOW_FEED = [
    [record(11, "6120000001", "2026-03-02 10:00:00", "VOICE", 30, "ANSWERED", T0),
     record(12, "6120000002", "2026-03-02 10:05:00", "SMS", 1, "FAILED", T0),
     record(13, "6120000001", "2026-03-02 10:20:00", "DATA", 50, "ANSWERED", T0)],
    [record(14, "6120000003", "2026-03-02 13:00:00", "VOICE", 40, "ANSWERED", T0 + dt.timedelta(hours=1)),
     record(15, "6120000003", "2026-03-02 09:00:00", "VOICE", 20, "ANSWERED", T0 + dt.timedelta(hours=1))],
    [record(16, "6120000001", "2026-03-02 10:10:00", "VOICE", 99, "ANSWERED", T0 + dt.timedelta(hours=2)),
     record(17, "6120000002", "2026-03-02 13:05:00", "SMS", 1, "ANSWERED", T0 + dt.timedelta(hours=2))],
]


def test_stream_event_windows_drop_late_records(spark):
    base = tempfile.mkdtemp(prefix="callscope-stream-windows-")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    for rows in WINDOW_FEED:
        spark.createDataFrame(rows, CALL_RECORDS_SCHEMA).write.mode("append").parquet(landing)
        run_available(jobs.start_event_windows(spark, landing, table, ckpt))
    got = spark.read.parquet(table).select(
        F.date_format("window_start", "HH:mm").alias("start"),
        F.date_format("window_end", "HH:mm").alias("end"),
        "total_calls", "voice_calls", "sms_count", "data_sessions", "successful_calls",
        "total_duration_seconds",
    ).collect()
    # Windows whose end the watermark (latest event time less two hours) has
    # passed are final; the 13:00 window is still open and not yet written.
    assert sorted(tuple(r) for r in got) == [
        ("09:00", "09:15", 1, 1, 0, 0, 1, 20),
        ("10:00", "10:15", 2, 1, 1, 0, 1, 30),
        ("10:15", "10:30", 1, 0, 0, 1, 1, 50),
    ]


def test_dedup_sorts_records_only_after_dealing_them_out(spark):
    # Two made-up deliveries of one record; whole splits of the input must not be sorted.
    row = {f: None for f in CALL_RECORDS_SCHEMA.fieldNames()}
    late, early = ({**row, "record_id": 1, "received_at": dt.datetime(2024, 1, day)} for day in (2, 1))
    first = records.dedup_call_records(spark.createDataFrame([late, early], CALL_RECORDS_SCHEMA))
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "SortAggregate" not in plan[plan.rindex("Exchange"):]
    assert [r.received_at for r in first.collect()] == [early["received_at"]]
