"""The trusted call table and the jobs on it, against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from callscope.operators import capacity, retention
from callscope.operators.clean import clean_calls
from callscope.schema import RAW_COLUMNS
from callscope.sources import tables
from callscope.sources.exports import read_calls, write_calls

SPACE = " \t\n\x0b\f\r\u00a0"
DAY = 86_400
EPOCH = dt.datetime(1970, 1, 1)


def plain_trim(text):
    return (text or "").strip(SPACE) or None


def event_time(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def plain_peaks(rows):
    """Counts the calls in progress in every single second."""
    seconds = collections.defaultdict(collections.Counter)
    for carrier, start, duration in rows:
        at = int((start - EPOCH).total_seconds())
        for second in range(at, at + duration):
            seconds[carrier, second // DAY][second] += 1
    for (carrier, day), counts in seconds.items():
        peak = max(counts.values())
        first = min(s for s, n in counts.items() if n == peak)
        yield carrier, (EPOCH + dt.timedelta(days=day)).date(), peak, EPOCH + dt.timedelta(seconds=first), counts.total()


def test_peaks_at_the_edges_of_calls_and_dates(spark):
    """Made-up calls that touch, cross midnight, last for days, or aren't in progress at all."""
    time = lambda text: dt.datetime.fromisoformat(f"2026-03-{text}")
    rows = [("A", time("02 10:00:00"), 60), ("A", time("02 10:01:00"), 60), ("A", time("02 23:59:00"), 120), ("A", time("02 23:59:59"), 1),
            ("B", time("02 22:00:00"), 200_000), ("B", time("04 00:00:00"), 5), (None, time("03 00:00:00"), DAY), ("C", time("05 10:00:00"), 0)]
    frame = spark.createDataFrame(rows, "caller_operator string, timestamp timestamp, duration int").withColumns(
        {"call_type": F.lit("VOICE"), "call_success": F.lit(1)})
    found = [tuple(r) for r in capacity.peak_concurrent_calls(frame).collect()]
    assert sorted(found, key=str) == sorted(plain_peaks(rows), key=str)
    assert capacity.peak_concurrent_calls(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_inactivity_risk_on_the_last_week(spark, folder):
    """Scored a week before the end, callers who then fall silent rank above the others."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    clean = clean_calls(tables.call_records(spark, data)).where("caller_number is not null and timestamp is not null").cache()
    cut = clean.agg(F.max("timestamp")).first()[0] - dt.timedelta(hours=retention.HORIZON_HOURS)
    scored = retention.inactivity_risk(clean.where(F.col("timestamp") <= F.lit(cut)))
    active = {r[0] for r in clean.where(F.col("timestamp") > F.lit(cut)).select("caller_number").distinct().collect()}
    rows = [(r.inactivity_risk, r.caller_number not in active) for r in scored.collect()]
    assert len(rows) == clean.where(F.col("timestamp") <= F.lit(cut)).select("caller_number").distinct().count()
    silent, others = [s for s, t in rows if t], [s for s, t in rows if not t]
    wins = sum((s > o) + (s == o) / 2 for s in silent for o in others)
    share = len(silent) / len(rows)
    assert wins >= 0.7 * len(silent) * len(others)
    assert sum((s - t) ** 2 for s, t in rows) / len(rows) < share * (1 - share)


def test_inactivity_risk_of_short_histories(spark):
    row = ("1", dt.datetime(2026, 3, 2))
    schema = "caller_number string, timestamp timestamp"
    assert [r.inactivity_risk for r in retention.inactivity_risk(spark.createDataFrame([row], schema)).collect()] == [0.5]
    assert retention.inactivity_risk(spark.createDataFrame([], schema)).count() == 0


def test_inactivity_risk_after_observed_metrics(spark):
    """A session that has observed metrics scores callers as any other does."""
    observation = Observation()
    spark.range(3).observe(observation, F.count(F.lit(1)).alias("n")).collect()
    assert observation.get == {"n": 3}
    end = dt.datetime(2026, 3, 20)
    rows = [(str(k), end - dt.timedelta(days=day)) for k in range(20) for day in ([0, 8] if k % 2 else [8 + k / 4])]
    scored = retention.inactivity_risk(spark.createDataFrame(rows, "caller_number string, timestamp timestamp"))
    assert "UDF" not in scored._jdf.queryExecution().toString()  # a function would take the model, and its session, to the tasks
    risk = {r.caller_number: r.inactivity_risk for r in scored.collect()}
    assert risk.keys() == {str(k) for k in range(20)}
    assert risk["18"] > risk["1"]


def test_csv_export_keeps_every_text(spark):
    """Made-up fields with everything that CSV treats specially."""
    texts = [" a ", "a,b", 'say "hi"', '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "\r", "\n", "\u00a0x\u00a0", "007", "+1", "#", "null", "\ufeffx", "é漢", "'", "\t"]
    rows = [(t, u, t, None, -5, u, "", t, None, -0.25) for t in texts for u in [texts[0], texts[7], None]] * 2
    frame = spark.createDataFrame(rows, "caller_number string, callee_number string, timestamp string, call_type string, duration int, "
                                        "status string, caller_operator string, callee_operator string, data_usage_kb int, cost double")
    path = tempfile.mkdtemp(prefix="callscope-export-")
    write_calls(frame.union(frame), path)
    write_calls(frame, path, records_per_file=7)  # replaces the first
    expected = collections.Counter(tuple(v if v != "" else None for v in r) for r in rows)
    assert collections.Counter(map(tuple, read_calls(spark, path).collect())) == expected
    parts = [name for name in os.listdir(path) if name.startswith("part-")]
    assert len(parts) >= len(rows) // 7
    for name in parts:
        with open(os.path.join(path, name), encoding="utf-8", newline="") as file:
            assert file.readline().replace('"', "").strip() == ",".join(RAW_COLUMNS)
