"""Alerts on silent carriers, over made-up arrivals delivered in parts."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from callscope.schema import CALL_RECORDS_SCHEMA
from callscope.sources.tables import NUMBER_PREFIXES_SCHEMA
from callscope.streaming import jobs
from callscope.streaming.sinks import run_available

START = dt.datetime(2026, 3, 2)
HOUR = dt.timedelta(hours=1)


def plain_silences(rows):
    end = max(at for _, at in rows)
    names = {"aster": "Aster", "boreal": "Boreal"}
    for carrier in names:
        times = sorted(at for name, at in rows if (name or "").strip("  ").lower() == carrier)
        yield from ((names[carrier], a) for a, b in zip(times, [*times[1:], end]) if b - a > HOUR)


@pytest.mark.parametrize("parts", [1, 6])
def test_each_silence_is_reported_once(spark, parts):
    rng = random.Random(4)
    rows, at = [], START
    for k in range(300):
        at += rng.choice([dt.timedelta(minutes=1), dt.timedelta(minutes=20), dt.timedelta(microseconds=rng.randrange(1, 10**9))])
        rows.append((rng.choice(["ASTER ", "aster"] if k % 60 < 30 else ["Boreal", " boreal", "Other", None]), at))
    rows += [("Aster", at + HOUR), ("Aster", at + 2 * HOUR), ("Aster", at + 3 * HOUR + dt.timedelta(microseconds=1))]  # exactly the limit, then beyond
    prefixes = spark.createDataFrame([("612", "Aster", "mobile", None), ("735", "Boreal", "mobile", None), ("799", "Never", "mobile", None)], NUMBER_PREFIXES_SCHEMA)
    base = tempfile.mkdtemp(prefix="callscope-silence-")
    size = -(-len(rows) // parts)
    early = []
    for first in range(0, len(rows), size):
        records = [(k, *[None] * 6, name, None, None, None, at) for k, (name, at) in enumerate(rows[first:first + size])]
        spark.createDataFrame(records, CALL_RECORDS_SCHEMA).write.mode("append").parquet(f"{base}/landing")
        run_available(jobs.start_silent_carrier_alerts(spark, f"{base}/landing", f"{base}/table", f"{base}/checkpoint", prefixes))
        found = [tuple(r) for r in jobs.read_silent_carrier_alerts(spark, f"{base}/table").collect()]
        early.append(sorted(found) == sorted(plain_silences(rows[:first + size])))
    assert all(early) and len(found) > 5
