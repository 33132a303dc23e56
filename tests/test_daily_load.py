"""Daily loads and pseudonyms, against the whole-table jobs and plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from callscope.functions.pseudonyms import pseudonym
from callscope.plans import daily_load
from callscope.sources import tables


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("daily") / "tables")
    return base, daily_load.daily_incremental_load(spark, odd_dir, base).collect()


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_each_load_reads_only_its_own_deliveries(spark, tmp_path, monkeypatch):
    schema = tables.TABLE_SCHEMAS["call_records"]
    day = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    made = [{**dict.fromkeys(schema.names), "record_id": i, "received_at": day + dt.timedelta(days=i % 3)} for i in range(9)]
    spark.createDataFrame(made, schema).coalesce(1).write.parquet(str(tmp_path / "call_records.parquet"))
    spark.createDataFrame([], tables.NUMBER_PREFIXES_SCHEMA).write.parquet(str(tmp_path / "number_prefixes.parquet"))
    read = {}
    monkeypatch.setattr(daily_load, "load_deliveries", lambda spark, deliveries, prefixes, base, date: read.update(
        {date: ({r.record_id for r in deliveries.collect()}, set(deliveries.inputFiles()))}))
    daily_load.daily_incremental_load(spark, str(tmp_path), str(tmp_path / "tables"))
    assert {date: ids for date, (ids, _) in read.items()} == {(day + dt.timedelta(days=k)).date(): {k, k + 3, k + 6} for k in range(3)}
    assert len(set.union(*(files for _, files in read.values()))) == sum(len(files) for _, files in read.values())


def test_pseudonyms_are_keyed_hashes(spark):
    numbers = ["6000000100", "", "é +1", None, "x" * 200]
    for secret in ("made up for this test", "long " * 40):
        found = spark.createDataFrame([(n,) for n in numbers], "number string").select(
            "number", pseudonym(F.col("number"), secret)).collect()
        assert dict(map(tuple, found)) == {
            n: n if n is None else hmac.new(secret.encode(), n.encode(), hashlib.sha256).hexdigest() for n in numbers}
