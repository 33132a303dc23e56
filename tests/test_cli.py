"""The command line, run in-process: one query saved as Parquet and one
streaming job over a landing folder."""

from __future__ import annotations

import os
import tempfile

from callscope import cli
from callscope.operators import records
from callscope.plans import queries as Q
from callscope.schema import CALL_RECORDS_SCHEMA
from callscope.sources import tables
from callscope.streaming import jobs


def test_query_command_saves_the_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="callscope-cli-"), "user_activity")
    cli.main(["query", "user_activity", "--data-dir", sf0001, "--output", out])
    saved = spark.read.parquet(out)
    expected = Q.user_activity(spark, sf0001)
    assert saved.columns == expected.columns
    assert saved.count() == expected.count()


def test_stream_command_deduplicates_the_landed_feed(spark, sf0001):
    base = tempfile.mkdtemp(prefix="callscope-cli-stream-")
    landing, table = f"{base}/landing", f"{base}/table"
    feed = tables.call_records(spark, sf0001)
    feed.write.parquet(landing)
    cli.main(["stream", "dedup", "--landing-dir", landing, "--table-dir", table,
              "--checkpoint-dir", f"{base}/checkpoint"])
    got = jobs.read_epoch_table(spark, table, CALL_RECORDS_SCHEMA)
    assert got.count() == records.dedup_call_records(feed).count()
    assert got.select("record_id").distinct().count() == got.count()
