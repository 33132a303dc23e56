"""Fraud scores, usage segments, anomaly scores, forecasts and generation."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.operators import forecast, models
from callscope.operators.features import caller_features
from callscope.operators.pricing import rate_calls
from callscope.plans import analytics
from callscope.plans import queries as Q
from callscope.sources import tables
from callscope.sources.generator import generate_calls


def auc(pairs):
    """Area under the ROC curve of (score, label) pairs, ties counted half."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_fraud_scores_are_held_out_and_accurate(spark, sf001):
    model_dir = tempfile.mkdtemp(prefix="callscope-model-")
    scores = analytics.fraud_classifier(spark, sf001, model_path=model_dir)
    got = {r.caller_number: r.fraud_score for r in scores.collect()}
    callers = {r[0] for r in Q.clean_calls(spark, sf001).select("caller_number").distinct().collect()
               if r[0] is not None}
    assert set(got) == callers and len(got) == scores.count()
    assert all(0.0 <= s <= 1.0 for s in got.values())
    labels = {r.caller_number: r.is_fraud for r in tables.caller_labels(spark, sf001).collect()}
    pairs = [(got[c], y) for c, y in labels.items() if c in got]
    assert auc(pairs) >= 0.85
    features = caller_features(Q.clean_calls(spark, sf001), tables.number_prefixes(spark, sf001))
    rescored = models.score_new_callers(model_dir, features.limit(5)).collect()
    assert len(rescored) == 5


def test_segments_assign_nearest_centroid(spark, sf001):
    features = caller_features(Q.clean_calls(spark, sf001), tables.number_prefixes(spark, sf001))
    assigned, model = models.usage_segments(features, k=4)
    rows = model.transform(features).select("features", "cluster").collect()
    centers = model.stages[-1].clusterCenters()
    for r in rows:
        distances = [float(np.sum((r.features.toArray() - c) ** 2)) for c in centers]
        assert distances[r.cluster] == pytest.approx(min(distances))
    assert assigned.count() == features.count() == assigned.select("caller_number").distinct().count()


def test_anomaly_scores_match_direct_computation(spark, sf0001):
    got = {(r.caller_number, r.hour_start): r for r in analytics.usage_anomaly_scores(spark, sf0001).collect()}
    clean = Q.clean_calls(spark, sf0001).where("caller_number IS NOT NULL AND timestamp IS NOT NULL")
    rows = clean.select("caller_number", "timestamp").collect()
    first, last = min(r.timestamp for r in rows), max(r.timestamp for r in rows)
    hours = (last.replace(minute=0, second=0) - first.replace(minute=0, second=0)).total_seconds() // 3600 + 1
    counts = defaultdict(int)
    for r in rows:
        counts[(r.caller_number, r.timestamp.replace(minute=0, second=0, microsecond=0))] += 1
    per_caller = defaultdict(list)
    for (caller, _), n in counts.items():
        per_caller[caller].append(n)
    assert set(got) == set(counts)
    for (caller, hour), n in counts.items():
        values = per_caller[caller]
        mean = sum(values) / hours
        std = math.sqrt(max(sum(v * v for v in values) / hours - mean * mean, 0.0))
        z = (n - mean) / std if std > 0 else 0.0
        assert got[(caller, hour)].calls == n
        assert got[(caller, hour)].z_score == pytest.approx(z, rel=1e-9, abs=1e-12)


def test_forecast_beats_flat_mean_on_held_out_week(spark, sf001):
    clean = Q.clean_calls(spark, sf001)
    hi = clean.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    end = (hi // forecast.HOUR_US + 1) * forecast.HOUR_US
    cut = end - forecast.WEEK_US
    predicted = {(r.call_type, r.hour_start): r.forecast_calls
                 for r in forecast.hourly_volume_forecast(clean, train_end_us=cut).collect()}
    types = {r[0] for r in clean.where(F.unix_micros("timestamp") < cut).select("call_type").distinct().collect()} - {None}
    assert {"VOICE", "SMS", "DATA"} < types
    assert len(predicted) == len(types) * forecast.HORIZON_HOURS
    actual = defaultdict(int)
    for r in (clean.where(F.unix_micros("timestamp") >= cut)
              .where(F.col("call_type").isin("VOICE", "SMS", "DATA"))
              .groupBy("call_type", F.date_trunc("hour", "timestamp").alias("h")).count().collect()):
        actual[(r.call_type, r.h)] = r["count"]
    error = sum(abs(predicted[k] - actual.get(k, 0)) for k in predicted)
    per_type = defaultdict(float)
    for (t, _), v in actual.items():
        per_type[t] += v / forecast.HORIZON_HOURS
    flat = sum(abs(per_type[t] - actual.get((t, h), 0)) for (t, h) in predicted)
    assert error < flat


def test_generator_is_reproducible_and_in_range(spark):
    plan = [("612", "Aster Mobile"), ("735", "Boreal Tel")]
    a = generate_calls(spark, 5000, plan, seed=3, partitions=2)
    b = generate_calls(spark, 5000, plan, seed=3, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    by_type = defaultdict(list)
    for r in rows:
        by_type[r.call_type].append(r)
        carrier = dict(plan)[r.caller_number[:3]]
        assert r.caller_operator == carrier and len(r.caller_number) == 10
    assert 0 <= min(r.duration for r in by_type["VOICE"]) and max(r.duration for r in by_type["VOICE"]) <= 3600
    assert {r.duration for r in by_type["SMS"]} <= set(range(1, 6))
    assert all(60 <= r.duration <= 7200 and 1 <= r.data_usage_kb <= 1000 for r in by_type["DATA"])
    assert all(r.data_usage_kb == 0 for t in ("VOICE", "SMS") for r in by_type[t])
    answered = sum(r.status == "ANSWERED" for r in rows) / len(rows)
    assert 0.77 < answered < 0.83
    rated = {r.record_id: r.rated_cost for r in rate_calls(a).collect()}
    assert all(rated[r.record_id] == r.cost for r in rows)


def test_features_are_counted_over_small_splits(spark, sf0001, monkeypatch):
    split = "spark.sql.files.maxPartitionBytes"
    usual, frame, seen = spark.conf.get(split), type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def noted(df, eager=True):
        seen.append((spark.conf.get(split), eager))
        return checkpoint(df, eager)

    monkeypatch.setattr(frame, "checkpoint", noted)
    assert analytics._features(spark, sf0001).count() > 0
    assert seen == [("32m", True)] and spark.conf.get(split) == usual


def test_features_of_more_records_use_more_partitions(spark):
    """A task's share of the callers must not grow with the table."""
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert name not in analytics._feature_settings(spark, 1_000)
    assert 500_000_000 / int(analytics._feature_settings(spark, 500_000_000)[name]) <= 250_000
