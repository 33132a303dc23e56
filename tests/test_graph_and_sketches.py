"""Call-graph queries and sketches against brute-force computations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.operators import graph
from callscope.plans import queries as Q
from callscope.plans import reference_sql as R
from tests.compare import assert_same


@pytest.mark.parametrize("name,sql,folder", [
    ("duration_percentiles_exact", R.DURATION_PERCENTILES_EXACT_SQL, "sf001"),
    ("duration_percentiles_exact", R.DURATION_PERCENTILES_EXACT_SQL, "odd_dir"),
    ("reciprocal_pairs", R.RECIPROCAL_PAIRS_SQL, "sf001"),
    ("reciprocal_pairs", R.RECIPROCAL_PAIRS_SQL, "odd_dir"),
    ("call_graph_degrees", R.CALL_GRAPH_DEGREES_SQL, "sf0001"),
    ("call_graph_degrees", R.CALL_GRAPH_DEGREES_SQL, "odd_dir"),
])
def test_matches_sql(spark, request, name, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(Q, name)(spark, data_dir), data_dir, sql)


def clean_pairs(spark, data_dir):
    rows = Q.clean_calls(spark, data_dir).select("caller_number", "callee_number").collect()
    return [(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None]


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
    for a, b in pairs:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    return {n: min(group) for group in members.values() for n in group}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_components_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.number: r.component for r in Q.call_graph_components(spark, data_dir).collect()}
    assert got == brute_components(clean_pairs(spark, data_dir))


def test_components_on_a_long_chain(spark):
    # A path 0-1-2-...-199 (made-up numbers) needs many label-propagation
    # rounds but only a few star rounds.
    numbers = [f"n{i:04d}" for i in range(200)]
    pairs = spark.createDataFrame(
        [(numbers[i + 1], numbers[i], 1) for i in range(199)] + [("x2", "x1", 3), ("x3", "x3", 1)],
        "src string, dst string, calls long")
    got = {r.number: r.component for r in graph.connected_components(
        graph.graph_nodes(pairs), graph.graph_edges(pairs)).collect()}
    assert all(got[n] == "n0000" for n in numbers)
    assert got["x1"] == got["x2"] == "x1" and got["x3"] == "x3"


def test_edges_of_a_hot_number_stay_in_their_tasks(spark):
    # Made-up rows: one number has 800 of them, dealt over 8 partitions; 20 others have one each.
    rows = spark.range(820, numPartitions=8).select(
        F.when(F.col("id") < 800, "hot").otherwise(F.concat(F.lit("n"), "id")).alias("u"), "id")
    low = rows.groupBy("u").agg(F.min("id").alias("m"), F.count(F.lit(1)).alias("degree"))
    joined = graph._join_lowest(rows, low, size=820, hot_rows=100).withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r.u, r.id, r.m) for r in joined) == sorted(
        [("hot", i, 0) for i in range(800)] + [(f"n{i}", i, i) for i in range(800, 820)])
    assert max(Counter(r.part for r in joined if r.u == "hot").values()) <= 103


def brute_pagerank(pairs, damping=0.85):
    nodes = sorted({n for p in pairs for n in p})
    index = {n: i for i, n in enumerate(nodes)}
    weights = Counter((a, b) for a, b in pairs if a != b)
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[index[a]] += w
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[index[b], index[a]] += w / out[index[a]]
    dangling = (out == 0).astype(float)
    g = damping * (m + np.outer(np.ones(n), dangling) / n) + (1 - damping) / n * np.ones((n, n))
    rank = np.linalg.solve(np.eye(n) - damping * (m + np.outer(np.ones(n), dangling) / n),
                           (1 - damping) / n * np.ones(n))
    assert np.allclose(g @ rank, rank)
    return {node: rank[index[node]] for node in nodes}


@pytest.mark.parametrize("folder", ["sf0001"])
def test_pagerank_matches_linear_solve(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.number: r.pagerank for r in Q.subscriber_pagerank(spark, data_dir).collect()}
    expected = brute_pagerank(clean_pairs(spark, data_dir))
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node, value in expected.items():
        assert got[node] == pytest.approx(value, rel=1e-8, abs=1e-13)


def test_pagerank_with_a_hot_source(spark):
    # A made-up star: one source calls 300 numbers, which call a few others, so
    # the hot source's edges are split from the rest. Two mid-sized sources
    # (20 and 40 partners) are heavy too but get fewer buckets than there are
    # partitions.
    pairs = [("hub", f"s{i:03d}") for i in range(300)] + [(f"s{i:03d}", f"s{(i * 7) % 300:03d}")
                                                           for i in range(0, 300, 3)]
    pairs += [("mid1", f"s{i:03d}") for i in range(0, 300, 15)]
    pairs += [("mid2", f"s{i:03d}") for i in range(1, 300, 7)][:40]
    pairs += [("s001", "hub"), ("s002", "hub"), ("lone", "lone"), ("s005", "mid1")]
    df = spark.createDataFrame([(a, b, 1 + (len(a) + len(b)) % 3) for a, b in pairs],
                               "src string, dst string, calls long")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    got = {r.number: r.pagerank for r in graph.pagerank(graph.graph_nodes(df), graph.graph_edges(df)).collect()}
    expected_pairs = [(a, b) for a, b, w in [(a, b, 1 + (len(a) + len(b)) % 3) for a, b in pairs]
                      for _ in range(w)]
    expected = brute_pagerank(expected_pairs)
    assert set(got) == set(expected)
    for node, value in expected.items():
        assert got[node] == pytest.approx(value, rel=1e-8, abs=1e-13)


def test_pagerank_settles_in_few_rounds(spark):
    # Made-up calls in which every number calls others, so that no score leaks away.
    pairs = sorted({(f"n{i:02d}", f"n{(i * i * k + 7 * k + i) % 60:02d}") for i in range(60) for k in range(1, 9)})
    df = spark.createDataFrame([(a, b, 1) for a, b in pairs], "src string, dst string, calls long")
    ranks = graph.pagerank(graph.graph_nodes(df), graph.graph_edges(df), max_rounds=50)
    assert {r.number: r.pagerank for r in ranks.collect()} == pytest.approx(brute_pagerank(pairs), rel=1e-8)
