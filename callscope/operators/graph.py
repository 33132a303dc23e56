"""The call graph: degrees, connected components and PageRank.

Nodes are the distinct non-NULL number texts of clean records that have both
a caller and a callee; every such record whose caller differs from its callee
is a directed edge. Records are first collapsed to weighted (src, dst) pairs,
so a hot platform number costs one row per distinct partner, not per call.

Components and PageRank iterate: each round is a join and an aggregation, and
lineage is cut every few rounds with a reliable checkpoint in the session's
checkpoint folder, so a lost executor never forces a replay from the start.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import checkpoint_base, settings


def call_pairs(clean: DataFrame) -> DataFrame:
    """(src, dst, calls) for records with both numbers, self-calls included."""
    return (
        clean.where(F.col("caller_number").isNotNull() & F.col("callee_number").isNotNull())
        .groupBy(F.col("caller_number").alias("src"), F.col("callee_number").alias("dst"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def graph_nodes(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.explode(F.array("src", "dst")).alias("node"))
        .distinct()
    )


def graph_edges(pairs: DataFrame) -> DataFrame:
    """Weighted directed edges, self-calls removed."""
    return pairs.where(F.col("src") != F.col("dst"))


def call_graph_degrees(clean: DataFrame) -> DataFrame:
    """Per node: distinct numbers called and calling it, and calls each way.

    Each weighted pair becomes an outgoing row for its source and an incoming
    row for its target; one aggregation per node then counts both sides
    (self-call pairs only mark the node as present).
    """
    pairs = call_pairs(clean).withColumn("edge", F.col("src") != F.col("dst"))
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("src").alias("number"), F.lit(True).alias("outgoing"), "edge", "calls"),
        F.struct(F.col("dst").alias("number"), F.lit(False).alias("outgoing"), "edge", "calls"),
    )))
    out_edge = F.col("edge") & F.col("outgoing")
    in_edge = F.col("edge") & ~F.col("outgoing")
    return sides.groupBy("number").agg(
        F.count_if(out_edge).alias("out_degree"),
        F.count_if(in_edge).alias("in_degree"),
        F.coalesce(F.sum(F.when(out_edge, F.col("calls"))), F.lit(0)).cast("bigint").alias("out_calls"),
        F.coalesce(F.sum(F.when(in_edge, F.col("calls"))), F.lit(0)).cast("bigint").alias("in_calls"),
    )


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


# A number with more neighbours than this has them joined where they lie.
HOT_ROWS = 200_000


def _cut_if_large(df: DataFrame, size: int) -> DataFrame:
    """Materialise what several joins of a large edge set read."""
    return _cut(df) if size > HOT_ROWS else df


def _join_lowest(rows: DataFrame, low: DataFrame, size: int, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``rows``, at most ``size`` of them, with the ``m`` that ``low`` has for their u.

    ``low`` counts each u's rows in ``degree``. Those of a u with more than
    ``hot_rows`` stay in their tasks and get its m by broadcast, so a hot
    platform number never gathers its neighbours in one task; there are at
    most ``size / hot_rows`` such numbers.
    """
    if size <= hot_rows:
        return rows.join(low.select("u", "m"), "u")
    hot = F.broadcast(low.where(F.col("degree") > hot_rows).select("u", "m"))
    others = low.where(F.col("degree") <= hot_rows).select("u", "m")
    return rows.join(hot, "u").unionByName(rows.join(hot, "u", "left_anti").join(others, "u"))


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    is_larger = F.col("v") > F.col("u")
    low = _cut_if_large(
        both.groupBy("u").agg(F.min("v").alias("lowest"), F.count_if(is_larger).alias("degree"))
        .select("u", F.least("u", "lowest").alias("m"), "degree"), size)
    return (
        _join_lowest(both.where(is_larger), low, size)
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = _cut_if_large(down.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("degree")), size)
    members = _join_lowest(down, low, size).select("v", "m").unionByName(low.select(F.col("u").alias("v"), "m"))
    return (
        members.where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(number, component): the smallest node text in each node's undirected
    component, by alternating large-star and small-star rounds (Kiveris et
    al., 2014) until a round changes nothing; rounds grow only
    logarithmically with the graph size."""
    current = _star_rounds(edges, max_rounds)
    parent = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
    return (
        nodes.join(parent, "node", "left")
        .select(F.col("node").alias("number"),
                F.least(F.col("node"), F.coalesce(F.col("root"), F.col("node"))).alias("component"))
    )


def _star_rounds(edges: DataFrame, max_rounds: int) -> DataFrame:
    """Alternate star rounds until the edge set stops changing."""
    current = _cut(
        edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )
    size = current.count()
    for _ in range(max_rounds):
        # A large star has at most one edge for each it was made from.
        larger = _cut_if_large(_large_star(current, size), size)
        updated = _cut(_small_star(larger, size))
        # Both edge sets are distinct, so they are equal exactly when they have
        # the same size and their intersection is that large: one join, and
        # the sizes come from the checkpoints without a shuffle.
        new_size = updated.count()
        unchanged = new_size == size and updated.join(current, ["u", "v"]).count() == size
        current, size = updated, new_size
        if unchanged:
            break
    else:
        raise RuntimeError("connected components did not converge")
    return current


def call_graph_components(clean: DataFrame) -> DataFrame:
    pairs = _cut(call_pairs(clean))
    return connected_components(graph_nodes(pairs), graph_edges(pairs))


DAMPING = 0.85

# PageRank rounds are many small stages over data whose partitioning is set
# explicitly; adaptive re-planning after each of them costs more than it saves,
# so it is switched off while the rounds run and restored afterwards. So are
# constraints, which saved scores keep: deriving filters from them delays planning.
ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def _shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    initial = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return int(initial or conf.get("spark.sql.shuffle.partitions"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tolerance: float = 1e-12, max_rounds: int = 2000) -> DataFrame:
    """(number, pagerank) with teleport 1 - damping and dangling mass spread
    evenly, scores summing to 1.

    Only numbers that call others pass score on, so the rounds run over them and
    the edges between them; everyone's score follows from theirs in one last
    step. All scores sum to the number of nodes in every round, so what the
    callers don't hold is the dangling mass, which the next round spreads. With
    that, scores settle as fast as calls mix, in some 40 rounds on call data.

    The edge table is cached once, hash-partitioned and sorted by (source, salt),
    so a round moves and sorts scores, never edges. An
    ordinary source has the single salt -1. A source with more edges than
    ``limit``, a quarter of an even partition's share, is heavy (there are at
    most 4 x partitions of them): its edges are salted by target into one
    bucket per ``limit`` edges, at most one per partition, and its score is
    copied once per bucket, so a hot platform number never piles its edges
    into one task. Only (source, bucket count) pairs of heavy sources are
    broadcast, and the copies sum to at most 8 x partitions rows per round,
    both bounded by the partition count, not the data. Iteration stops when the
    scores are within ``tolerance`` of their total from the fixed point.
    """
    parts = _shuffle_partitions(edges)
    fanout = _cut(edges.groupBy("src").agg(F.sum("calls").alias("out_calls"), F.count(F.lit(1)).alias("fanout")))
    size = fanout.agg(F.sum("fanout").alias("edges"), F.count(F.lit(1)).alias("callers")).first()
    limit = max(1, -(-(size["edges"] or 0) // (4 * parts)))
    is_heavy = F.col("fanout") > limit
    buckets = F.least(F.lit(parts), F.ceil(F.col("fanout") / F.lit(limit))).cast("int")
    callers = fanout.select(F.col("src").alias("dst"), F.lit(True).alias("calls_on"))
    weighted = _cut(
        edges.join(fanout, "src").join(callers, "dst", "left")
        .select("src", "dst", (F.col("calls") / F.col("out_calls")).alias("share"),
                F.col("calls_on").isNotNull().alias("calls_on"),
                F.when(is_heavy, F.pmod(F.xxhash64("dst"), buckets)).otherwise(-1)
                .cast("int").alias("salt"))
    )
    # At most 4 x partitions rows of (source, bucket count).
    heavy_buckets = _cut(fanout.where(is_heavy).select("src", buckets.alias("buckets")))
    node_count = nodes.count()

    def received(flow: DataFrame, scores: DataFrame) -> DataFrame:
        """What each score sends along its edges, per edge."""
        routed = (
            scores.withColumnRenamed("node", "src")
            .join(F.broadcast(heavy_buckets), "src", "left")
            .select("src", "y", F.explode(
                F.when(F.col("buckets").isNotNull(), F.sequence(F.lit(0), F.col("buckets") - 1))
                .otherwise(F.array(F.lit(-1)))).alias("salt"))
        )
        return flow.join(routed.repartition(parts, "src", "salt"), ["src", "salt"]).select(
            F.col("dst").alias("node"), (F.col("y") * F.col("share")).alias("inflow"))

    with settings(edges.sparkSession, ITERATION_SETTINGS):
        flow = (
            weighted.where("calls_on").select("src", "salt", "dst", "share")
            .repartition(parts, "src", "salt").sortWithinPartitions("src", "salt")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            scores = _cut(fanout.select(F.col("src").alias("node"), F.lit(1.0).alias("y")))
            held = float(size["callers"])
            for _ in range(max_rounds):
                spread = 1 - damping + damping * (node_count - held) / max(node_count, 1)
                scores = _cut(
                    received(flow, scores).withColumn("before", F.lit(0.0))
                    .unionByName(scores.select("node", F.lit(0.0).alias("inflow"), F.col("y").alias("before")))
                    .groupBy("node")
                    .agg((F.lit(spread) + F.lit(damping) * F.sum("inflow")).alias("y"), F.sum("before").alias("before"))
                )
                check = scores.agg(F.sum("y").alias("held"), F.sum(F.abs(F.col("y") - F.col("before"))).alias("moved")).first()
                held = check["held"] or 0.0
                scores = scores.select("node", "y")
                # Later rounds move scores by at most 1 / (1 - damping) times as much in all.
                if (check["moved"] or 0.0) <= tolerance * (1 - damping) * node_count:
                    break
            else:
                raise RuntimeError("PageRank did not settle")
        finally:
            flow.unpersist()
    spread = 1 - damping + damping * (node_count - held) / max(node_count, 1)
    return (
        received(weighted, scores)
        .unionByName(nodes.select("node", F.lit(0.0).alias("inflow")))
        .groupBy(F.col("node").alias("number"))
        .agg(((F.lit(spread) + F.lit(damping) * F.sum("inflow")) / F.lit(float(node_count))).alias("pagerank"))
    )


def subscriber_pagerank(clean: DataFrame) -> DataFrame:
    pairs = _cut(call_pairs(clean))
    return pagerank(graph_nodes(pairs), graph_edges(pairs))
