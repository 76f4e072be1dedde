"""Graph analytics over the money-transfer graph, as iterated joins and aggregations.

* ``connected_components``: alternating large-star / small-star rounds (Kiveris et al.,
  "Connected Components in MapReduce and Beyond", 2014). Each round is two
  aggregations and two joins over the edge list; the number of rounds grows with
  log^2 of the graph size, not its diameter. Hubs cost nothing special: a node's
  minimum neighbour is a map-side partial aggregate.
* ``reach_within``: breadth-first frontiers, each joined to the edge list once.
* ``weighted_pagerank``: power iteration with dangling mass spread evenly.

Iterations cut their lineage with ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import ensure_checkpoint_dir


def _canonical(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Undirected edges as (smaller, larger) pairs, without self loops or repeats."""
    return (edges.filter(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(d.filter(F.col("v") > F.col("u")).join(m, "u", "inner")
                      .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = _both_ways(edges).filter(F.col("v") < F.col("u"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(m, "u", "inner")
    return _canonical(linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
                      .unionByName(linked.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """Every edge joins a root (never a child) to a child with exactly one root."""
    parents = edges.select(F.col("a").alias("b")).distinct()
    root_is_child = edges.join(parents, "b", "left_semi").limit(1).count() > 0
    if root_is_child:
        return False
    return edges.groupBy("b").count().filter(F.col("count") > 1).limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id",
                         src: str = "src", dst: str = "dst", max_rounds: int = 100) -> DataFrame:
    """Component of every vertex: the smallest vertex id in its connected component.

    ``edges`` may hold repeats and either direction; vertices without edges form their
    own component. Returns (``vertex``, component_id).
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    e = _canonical(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))).checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("b").alias(vertex), F.col("a").alias("component_id"))
    v = vertices.select(vertex).distinct()
    return (v.join(labels, vertex, "left")
            .select(vertex, F.coalesce("component_id", F.col(vertex)).alias("component_id")))


def reach_within(seeds: DataFrame, edges: DataFrame, max_hops: int = 3, node: str = "card_id",
                 src: str = "src", dst: str = "dst") -> DataFrame:
    """Nodes reachable from any seed in 0..``max_hops`` directed edges, with the fewest hops.

    Tasks look nodes up in hash tables, so the edges of a busy node are never sorted.
    """
    ensure_checkpoint_dir(seeds.sparkSession)
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct().checkpoint()
    frontier = seeds.select(F.col(node)).distinct().checkpoint()
    reached = frontier.withColumn("hops", F.lit(0))
    for hop in range(1, max_hops + 1):
        nxt = (e.join(frontier.select(F.col(node).alias("_s")).hint("shuffle_hash"), "_s", "left_semi")
               .select(F.col("_d").alias(node)).distinct()
               .join(reached.select(node).hint("shuffle_hash"), node, "left_anti")).checkpoint()
        reached = reached.unionByName(nxt.withColumn("hops", F.lit(hop)))
        frontier = nxt
    return reached.select(node, F.col("hops").cast("int").alias("hops"))


def weighted_pagerank(nodes: DataFrame, weights: DataFrame, damping: float = 0.85,
                      tol: float = 1e-6, max_iter: int = 300, node: str = "user_id",
                      src: str = "src", dst: str = "dst", weight: str = "w") -> DataFrame:
    """PageRank over weighted directed edges; rank mass of nodes without out-edges is
    spread over all nodes. Stops when the largest relative change is below ``tol``.

    ``nodes`` holds every node once; ``weights`` holds (src, dst, w) with src != dst.
    Returns (``node``, rank), ranks summing to 1.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    # Kept dealt out and sorted by source, so that each iteration moves only ranks and never the edges.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = (weights.select(F.col(src).alias("_u"), F.col(dst).alias("_v"), F.col(weight).alias("_w"))
             .repartition(parts, "_u").sortWithinPartitions("_u").persist())
    out = edges.groupBy(F.col("_u").alias(node)).agg(F.sum("_w").alias("_total"))
    ranks = (nodes.select(node).join(out, node, "left")
             .select(node, "_total", F.lit(1.0 / n).alias("rank"))).checkpoint()
    for _ in range(max_iter):
        dangling = ranks.filter(F.col("_total").isNull()).agg(F.sum("rank")).first()[0] or 0.0
        flow = (ranks.join(edges, ranks[node] == edges["_u"], "inner").groupBy(F.col("_v").alias(node))
                .agg(F.sum(F.col("rank") * (F.col("_w") / F.col("_total"))).alias("_in")))
        new = (ranks.select(node, "_total", F.col("rank").alias("_old")).join(flow, node, "left")
               .select(node, "_total", "_old",
                       ((1 - damping) / n + damping * (F.coalesce("_in", F.lit(0.0))
                                                       + dangling / n)).alias("rank"))).checkpoint()
        change = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old"))).first()[0]
        ranks = new.drop("_old")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError("ranks did not settle")
    edges.unpersist()
    return ranks.select(node, "rank")
