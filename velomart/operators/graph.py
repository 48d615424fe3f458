"""Iterative graph computations on edge DataFrames: link-analysis rank and components.

Both iterate joins of a per-node table with the edge table, each step a shuffle of
nodes and edges only (never of the raw events they were aggregated from).  After every
step the per-node table is stored with a reliable checkpoint, so plans and lineage
stay one step deep and a lost executor recomputes at most one step.  Each step sends one or
two numbers back to Spark's driver (a convergence measure), never node or edge rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.session import checkpoint_root


def flow_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Stationary rank of a weighted directed graph (PageRank with uniform teleport).

    ``edges``: (src, dst, weight) with positive weights, self loops allowed.  Returns
    (node, rank) for every node, ranks summing to 1.  The mass of nodes with no out
    edges is spread uniformly.  Power steps stop when the L1 change falls below ``tol``.

    Each step is one stored checkpoint of the new rank table and one small aggregate
    (its L1 change and the mass sitting on nodes without out edges, spread in the next
    step).  The edge table is hash-partitioned by destination once, so summing the
    incoming contributions needs no shuffle.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    norm = norm.repartition(parts, "dst").checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left") \
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    nodes = nodes.repartition(parts, "node").checkpoint(eager=True)
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))

    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    while True:
        r = ranks.select(F.col("node").alias("src"), "rank")
        contrib = norm.join(r, "src").groupBy("dst") \
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        spread = (1.0 - damping + damping * dangling) / n
        new = nodes.join(contrib, nodes["node"] == contrib["dst"], "left").select(
            "node", "has_out", (F.lit(spread) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        new = new.checkpoint(eager=True)
        change, dangling = new.join(ranks.select("node", F.col("rank").alias("_old")), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()
        ranks = new
        if change < tol:
            break
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components of (src, dst) edges, NULLs excluded.

    Returns (node, component), where component is the smallest node id of the
    component.  Every step rewires the neighbours of each node to the smallest of them,
    first the larger neighbours, then the smaller ones, so that a component shrinks to
    a star around its smallest node in a number of steps that grows with the logarithm
    of its size.  It ends when a step leaves the edges as they were.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    links = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")) \
        .where("a != b").distinct().checkpoint(eager=True)
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.union(smallest.select("a", F.col("m").alias("b"))).where("a != b").distinct() \
            .checkpoint(eager=True)
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return nodes.join(links, nodes["node"] == links["a"], "left") \
        .select("node", F.coalesce("b", "node").alias("component"))
