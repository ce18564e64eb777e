"""Iterative graph algorithms over an edge DataFrame.

Ranks, component labels and distances are DataFrames updated by joins and
aggregations each round.  Every round's result is checkpointed to the
session's checkpoint folder, which cuts the lineage (plans stay small and a
lost executor never recomputes earlier rounds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.workspace import checkpoint_root


def _nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def _scalar(df: DataFrame) -> DataFrame:
    """A one-row aggregate keyed for an equi-join (exactly one row, so tiny)."""
    return F.broadcast(df.withColumn("_one", F.lit(1)))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 500,
) -> DataFrame:
    """Weighted PageRank of ``edges(src, dst, weight)``: ``(node, rank)``.

    Each node passes its rank to its out-neighbours in proportion to edge
    weight; nodes without out-edges spread theirs over all nodes; teleport is
    uniform.  Rounds repeat until the total change is below ``tolerance``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    shares = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
        .checkpoint()
    )
    dangling_nodes = nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti").checkpoint()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    for _ in range(max_rounds):
        received = (
            shares.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("received"))
        )
        dangling = _scalar(
            ranks.join(dangling_nodes, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling"))
        )
        new = (
            ranks.select("node", F.col("rank").alias("old"), F.lit(1).alias("_one"))
            .join(dangling, "_one")
            .join(received, "node", "left")
            .select(
                "node",
                "old",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("received"), F.lit(0.0)) + F.col("dangling") / n)
                ).alias("rank"),
            )
            .checkpoint()
        )
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.select("node", "rank")
        if delta is None or delta < tolerance:
            return ranks
    raise RuntimeError(f"ranks still changed by {delta} after {max_rounds} rounds")


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges(u, v)`` with the least node ``m`` among ``u`` and its ``v``; aggregated before rows move."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node reachable ignoring edge direction.

    Edges are contracted to stars.  A round links the larger neighbours of every
    node to its least neighbour, then does the same with the smaller ones.  That
    keeps components whole and roughly halves distances, so a chain of thousands
    of links takes about as many rounds as its length has binary digits.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    links = links.where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _with_least(larger).select("u", "v", "m")
        links = (
            smaller.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*")
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
        # Stars no longer change; their edges are compared by count and an order-free sum.
        after = tuple(links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if after == before:
            break
        before = after
    centres = _nodes(edges).join(links.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left")
    return centres.select("node", F.coalesce("component", "node").alias("component")).checkpoint()


def hops_from(edges: DataFrame, source: str) -> DataFrame:
    """``(node, hops)``: fewest directed edges from ``source`` to each reachable node."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select("src", "dst").distinct().checkpoint()
    reached = spark.createDataFrame([(source, 0)], "node string, hops int").checkpoint()
    frontier = reached
    depth = 0
    while True:
        depth += 1
        nxt = (
            links.join(frontier.select(F.col("node").alias("src")), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .select("node", F.lit(depth).alias("hops"))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            return reached
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
