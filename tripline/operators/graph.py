"""Graph algorithms over the place graph, as iterative DataFrame jobs.

* ``connected_components``: every vertex is linked to the smallest vertex near it, first
  from its larger neighbours, then from its smaller ones, until all edges lead straight to
  the smallest vertex of their component. The number of rounds grows with the logarithm of
  the graph's size, also for long chains.
* ``stationary_rank``: power iteration of a random walk with teleport (PageRank), with the
  rank of vertices without out-edges spread evenly over all vertices.

Each round is a join of the edge list with a value for each vertex and an aggregation by
vertex. Results are checkpointed to the session's shared checkpoint folder, so the lineage
stays short. Only one or two numbers per round return to the driver to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.sources import tables


def undirected_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct edges ``(a, b)`` in both directions from rows linking ``src`` to ``dst``."""
    e = pairs.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(F.col(src).alias("a"), F.col(dst).alias("b"))
    return e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex ``v``: ``component``, the smallest vertex name reachable from it.

    ``vertices`` has one column ``v``; ``edges`` has ``(a, b)``, in one direction or both.
    """
    tables.ensure_checkpoint_dir(vertices.sparkSession)
    links, before = edges.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint(), None
    while True:
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        near = links.groupBy("a").agg(F.min("b").alias("m"))
        rest = links.join(near, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = rest.union(near).distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return vertices.join(links.select(F.col("a").alias("v"), "b"), "v", "left").select("v", F.coalesce("b", "v").alias("component"))


def stationary_rank(
    weighted_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    checkpoint_every: int = 8,
) -> DataFrame:
    """Stationary weight ``rank`` of each vertex ``v`` of a weighted directed graph.

    ``weighted_edges`` has ``(src, dst, w)``; vertices are all ``src`` and ``dst`` values.
    rank(v) = (1 - d)/N + d * (sum over u of rank(u) w(u,v)/W(u) + (sum of rank over
    vertices with W = 0)/N), iterated until the L1 change is below ``tolerance``. Each round
    shrinks the change by ``damping`` at least, so this ends for any graph.
    """
    spark = weighted_edges.sparkSession
    tables.ensure_checkpoint_dir(spark)
    out_weight = weighted_edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = (
        weighted_edges.join(out_weight, "src", "inner")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    vertices = (
        weighted_edges.select(F.col("src").alias("v"))
        .union(weighted_edges.select(F.col("dst").alias("v")))
        .distinct()
        .join(out_weight.withColumnRenamed("src", "v"), "v", "left")
        .select("v", F.col("out_w").isNull().alias("dangling"))
        .checkpoint()
    )
    n = vertices.count()
    ranks = vertices.select("v", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    delta, rounds = 1.0, 0
    while delta >= tolerance:
        rounds += 1
        flow = edges.join(ranks.select(F.col("v").alias("src"), "rank"), "src", "inner").groupBy(
            F.col("dst").alias("v")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        new = (
            ranks.select("v", "dangling", F.col("rank").alias("old"))
            .join(flow, "v", "left")
            .select(
                "v",
                "dangling",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling_mass / n))
                ).alias("rank"),
                "old",
            )
        )
        new = new.checkpoint()
        delta, dangling_mass = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))), F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))
        ).first()
        ranks = new.drop("old")
    return ranks.select("v", "rank")
