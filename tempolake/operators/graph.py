"""Iterative graph computations as DataFrame joins and aggregations.

Each round is a join of the current labels or ranks with the edges and a
per-node aggregation.  Rounds are cut from their lineage with files in the
session's shared folder, so a lost executor recomputes at most one round and
plans stay small however many rounds run.  The
driver only reads one number per round (changed labels, rank mass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempolake.session import run_dir, shared_dir, stored, stored_at


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components, each labelled by its smallest node.

    ``edges`` has ``src`` and ``dst`` of one orderable type, undirected; edges with a
    null end and loops are left out.  Returns ``node, component`` for every node
    of an edge.

    Each round hangs the larger neighbours of a node on its smallest neighbour, then
    the smaller ones, so the number of rounds grows with the logarithm of the
    longest chain.  Edges only ever get fewer.  The rounds end when one changes no
    edge; stopping before that would give wrong labels, so it is an error.
    """
    shared_dir(edges.sparkSession)  # makes sure checkpoints go to the shared folder
    ends = (F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    links = edges.where(F.col("src") != F.col("dst")).select(*ends).distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = _both_ways(links)
        nearest = both.groupBy("u").agg(F.min("v").alias("_m"))
        larger = both.join(nearest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.least("_m", "u").alias("v"))
        larger = larger.distinct()
        nearest = larger.groupBy("u").agg(F.min("v").alias("_m"))
        smaller = larger.join(nearest, "u").select(F.explode(F.array(F.struct("u", F.col("_m").alias("v")), F.struct(F.col("v").alias("u"), F.col("_m").alias("v")))).alias("e"))
        links = smaller.select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct().checkpoint()
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 1000) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``edges`` has ``src``, ``dst`` and a positive ``w``.  Nodes are the
    edges' ends.  Iterates ``rank(b) = (1-d)/N + d * (sum_a rank(a) w(a,b)/W(a) + D/N)``,
    ``D`` being the rank held by nodes without out-edges, until the L1
    change is below ``tol``.  One aggregate per round returns both the change
    and the next round's dangling mass.

    Nodes go by numbers, and the edges stay where they were dealt once: a round moves only
    ranks.  It replaces the ranks of the round before last, so disk use doesn't grow with the rounds.
    """
    spark = edges.sparkSession
    edges = stored(edges.select("src", "dst", "w"), "edges")
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("_out"))
    ends = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = stored(ends.join(out_w, "node", "left").withColumn("id", F.monotonically_increasing_id()), "nodes")
    sources = nodes.select(F.col("node").alias("src"), F.col("id").alias("_from"), "_out")
    targets = nodes.select(F.col("node").alias("dst"), F.col("id").alias("_to"))
    numbered = edges.join(sources, "src").join(targets, "dst").select("_from", "_to", (F.col("w") / F.col("_out")).alias("p"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = stored(numbered, "links").repartition(parts, "_from").persist()

    n, dangling = max(nodes.count(), 1), F.col("_out").isNull()
    ranks = nodes.select("id", dangling.alias("dangling"), F.lit(1.0 / n).alias("rank"))
    dangling_mass = nodes.where(dangling).count() / n
    folder = run_dir(spark, "ranks")
    for i in range(max_rounds):
        flow = links.join(ranks.select(F.col("id").alias("_from"), "rank"), "_from").groupBy(F.col("_to").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        base = (1 - damping) / n + damping * dangling_mass / n
        new = ranks.join(flow, "id", "left").select(
            "id",
            "dangling",
            (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        ranks = stored_at(new, f"{folder}/{i % 2}")
        stats = ranks.agg(
            F.coalesce(F.sum(F.abs(F.col("rank") - F.col("_old"))), F.lit(0.0)).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        dangling_mass = stats["dangling"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_rounds} rounds")
    links.unpersist()
    return nodes.select("id", "node").join(ranks.select("id", "rank"), "id").select("node", "rank")
