"""Graph algorithms built on joins and aggregations. Each iteration reads materialized tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.scratch import Materializer, cached, materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the minimum node id.

    ``edges`` has two integer columns. Each iteration merges every node into the minimum-hash node
    within two hops, until no edges remain. A star takes one iteration and a path of n nodes about
    log n (local contraction; Łącki, Mirrokni and Włodarczyk, 2018).
    """
    spark = edges.sparkSession
    with scratch_tables(spark, "graph") as checkpoint:
        edges = checkpoint(_simplify_edges(edges.toDF("a", "b")))
        merges: list[DataFrame] = []
        while not edges.isEmpty():
            merges.append(_pick_targets(edges, checkpoint, seed=len(merges)))
            for endpoint in ("a", "b"):
                targets = merges[-1].toDF(endpoint, "target")
                edges = (
                    edges.join(targets, endpoint, "left")
                    .drop(endpoint)
                    .withColumnRenamed("target", endpoint)
                )
            edges = checkpoint(_simplify_edges(edges))
        if not merges:
            return materialize(edges.toDF("node", "component"), "components")

        labels = merges.pop().toDF("node", "label")
        for merge in reversed(merges):
            merged = merge.join(labels.toDF("target", "label"), "target", "left")
            labels = checkpoint(
                merged.select("node", F.coalesce("label", "target").alias("label"))
            )
        min_nodes = checkpoint(
            labels.groupBy("label").agg(F.min("node").alias("component"))
        )
        return materialize(
            labels.join(min_nodes, "label").select("node", "component"), "components"
        )


def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute ``neighbors``, ``strength`` and PageRank ``score`` for each ``node``.

    ``links`` has columns ``a``, ``b`` and ``weight``, with one row per undirected edge. Edges are
    partitioned by source once and cached, so each iteration shuffles only the scores.
    """
    degrees = [F.count("*").alias("neighbors"), F.sum("weight").alias("strength")]
    outflow = (F.col("score") / F.col("strength")).alias("outflow")
    with scratch_tables(links.sparkSession, "ranks") as checkpoint:
        edges_by_source = _symmetrize_edges(checkpoint(links), "weight").repartition(
            "neighbor"
        )
        with cached(edges_by_source.sortWithinPartitions("neighbor")) as edges:
            nodes = checkpoint(
                edges.groupBy(F.col("neighbor").alias("node")).agg(*degrees)
            )
            uniform_score = 1 / max(nodes.count(), 1)
            ranks = nodes.withColumn("score", F.lit(uniform_score))
            score = (1 - damping) * uniform_score + damping * F.sum(
                F.col("weight") * F.col("outflow")
            )
            for _ in range(iterations):
                outflows = ranks.select(F.col("node").alias("neighbor"), outflow)
                inflows = edges.join(outflows, "neighbor").groupBy("node")
                ranks = checkpoint(inflows.agg(*degrees, score.alias("score")))
            return materialize(ranks, "ranks")


def _symmetrize_edges(edges: DataFrame, *keep_cols: str) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbor"))
        for src, dst in (("a", "b"), ("b", "a"))
    ]
    return edges.select(F.inline(F.array(*directions)), *keep_cols)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = [
        F.least("a", "b").cast("long").alias("a"),
        F.greatest("a", "b").cast("long").alias("b"),
    ]
    return edges.filter(F.col("a") != F.col("b")).select(endpoints).distinct()


def _pick_targets(edges: DataFrame, checkpoint: Materializer, seed: int) -> DataFrame:
    """Map each ``node`` to the minimum-hash ``target`` within two hops."""
    endpoints = F.explode(F.array("a", "b"))

    def select_min_hash(candidates: DataFrame) -> DataFrame:
        min_hash_target = F.min_by("target", F.xxhash64(F.lit(seed), "target"))
        return checkpoint(
            candidates.groupBy("node").agg(min_hash_target.alias("target"))
        )

    one_hop = select_min_hash(
        edges.withColumn("node", endpoints).withColumn("target", endpoints)
    )
    return select_min_hash(
        _symmetrize_edges(edges).join(one_hop.toDF("neighbor", "target"), "neighbor")
    )
