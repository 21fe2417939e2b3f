"""Cluster similar items into connected components from candidate buckets of any size.

The result is equivalent to verifying all pairs in every bucket, without enumerating them all.
The first pass verifies each member against its bucket's pivot, which merges a large cluster of
near-duplicates in linear time. The second pass verifies every remaining pair in a bucket whose
nodes are still in different components.

Both passes split the work into tiles of bounded size, so a skewed bucket spreads over many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.graphs import connected_components
from reelmart.operators.scratch import Materializer, materialize, scratch_tables

# Takes rows of ``tile``, ``node``, ``group``, ``is_left`` and ``is_right``, and returns node pairs.
# Within each tile, it must connect every left node to the similar right nodes in other groups.
Verifier = Callable[[DataFrame], DataFrame]


def cluster_similar_nodes(
    members: DataFrame, verify: Verifier, block_weight: int, pivot: Column | None = None
) -> DataFrame:
    """Return each ``node`` that is similar to another, with its ``component`` (minimum node id).

    ``members`` is a materialized table of ``bucket``, ``node`` and the node's positive ``weight``.
    Each side of a tile has a total weight of roughly ``block_weight`` or less. ``pivot`` is an
    aggregate expression that selects one node per bucket, by default the minimum. It affects
    performance but not the result.
    """
    pivot = F.min("node") if pivot is None else pivot
    with scratch_tables(members.sparkSession, "buckets") as store:
        pivots = store(members.groupBy("bucket").agg(pivot.alias("pivot")))
        non_pivots = store(
            members.join(pivots, "bucket").filter(F.col("node") != F.col("pivot"))
        )
        # Only the pivot is replicated across these tiles, so they can be small to balance tasks.
        components = connected_components(
            verify(_build_pivot_tiles(non_pivots, block_weight / 4, store))
        )

        grouped = non_pivots.join(components, "node", "left").select(
            "bucket", "node", "weight", F.coalesce("component", "node").alias("group")
        )
        edges = verify(
            _build_remaining_tiles(store(grouped), block_weight, store)
        ).toDF("a", "b")
        return materialize(_merge_components(components, edges), "groups")


def _build_pivot_tiles(
    non_pivots: DataFrame, block_weight: float, store: Materializer
) -> DataFrame:
    """Build tiles with a pivot on the left and one block of its candidate nodes on the right."""
    pairs = store(non_pivots.select("pivot", "node", "weight").distinct())
    block_counts = store(
        pairs.groupBy("pivot").agg(
            F.ceil(F.sum("weight") / block_weight).alias("blocks")
        )
    )
    left_rows = block_counts.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    right_rows = pairs.join(block_counts, "pivot").withColumn(
        "block", _assign_block(F.col("blocks"))
    )
    tile_rows = left_rows.select("pivot", "block", F.col("pivot").alias("node")).union(
        right_rows.select("pivot", "block", "node")
    )
    is_pivot = F.col("node") == F.col("pivot")
    return tile_rows.select(
        F.struct("pivot", "block").alias("tile"),
        "node",
        F.col("node").alias("group"),
        is_pivot.alias("is_left"),
        (~is_pivot).alias("is_right"),
    )


def _build_remaining_tiles(
    grouped: DataFrame, block_weight: int, store: Materializer
) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, skipping pairs within its main group.

    The main group has the largest total weight. Members of the other (minor) groups are assigned
    the lowest block indices.
    """
    max_weight = F.max("weight")
    total_weight = F.sum("weight")
    layouts = store(
        grouped.groupBy("bucket", "group")
        .agg(total_weight.alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("group", "weight").alias("main_group"),
            F.ceil(max_weight / block_weight).alias("main_blocks"),
            F.ceil((total_weight - max_weight) / block_weight).alias("stray_blocks"),
        )
        .filter(F.col("stray_blocks") > 0)
    )
    is_minor = F.col("group") != F.col("main_group")
    minor_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(is_minor, _assign_block(minor_blocks)).otherwise(
        minor_blocks + _assign_block(main_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks) - 1,
    )
    left = F.least("block", "partner")
    right = F.greatest("block", "partner")
    return (
        grouped.join(layouts, "bucket")
        .withColumn("block", block)
        .withColumn("partner", F.explode(partner_blocks))
        .select(
            F.struct("bucket", left.alias("left"), right.alias("right")).alias("tile"),
            "node",
            "group",
            (F.col("block") == left).alias("is_left"),
            (F.col("block") == right).alias("is_right"),
        )
    )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the components with additional edges, which may include unassigned nodes."""
    for endpoint in ("a", "b"):
        joined = edges.join(components.toDF(endpoint, "component"), endpoint, "left")
        edges = joined.withColumn(endpoint, F.coalesce("component", endpoint)).select(
            "a", "b"
        )
    merges = connected_components(edges).toDF("component", "merged")
    relabelled = components.join(merges, "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return relabelled.union(merges).distinct()
