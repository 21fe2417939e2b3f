"""Joins that handle heavily skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.scratch import materialize

HOT_KEY_MIN_ROWS = 2_000
SALT_BUCKETS = 16
COPIES_PER_CHUNK = 100_000


def lookup(df: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left-join ``df`` to a computed lookup ``table`` with at most one row per key.

    The table is materialized first, so Spark knows its size and broadcasts it only if it is under
    ``spark.sql.autoBroadcastJoinThreshold``. A larger table is shuffled, and adaptive query
    execution (AQE) splits skewed partitions, which it cannot do while a side is an aggregation.
    """
    return df.join(materialize(table, "lookup"), on, "left")


def multiplying_join(
    left: DataFrame, right: DataFrame, key: str, hot_key_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    A key's output size is the product of its row counts on both sides, and AQE cannot predict this
    fan-out from the small input. Hot keys are therefore detected by sampling and salted across many
    tasks. The result does not depend on which keys the sample finds.
    """
    hot_keys = materialize(
        _find_hot_keys(left.select(key).union(right.select(key)), hot_key_rows), "hot"
    )
    if hot_keys.isEmpty():
        return left.join(right, key)
    unsalted_df = left.join(hot_keys, key, "left_anti").join(
        right.join(hot_keys, key, "left_anti"), key
    )
    salted_df = _grid_join(
        left.join(hot_keys, key, "left_semi"),
        right.join(hot_keys, key, "left_semi"),
        key,
    )
    return unsalted_df.unionByName(salted_df)


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times (must be positive), splitting large counts across tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_starts = F.sequence(F.lit(1), copies, F.lit(COPIES_PER_CHUNK))
    chunk_end = F.least(F.col("_first") + COPIES_PER_CHUNK - 1, copies)
    return (
        df.withColumn("_first", F.explode(chunk_starts))
        .repartition(num_partitions, *df.columns, "_first")
        .withColumn("_copy", F.explode(F.sequence("_first", chunk_end)))
        .select(df.columns)
    )


def _find_hot_keys(keys: DataFrame, min_rows: int) -> DataFrame:
    """Sample a single key column and return the values estimated to have at least ``min_rows``."""
    min_sampled = min(20, min_rows)
    counts_df = (
        keys.dropna()
        .sample(min_sampled / min_rows, seed=0)
        .groupBy(keys.columns)
        .count()
    )
    return counts_df.filter(F.col("count") >= min_sampled).select(keys.columns)


def _assign_grid_cells(df: DataFrame, side: Literal["left", "right"]) -> Column:
    """Return each record's salt values as an array of cells in a square grid.

    Left records hash to a grid row and right records to a grid column. Every left-right pair thus
    shares exactly one cell, and each cell receives only a fraction of either side.
    """
    bucket = F.pmod(F.hash(*df.columns), F.lit(SALT_BUCKETS))
    start, step = (
        (bucket * SALT_BUCKETS, 1) if side == "left" else (bucket, SALT_BUCKETS)
    )
    return F.sequence(start, start + (SALT_BUCKETS - 1) * step, F.lit(step))


def _grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join deduplicated rows on the salted key, then restore the duplicates of each match."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [key, "_cell"]

    def deduplicate_and_salt(
        df: DataFrame, side: Literal["left", "right"]
    ) -> DataFrame:
        return (
            df.groupBy(*df.columns)
            .agg(F.count("*").alias(f"_{side}_copies"))
            .withColumn("_cell", F.explode(_assign_grid_cells(df, side)))
            .repartition(num_partitions, *join_keys)
        )

    copies = F.col("_left_copies") * F.col("_right_copies")
    joined_df = deduplicate_and_salt(left, "left").join(
        deduplicate_and_salt(right, "right"), join_keys
    )
    columns = [key, *left.drop(key).columns, *right.drop(key).columns]
    return repeat_rows(joined_df, copies).select(columns)
