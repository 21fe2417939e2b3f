"""Grouped aggregations. All combine rows map-side, so skewed groups add no extra cost."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the latest row per non-null ``key``, plus any ``aggregates`` over all of its rows.

    The latest row has the greatest ``ingest_date``. Ties are broken by the greatest values of the
    remaining columns in schema order, with nulls lowest, so the result is independent of row order.
    """
    value_cols = [name for name in df.columns if name not in (key, "ingest_date")]
    aggregated_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("ingest_date", *value_cols)).alias("_latest"), *aggregates)
    )
    columns = [name if name == key else f"_latest.{name}" for name in df.columns]
    return aggregated_df.select(*columns, *aggregated_df.columns[2:])


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task shuffles
    only its local top ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, with a 1-based ``place`` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``value`` (as a string, including null) in one pass."""
    counts_df = df.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in columns)).alias(
            "_name"
        ),
        F.count("*").alias("_count"),
    )
    return counts_df.select(
        F.col("_name").alias("column_name"),
        F.coalesce(*(F.col(name).cast("string") for name in columns)).alias("value"),
        F.col("_count").alias("row_count"),
    )


def build_date_spine(df: DataFrame, date_col: Column, output_col: str) -> DataFrame:
    """Return one row per day from the minimum to the maximum ``date_col``, inclusive."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds_df.select(F.explode(F.sequence("first", "last")).alias(output_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
