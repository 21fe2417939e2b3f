"""Staging data profiles: nulls, skew, late-arriving logs and spelling variants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_date, period_start
from reelmart.functions.measures import most_frequent
from reelmart.functions.text import normalize_name
from reelmart.operators.groups import union_all, value_counts


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, distinct count and mode, scanning each table once."""

    def count_values(table_name: str, df: DataFrame) -> DataFrame:
        # A zero count per column keeps the columns of an empty table in the profile.
        zero_counts = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(df.columns)).alias("column_name"),
            F.lit(0).alias("row_count"),
        )
        counts = union_all([value_counts(df, df.columns), zero_counts])
        return counts.withColumn("table_name", F.lit(table_name))

    value = F.col("value")
    row_count = F.col("row_count")
    return (
        union_all(count_values(table_name, df) for table_name, df in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            most_frequent(value, row_count).alias("top_value"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
        )
    )


def compute_delay_percentiles(
    logs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the days from a visit to its first log, per arrival month.

    Delays are whole days, so a histogram gives the percentiles without sorting each month's rows.
    """
    visits = (
        logs.filter(F.col("log_id").isNotNull())
        .groupBy("log_id", parse_date(F.col("log_date")).alias("day"))
        .agg(F.min("ingest_date").alias("arrival"))
    )
    histogram = visits.groupBy(
        period_start(F.col("arrival"), "month").alias("arrival_month"),
        F.datediff("arrival", "day").alias("delay"),
    ).count()
    month_window = Window.partitionBy("arrival_month")
    delay = F.col("delay")
    valid_count = F.sum(F.when(delay >= 0, F.col("count")))
    percentile_exprs = [
        F.min(F.when(F.col("so_far") * 100 >= F.col("past") * percent, delay)).alias(
            f"p{percent}"
        )
        for percent in percentiles
    ]
    return (
        histogram.dropna()
        .withColumns(
            {
                "so_far": valid_count.over(month_window.orderBy(delay)),
                "past": valid_count.over(month_window),
            }
        )
        .groupBy("arrival_month")
        .agg(
            F.sum("count").alias("visits"),
            F.sum(F.when(delay < 0, F.col("count")).otherwise(0)).alias("future"),
            *percentile_exprs,
            F.max(F.when(delay >= 0, delay)).alias("max_delay"),
        )
    )


def find_spelling_variants(
    logs: DataFrame, columns: Sequence[str] = ("device", "location", "os")
) -> DataFrame:
    """Map values that differ only in case or whitespace to their most frequent spelling."""
    spellings = (
        value_counts(logs, columns)
        .dropna()
        .select(
            F.col("column_name").alias("dimension"),
            F.col("value").alias("spelling"),
            normalize_name(F.col("value")).alias("folded"),
            "row_count",
        )
    )
    canonical_spellings = spellings.groupBy("dimension", "folded").agg(
        most_frequent(F.col("spelling"), F.col("row_count")).alias("usual_spelling"),
        F.max("row_count").alias("usual_count"),
    )
    return (
        spellings.join(canonical_spellings, ["dimension", "folded"])
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .select("dimension", "spelling", "usual_spelling", "row_count", "usual_count")
    )
