"""Review reports by time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import season
from reelmart.functions.measures import (
    count_positives,
    count_reviews,
    safe_divide,
    sum_counts,
)
from reelmart.operators.groups import build_date_spine


def rollup_by_calendar(pairs: DataFrame) -> DataFrame:
    """Roll up reviews and positive share by year, season and month, with subtotals and a total."""
    day = F.col("log_date")
    grain = (
        F.when(F.grouping("year") == 1, "total")
        .when(F.grouping("season") == 1, "year")
        .when(F.grouping("month") == 1, "season")
        .otherwise("month")
    )
    return (
        _aggregate_by_day(pairs)
        .withColumns(
            {"year": F.year(day), "season": season(day), "month": F.month(day)}
        )
        .rollup("year", "season", "month")
        .agg(grain.alias("grain"), *sum_counts("reviews", "positives"))
        .select("grain", "year", "season", "month", "reviews", "positives")
        .withColumn("positive_share", safe_divide("positives", "reviews"))
    )


def daily_trend(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the rolling 7-day positive share and running total over the reviews' ingest range."""
    # Unpartitioned windows are safe here: there is one row per day, regardless of review volume.
    date_window = Window.orderBy("log_date")
    window_7d = date_window.rowsBetween(-6, Window.currentRow)
    return (
        build_date_spine(reviews, F.col("ingest_date"), "log_date")
        .join(_aggregate_by_day(pairs), "log_date", "left")
        .fillna(0)
        .withColumn(
            "share_7d",
            safe_divide(
                F.sum("positives").over(window_7d), F.sum("reviews").over(window_7d)
            ),
        )
        .withColumn("reviews_to_date", F.sum("reviews").over(date_window))
    )


def _aggregate_by_day(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("log_date").agg(count_reviews(), count_positives()).dropna()
