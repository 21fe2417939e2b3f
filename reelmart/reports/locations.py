"""Review reports by location. All pre-aggregate per location and none assumes low cardinality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import period_start, season
from reelmart.functions.measures import (
    count_positives,
    count_reviewers,
    count_reviews,
    most_frequent,
    safe_divide,
    sum_counts,
)
from reelmart.operators.joins import lookup
from reelmart.operators.ordered import OrderedGroups
from reelmart.operators.scratch import materialize


def rank_by_volume(pairs: DataFrame) -> DataFrame:
    """Rank locations by review count, with reviewers and shares. Ties share a ``volume_rank``."""
    measures = [count_reviews(), count_reviewers(), count_positives()]
    location_counts = materialize(
        _filter_known_locations(pairs).groupBy("location").agg(*measures)
    )
    # Sort only the distinct review counts: for n reviews there are fewer than sqrt(2n) of them.
    volume_window = Window.orderBy(F.desc("reviews"))
    preceding_window = volume_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = volume_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volume_ranks = (
        location_counts.groupBy("reviews")
        .count()
        .select(
            "reviews",
            safe_divide(
                "reviews", F.sum(F.expr("reviews * count")).over(full_window)
            ).alias("review_share"),
            (F.zeroifnull(F.sum("count").over(preceding_window)) + 1)
            .cast("int")
            .alias("volume_rank"),
        )
    )
    return location_counts.join(F.broadcast(volume_ranks), "reviews").select(
        *location_counts.columns,
        safe_divide("positives", "reviews").alias("positive_share"),
        "review_share",
        "volume_rank",
    )


def monthly_leaders(pairs: DataFrame, places: int = 5) -> DataFrame:
    """Return each month's top locations by positive reviews, with their previous month's rank."""
    monthly_counts = (
        _filter_known_locations(pairs, "log_date")
        .groupBy(
            period_start(F.col("log_date"), "month").alias("month_start"), "location"
        )
        .agg(count_positives(), count_reviews())
        .withColumns(
            {"by_positives": -F.col("positives"), "by_reviews": -F.col("reviews")}
        )
    )
    ranked = (
        OrderedGroups.of(
            monthly_counts, "month_start", ["by_positives", "by_reviews", "location"]
        )
        .with_row_number("place")
        .rows.withColumn("place", F.col("place").cast("int"))
    )
    previous_ranks = ranked.select(
        F.add_months("month_start", 1).alias("month_start"),
        "location",
        F.col("place").alias("previous_place"),
    )
    return (
        ranked.filter(F.col("place") <= places)
        .join(previous_ranks, ["month_start", "location"], "left")
        .select(
            "month_start", "place", "location", "positives", "reviews", "previous_place"
        )
    )


def leading_devices(pairs: DataFrame) -> DataFrame:
    """Return each location's top device, its local share and ``lift`` over its overall share."""
    valid_pairs = _filter_known_locations(pairs, "device")
    counts = materialize(valid_pairs.groupBy("location", "device").agg(count_reviews()))
    device_totals = counts.groupBy("device").agg(*sum_counts("reviews"))
    total_reviews = counts.agg(F.sum("reviews")).scalar()
    overall_shares = device_totals.select(
        "device", safe_divide("reviews", total_reviews).alias("overall_share")
    )
    top_devices = counts.groupBy("location").agg(
        most_frequent(F.col("device"), F.col("reviews")).alias("device"),
        F.max("reviews").alias("device_reviews"),
        *sum_counts("reviews"),
    )
    share = safe_divide("device_reviews", "reviews")
    return lookup(top_devices, overall_shares, "device").select(
        *top_devices.columns,
        share.alias("share"),
        safe_divide(share, "overall_share").alias("lift"),
    )


def year_over_year(pairs: DataFrame) -> DataFrame:
    """Compare each location's seasonal counts with the same season of the prior calendar year."""
    log_date = F.col("log_date")
    prior_year_window = (
        Window.partitionBy("location", "season").orderBy("year").rangeBetween(-1, -1)
    )

    def sum_prior(column: str) -> Column:
        return F.zeroifnull(F.sum(column).over(prior_year_window))

    return (
        _filter_known_locations(pairs, "log_date")
        .groupBy(
            "location", F.year(log_date).alias("year"), season(log_date).alias("season")
        )
        .agg(count_reviews(), count_positives())
        .withColumns(
            {
                "prior_reviews": sum_prior("reviews"),
                "prior_positives": sum_prior("positives"),
            }
        )
        .withColumn("growth", safe_divide("reviews", "prior_reviews"))
    )


def volume_spikes(
    pairs: DataFrame, prior_days: int = 28, factor: int = 4, min_reviews: int = 5
) -> DataFrame:
    """Find days when a location's volume exceeds ``factor`` times its ``prior_days`` daily mean."""
    date_window = Window.partitionBy("location").orderBy(F.unix_date("log_date"))
    trailing_window = date_window.rangeBetween(-prior_days, -1)
    return (
        _filter_known_locations(pairs, "log_date")
        .groupBy("location", "log_date")
        .agg(count_reviews(), count_positives(), count_reviewers())
        .withColumn(
            "prior_reviews", F.zeroifnull(F.sum("reviews").over(trailing_window))
        )
        .filter(F.col("reviews") >= min_reviews)
        .filter(F.col("reviews") * prior_days > F.col("prior_reviews") * factor)
    )


def _filter_known_locations(pairs: DataFrame, *required_columns: str) -> DataFrame:
    return pairs.dropna(subset=["location", *required_columns])
