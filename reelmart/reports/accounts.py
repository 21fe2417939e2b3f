"""Review reports by account.

The data can be heavily skewed towards the guest account, so no step sends all of an account's
review-log pairs to one task: they are either pre-aggregated or processed in slices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import period_start
from reelmart.functions.measures import (
    count_positives,
    count_reviewers,
    count_reviews,
    most_frequent,
    safe_divide,
)
from reelmart.operators.ordered import OrderedGroups


def profiles(pairs: DataFrame) -> DataFrame:
    """Summarize each account's reviews, positives, active days, devices and top location."""
    dimensions = ["log_date", "device", "location"]
    counts = (
        pairs.dropna(subset="user_id")
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            count_reviews(),
            count_positives(),
            (F.grouping("device") == 0).alias("by_device"),
        )
    )
    return counts.groupBy("user_id").agg(
        *(
            F.sum(F.when(F.col("by_device"), F.col(c))).alias(c)
            for c in ("reviews", "positives")
        ),
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        F.count("log_date").alias("active_days"),
        F.count("device").alias("devices"),
        most_frequent(F.col("location"), F.col("reviews")).alias("usual_location"),
    )


def cohorts(pairs: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of accounts with the same first active month."""
    active_months = (
        pairs.select("user_id", period_start(F.col("log_date"), "month").alias("month"))
        .distinct()
        .dropna()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active"))
        .withColumn(
            "cohort_size", F.max("active").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", safe_divide("active", "cohort_size"))
    )


def location_history(pairs: DataFrame) -> DataFrame:
    """Build each account's SCD Type 2 location history. A period ends when the next one starts."""
    changed = ~F.col("location").eqNullSafe(F.col("previous.location"))
    visits = (
        _with_previous_value(pairs, "location")
        .with_running_count("period_no", changed)
        .rows
    )
    # Copy each period's first row into the previous period to supply that period's valid_to.
    period_offsets = F.sequence(
        F.lit(0), (changed & (F.col("period_no") > 1)).cast("int")
    )
    is_original = F.col("back") == 0
    return (
        visits.withColumn("back", F.explode(period_offsets))
        .groupBy(
            "user_id",
            (F.col("period_no") - F.col("back")).cast("int").alias("period_no"),
            F.coalesce(
                F.when(is_original, F.col("location")), "previous.location"
            ).alias("location"),
        )
        .agg(
            F.min(F.when(is_original, F.col("log_date"))).alias("valid_from"),
            F.min(F.when(~is_original, F.col("log_date"))).alias("valid_to"),
            F.count_if(is_original).alias("reviews"),
        )
    )


def system_switches(pairs: DataFrame) -> DataFrame:
    """Count OS transitions between an account's consecutive reviews, including self-transitions."""
    transitions = (
        _with_previous_value(pairs, "os")
        .rows.filter(F.col("previous").isNotNull())
        .groupBy(F.col("previous.os").alias("from_os"), F.col("os").alias("to_os"))
        .agg(F.count("*").alias("moves"), count_reviewers())
    )
    source_os_total = F.sum("moves").over(Window.partitionBy("from_os"))
    return transitions.withColumn("share", safe_divide("moves", source_os_total))


def _with_previous_value(pairs: DataFrame, column: str) -> OrderedGroups:
    """Lag ``column`` into ``previous`` per account by date and review id, dropping nulls first."""
    visits = pairs.select("user_id", "log_date", "review_id", column).dropna()
    ordered_visits = OrderedGroups.of(visits, "user_id", ["log_date", "review_id"])
    return ordered_visits.with_previous("previous", column)
