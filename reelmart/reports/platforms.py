"""Review reports by device, operating system and browser."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import period_start
from reelmart.functions.measures import (
    count_positives,
    count_reviewers,
    count_reviews,
    sum_counts,
)

BROWSER_COLUMNS = {
    "chrome": "Google Chrome",
    "safari": "Safari",
    "firefox": "Firefox",
    "edge": "Edge",
    "no_browser": None,
}


def cube_by_platform(pairs: DataFrame) -> DataFrame:
    """Compute all subtotals over device, OS and browser.

    ``rolled_up`` is the grouping id bitmask (device 4, OS 2, browser 1), which distinguishes
    subtotals from nulls. The cube expands rows eightfold, so they are pre-aggregated per account.
    """
    dimensions = ["device", "os", "browser"]
    return (
        pairs.groupBy(*dimensions, "user_id")
        .agg(count_reviews(), count_positives())
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            count_reviewers(),
            *sum_counts("reviews", "positives"),
        )
        .select("rolled_up", *dimensions, "reviews", "reviewers", "positives")
    )


def browser_mix(pairs: DataFrame) -> DataFrame:
    """Count reviews per month and device, pivoted to one column per browser."""
    browser_counts = [
        F.count_if(F.col("browser").eqNullSafe(browser)).alias(column)
        for column, browser in BROWSER_COLUMNS.items()
    ]
    return (
        pairs.groupBy(
            period_start(F.col("log_date"), "month").alias("month_start"), "device"
        )
        .agg(*browser_counts, count_reviews())
        .filter(F.col("month_start").isNotNull())
    )
