"""Metrics on duplicate deliveries and their impact on a load without deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import period_start
from reelmart.functions.measures import (
    count_positives,
    most_frequent,
    safe_divide,
    sum_counts,
)
from reelmart.functions.text import digest
from reelmart.plans.pairs import (
    is_complete_visit,
    is_fact,
    join_latest,
    with_visit_columns,
)


def count_resent_rows(feed_df: DataFrame) -> DataFrame:
    """Count a feed's new rows, resent rows and same-day duplicates per ingest date.

    ``source_day`` is the earlier date on which the most resent rows first arrived, and
    ``source_rows`` is their count. Rows are compared by hash to avoid shuffling text.
    """
    ingest_date = F.col("ingest_date")
    first_day = F.col("first_day")
    row_hash = digest(*feed_df.drop("ingest_date").columns).alias("digest")
    # Aggregate duplicates first, so the window sees at most one row per hash and date.
    counts_by_first_day = (
        feed_df.groupBy(row_hash, ingest_date)
        .count()
        .withColumn("first_day", F.min(ingest_date).over(Window.partitionBy("digest")))
        .groupBy(ingest_date, first_day)
        .agg(F.count("*").alias("distinct_rows"), F.sum("count").alias("row_count"))
    )
    distinct_rows = F.col("distinct_rows")
    resent_rows = F.when(first_day < ingest_date, distinct_rows).otherwise(0)
    return counts_by_first_day.groupBy(ingest_date).agg(
        *sum_counts("row_count"),
        F.sum(distinct_rows - resent_rows).alias("new_rows"),
        F.sum(resent_rows).alias("resent_rows"),
        F.sum(F.col("row_count") - distinct_rows).alias("copies"),
        most_frequent(F.nullif(first_day, ingest_date), distinct_rows).alias(
            "source_day"
        ),
        F.max(resent_rows).alias("source_rows"),
    )


def compute_duplicate_inflation(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Compare fact counts with and without deduplication for each visit month.

    The many-to-many join is never executed: each id contributes the product of its row counts. If
    an inflated count overflows 64 bits, it is null but ``inflation`` is still correct.
    """
    month = period_start(F.col("log_date"), "month").alias("month_start")
    review_counts = reviews.groupBy("review_id").agg(
        F.count("positive_review").alias("facts"), count_positives()
    )
    visit_counts = (
        with_visit_columns(logs)
        .filter(is_complete_visit())
        .groupBy(F.col("log_id").alias("review_id"), month)
        .count()
    )

    def sum_inflated(name: str) -> Column:
        return F.sum(F.col(name).cast("decimal(19, 0)") * F.col("count")).alias(
            f"plain_{name}"
        )

    inflated = (
        visit_counts.join(review_counts.filter(F.col("facts") > 0), "review_id")
        .groupBy("month_start")
        .agg(sum_inflated("facts"), sum_inflated("positives"))
    )
    deduplicated = (
        join_latest(reviews, logs)
        .filter(is_fact())
        .groupBy(month)
        .agg(F.count("*").alias("facts"), count_positives())
    )
    return (
        deduplicated.join(inflated, "month_start", "right")
        .fillna(0, ["facts", "positives"])
        .withColumn(
            "inflation", safe_divide(F.col("plain_facts").cast("double"), "facts")
        )
        .withColumns(
            {name: F.col(name).try_cast("long") for name in inflated.columns[1:]}
        )
    )
