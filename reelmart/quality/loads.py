"""Load reconciliation: which staged rows reach the fact table and why the others are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import guess_date
from reelmart.functions.platforms import browser, canonicalize_os
from reelmart.operators.groups import top_rows, union_all
from reelmart.operators.scratch import materialize
from reelmart.plans.pairs import (
    FACT_VALUE_COLUMNS,
    is_fact,
    get_latest_logs,
    get_latest_reviews,
    with_visit_columns,
)


def find_rejected_pairs(pairs: DataFrame) -> DataFrame:
    """Return pairs rejected from the fact table, with all ``reasons`` and their staged values."""
    reject_rules = {
        "no_date": F.isnull("date_text"),
        "bad_date": F.isnotnull("date_text") & F.isnull("log_date"),
        "no_device": F.isnull("device"),
        "no_location": F.isnull("location"),
        "no_os": F.isnull("os"),
        "unknown_os": F.isnotnull("os") & F.isnull("browser"),
        "no_score": F.isnull("positive_review"),
    }
    reasons = F.array_compact(
        F.array(
            *(F.when(condition, reason) for reason, condition in reject_rules.items())
        )
    )
    return pairs.filter(~is_fact()).select(
        "review_id",
        reasons.alias("reasons"),
        F.col("date_text").alias("log_date"),
        "device",
        "location",
        "os",
    )


def find_recoverable_pairs(pairs: DataFrame) -> DataFrame:
    """Return rejected pairs that become valid facts with lenient date and OS parsing.

    ``repairs`` lists the fixes applied. An inferred date after the log's ingest date is discarded.
    """
    inferred_date = guess_date(F.col("date_text"))
    repairs = F.array(
        F.when(F.isnull("log_date"), "date_layout"),
        F.when(F.isnull("browser"), "os_spelling"),
    )
    repaired_columns = {
        "repairs": F.array_compact(repairs),
        "log_date": F.coalesce(
            "log_date", F.when(inferred_date <= F.col("log_ingest_date"), inferred_date)
        ),
        "os": canonicalize_os(F.col("os")),
    }
    # Materialize the few rejects so Spark cannot push the repairs below the join, onto all logs.
    return (
        materialize(pairs.filter(~is_fact()), "rejects")
        .withColumns(repaired_columns)
        .withColumn("browser", browser(F.col("os")))
        .filter(is_fact())
        .select("review_id", "repairs", *FACT_VALUE_COLUMNS)
    )


def reconcile_ids(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Return ids without exactly one review and one log, with the row count an inner join gives."""
    combined_df = union_all(
        [
            reviews.selectExpr("review_id", "ingest_date", "true AS is_review"),
            logs.selectExpr("log_id AS review_id", "ingest_date", "true AS is_log"),
        ]
    )
    review_count = F.count("is_review")
    log_count = F.count("is_log")
    status = (
        F.when(log_count == 0, "no_log")
        .when(review_count == 0, "no_review")
        .when((review_count > 1) | (log_count > 1), "multiplied")
    )
    return (
        combined_df.filter(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(
            status.alias("status"),
            review_count.alias("review_rows"),
            log_count.alias("log_rows"),
            F.try_multiply(review_count, log_count).alias("joined_rows"),
            F.min("ingest_date").alias("first_ingest_date"),
        )
        .filter(F.col("status").isNotNull())
    )


def compute_load_funnel(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Count the staged review rows dropped at each step and the rows loaded, per ingest date."""
    staged_counts = reviews.groupBy("ingest_date").agg(
        F.count("*").alias("staged"), F.count_if(F.isnull("review_id")).alias("no_id")
    )
    step_counts = (
        with_visit_columns(
            get_latest_reviews(reviews).join(get_latest_logs(logs), "review_id", "left")
        )
        .groupBy(F.col("review_ingest_date").alias("ingest_date"))
        .agg(
            F.count("*").alias("latest"),
            F.count("log_ingest_date").alias("paired"),
            F.count_if(is_fact()).alias("loaded"),
        )
    )
    return (
        staged_counts.join(step_counts, "ingest_date", "left")
        .fillna(0)
        .select(
            "ingest_date",
            "staged",
            "no_id",
            (F.col("staged") - F.col("no_id") - F.col("latest")).alias("superseded"),
            (F.col("latest") - F.col("paired")).alias("no_log"),
            (F.col("paired") - F.col("loaded")).alias("rejected"),
            "loaded",
        )
    )


def get_newest_pairs(pairs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the newest pairs in a deterministic order, for a reproducible preview."""
    sort_order = [F.desc_nulls_last("log_date"), F.desc("review_id")]
    columns = [
        "review_id",
        "log_date",
        "user_id",
        "device",
        "location",
        "os",
        "positive_review",
    ]
    return top_rows(pairs.select(columns), sort_order, limit).withColumnRenamed(
        "place", "row_no"
    )
