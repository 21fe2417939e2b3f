"""Join reviews to their logs. These review-log pairs feed the star schema and most reports."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_date
from reelmart.functions.platforms import browser
from reelmart.operators.groups import latest
from reelmart.operators.joins import multiplying_join
from reelmart.sources.tables import read_table

BASE_COLUMNS = (
    "user_id",
    "log_date",
    "location",
    "device",
    "os",
    "positive_review",
    "review_id",
    "browser",
)

# A review-log pair becomes a fact only if all of these columns are non-null.
VISIT_VALUE_COLUMNS = ("log_date", "device", "location", "os", "browser")
FACT_VALUE_COLUMNS = (*VISIT_VALUE_COLUMNS, "positive_review")


def join_latest(reviews: DataFrame, logs: DataFrame, phones: bool = False) -> DataFrame:
    """Inner join the latest staged review and log for each id, returning one row per id.

    Each side is shuffled once: the join reuses the partitioning from deduplication.
    The output has ``BASE_COLUMNS`` plus ``date_text``, ``review_ingest_date``, ``log_ingest_date``
    and, if ``phones`` is true, ``phone_number``.
    """
    return with_visit_columns(
        get_latest_reviews(reviews).join(get_latest_logs(logs, phones), "review_id")
    )


def join_with_duplicates(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Join staged reviews and logs without deduplicating, so duplicate join keys fan out."""
    joined_df = multiplying_join(
        reviews.drop("ingest_date"),
        logs.drop("ingest_date", "phone_number").withColumnRenamed(
            "log_id", "review_id"
        ),
        "review_id",
    )
    return with_visit_columns(joined_df).select(*BASE_COLUMNS)


def read_pairs(spark: SparkSession, data_dir: str, phones: bool = False) -> DataFrame:
    """Read both staging tables from ``data_dir`` and join them into review-log pairs."""
    return join_latest(*read_staging(spark, data_dir), phones)


def read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the staged reviews and staged logs from ``data_dir``."""
    return read_table(spark, data_dir, "staged_reviews"), read_table(
        spark, data_dir, "staged_logs"
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest staged review per ``review_id``."""
    return latest(reviews, "review_id").withColumnRenamed(
        "ingest_date", "review_ingest_date"
    )


def get_latest_logs(logs: DataFrame, phones: bool = False) -> DataFrame:
    """Return the latest staged log per ``review_id``.

    ``phone_number`` is the last tie-breaker, so pruning it does not affect any other column.
    """
    return latest(
        logs if phones else logs.drop("phone_number"), "log_id"
    ).withColumnsRenamed({"log_id": "review_id", "ingest_date": "log_ingest_date"})


def with_visit_columns(df: DataFrame) -> DataFrame:
    """Parse ``log_date``, keeping the raw string as ``date_text``, and add ``browser``."""
    return df.withColumn("date_text", F.col("log_date")).withColumns(
        {"log_date": parse_date(F.col("date_text")), "browser": browser(F.col("os"))}
    )


def is_complete_visit() -> Column:
    """Return a predicate that checks all log columns required by the fact table are non-null."""
    return reduce(and_, map(F.isnotnull, VISIT_VALUE_COLUMNS))


def is_fact() -> Column:
    """Return a predicate that checks a review-log pair has no nulls in the required fact columns."""
    return is_complete_visit() & F.isnotnull("positive_review")
