"""Warehouse jobs that run against a data directory and write any tables to a scratch directory."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import count_positives
from reelmart.functions.text import POSITIVE_KEYWORDS
from reelmart.operators.groups import union_all
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.scratch import create_scratch_dir
from reelmart.plans import staging, star
from reelmart.plans.fact_store import FactStore
from reelmart.plans.history import FactHistory
from reelmart.plans.maintenance import backfill_reviews, compact_staging
from reelmart.plans.pairs import (
    BASE_COLUMNS,
    join_with_duplicates,
    read_pairs,
    read_staging,
)
from reelmart.plans.refresh import compute_readiness_times
from reelmart.plans.staging import LOGS, REVIEWS, extract_logs, flag_reviews
from reelmart.plans.warehouse import Warehouse
from reelmart.sources import files
from reelmart.sources.landing import DeliveredLines
from reelmart.sources.stored import Manifest
from reelmart.sources.tables import read_repartitioned, read_table


def joined_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema's wide base table: each review with its log, parsed date and browser.

    One row per review-log pair. ``log_date`` is null unless the log has a valid MM-dd-yyyy date, and
    ``browser`` is null for an unknown OS. Rows with null values are retained.
    """
    return read_pairs(spark, data_dir).select(*BASE_COLUMNS)


def plain_review_log_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the staging tables without deduplicating, to explain the inflated counts of old loads.

    The join is many-to-many, so two copies of an id on each side produce four rows. The columns
    match ``joined_base``. Use ``load_inflation`` to get only the totals.
    """
    return join_with_duplicates(*read_staging(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension with its declared schema and read it back.

    One row per distinct date in the review-log pairs, with day, month and year as strings, plus the
    season. Pairs without a valid date share one row, whose season is Fall.
    """
    pairs = read_pairs(spark, data_dir)
    return _create_scratch_warehouse(spark).load_dimensions(pairs, [star.DIM_DATE])[
        star.DIM_DATE
    ]


def dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device, location, OS and browser dimensions and return their members and keys.

    One row per dimension and distinct value in the review-log pairs, including null. Values are
    compared exactly, so different spellings are separate members.
    """
    pairs = read_pairs(spark, data_dir)
    dim_tables = _create_scratch_warehouse(spark).load_dimensions(
        pairs, star.TEXT_DIMENSIONS
    )
    return union_all(
        dim_df.select(
            F.lit(dimension.member).alias("dimension"),
            F.col(dimension.member).alias("member"),
            F.col(dimension.key).alias("member_id"),
        )
        for dimension, dim_df in dim_tables.items()
    )


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with consecutive ids and all five dimension keys.

    One row per review-log pair with a date, device, location, known OS and sentiment flag. Rows are
    numbered from 0 by review id, and dimension members from 0 in ascending order, nulls first.
    """
    return star.build_numbered_fact(read_pairs(spark, data_dir))


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six warehouse tables and join the stored fact table to the stored dimensions.

    One row per fact, with its date, location, OS and browser in place of their surrogate keys. The
    fact id is the review id.
    """
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load(*read_staging(spark, data_dir))
    return warehouse.resolved_facts()


def warehouse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six warehouse tables and profile each stored column.

    One row per declared column, with row, null and distinct counts and, for the fact table's foreign
    keys, the number of orphaned rows. Fails if a table violates its declared schema.
    """
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load(*read_staging(spark, data_dir))
    return warehouse.audit()


def arrival_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether both files arrived each day and the earliest time the daily run could start.

    One row per calendar day from the first to the last upload event. Only that day's first uploads
    named exactly reviews.csv and logs.csv count, regardless of file size.
    """
    return compute_readiness_times(read_table(spark, data_dir, "uploads"))


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log staging table to the latest row per id.

    One row per log id, with the number of ``copies`` it represents and their earliest ingest date.
    Rows with a null id move to a reject table, and the old files are deleted.
    """
    staging_dir = create_scratch_dir(spark, "staging")
    staging.import_history(
        read_table(spark, data_dir, "staged_logs"), staging_dir, LOGS, data_dir
    )
    compacted_df = compact_staging(
        spark, staging_dir, create_scratch_dir(spark, "rejects"), LOGS
    )
    Manifest(spark, staging_dir).clean_up(retention=timedelta(0))
    return compacted_df


def delivery_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review and log files in ``csv_lines`` into staging, quarantining malformed lines.

    One row per record, with its staged values, and one per quarantined line. An unmatched quote
    invalidates only its own line. The daily run ingests landing files through the same code.
    """
    scratch_dir = create_scratch_dir(spark, "intake")
    lines = read_table(spark, data_dir, "csv_lines")
    stop_words = read_table(spark, data_dir, "stop_words")
    reviews, logs = (
        DeliveredLines(lines.filter(F.col("feed") == feed_name), feed.raw, date.today())
        for feed_name, feed in (("reviews", REVIEWS), ("logs", LOGS))
    )
    review_result, log_result = run_concurrently(
        spark,
        lambda: staging.stage_reviews(
            reviews, files.join(scratch_dir, "reviews"), stop_words
        ),
        lambda: staging.stage_logs(
            logs, files.join(scratch_dir, "logs"), files.join(scratch_dir, "rejects")
        ),
    )
    outcomes = [
        review_result.outcomes.withColumn("feed", F.lit("reviews")),
        log_result.outcomes.withColumns(
            {"feed": F.lit("logs"), "review_id": F.col("log_id")}
        ),
    ]
    return union_all(outcomes).select(
        *("feed", "file_id", "line_no", "line_count"),
        (F.col("status") == "ok").alias("staged"),
        *("review_id", "user_id"),
        F.when(F.col("status") == "ok", F.col("positive_review")).alias(
            "positive_review"
        ),
        *("log_date", "device", "location", "os", "phone_number"),
    )


def staging_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 2, 1),
    last_day: date = date(2023, 2, 14),
    keywords: Collection[str] = ("good", "great"),
) -> DataFrame:
    """Stage all reviews, backfill a date range with different keywords, and compare daily counts.

    One row per ingest date, with its row count and positive counts before and after the backfill.
    Only the dates from ``first_day`` through ``last_day`` are rewritten.
    """
    raw_reviews = read_table(spark, data_dir, "raw_reviews")
    stop_words = read_table(spark, data_dir, "stop_words")
    staging_dir = create_scratch_dir(spark, "staging")
    baseline_df = backfill_reviews(
        raw_reviews, staging_dir, stop_words, POSITIVE_KEYWORDS
    )
    backfilled_df = backfill_reviews(
        raw_reviews, staging_dir, stop_words, keywords, first_day, last_day
    )
    baseline_counts = baseline_df.groupBy("ingest_date").agg(
        count_positives().alias("positives_before")
    )
    return (
        backfilled_df.groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"), count_positives().alias("positives_after")
        )
        .join(baseline_counts, "ingest_date")
        .select("ingest_date", "row_count", "positives_before", "positives_after")
    )


def dim_location_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming locations into the staged ones and return each surrogate key before and after.

    One row per location in the staged or incoming logs. Existing locations keep their keys, so facts
    that reference them stay valid; new locations get the next keys in sequence.
    """
    dim_dir = create_scratch_dir(spark, "dimension")
    staged_logs = read_table(spark, data_dir, "staged_logs")
    existing_dim = star.merge_members(staged_logs, star.DIM_LOCATION, dim_dir)
    incoming_logs = extract_logs(read_repartitioned(spark, data_dir, "raw_logs"))
    merged_dim = star.merge_members(incoming_logs, star.DIM_LOCATION, dim_dir)
    return merged_dim.join(
        existing_dim.toDF("id_before", "location"), "location", "left"
    ).select(
        "location",
        F.col("id_before").isNull().alias("is_new"),
        "id_before",
        "id_location",
    )


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact store from staging, merge the pending deliveries, and return the changes.

    One row per review whose fact was inserted, updated or deleted, with the new values or, for a
    delete, the old ones. A fact that is redelivered unchanged produces no row.
    """
    store = FactStore(spark, create_scratch_dir(spark, "facts"))
    store.rebuild(*read_staging(spark, data_dir))
    stop_words = read_table(spark, data_dir, "stop_words")
    return store.merge(
        flag_reviews(read_table(spark, data_dir, "raw_reviews"), stop_words),
        extract_logs(read_repartitioned(spark, data_dir, "raw_logs")),
    )


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each review's fact, for point-in-time queries.

    One row per review and validity period with unchanged values. ``valid_to`` is exclusive: the date
    the fact changed or was deleted, or null for current facts.
    """
    history = FactHistory(spark, create_scratch_dir(spark, "history"))
    history.rebuild(*read_staging(spark, data_dir))
    return history.periods.read()


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))
