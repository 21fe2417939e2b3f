"""Staging table maintenance: compaction and backfills."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.dates import is_one_of
from reelmart.operators.groups import latest
from reelmart.plans import staging
from reelmart.sources.landing import Landing
from reelmart.sources.schemas import DATE, LONG, nullable_schema
from reelmart.sources.stored import StoredTable


def compact_staging(
    spark: SparkSession, staging_dir: str, rejects_dir: str, feed: staging.Feed
) -> DataFrame:
    """Deduplicate staging to the latest row per id, in monthly partitions, and read it back.

    Each retained row records how many ``copies`` it represents and their ``first_ingest_date``,
    accumulated across compactions. Rows with a null id move to the reject table, which is written
    first so that an interruption loses no data. Replaced files are left for ``Manifest.clean_up``.
    """
    schema = StructType(
        [*feed.staged, *nullable_schema(copies=LONG, first_ingest_date=DATE)]
    )
    table = staging.open_staging(
        spark, staging_dir, schema, staging.MONTHLY_PARTITION_FORMAT
    )
    if not table.manifest.exists:
        raise FileNotFoundError(f"no staging table at {staging_dir}")
    staged_df = table.read()
    compaction_id = str(int(table.marks.get("compactions", "0")) + 1)

    reject_table = StoredTable(spark, rejects_dir, feed.staged, F.lit(compaction_id))
    reject_table.replace(
        staged_df.filter(F.col(feed.key).isNull()), parts=[compaction_id]
    )

    deduplicated_df = latest(
        staged_df.withColumnsRenamed(
            {"copies": "_copies", "first_ingest_date": "_first"}
        ),
        feed.key,
        F.sum(F.coalesce("_copies", F.lit(1))).alias("copies"),
        F.min(F.coalesce("_first", "ingest_date")).alias("first_ingest_date"),
    )
    table.replace(deduplicated_df, marks={"compactions": compaction_id})
    return table.read()


def backfill_reviews(
    raw_reviews: DataFrame,
    staging_dir: str,
    stop_words: DataFrame,
    keywords: Collection[str],
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Recompute review flags for a date range, overwrite those dates, and return the full table.

    Dates with no rows in ``raw_reviews`` are left unchanged: their source files may no longer exist.
    """
    table = staging.open_staging(
        raw_reviews.sparkSession, staging_dir, staging.REVIEWS.staged
    )
    backfill_df = raw_reviews.filter(
        F.col("ingest_date").between(first_day.isoformat(), last_day.isoformat())
    )
    # Safe to collect: at most one row per calendar day, regardless of the number of reviews.
    backfill_dates = [
        row.ingest_date
        for row in backfill_df.select("ingest_date").distinct().collect()
    ]
    if backfill_dates:
        partitions = staging.get_partitions_for_days(table, backfill_dates)
        unchanged_df = table.read(partitions).filter(
            ~is_one_of("ingest_date", backfill_dates)
        )
        flagged_df = staging.flag_reviews(backfill_df, stop_words, keywords)
        table.replace(unchanged_df.union(flagged_df), partitions)
    return table.read()


def backfill_landing(
    landing: Landing, staging_dir: str, stop_words: DataFrame, keywords: Collection[str]
) -> DataFrame:
    """Recompute review flags for every date in a landing directory; see ``backfill_reviews``.

    Unprocessed files are ingested first, so that the daily run does not append them again.
    """
    staging.stage_reviews(landing, staging_dir, stop_words, keywords)
    return backfill_reviews(landing.read(), staging_dir, stop_words, keywords)
