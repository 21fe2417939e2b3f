"""Commands to validate input files, import historical staging data and maintain staging tables."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmart.plans import maintenance, staging
from reelmart.quality import csv_scans
from reelmart.sources.csv_records import read_lines
from reelmart.sources.landing import Landing
from reelmart.sources.stored import Manifest, read_folder
from reelmart.sources.tables import read_stop_words

_FEEDS = {"reviews": staging.REVIEWS, "logs": staging.LOGS}
_SCANS = {
    "reviews": csv_scans.scan_reviews,
    "logs": csv_scans.scan_logs,
    "staged-reviews": csv_scans.scan_staged_reviews,
    "staged-logs": csv_scans.scan_staged_logs,
}

FeedName = Literal[*_FEEDS]


def scan_csv(
    spark: SparkSession, layout: Literal[*_SCANS], inputs: Sequence[str], output: str
) -> None:
    """Validate each record in the CSV files and quarantine malformed records."""
    results = csv_scans.write_scan_results(
        _SCANS[layout](read_lines(spark, list(inputs))), output
    )
    results.read().groupBy("status").count().show()


def import_csv_staging(
    spark: SparkSession,
    feed: FeedName,
    source: str,
    ingest_date: date,
    staging_dir: str,
    scan: str,
) -> None:
    """Idempotently import staged rows from a folder of headerless CSV files into a staging table.

    Malformed lines are quarantined in the scan folder.
    """
    results = csv_scans.write_scan_results(
        _SCANS[f"staged-{feed}"](read_lines(spark, [source])), scan
    )
    accepted_df = results.read([csv_scans.ACCEPTED]).withColumn(
        "ingest_date", F.lit(ingest_date)
    )
    staging.import_history(accepted_df, staging_dir, _FEEDS[feed], source)


def import_staging(
    spark: SparkSession, feed: FeedName, source: str, staging_dir: str
) -> None:
    """Idempotently copy staged rows from a Parquet file or folder into a staging table."""
    source_df = read_folder(spark, source, _FEEDS[feed].staged)
    staging.import_history(source_df, staging_dir, _FEEDS[feed], source)


def link_staging(
    spark: SparkSession, feed: FeedName, source: str, staging_dir: str
) -> None:
    """Register a Parquet file or folder of staged rows in a staging table without copying it."""
    staging.link_history(spark, source, staging_dir, _FEEDS[feed])


def compact(
    spark: SparkSession, feed: FeedName, staging_dir: str, rejects: str
) -> None:
    """Deduplicate staging to the latest row per ID. Rows without an ID move to the reject table."""
    maintenance.compact_staging(spark, staging_dir, rejects, _FEEDS[feed])


def backfill(
    spark: SparkSession,
    landing: str,
    staging_dir: str,
    stop_words: str,
    keywords: Sequence[str],
    first_day: date,
    last_day: date,
) -> None:
    """Recompute review sentiment flags for a date range and overwrite those dates in staging."""
    landing_source = Landing(spark, landing, staging.REVIEWS.raw).between(
        first_day, last_day
    )
    stop_words_df = read_stop_words(spark, stop_words)
    maintenance.backfill_landing(landing_source, staging_dir, stop_words_df, keywords)


def unused_folders(
    spark: SparkSession, table: str, retention_hours: float = 24
) -> None:
    """Print the folders of a stored table or warehouse that are safe to delete."""
    for path in Manifest(spark, table).unused_folders(timedelta(hours=retention_hours)):
        print(path)
