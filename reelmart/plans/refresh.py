"""The daily run: wait for both feeds, stage them, then fully rebuild the warehouse from staging.

Each step publishes its output atomically and uses that output to track its progress, so a run
that was interrupted at any point can safely be restarted.
"""

import hashlib
import time
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import count_reviews
from reelmart.functions.text import POSITIVE_KEYWORDS
from reelmart.operators.groups import build_date_spine
from reelmart.operators.parallel import run_concurrently
from reelmart.plans.destination import Destination
from reelmart.plans.staging import LOGS, REVIEWS, Feed, stage_logs, stage_reviews
from reelmart.plans.warehouse import StepHook, Warehouse, log_step
from reelmart.sources import files
from reelmart.sources.landing import Landing, get_date_partition_dir
from reelmart.sources.schemas import create_empty_df
from reelmart.sources.stored import Manifest, read_folder
from reelmart.sources.tables import LANDING_FOLDERS, STAGING_FOLDERS

POLL_SECONDS = 60


class MissingDeliveryError(FileNotFoundError):
    """Raised when a feed's expected file does not arrive before the timeout."""


@dataclass(frozen=True)
class RefreshPaths:
    """Input and output paths for the daily run."""

    review_landing: str
    log_landing: str
    review_staging: str
    log_staging: str
    log_rejects: str
    warehouse: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return the default directory layout under ``root``."""
        return cls(
            review_landing=files.join(root, LANDING_FOLDERS["raw_reviews"]),
            log_landing=files.join(root, LANDING_FOLDERS["raw_logs"]),
            review_staging=files.join(root, STAGING_FOLDERS["staged_reviews"]),
            log_staging=files.join(root, STAGING_FOLDERS["staged_logs"]),
            log_rejects=files.join(root, "rejects", "logs"),
            warehouse=files.join(root, "warehouse"),
        )


def run_daily_refresh(
    spark: SparkSession,
    paths: RefreshPaths,
    stop_words: DataFrame,
    keywords: Collection[str] = POSITIVE_KEYWORDS,
    ingest_date: date | None = None,
    wait_seconds: float = 0,
    expected_day: date | None = None,
    destination: Destination | None = None,
    on_step: StepHook = log_step,
) -> Warehouse:
    """Stage both feeds up to the latest date present in both, and reload the warehouse.

    Raises ``MissingDeliveryError`` if, after ``wait_seconds``, a feed has no file for
    ``expected_day`` or no files at all. Newer files from one feed are deferred until the other
    catches up. The reload is skipped if staging has not changed since the last load.
    ``ingest_date`` applies to undated landing files. If ``destination`` is set, every run ends with
    an export, so a failed export is retried by the next run.
    """
    on_step("wait for both feeds")
    reviews, logs = _await_feeds(spark, paths, ingest_date, expected_day, wait_seconds)
    run_date = max(set(reviews.days) & set(logs.days), default=date.min)
    reviews, logs = (landing.between(date.min, run_date) for landing in (reviews, logs))

    def run_review_staging() -> None:
        on_step("stage reviews")
        stage_reviews(reviews, paths.review_staging, stop_words, keywords)

    def run_log_staging() -> None:
        on_step("stage logs")
        stage_logs(logs, paths.log_staging, paths.log_rejects)

    run_concurrently(spark, run_review_staging, run_log_staging)
    warehouse = Warehouse(spark, paths.warehouse)
    staging_version = _get_staging_version(spark, paths)
    if staging_version != warehouse.source_version:
        warehouse.load(
            _read_staged_feed(spark, paths.review_staging, REVIEWS),
            _read_staged_feed(spark, paths.log_staging, LOGS),
            on_step,
            staging_version,
        )
    if destination:
        warehouse.export(destination, on_step)
    return warehouse


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Count total and positive reviews by date, location, OS and browser from the published tables."""
    return (
        warehouse.resolved_facts()
        .groupBy("log_date", "location", "os", "browser")
        .agg(count_reviews(), F.count_if(F.col("review_score") == 1).alias("positives"))
    )


def compute_readiness_times(
    uploads: DataFrame, review_object: str = "reviews.csv", log_object: str = "logs.csv"
) -> DataFrame:
    """Compute each file's first arrival and the earliest run start time per day from upload events."""
    upload_date = F.col("uploaded_at").cast("date")
    arrivals = uploads.groupBy(upload_date.alias("run_date")).agg(
        *(
            F.min(
                F.when(F.col("object_name") == object_name, F.col("uploaded_at"))
            ).alias(col_name)
            for col_name, object_name in (
                ("reviews_at", review_object),
                ("logs_at", log_object),
            )
        )
    )
    is_ready = F.col("reviews_at").isNotNull() & F.col("logs_at").isNotNull()
    return (
        build_date_spine(uploads, upload_date, "run_date")
        .join(arrivals, "run_date", "left")
        .withColumn("ready", is_ready)
        .withColumn("start_at", F.when(is_ready, F.greatest("reviews_at", "logs_at")))
    )


def _get_staging_version(spark: SparkSession, paths: RefreshPaths) -> str:
    """Return a hash that changes on every staging write, or an empty string if a manifest is missing."""
    manifests = [
        Manifest(spark, path) for path in (paths.review_staging, paths.log_staging)
    ]
    if not all(manifest.exists for manifest in manifests):
        return ""
    return hashlib.sha256(
        repr([manifest.parts for manifest in manifests]).encode()
    ).hexdigest()


def _read_staged_feed(spark: SparkSession, staging_dir: str, feed: Feed) -> DataFrame:
    if not files.exists(spark, staging_dir):
        return create_empty_df(spark, feed.staged)
    return read_folder(spark, staging_dir, feed.staged)


def _await_feeds(
    spark: SparkSession,
    paths: RefreshPaths,
    ingest_date: date | None,
    expected_day: date | None,
    wait_seconds: float,
) -> list[Landing]:
    deadline = time.monotonic() + wait_seconds
    feeds_by_path = {paths.review_landing: REVIEWS, paths.log_landing: LOGS}

    def get_landing_if_ready(path: str) -> Landing | None:
        expected_path = (
            get_date_partition_dir(path, expected_day)
            if expected_day and not ingest_date
            else path
        )
        if not files.exists(spark, expected_path):
            return None
        landing = Landing(spark, path, feeds_by_path[path].raw, ingest_date)
        return (
            landing if landing.days and expected_day in (None, *landing.days) else None
        )

    while True:
        landings = {path: get_landing_if_ready(path) for path in feeds_by_path}
        missing_paths = [path for path, landing in landings.items() if landing is None]
        if not missing_paths:
            return list(landings.values())
        remaining_seconds = deadline - time.monotonic()
        if remaining_seconds <= 0:
            date_clause = f" for {expected_day}" if expected_day else ""
            raise MissingDeliveryError(
                f"nothing was delivered{date_clause} to {' and '.join(missing_paths)}"
            )
        time.sleep(min(POLL_SECONDS, remaining_seconds))
