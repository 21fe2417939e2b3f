"""Streaming jobs that stage incoming reviews and logs and upsert the resulting facts."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from reelmart.functions.text import POSITIVE_KEYWORDS, digest
from reelmart.operators.scratch import cached
from reelmart.plans.fact_store import (
    FactStore,
    IdBlockPartitioner,
    union_staged_versions,
)
from reelmart.plans.staging import extract_logs, flag_reviews
from reelmart.sources.schemas import DATE, INT, LONG, nullable_schema
from reelmart.streaming.runs import StreamConfig

DISTINCT_REVIEWS_SCHEMA = nullable_schema(
    user_id=LONG,
    positive_review=INT,
    review_id=LONG,
    ingest_date=DATE,
    digest=BinaryType(),
)


def stage_logs(
    raw_logs: DataFrame, staging_dir: str, run: StreamConfig
) -> StreamingQuery:
    """Extract the five fields of each incoming log and append them to a staging directory."""
    return run.append_to(extract_logs(raw_logs), "stage-logs", staging_dir)


def stage_distinct_reviews(
    raw_reviews: DataFrame,
    staging_dir: str,
    run: StreamConfig,
    stop_words: DataFrame,
    keywords: Collection[str] = POSITIVE_KEYWORDS,
    blocks: IdBlockPartitioner = IdBlockPartitioner(),
) -> StreamingQuery:
    """Flag and stage incoming reviews, deduplicating by id, account and text.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store. Instead, the
    staging table stores a digest per row, and each batch checks only the partitions for its ids.
    """
    content_hash = digest("cid", "review_str")
    hashed = raw_reviews.dropna(subset="id_review").withColumn("digest", content_hash)

    def append_new_reviews(batch: DataFrame, _batch_id: int) -> None:
        staging = blocks.open(batch.sparkSession, staging_dir, DISTINCT_REVIEWS_SCHEMA)
        deduplicated = batch.groupBy(
            "review_id", "digest", "user_id", "positive_review"
        ).agg(F.min("ingest_date").alias("ingest_date"))
        with cached(deduplicated) as incoming:
            existing = staging.read(staging.parts_of(incoming))
            staging.append(
                incoming.join(existing, ["review_id", "digest"], "left_anti")
            )
        staging.compact()

    flagged = flag_reviews(hashed, stop_words, keywords)
    return run.for_each_batch(flagged, "stage-reviews", append_new_reviews)


def upsert_facts(
    reviews: DataFrame,
    logs: DataFrame,
    store_dir: str,
    run: StreamConfig,
    blocks: IdBlockPartitioner = IdBlockPartitioner(),
) -> StreamingQuery:
    """Upsert streams of staged reviews and logs into a ``FactStore``, in any arrival order.

    Batches are append-only, so compact the store between runs.
    """

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        FactStore(batch.sparkSession, store_dir, blocks).merge_versions(batch)

    return run.for_each_batch(
        union_staged_versions(reviews, logs), "upsert-facts", merge_batch
    )
