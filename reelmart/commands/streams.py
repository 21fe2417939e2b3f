"""Command for running the streaming jobs."""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.functions.text import POSITIVE_KEYWORDS
from reelmart.plans.staging import LOGS, REVIEWS, extract_logs, flag_reviews
from reelmart.sources.tables import read_stop_words
from reelmart.streaming import partners, staging, totals
from reelmart.streaming.runs import StreamConfig, await_all
from reelmart.streaming.sources import read_stream

# Maps each job name to its start function and the schemas of its input streams.
_JOBS = {
    "stage-logs": (staging.stage_logs, [LOGS.raw]),
    "stage-reviews": (staging.stage_distinct_reviews, [REVIEWS.raw]),
    "upsert-facts": (staging.upsert_facts, [REVIEWS.staged, LOGS.staged]),
    "join": (partners.join_within, [REVIEWS.staged, LOGS.staged]),
    "missing-logs": (partners.alert_missing_logs, [REVIEWS.staged, LOGS.staged]),
    "score-windows": (totals.score_windows, [REVIEWS.raw]),
    "log-timeliness": (totals.log_timeliness, [LOGS.staged]),
    "late-logs": (totals.late_logs, [LOGS.staged]),
    "sessions": (totals.account_sessions, [REVIEWS.staged]),
}


def stream(
    spark: SparkSession,
    job: Literal[*_JOBS],
    inputs: Sequence[str],
    output: str,
    checkpoint: str,
    file_format: Literal["parquet", "csv"] = "parquet",
    every: str | None = None,
    files_per_batch: int | None = None,
    max_state_partitions: int | None = None,
    stop_words: str | None = None,
    keywords: Sequence[str] = POSITIVE_KEYWORDS,
) -> None:
    """Process files that landed since the last run; with --every, keep running at that interval.

    Jobs with two inputs take the reviews first. CSV inputs are landing folders; jobs that expect
    staged rows apply the staging transformations on read. Staging reviews requires --stop-words.
    A staging table can also be used as an input.
    """
    start_query, schemas = _JOBS[job]
    if len(inputs) != len(schemas):
        raise ValueError(f"{job} takes {len(schemas)} input folders")
    config = StreamConfig(checkpoint, every, max_state_partitions)

    def load_stop_words() -> DataFrame:
        if not stop_words:
            raise ValueError(f"{job} needs --stop-words")
        return read_stop_words(spark, stop_words)

    def read_input(path: str, schema: StructType) -> DataFrame:
        if file_format == "csv" and schema == REVIEWS.staged:
            return flag_reviews(
                read_input(path, REVIEWS.raw), load_stop_words(), keywords
            )
        if file_format == "csv" and schema == LOGS.staged:
            return extract_logs(read_input(path, LOGS.raw))
        return read_stream(spark, path, schema, config, file_format, files_per_batch)

    if job == "stage-reviews":
        start_query = partial(
            start_query, stop_words=load_stop_words(), keywords=keywords
        )
    elif job == "score-windows":
        start_query = partial(start_query, keywords=keywords)
    query = start_query(*map(read_input, inputs, schemas), output, config)
    await_all(query, *spark.streams.active)
