"""Review and log ingestion jobs that load delivered CSV files into staging.

Staging retains every delivered row, including duplicates and updates, and rerunning a job is
idempotent. Tables are partitioned by ``ingest_date``: daily for a single day's delivery
(``2023-01-31``), monthly for a backlog and for imported or compacted history (``2021-05``).
History that was linked in place may contain any date and stays in the ``linked`` partition until
it is compacted.

Malformed lines go to a quarantine table, by default ``<staging folder>-quarantine``.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from reelmart.functions.dates import is_one_of
from reelmart.functions.text import POSITIVE_KEYWORDS, digest, keyword_flag
from reelmart.operators.joins import repeat_rows
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.scratch import materialize
from reelmart.operators.words import get_active_keywords
from reelmart.operators.xml_logs import with_log_fields
from reelmart.sources import files, schemas
from reelmart.sources.landing import Delivery
from reelmart.sources.schemas import DATE, LONG, STRING, nullable_schema
from reelmart.sources.stored import Manifest, StoredTable, read_folder

DAILY_PARTITION_FORMAT = "yyyy-MM-dd"
MONTHLY_PARTITION_FORMAT = "yyyy-MM"
LINKED_PARTITION = "linked"

LOG_REJECTS_SCHEMA = nullable_schema(
    id_review=LONG, ingest_date=DATE, log=STRING, reason=STRING
)
QUARANTINE_SCHEMA = nullable_schema(
    file_id=STRING, line_no=LONG, ingest_date=DATE, status=STRING, text=STRING
)

_PARTITION_COLUMN = "ingest_date"
_INGEST_LEDGER_SCHEMA = nullable_schema(ingest_date=DATE, digest=BinaryType())


@dataclass(frozen=True)
class Feed:
    """The raw schema, staged schema and staged key column of one of the two daily feeds."""

    raw: StructType
    staged: StructType
    key: str


REVIEWS = Feed(schemas.RAW_REVIEWS_SCHEMA, schemas.STAGED_REVIEWS_SCHEMA, "review_id")
LOGS = Feed(schemas.RAW_LOGS_SCHEMA, schemas.STAGED_LOGS_SCHEMA, "log_id")


@dataclass(frozen=True)
class IngestResult:
    """The ``days`` a job ingested, with counts of valid ``records`` and ``quarantined`` lines.

    ``outcomes`` has one row per record or quarantined line, with its file position, status and
    staged values.
    """

    days: list[date]
    records: int = 0
    quarantined: int = 0
    outcomes: DataFrame | None = None


def flag_reviews(
    raw: DataFrame, stop_words: DataFrame, keywords: Collection[str] = POSITIVE_KEYWORDS
) -> DataFrame:
    """Convert raw reviews to staged rows, replacing the text with a ``positive_review`` flag."""
    positive_flag = keyword_flag(
        F.col("review_str"), get_active_keywords(keywords, stop_words)
    )
    return raw.select(
        F.col("cid").alias("user_id"),
        positive_flag.alias("positive_review"),
        F.col("id_review").alias("review_id"),
        "ingest_date",
        *raw.drop(*REVIEWS.raw.names).columns,
    )


def extract_logs(raw: DataFrame) -> DataFrame:
    """Convert raw logs to staged rows by extracting five XML fields, null if unparseable."""
    return _with_staged_columns(raw).select(LOGS.staged.names)


def stage_reviews(
    delivery: Delivery,
    staging_dir: str,
    stop_words: DataFrame,
    keywords: Collection[str] = POSITIVE_KEYWORDS,
    quarantine_dir: str | None = None,
) -> IngestResult:
    """Append newly delivered reviews to staging."""
    transform = partial(flag_reviews, stop_words=stop_words, keywords=keywords)
    return _ingest_delivery(delivery, REVIEWS, transform, staging_dir, quarantine_dir)


def stage_logs(
    delivery: Delivery,
    staging_dir: str,
    rejects_dir: str,
    quarantine_dir: str | None = None,
) -> IngestResult:
    """Append newly delivered logs to staging.

    An unparseable log is staged with null fields, and its full text goes to the reject table.
    """

    def parse_logs(raw: DataFrame) -> DataFrame:
        logs = _with_staged_columns(raw).withColumnRenamed("xml_fault", "reason")
        return logs.withColumn("log", F.when(F.isnotnull("reason"), F.col("log")))

    return _ingest_delivery(
        delivery, LOGS, parse_logs, staging_dir, quarantine_dir, rejects_dir
    )


def get_default_quarantine_dir(staging_dir: str) -> str:
    """Return the default quarantine directory for a staging table's malformed input lines."""
    return f"{staging_dir.rstrip('/')}-quarantine"


def quarantine(scanned: DataFrame, folder: str) -> None:
    """Append a materialized scan's malformed lines to a quarantine table, skipping duplicates."""
    table = open_staging(
        scanned.sparkSession, folder, QUARANTINE_SCHEMA, MONTHLY_PARTITION_FORMAT
    )
    malformed_df = schemas.conform_to_schema(
        scanned.filter(F.col("status") != "ok"), QUARANTINE_SCHEMA
    )
    table.append(malformed_df.subtract(table.read(table.parts_of(malformed_df))))


def import_history(df: DataFrame, staging_dir: str, feed: Feed, source: str) -> None:
    """Append rows that were staged elsewhere, unless ``source`` has already been imported."""
    staging = open_staging(
        df.sparkSession, staging_dir, feed.staged, MONTHLY_PARTITION_FORMAT
    )
    import_marker = f"imported {source}"
    if import_marker not in staging.marks:
        staging.append(df, {import_marker: "done"})


def link_history(
    spark: SparkSession, source: str, staging_dir: str, feed: Feed
) -> None:
    """Add a Parquet file or folder to staging like ``import_history``, but without copying it.

    The source is only read, and must not change until staging has been compacted.
    """
    if not files.exists(spark, source) or Manifest(spark, source).exists:
        raise ValueError(f"{source} is not a plain Parquet file or folder")
    staging = open_staging(spark, staging_dir, feed.staged)
    import_marker = f"imported {source}"
    if import_marker not in staging.marks:
        staging.link(LINKED_PARTITION, source, {import_marker: "done"})


def open_staging(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_format: str = DAILY_PARTITION_FORMAT,
) -> StoredTable:
    """Open a staging table that partitions new rows by ``ingest_date`` in ``partition_format``."""
    table = StoredTable(
        spark, folder, schema, F.date_format("ingest_date", partition_format)
    )
    table.manifest.check_division(_PARTITION_COLUMN)
    return table


def read_since(
    spark: SparkSession, staging_dir: str, feed: Feed, start_date: date
) -> DataFrame:
    """Read rows staged by any job on or after ``start_date``.

    Partitions for earlier months are pruned.
    """
    manifest = Manifest(spark, staging_dir)
    start_iso = start_date.isoformat()
    if manifest.marks.get("division") == _PARTITION_COLUMN:
        partitions = [
            name
            for name in manifest.parts
            if name == LINKED_PARTITION or name >= start_iso[:7]
        ]
        df = manifest.read(manifest.folders(partitions), feed.staged)
    else:
        df = read_folder(spark, staging_dir, feed.staged)
    return df.filter(F.col("ingest_date") >= start_iso)


def get_partitions_for_days(staging: StoredTable, days: Collection[date]) -> set[str]:
    """Return the existing partitions that may contain rows for the given days."""
    candidates = {
        name
        for day in days
        for name in (day.isoformat(), day.isoformat()[:7], LINKED_PARTITION)
    }
    return candidates.intersection(staging.parts)


def _with_staged_columns(raw_logs: DataFrame) -> DataFrame:
    return with_log_fields(raw_logs).withColumn("log_id", F.col("id_review"))


def _ingest_delivery(
    delivery: Delivery,
    feed: Feed,
    transform: Callable[[DataFrame], DataFrame],
    staging_dir: str,
    quarantine_dir: str | None,
    rejects_dir: str | None = None,
) -> IngestResult:
    """Stage the days whose files are new or have changed.

    The digest of each staged record's raw values is recorded in an ingest ledger that neither
    compaction nor backfill modifies. When a day is reprocessed, only records missing from the
    ledger are appended. Ledger entries and rejects are written first, partitioned by batch id.
    They are committed once staging is published with that id; until then a retry overwrites them.
    """
    spark = delivery.spark
    committed_metadata = Manifest(spark, staging_dir).marks
    fingerprints = {day: delivery.fingerprint(day) for day in delivery.days}
    days = [
        day
        for day in fingerprints
        if committed_metadata.get(day.isoformat()) != fingerprints[day]
    ]
    if not days:
        return IngestResult(days)
    staging = open_staging(
        spark,
        staging_dir,
        feed.staged,
        DAILY_PARTITION_FORMAT if len(days) == 1 else MONTHLY_PARTITION_FORMAT,
    )

    is_valid = F.col("status") == "ok"
    observation = Observation()
    scanned = transform(
        delivery.scan(days).withColumn("digest", digest(*feed.raw.names))
    )
    metrics = F.count_if(is_valid).alias("records"), F.count_if(~is_valid).alias(
        "quarantined"
    )
    outcomes = materialize(scanned.observe(observation, *metrics), "intake")
    result = IngestResult(days, **observation.get, outcomes=outcomes)

    batch_id = str(int(staging.marks.get("intakes", "0")) + 1)
    ledger = StoredTable(
        spark,
        files.join(staging_dir, "_receipts"),
        _INGEST_LEDGER_SCHEMA,
        F.lit(batch_id),
    )
    prior_batches = {
        day: staging.marks.get(f"intakes of {day}", "").split() for day in days
    }
    batch_df = outcomes.filter(is_valid).drop("file_id", "line_no", "line_count")
    if ledger_partitions := set().union(*prior_batches.values()):
        ledger_df = ledger.read(ledger_partitions).filter(
            is_one_of("ingest_date", days)
        )
        batch_df = materialize(
            _exclude_ingested_rows(batch_df, ledger_df), "additional"
        )

    writes = [partial(ledger.replace, batch_df, [batch_id], regroup=False)]
    if rejects_dir:
        rejects = StoredTable(spark, rejects_dir, LOG_REJECTS_SCHEMA, F.lit(batch_id))
        writes.append(
            partial(rejects.replace, batch_df.dropna(subset="reason"), [batch_id])
        )
    if result.quarantined:
        folder = quarantine_dir or get_default_quarantine_dir(staging_dir)
        writes.append(partial(quarantine, outcomes, folder))
    run_concurrently(spark, *writes)

    metadata = {day.isoformat(): fingerprints[day] for day in days} | {
        "intakes": batch_id
    }
    metadata |= {
        f"intakes of {day}": " ".join([*prior_batches[day], batch_id]) for day in days
    }
    staging.append(batch_df, metadata)
    logging.getLogger(__name__).info(
        "%s: %d records, %d lines quarantined",
        staging_dir,
        result.records,
        result.quarantined,
    )
    return result


def _exclude_ingested_rows(df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Remove one copy of a row per matching ledger entry, keeping any additional duplicates."""
    ingested_counts = ledger_df.groupBy(_INGEST_LEDGER_SCHEMA.names).agg(
        F.count("*").alias("known")
    )
    new_count = F.col("count") - F.zeroifnull("known")
    row_counts = (
        df.groupBy(df.columns)
        .count()
        .join(ingested_counts, _INGEST_LEDGER_SCHEMA.names, "left")
    )
    return repeat_rows(row_counts.filter(new_count > 0), new_count).select(df.columns)
