"""Incrementally maintained facts, keyed by review id.

A late-arriving log may complete a review ingested years earlier, and an update may invalidate a
fact. The store therefore keeps the latest review and log for every id alongside the facts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.groups import union_all
from reelmart.plans.pairs import is_fact, with_visit_columns
from reelmart.plans.staging import LOGS, REVIEWS, Feed
from reelmart.sources import files
from reelmart.sources.schemas import DATE, LONG, STRING, nullable_schema
from reelmart.sources.stored import StoredTable


def _version_type(feed: Feed) -> StructType:
    """Return the staged schema without its key, ``ingest_date`` first so ``max`` picks the latest row."""
    value_fields = [
        field for field in feed.staged if field.name not in (feed.key, "ingest_date")
    ]
    return StructType([feed.staged["ingest_date"], *value_fields])


FACT_VALUES_SCHEMA = nullable_schema(
    log_date=DATE,
    device=STRING,
    location=STRING,
    os=STRING,
    browser=STRING,
    review_score=LONG,
)
CHANGES_SCHEMA = StructType(
    [*nullable_schema(review_id=LONG, action=STRING), *FACT_VALUES_SCHEMA]
)
# A row with null ``values`` is a tombstone. For each id, the row with the highest ``merge`` is current.
FACT_VERSIONS_SCHEMA = nullable_schema(
    review_id=LONG, merge=LONG, values=FACT_VALUES_SCHEMA
)
LATEST_SCHEMA = nullable_schema(
    review_id=LONG, review=_version_type(REVIEWS), log=_version_type(LOGS)
)


@dataclass(frozen=True)
class IdBlockPartitioner:
    """Splits a table into at most ``parts`` partitions, by blocks of ``width`` consecutive review ids.

    Ids increase over time, so a batch falls into few partitions, and only those are read. Hash
    partitioning would touch them all. Set ``width`` close to the size of one day's id range.
    """

    width: int = 1 << 20
    parts: int = 256

    def open(self, spark: SparkSession, path: str, schema: StructType) -> StoredTable:
        """Open a table with this partitioning. Fails if it was created with a different one."""
        block = F.floor(F.col("review_id") / self.width)
        table = StoredTable(spark, path, schema, F.pmod(block, F.lit(self.parts)))
        table.manifest.check_division(repr(self))
        return table


class FactStore:
    """Manages three tables under one directory: ``facts``, the ``latest`` staged rows, and all ``changes``.

    Merges are append-only. They write new fact versions and tombstones for deleted facts, so write
    volume scales with batch size regardless of how its ids are distributed. ``read`` resolves the
    current versions (merge-on-read), and ``compact`` drops the superseded ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        blocks: IdBlockPartitioner = IdBlockPartitioner(),
    ):
        self.spark = spark
        self.root = root
        self.facts = blocks.open(spark, files.join(root, "facts"), FACT_VERSIONS_SCHEMA)
        self.latest = blocks.open(spark, files.join(root, "latest"), LATEST_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current facts."""
        return _get_current_facts(self.facts.read()).select("review_id", "values.*")

    def rebuild(self, reviews: DataFrame, logs: DataFrame) -> None:
        """Rebuild the store from the full staging tables."""
        self.latest.replace(_get_latest_versions(union_staged_versions(reviews, logs)))
        facts = fact_values(self.latest.read()).filter(F.isnotnull("values"))
        self.facts.replace(facts.withColumn("merge", F.lit(-1)), regroup=False)

    def compact(self) -> None:
        """Rewrite partitions that have accumulated many appends, dropping superseded rows."""
        self.facts.compact(_get_current_facts)
        self.latest.compact(_get_latest_versions)

    def merge(self, reviews: DataFrame, logs: DataFrame) -> DataFrame:
        """Merge newly staged rows; see ``merge_versions``."""
        return self.merge_versions(union_staged_versions(reviews, logs))

    def merge_versions(self, batch_df: DataFrame) -> DataFrame:
        """Upsert or delete the facts for the ids in ``batch_df``, and return the changes.

        The merge is idempotent and independent of arrival order, so an interrupted run can safely
        be retried with the same rows.
        """
        written_by_partition = self.latest.append(_get_latest_versions(batch_df))
        batch_ids = self.latest.read_written(written_by_partition.values()).select(
            "review_id"
        )
        old_facts, versions = (
            table.read(written_by_partition.keys()).join(
                batch_ids, "review_id", "left_semi"
            )
            for table in (self.facts, self.latest)
        )
        return self._apply(
            _diff_facts(
                _get_current_facts(old_facts),
                fact_values(_get_latest_versions(versions)),
            )
        )

    def _apply(self, changes: DataFrame) -> DataFrame:
        """Write the changes to the change log, apply them to the facts, and return the logged rows."""
        # Partition by the fact table's current merge count, so a retry overwrites its own changes.
        merge_id = int(self.facts.marks.get("merges", "0"))
        change_log = StoredTable(
            self.spark,
            files.join(self.root, "changes"),
            CHANGES_SCHEMA,
            F.lit(merge_id),
        )
        has_changes = change_log.replace(changes, parts=[str(merge_id)], regroup=False)
        logged_changes = change_log.read([str(merge_id)])
        if has_changes:
            values = F.when(
                F.col("action") != "delete", F.struct(*FACT_VALUES_SCHEMA.names)
            )
            new_versions = logged_changes.withColumns(
                {"merge": F.lit(merge_id), "values": values}
            )
            self.facts.append(new_versions, {"merges": str(merge_id + 1)})
        return logged_changes


def union_staged_versions(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Union staged reviews and logs, batch or streaming, into ``review_id, review, log`` rows."""

    def to_version_rows(df: DataFrame, feed: Feed, col_name: str) -> DataFrame:
        version = F.struct(*_version_type(feed).names)
        return df.select(F.col(feed.key).alias("review_id"), version.alias(col_name))

    versions = union_all(
        [
            to_version_rows(reviews, REVIEWS, "review"),
            to_version_rows(logs, LOGS, "log"),
        ]
    )
    return versions.filter(F.col("review_id").isNotNull())


def fact_values(latest: DataFrame) -> DataFrame:
    """Replace ``review`` and ``log`` with the fact's ``values`` struct, or null if it is incomplete."""
    other_cols = latest.drop("review", "log").columns
    pairs = with_visit_columns(
        latest.select(*other_cols, "review.positive_review", "log.*")
    )
    scored_pairs = pairs.withColumn("review_score", F.col("positive_review").cast(LONG))
    return scored_pairs.select(
        *other_cols,
        F.when(is_fact(), F.struct(*FACT_VALUES_SCHEMA.names)).alias("values")
    )


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("review_id").agg(
        F.max("review").alias("review"), F.max("log").alias("log")
    )


def _get_current_facts(facts: DataFrame) -> DataFrame:
    latest_versions = facts.groupBy("review_id").agg(
        F.max(F.struct("merge", "values")).alias("last")
    )
    return latest_versions.select("review_id", "last.*").filter(F.isnotnull("values"))


def _diff_facts(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the changes for the ids in ``new_facts``, which has null ``values`` for ids with no fact."""
    old_values = F.col("old")
    new_values = F.col("values")
    action = (
        F.when(old_values.isNull(), "insert")
        .when(new_values.isNull(), "delete")
        .otherwise("update")
    )
    return (
        new_facts.join(
            old_facts.select("review_id", new_values.alias("old")), "review_id", "left"
        )
        .filter(~old_values.eqNullSafe(new_values))
        .select(
            "review_id",
            action.alias("action"),
            F.coalesce(new_values, old_values).alias("values"),
        )
        .select("review_id", "action", "values.*")
    )
