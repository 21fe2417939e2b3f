"""Helpers for starting streaming queries and applying each batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmart.operators.scratch import cached, passing_scratch
from reelmart.sources import files
from reelmart.sources.stored import StoredTable

# State for daily totals grows with the number of days, not rows, so a few partitions are enough.
DAILY_TOTALS_PARTITIONS = 16

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and state partition settings for a streaming job.

    A job resumes from ``checkpoint_dir``. It processes the available data and stops, unless
    ``every`` sets a trigger interval such as ``"5 minutes"``. Every state partition is written in
    every batch; ``max_state_partitions`` limits their number by capping the shuffle partitions.
    """

    checkpoint_dir: str
    every: str | None = None
    max_state_partitions: int | None = None

    def append_to(self, df: DataFrame, name: str, output_dir: str) -> StreamingQuery:
        """Append rows to a Parquet directory. The sink's metadata log makes this exactly-once."""
        writer = df.writeStream.format("parquet").option("path", output_dir)
        return self._start(df.sparkSession, writer, name)

    def for_each_batch(
        self, df: DataFrame, name: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Pass each batch to ``handler``. The last batch may be replayed after a restart."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with passing_scratch(batch.sparkSession):
                handler(batch, batch_id)

        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        return self._start(df.sparkSession, writer, name)

    def keep_current(
        self, totals: DataFrame, name: str, output_dir: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Keep a stored table in sync with streaming daily totals by upserting changed rows."""

        def upsert(updates: DataFrame, _batch_id: int) -> None:
            table = StoredTable(
                updates.sparkSession, output_dir, updates.schema.toNullable()
            )
            with cached(updates):
                table.upsert(updates, keys)

        num_partitions = self.max_state_partitions or DAILY_TOTALS_PARTITIONS
        return replace(self, max_state_partitions=num_partitions).for_each_batch(
            totals, name, upsert
        )

    def mark(self, batch_id: int) -> dict[str, str]:
        """Return the commit marker to publish with a batch's writes to a table."""
        return {self.checkpoint_dir: str(batch_id)}

    def has_applied(self, table: StoredTable, batch_id: int) -> bool:
        """Return whether the batch has already been committed to the table."""
        return int(table.marks.get(self.checkpoint_dir, -1)) >= batch_id

    def append_once(self, table: StoredTable, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it has already been committed."""
        if not self.has_applied(table, batch_id):
            table.append(df, self.mark(batch_id))
            table.compact()

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = files.join(self.checkpoint_dir, name)
        # A query copies the session config on start, so the override can be reverted afterwards.
        original = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
        spark.conf.set(
            _SHUFFLE_PARTITIONS_CONF,
            min(original, self.max_state_partitions or original),
        )
        try:
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
