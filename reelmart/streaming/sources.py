"""Streaming sources for plain directories, landing directories and stored tables.

Spark's file source expects complete files with a common schema. Raw CSV files each have their own
header and may be malformed, and a stored table keeps superseded files next to the current ones.
Both are therefore read through a relay: a small, separate query writes each batch of new data as
Parquet next to the checkpoint, and the job streams from there.
"""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.scratch import materialize
from reelmart.plans.staging import quarantine
from reelmart.sources import files
from reelmart.sources.landing import scan_files
from reelmart.sources.stored import Manifest
from reelmart.streaming.runs import StreamConfig, await_all

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_MANIFEST_SCHEMA = (
    "number long, parts map<string, array<string>>, appended array<string>"
)


def read_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    run: StreamConfig,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory's existing and new rows for the job configured by ``run``.

    With the ``csv`` format, the source is read as a landing directory and malformed lines go to
    ``get_quarantine_dir``. A stored table yields a snapshot on the first run and only appended rows
    after that; compaction and backfills emit no rows.
    """
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}

    def read_table_batch(manifests: DataFrame, batch_id: int) -> DataFrame:
        snapshot_dirs = F.flatten(F.map_values(F.max_by("parts", "number")))
        appended_dirs = F.flatten(F.collect_list("appended"))
        [data_dirs] = manifests.agg(
            appended_dirs if batch_id else snapshot_dirs
        ).first()
        return Manifest(manifests.sparkSession, source_dir).read(data_dirs, schema)

    def ingest_csv_batch(new_files: DataFrame, _batch_id: int) -> DataFrame:
        paths = [row.path for row in new_files.collect()]
        scanned = materialize(
            scan_files(new_files.sparkSession, paths, schema), "delivered"
        )
        quarantine(scanned, get_quarantine_dir(run, source_dir))
        return scanned.filter(F.col("status") == "ok").select(schema.names)

    if (manifest := Manifest(spark, source_dir)).exists:
        metadata_stream = spark.readStream.json(manifest.pattern, _MANIFEST_SCHEMA)
        read_batch = read_table_batch
    elif file_format == "csv":
        reader = spark.readStream.options(recursiveFileLookup="true", **options)
        file_paths = reader.load(source_dir, "binaryFile", _BINARY_FILE_SCHEMA).select(
            "path"
        )
        metadata_stream = file_paths
        read_batch = ingest_csv_batch
    else:
        return spark.readStream.load(source_dir, file_format, schema, **options)
    relay_dir = _start_relay_stream(
        metadata_stream, read_batch, _get_relay_name(source_dir), run
    )
    return spark.readStream.load(
        relay_dir, "parquet", schema, recursiveFileLookup="true", **options
    )


def get_quarantine_dir(run: StreamConfig, landing_dir: str) -> str:
    """Return the path of the job's quarantine table for a landing directory's malformed lines."""
    return files.join(run.checkpoint_dir, f"{_get_relay_name(landing_dir)}-quarantine")


def _get_relay_name(source_dir: str) -> str:
    return f"relay-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:8]}"


def _start_relay_stream(
    metadata_stream: DataFrame,
    read_batch: Callable[[DataFrame, int], DataFrame],
    name: str,
    run: StreamConfig,
) -> str:
    """Start a query that writes each batch's rows exactly once, and return its output directory."""
    spark = metadata_stream.sparkSession
    relay_dir = files.join(run.checkpoint_dir, f"{name}-rows")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch_dir = files.join(relay_dir, f"batch-{batch_id}")
        if not files.exists(spark, batch_dir) and not batch.isEmpty():
            temp_dir = files.join(relay_dir, f"_draft-{uuid.uuid4().hex}")
            read_batch(batch, batch_id).write.parquet(temp_dir)
            files.publish(spark, temp_dir, batch_dir)

    files.make_dirs(spark, relay_dir)
    query = run.for_each_batch(metadata_stream, name, publish_batch)
    if not run.every:
        await_all(query)
    return relay_dir
