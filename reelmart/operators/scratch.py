"""Scratch storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources import files

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TRANSIENT_DIR_CONF = "reelmart.scratch.passingFolder"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    if transient_dir := spark.conf.get(_TRANSIENT_DIR_CONF, None):
        return files.join(transient_dir, f"{label}-{uuid.uuid4().hex}")
    return files.create_temp_dir(spark, _get_shared_dir(spark), label)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage like ``checkpoint``. It also enables column pruning and gives Spark
    accurate size statistics for deciding whether to broadcast the result.
    """
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for checkpointing the steps of a long computation.

    To limit disk usage, each step's shuffle files are deleted once its table is written, and the
    tables are deleted on exit. Call ``materialize`` on any result needed outside the block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_CONF, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")

        def checkpoint(rows: DataFrame) -> DataFrame:
            temp_dir = files.temporary_folder(spark, _get_shared_dir(spark), label)
            return _write_and_read(rows, cleanup.enter_context(temp_dir))

        yield checkpoint


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs do not accumulate it.

    No other thread may use the session during the block. This holds for a micro-batch's session.
    """
    with files.temporary_folder(spark, _get_shared_dir(spark), "batch") as temp_dir:
        spark.conf.set(_TRANSIENT_DIR_CONF, temp_dir)
        try:
            yield
        finally:
            spark.conf.unset(_TRANSIENT_DIR_CONF)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
