"""Commands for declared tables. Tables persist between commands only with a metastore."""

import logging
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog import declarations, provision
from reelmart.catalog.guard import guarded_sql
from reelmart.catalog.tables import DeclaredTable
from reelmart.sources.stored import read_folder

DATASET_FILES = "datasets/*.json"
SCHEMA_FILES = "schemas/*.json"

logger = logging.getLogger(__name__)


def create_tables(
    spark: SparkSession,
    declarations_dir: str,
    root: str,
    datasets: str = DATASET_FILES,
    schemas: str = SCHEMA_FILES,
    prefix: str = "",
) -> None:
    """Create the datasets and empty tables declared in JSON files.

    Existing tables are left unchanged. Invalid declarations are logged and skipped.
    """
    declaration_dfs = _read_declaration_files(
        spark, declarations_dir, datasets, schemas
    )
    provision.create_tables(*declaration_dfs, root, prefix)


def check_tables(
    spark: SparkSession,
    declarations_dir: str,
    datasets: str = DATASET_FILES,
    schemas: str = SCHEMA_FILES,
    prefix: str = "",
) -> None:
    """Report drift between the stored tables and their declarations, and fail if there is any."""
    declaration_dfs = _read_declaration_files(
        spark, declarations_dir, datasets, schemas
    )
    stored_tables = provision.list_stored_tables(spark, prefix)
    drift_df = provision.detect_drift(
        stored_tables, declarations.resolve_tables(*declaration_dfs)
    )
    if count := drift_df.count():
        drift_df.orderBy(drift_df.columns).show(count, truncate=False)
        raise ValueError(
            f"the stored tables differ from their declarations in {count} points"
        )


def migrate_tables(
    spark: SparkSession,
    declarations_dir: str,
    datasets: str = DATASET_FILES,
    schemas: str = SCHEMA_FILES,
    prefix: str = "",
    now: datetime | None = None,
) -> None:
    """Apply changed declarations to the stored tables, preserving all unexpired rows."""
    declaration_dfs = _read_declaration_files(
        spark, declarations_dir, datasets, schemas
    )
    tables = declarations.resolve_tables(*declaration_dfs)
    if failures := provision.migrate_tables(tables, now or datetime.now(UTC), prefix):
        raise ValueError(f"not migrated: {[failure.subject for failure in failures]}")


def sql(
    spark: SparkSession, namespace: str, statement: str, output: str | None = None
) -> None:
    """Run a SQL query on declared tables; fail if a required partition filter is missing."""
    result_df = guarded_sql(spark, namespace, statement)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def write_table(
    spark: SparkSession,
    source: str,
    namespace: str,
    table: str,
    mode: Literal["overwrite", "append"] = "overwrite",
) -> None:
    """Load Parquet data into a declared table, applying its partitioning and clustering."""
    declared_table = DeclaredTable(spark, namespace, table)
    write = declared_table.append if mode == "append" else declared_table.overwrite
    write(read_folder(spark, source))


def expire_partitions(
    spark: SparkSession, namespace: str, table: str, now: datetime | None = None
) -> None:
    """Drop a declared table's expired partitions and print the folders that are safe to delete."""
    declared_table = DeclaredTable(spark, namespace, table)
    expired = declared_table.expire(now or datetime.now(UTC))
    logger.info("dropped %d partitions: %s", len(expired), " ".join(map(str, expired)))
    for path in declared_table.unused_folders():
        print(path)


def _read_declaration_files(
    spark: SparkSession, root: str, *patterns: str
) -> list[DataFrame]:
    return [declarations.read_json_files(spark, root, pattern) for pattern in patterns]
