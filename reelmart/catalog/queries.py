"""Catalog jobs that run against a data directory. Each run creates tables in its own namespace."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.catalog import declarations
from reelmart.catalog.layout import TableLayout
from reelmart.catalog.provision import create_tables, list_stored_tables
from reelmart.catalog.tables import (
    TableDeclaration,
    DeclaredTable,
    PartitionFilterRequired,
    create_namespace,
)
from reelmart.functions.dates import is_one_of, parse_date
from reelmart.functions.measures import count_positives
from reelmart.operators.groups import union_all
from reelmart.operators.scratch import materialize, create_scratch_dir
from reelmart.plans.pairs import BASE_COLUMNS, read_pairs
from reelmart.sources import files
from reelmart.sources.schemas import DATE, STRING, nullable_schema, non_nullable_schema
from reelmart.sources.tables import read_table

YEAR_MS = 365 * 24 * 60 * 60 * 1000

_IN_RANGE = "ts >= '2024-01-10 06:30:00' AND ts < '2024-01-12 18:15:00'"
EVENT_STATEMENTS = {
    "all": "SELECT * FROM events",
    "type": "SELECT * FROM events WHERE event_type = 'error'",
    "range": f"SELECT * FROM events WHERE {_IN_RANGE}",
    "range_and_type": f"SELECT * FROM events WHERE {_IN_RANGE} AND event_type = 'error'",
    "range_or_type": f"SELECT * FROM events WHERE {_IN_RANGE} OR event_type = 'error'",
    "nested": f"SELECT * FROM (SELECT * FROM events) WHERE {_IN_RANGE}",
    "union": f"SELECT * FROM events WHERE {_IN_RANGE} UNION ALL SELECT * FROM events",
}


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List declared tables with their partitioning, expiration, filter and clustering settings.

    Returns one row per table entry in each parseable dataset file. Missing settings are null.
    ``declarations`` greater than 1 indicates duplicate declarations that should be reviewed.
    """
    return declarations.list_tables(read_table(spark, data_dir, "dataset_files"))


def create_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the declared datasets and empty tables, and list their columns from the catalog.

    Returns one row per column, with its Spark type and nullability. Only a table's first
    declaration is used. Tables with a missing or invalid schema file are logged and skipped.
    """
    dataset_files = read_table(spark, data_dir, "dataset_files")
    schema_files = read_table(spark, data_dir, "schema_files")
    prefix = f"{_generate_run_name()}_"
    create_tables(
        dataset_files, schema_files, create_scratch_dir(spark, "catalog"), prefix
    )
    return declarations.list_columns(list_stored_tables(spark, prefix))


def partitioned_table_write(
    spark: SparkSession, data_dir: str, field: str = "log_date", unit: str = "month"
) -> DataFrame:
    """Write the joined reviews to a partitioned table and return per-partition statistics.

    Returns one row per non-empty ``unit`` (day, month or year) of ``field``, with its row count,
    positive count and date range. Rows with a null date are written to a separate partition.
    """
    pairs_df = read_pairs(spark, data_dir).select(*BASE_COLUMNS)
    table = _write(pairs_df, "reviews", TableLayout(field, unit))
    return (
        table.read()
        .groupBy(table.layout.partition_column)
        .agg(
            F.count("*").alias("row_count"),
            count_positives(),
            F.min(field).alias("first_day"),
            F.max(field).alias("last_day"),
        )
    )


def partition_expiry(
    spark: SparkSession, data_dir: str, lifetime_ms: int = YEAR_MS
) -> DataFrame:
    """Partition staged logs by month and expire partitions as of the latest ingest date.

    Returns one row per month, with row counts before and after expiration. A partition is dropped
    once ``lifetime_ms`` has elapsed since the end of its month.
    """
    logs_df = read_table(spark, data_dir, "staged_logs")
    table = _write(
        logs_df, "logs", TableLayout("ingest_date", "month", expiration_ms=lifetime_ms)
    )
    before_df = materialize(
        table.read()
        .groupBy("partition_month")
        .agg(F.count("*").alias("rows_before"), F.max("ingest_date").alias("last_day"))
    )
    as_of_date = before_df.agg(F.max("last_day")).first()[0]
    expired_partitions = (
        table.expire(datetime.combine(as_of_date, time.min)) if as_of_date else []
    )
    after_df = table.read().groupBy("partition_month").count()
    return before_df.join(after_df, "partition_month", "left").select(
        "partition_month",
        is_one_of("partition_month", expired_partitions).alias("expired"),
        "rows_before",
        F.zeroifnull("count").alias("rows_after"),
    )


def partition_range_read(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 3, 15),
    last_day: date = date(2022, 6, 14),
) -> DataFrame:
    """Partition staged logs by visit month, requiring a partition filter, and read a date range.

    Returns one row per staged log whose visit date is in the inclusive range. Partition pruning
    limits the scan to months that overlap the range.
    """
    logs_df = read_table(spark, data_dir, "staged_logs")
    layout = TableLayout("log_date", "month", require_partition_filter=True)
    table = _write(
        logs_df.withColumn("log_date", parse_date(F.col("log_date"))), "visits", layout
    )
    return table.read(first_day, last_day).drop("phone_number", layout.partition_column)


def clustered_table_write(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("location", "os")
) -> DataFrame:
    """Write the joined reviews clustered by ``columns`` and summarize each stored cluster.

    Returns one row per clustering key, with its row count, positive count and review ID range.
    Clustering lets a lookup by the first column skip most files.
    """
    pairs_df = read_pairs(spark, data_dir).select(*BASE_COLUMNS)
    return (
        _write(pairs_df, "reviews", TableLayout(clustering=tuple(columns)))
        .read()
        .groupBy(*columns)
        .agg(
            F.count("*").alias("row_count"),
            count_positives(),
            F.min("review_id").alias("min_review_id"),
            F.max("review_id").alias("max_review_id"),
        )
    )


def table_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition staged logs by year, migrate the table to a new declaration, and read it back.

    The migration drops ``phone_number``, adds ``ip_address``, partitions by month, clusters by
    location and sets a one-year retention. Returns the logs retained as of the latest ingest date.
    """
    logs_df = read_table(spark, data_dir, "staged_logs")
    date_schema = non_nullable_schema(ingest_date=DATE)
    base_schema = logs_df.drop("phone_number", "ingest_date").schema
    old_schema, new_schema = (
        StructType(
            [*base_schema, *nullable_schema(**{extra_column: STRING}), *date_schema]
        )
        for extra_column in ("phone_number", "ip_address")
    )
    table = _write(logs_df, "logs", TableLayout("ingest_date", "year"), old_schema)
    layout = TableLayout(
        "ingest_date", "month", expiration_ms=YEAR_MS, clustering=("location",)
    )
    as_of_date = table.read().agg(F.max("ingest_date")).first()[0] or date.min
    new_declaration = replace(table.declaration, schema=new_schema, layout=layout)
    table.migrate(new_declaration, now=datetime.combine(as_of_date, time.min))
    return spark.table(table.name).select(new_schema.names)


def _write(
    df: DataFrame, name: str, layout: TableLayout, schema: StructType | None = None
) -> DeclaredTable:
    spark = df.sparkSession
    namespace = _generate_run_name()
    scratch_dir = create_scratch_dir(spark, "catalog")
    create_namespace(spark, namespace, scratch_dir)
    declaration = TableDeclaration(
        files.join(scratch_dir, name), schema or df.schema, layout
    )
    table = DeclaredTable.create(spark, namespace, name, declaration)
    table.overwrite(df)
    return table


def _generate_run_name() -> str:
    return f"run_{uuid.uuid4().hex[:12]}"
