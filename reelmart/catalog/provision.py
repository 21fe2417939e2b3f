"""Provision declared datasets and tables in the Spark catalog, migrate them and detect drift."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from reelmart.catalog import declarations
from reelmart.catalog.layout import TableLayout
from reelmart.catalog.tables import (
    TableDeclaration,
    DeclaredTable,
    to_catalog_name,
    create_namespace,
    list_declared_tables,
)
from reelmart.operators.groups import top_per_group
from reelmart.sources import files

_TABLE_KEY = ["dataset_id", "table_id"]
_STORED_TABLES_SCHEMA = (
    "dataset_id string, table_id string, partition_type string, partition_field string, "
    "expiration_ms long, require_partition_filter boolean, clustering array<string>, "
    "columns array<struct<column_name string, data_type string, nullable boolean>>, problem string"
)

logger = logging.getLogger(__name__)


class ProvisioningFailure(NamedTuple):
    """A file, dataset or table whose declaration could not be applied, and the reason."""

    subject: str
    reason: str


def create_tables(
    dataset_files: DataFrame, schema_files: DataFrame, root: str, prefix: str = ""
) -> list[ProvisioningFailure]:
    """Create a namespace per dataset and an empty table per declaration, with data under ``root``.

    Existing objects are left unchanged. Failures are logged and returned without blocking other
    objects. Tables with an invalid schema are skipped. Tables with an invalid layout are created
    but reject writes until migrated. ``prefix`` is prepended to each namespace to isolate
    environments.
    """
    unreadable_df = declarations.find_unreadable_files(
        dataset_files.union(schema_files)
    )
    faults = [
        _log_failure(row.file_path, "not a JSON list")
        for row in unreadable_df.toLocalIterator()
    ]

    datasets_df = (
        declarations.parse_datasets(dataset_files)
        .dropna(subset="dataset_id")
        .drop("tables")
    )
    first_declarations_df = top_per_group(
        datasets_df, ["dataset_id"], ["file_path", "dataset_no"], 1
    )
    for row in first_declarations_df.toLocalIterator():
        properties = {
            key: row[key] for key in ("dataset_region", "friendly_name") if row[key]
        }
        namespace = prefix + row.dataset_id
        location = files.join(root, to_catalog_name(namespace))
        with _collect_failures(row.dataset_id, faults):
            create_namespace(
                datasets_df.sparkSession,
                namespace,
                location,
                row.description or "",
                properties,
            )
    tables_df = declarations.resolve_tables(dataset_files, schema_files)
    return faults + create_resolved_tables(tables_df, root, prefix)


def create_resolved_tables(
    tables_df: DataFrame, root: str, prefix: str = ""
) -> list[ProvisioningFailure]:
    """Create tables from rows in the ``declarations.resolve_tables`` output format."""
    spark, faults = tables_df.sparkSession, []
    for row in tables_df.toLocalIterator():
        namespace = prefix + row.dataset_id
        location = files.join(root, to_catalog_name(namespace))
        with _collect_failures(f"{row.dataset_id}.{row.table_id}", faults):
            declaration = _build_declaration(
                row, files.join(location, to_catalog_name(row.table_id))
            )
            create_namespace(spark, namespace, location)
            DeclaredTable.create(spark, namespace, row.table_id, declaration)
            declaration.layout.check(declaration.schema)
    return faults


def migrate_tables(
    tables_df: DataFrame, now: datetime, prefix: str = ""
) -> list[ProvisioningFailure]:
    """Apply resolved declarations to the existing tables; see ``DeclaredTable.migrate``.

    Missing or incompatible tables are left unchanged, and their failures are logged and returned.
    """
    faults = []
    for row in tables_df.filter(F.isnull("problem")).toLocalIterator():
        with _collect_failures(f"{row.dataset_id}.{row.table_id}", faults):
            table = DeclaredTable(
                tables_df.sparkSession, prefix + row.dataset_id, row.table_id
            )
            table.migrate(_build_declaration(row, table.declaration.folder), now)
    return faults


def list_stored_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """List existing catalog tables in the ``declarations.resolve_tables`` output format."""
    rows = [
        _describe_table(table)
        for table in list_declared_tables(spark)
        if "dataset_id" in (labels := table.declaration.labels)
        if table.namespace == prefix + labels["dataset_id"]
    ]
    return spark.createDataFrame(rows, _STORED_TABLES_SCHEMA)


def detect_drift(stored_df: DataFrame, declared_df: DataFrame) -> DataFrame:
    """Return one row per difference between ``list_stored_tables`` and resolved declarations.

    ``kind`` is ``table`` (missing on one side), ``column`` (missing or mismatched type), ``mode``
    (nullability) or ``setting``. Column order and descriptions are ignored.
    """
    actual = F.col("stored")
    expected = F.col("declared")
    attribute_dfs = [
        df.filter(F.isnull("problem")).select(
            *_TABLE_KEY, _comparable_attributes().alias(name)
        )
        for name, df in (("stored", stored_df), ("declared", declared_df))
    ]
    joined_df = attribute_dfs[0].join(attribute_dfs[1], _TABLE_KEY, "full")
    unmatched_df = joined_df.filter(actual.isNull() | expected.isNull()).select(
        *_TABLE_KEY,
        F.lit("table"),
        "table_id",
        *(F.when(side.isNotNull(), "present") for side in (actual, expected)),
    )
    value_pairs = F.map_zip_with(
        actual,
        expected,
        lambda _, old, new: F.struct(old.alias("stored"), new.alias("declared")),
    )
    comparison_df = joined_df.select(*_TABLE_KEY, F.explode(value_pairs)).select(
        *_TABLE_KEY, "key.*", "value.*"
    )
    has_drift = F.when(F.col("kind") == "mode", actual != expected).otherwise(
        ~actual.eqNullSafe(expected)
    )
    return comparison_df.filter(has_drift).union(unmatched_df)


def _comparable_attributes() -> Column:
    """Build a map of table attributes as strings for comparison, keyed by ``kind`` and ``name``."""

    def build_entry(kind: str, name: Column, value: Column) -> Column:
        key = F.struct(F.lit(kind).alias("kind"), name.alias("name"))
        return F.struct(
            key.alias("key"), F.nullif(value.cast("string"), F.lit("")).alias("value")
        )

    def build_column_entries(column: Column) -> Column:
        mode = F.when(column["nullable"], "nullable").otherwise("required")
        name = column["column_name"]
        return F.array(
            build_entry("column", name, column["data_type"]),
            build_entry("mode", name, mode),
        )

    is_partitioned = F.col("partition_type") != ""
    settings = {
        "partitionType": F.col("partition_type"),
        "partitionField": F.when(is_partitioned, F.col("partition_field")),
        "expirationMs": F.when(is_partitioned, F.col("expiration_ms")),
        "requirePartitionFilter": F.when(
            is_partitioned & F.col("require_partition_filter"), "true"
        ),
        "clustering": F.array_join("clustering", ","),
    }
    setting_entries = F.array(
        *(build_entry("setting", F.lit(name), settings[name]) for name in settings)
    )
    column_entries = F.flatten(F.transform("columns", build_column_entries))
    return F.map_from_entries(F.concat(column_entries, setting_entries))


def _log_failure(subject: str, reason: str) -> ProvisioningFailure:
    logger.warning("%s: %s", subject, reason)
    return ProvisioningFailure(subject, reason)


@contextmanager
def _collect_failures(
    subject: str, faults: list[ProvisioningFailure]
) -> Iterator[None]:
    try:
        yield
    except (ValueError, AnalysisException) as error:
        faults.append(_log_failure(subject, str(error)))


def _build_declaration(table: Row, location: str) -> TableDeclaration:
    """Build a resolved table's declaration, preserving the original spellings in its labels."""
    if table.problem:
        raise ValueError(table.problem)
    layout = TableLayout()
    # The partition field, expiration and filter requirement only apply to partitioned tables.
    if table.partition_type:
        unit = table.partition_type.lower()
        require_filter = bool(table.require_partition_filter)
        layout = TableLayout(
            table.partition_field or None, unit, table.expiration_ms, require_filter
        )

    # Spark column names are case-insensitive, so add a suffix to names that collide.
    used_names = {layout.partition_column}
    stored_names = {}
    fields = []
    for position, (name, data_type, nullable, description) in enumerate(
        table.columns, 1
    ):
        if name.lower() in used_names:
            stored_names[name] = f"{name}__{position}"
        used_names.add(name.lower())
        metadata = {"comment": description} if description else None
        spark_type = DataType.fromDDL(data_type)
        fields.append(
            StructField(stored_names.get(name, name), spark_type, nullable, metadata)
        )
    layout = replace(
        layout,
        partition_field=stored_names.get(
            layout.partition_field, layout.partition_field
        ),
        clustering=tuple(
            stored_names.get(name, name) for name in table.clustering or ()
        ),
    )
    labels = {key: table[key] for key in ("dataset_id", "partition_type")}
    return TableDeclaration(
        location, StructType(fields), layout, labels | {"stored_names": stored_names}
    )


def _describe_table(table: DeclaredTable) -> tuple:
    labels = table.declaration.labels
    layout = table.layout
    declared_names = {
        stored_name: name for name, stored_name in labels["stored_names"].items()
    }
    columns = [
        (
            declared_names.get(field.name, field.name),
            field.dataType.simpleString(),
            field.nullable,
        )
        for field in table.schema
    ]
    return (
        labels["dataset_id"],
        table.table,
        labels["partition_type"],
        declared_names.get(layout.partition_field, layout.partition_field),
        layout.expiration_ms,
        layout.require_partition_filter,
        [declared_names.get(name, name) for name in layout.clustering],
        columns,
        None,
    )
