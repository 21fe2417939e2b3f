"""Catalog tables that store their partitioning, expiration, filter and clustering settings.

Readers access a table through a view, backed by an external table in a companion namespace that
holds the data and the declaration. An overwrite or migration creates a new backing table and then
repoints the view atomically, so an interrupted job leaves either the old or the new table intact.

Partitions are stored outside the table location, so neither a table repair nor a late-arriving row
can restore a dropped partition. Its files are deleted immediately if this run wrote them. Files
from earlier runs are left to the storage owner; ``DeclaredTable.unused_folders`` lists them.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from typing import Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelmart.catalog.layout import TableLayout
from reelmart.operators.scratch import cached
from reelmart.sources import files
from reelmart.sources.schemas import conform_to_schema, quote_name, quote_sql_string

_UNGUARDED_READ_MESSAGE = (
    "this table requires a partition filter; read it with guarded_sql"
)
_DECLARATION_PROPERTY = "reelmart.declaration"
_STORE_SUFFIX = "__store"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionFilterRequired(ValueError):
    """Raised when a table that requires a partition filter is read without one."""


@dataclass(frozen=True)
class TableDeclaration:
    """A table's schema, layout, dedicated data ``folder`` and arbitrary ``labels``."""

    folder: str
    schema: StructType
    layout: TableLayout = TableLayout()
    labels: Mapping[str, object] = field(default_factory=dict)


def to_catalog_name(declared_name: str) -> str:
    """Return a valid catalog identifier. Names that differ, even only in case, stay distinct."""
    if re.fullmatch("[a-z0-9]+(_[a-z0-9]+)*", declared_name):
        return declared_name
    slug = re.sub("[^a-z0-9]+", "_", declared_name.lower())
    return f"{slug}__{hashlib.sha256(declared_name.encode()).hexdigest()[:12]}".lstrip(
        "_"
    )


def create_namespace(
    spark: SparkSession,
    name: str,
    folder: str,
    comment: str = "",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a namespace if it does not exist."""
    properties_sql = ", ".join(
        f"{quote_sql_string(key)} = {quote_sql_string(value)}"
        for key, value in (properties or {}).items()
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_name(to_catalog_name(name))} "
        f"COMMENT {quote_sql_string(comment)} LOCATION {quote_sql_string(folder)}"
        + (f" WITH PROPERTIES ({properties_sql})" if properties_sql else "")
    )


class DeclaredTable:
    """A table created by ``DeclaredTable.create``, opened by its declared namespace and name."""

    def __init__(self, spark: SparkSession, namespace: str, table: str):
        self.spark = spark
        self.namespace = namespace
        self.table = table
        self.name = _view_name(namespace, table)
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        storage_match = re.search(
            rf"`\w+{_STORE_SUFFIX}`\.`\w+`", metadata.get("view_text", "")
        )
        if not storage_match:
            raise ValueError(f"{self.name} was not created as a declared table")
        self.storage = storage_match[0]
        self.declaration = _load_declaration(spark, self.storage)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        namespace: str,
        table: str,
        declaration: TableDeclaration,
    ) -> Self:
        """Create an empty table if it does not exist. An invalid layout only fails on write."""
        name = _view_name(namespace, table)
        if not spark.catalog.tableExists(name):
            load_dir = files.join(
                declaration.folder, files.generate_owned_dir_name("load")
            )
            storage = _create_storage(spark, namespace, table, declaration, load_dir)
            query = _view_query(storage, declaration)
            properties_sql = _property_clause([namespace, table])
            spark.sql(f"CREATE VIEW IF NOT EXISTS {name} {properties_sql} AS {query}")
        return cls(spark, namespace, table)

    @property
    def schema(self) -> StructType:
        return self.declaration.schema

    @property
    def layout(self) -> TableLayout:
        return self.declaration.layout

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the rows in an inclusive date range, pruning all other partitions."""
        df = self.spark.table(self.storage)
        layout = self.layout
        if first_day is None and last_day is None:
            if layout.require_partition_filter:
                raise PartitionFilterRequired(
                    f"{self.name} can only be read with a date range"
                )
            return df
        if not layout.partition_column:
            raise ValueError(f"{self.name} is not partitioned by date")
        lower = f"DATE '{first_day or date.min}'"
        upper = f"DATE '{last_day or date.max}'"
        column = layout.partition_column
        df = df.filter(
            f"{column} >= {layout.partition_of(lower)} AND date({column}) <= {upper}"
        )
        if layout.partition_field:
            date_expr = f"date({quote_name(layout.partition_field)})"
            return df.filter(f"{date_expr} BETWEEN {lower} AND {upper}")
        return df

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table atomically. Readers see the old rows until the write completes."""
        self._switch_to(_with_partition_column(df, self.declaration), self.declaration)

    def append(self, df: DataFrame) -> None:
        """Append rows, such as a daily batch. Unlike ``overwrite``, this is not idempotent."""
        column = self.layout.partition_column
        with cached(_with_partition_column(df, self.declaration)) as conformed_df:
            if column:
                # Collects only one value per partition, regardless of the row count.
                value_col = F.coalesce(
                    F.col(column).cast("string"), F.lit(_NULL_PARTITION)
                )
                values = conformed_df.select(value_col).distinct().collect()
                required = {
                    f"{column}={value}".replace(":", "%3A") for (value,) in values
                }
                load_dir = files.join(
                    self.declaration.folder, files.generate_owned_dir_name("load")
                )
                new_dirs = [
                    files.join(load_dir, name)
                    for name in required - {*self._partition_names()}
                ]
                _add_partitions(self.spark, self.storage, new_dirs)
            _repartition_for_write(conformed_df, self.layout).write.insertInto(
                self.storage
            )

    def migrate(self, declaration: TableDeclaration, now: datetime) -> bool:
        """Migrate the stored data to a declaration and return whether the declaration changed.

        Columns are matched by name, new columns are null, and rows in partitions expired as of
        ``now`` are dropped. Raises ``ValueError``, leaving the table unchanged, if a retained row
        has a value that cannot be cast to its new type or a null in a required column.
        """
        if declaration == self.declaration:
            return False
        layout = declaration.layout
        stored_df = self.spark.table(self.storage)
        layout.check(declaration.schema)
        new_columns = [
            name for name in declaration.schema.names if name not in self.schema.names
        ]
        df = stored_df.withColumns(dict.fromkeys(new_columns, F.lit(None)))
        load_time = self.layout.partition_column or "localtimestamp()"
        if cutoff := layout.first_kept(now):
            time_expr = (
                quote_name(layout.partition_field)
                if layout.partition_field
                else load_time
            )
            is_expired = F.expr(
                f"try_cast({time_expr} AS timestamp_ntz) < TIMESTAMP_NTZ '{cutoff}'"
            )
            df = df.filter(~is_expired.eqNullSafe(True))
        _validate_rows(df, declaration.schema)
        self._switch_to(_with_partition_column(df, declaration, load_time), declaration)
        return True

    def partitions(self) -> list[date | datetime | None]:
        """Return the start date or time of each partition, or ``None`` for the null partition."""
        return [self._start_of(name) for name in self._partition_names()]

    def expire(self, now: datetime) -> list[date | datetime]:
        """Drop partitions that ended at least one retention period ago and return their starts."""
        cutoff = self.layout.first_kept(now)
        starts = {
            name: self._start_of(name) for name in self._partition_names() if cutoff
        }
        expired = {
            name: start for name, start in starts.items() if start and start < cutoff
        }
        if expired:
            specs = ", ".join(map(_partition_spec, expired))
            self.spark.sql(f"ALTER TABLE {self.storage} DROP IF EXISTS {specs}")
            entries = self._folders("load-*", "*")
            files.remove_owned_dirs(
                self.spark, [entry.path for entry in entries if entry.name in expired]
            )
        return list(expired.values())

    def unused_folders(self) -> list[str]:
        """List folders of superseded loads and expired partitions. Do not call during a write."""
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.storage} AS JSON"
        ).first()[0]
        used = {json.loads(metadata_json)["location"].rstrip("/").rpartition("/")[2]}
        for path in self.spark.table(self.storage).inputFiles():
            load_dir, partition = unquote(path).split("/")[-3:-1]
            used |= {load_dir, f"{load_dir}/{partition}"}
        unused = []
        for load_dir in self._folders("load-*"):
            if load_dir.name not in used:
                unused.append(load_dir.path)
            elif self.layout.partition_column:
                entries = files.list_entries(self.spark, load_dir.path)
                unused += [
                    entry.path
                    for entry in entries
                    if f"{load_dir.name}/{entry.name}" not in used
                ]
        return unused

    def _switch_to(self, df: DataFrame, declaration: TableDeclaration) -> None:
        spark = self.spark
        column = declaration.layout.partition_column
        old_load_dirs = [entry.path for entry in self._folders("load-*")]
        load_dir = files.join(declaration.folder, files.generate_owned_dir_name("load"))
        _repartition_for_write(df, declaration.layout).write.parquet(
            load_dir, partitionBy=column
        )
        storage = _create_storage(
            spark, self.namespace, self.table, declaration, load_dir
        )
        spark.sql(f"ALTER VIEW {self.name} AS {_view_query(storage, declaration)}")
        spark.sql(f"DROP TABLE {self.storage}")
        self.storage, self.declaration = storage, declaration
        files.remove_owned_dirs(spark, old_load_dirs)

    def _folders(self, *patterns: str) -> list[files.FileEntry]:
        return files.list_matches(
            self.spark, files.join(self.declaration.folder, *patterns)
        )

    def _partition_names(self) -> list[str]:
        if not self.layout.partition_column:
            return []
        return [
            name
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.storage}").collect()
        ]

    def _start_of(self, partition_name: str) -> date | datetime | None:
        value = unquote(partition_name.partition("=")[2])
        value_type = datetime if self.layout.partition_unit == "hour" else date
        return None if value == _NULL_PARTITION else value_type.fromisoformat(value)


def list_declared_tables(
    spark: SparkSession, namespace: str | None = None
) -> list[DeclaredTable]:
    """List the declared tables in a namespace, or in all namespaces if none is given."""
    pattern = quote_sql_string(
        (to_catalog_name(namespace) if namespace else "*") + _STORE_SUFFIX
    )
    tables = []
    for (storage_namespace,) in spark.sql(f"SHOW NAMESPACES LIKE {pattern}").collect():
        view_namespace = quote_name(
            storage_namespace.strip("`").removesuffix(_STORE_SUFFIX)
        )
        for _, view, is_temporary in spark.sql(
            f"SHOW VIEWS IN {view_namespace}"
        ).collect():
            if not is_temporary and (
                names := _read_property(spark, f"{view_namespace}.{quote_name(view)}")
            ):
                tables.append(DeclaredTable(spark, *names))
    return tables


def _view_name(namespace: str, table: str) -> str:
    return (
        f"{quote_name(to_catalog_name(namespace))}.{quote_name(to_catalog_name(table))}"
    )


def _view_query(storage: str, declaration: TableDeclaration) -> str:
    """Build the view query, which selects all rows from the backing table.

    If a partition filter is required, it raises instead, as a view cannot see the reader's filters.
    """
    if not declaration.layout.require_partition_filter:
        return f"SELECT * FROM {storage}"
    return f"SELECT * FROM {storage} WHERE boolean(raise_error({quote_sql_string(_UNGUARDED_READ_MESSAGE)}))"


def _property_clause(value: object) -> str:
    """Build a TBLPROPERTIES clause that stores the value as JSON.

    The JSON is hex-encoded because Spark redacts properties containing words like "token".
    """
    return f"TBLPROPERTIES ({quote_sql_string(_DECLARATION_PROPERTY)} = '{json.dumps(value).encode().hex()}')"


def _read_property(spark: SparkSession, name: str) -> object:
    encoded = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _DECLARATION_PROPERTY
    )
    return encoded and json.loads(bytes.fromhex(encoded))


def _load_declaration(spark: SparkSession, storage: str) -> TableDeclaration:
    metadata = _read_property(spark, storage)
    layout = TableLayout(**metadata["layout"])
    columns = [
        StructField(
            col.name, col.dataType, col.name not in metadata["required"], col.metadata
        )
        for col in spark.table(storage).schema
        if col.name != layout.partition_column
    ]
    layout = replace(layout, clustering=tuple(layout.clustering))
    return TableDeclaration(
        metadata["folder"], StructType(columns), layout, metadata["labels"]
    )


def _create_storage(
    spark: SparkSession,
    namespace: str,
    table: str,
    declaration: TableDeclaration,
    load_dir: str,
) -> str:
    """Create an external table over the files in ``load_dir``, if any, and return its name."""
    layout = declaration.layout
    storage_namespace = quote_name(to_catalog_name(namespace) + _STORE_SUFFIX)
    storage = f"{storage_namespace}.{quote_name(f'{to_catalog_name(table)}_{uuid.uuid4().hex[:12]}')}"
    # Parquet tables do not support NOT NULL, so store the required columns alongside the layout.
    required = [column.name for column in declaration.schema if not column.nullable]
    metadata = {
        "folder": declaration.folder,
        "required": required,
        "layout": asdict(layout),
    }
    metadata["labels"] = declaration.labels
    table_ddl = f"({', '.join(map(_column_clause, declaration.schema))}) USING parquet"
    location = (
        files.join(declaration.folder, "root") if layout.partition_column else load_dir
    )
    if layout.partition_column:
        table_ddl += (
            f" PARTITIONED BY ({layout.partition_column} {layout.partition_type})"
        )
    files.make_dirs(spark, location)
    namespace_location = quote_sql_string(files.join(declaration.folder, "namespace"))
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {storage_namespace} LOCATION {namespace_location}"
    )
    spark.sql(
        f"CREATE TABLE {storage} {table_ddl} LOCATION {quote_sql_string(location)} "
        + _property_clause(metadata)
    )
    if layout.partition_column:
        _add_partitions(
            spark,
            storage,
            [entry.path for entry in files.list_entries(spark, load_dir)],
        )
    return storage


def _column_clause(column: StructField) -> str:
    clause = f"{quote_name(column.name)} {column.dataType.simpleString()}"
    comment = column.metadata.get("comment")
    return f"{clause} COMMENT {quote_sql_string(comment)}" if comment else clause


def _partition_spec(folder: str) -> str:
    column, _, value = unquote(folder.rpartition("/")[2]).partition("=")
    return f"PARTITION ({column} = {'NULL' if value == _NULL_PARTITION else quote_sql_string(value)})"


def _add_partitions(
    spark: SparkSession, storage: str, partition_dirs: Collection[str]
) -> None:
    """Register directories named ``column=value`` as new partitions."""
    specs = " ".join(
        f"{_partition_spec(path)} LOCATION {quote_sql_string(path)}"
        for path in partition_dirs
    )
    if specs:
        spark.sql(f"ALTER TABLE {storage} ADD {specs}")


def _validate_rows(df: DataFrame, schema: StructType) -> None:
    def has_invalid_values(column: StructField) -> Column:
        value = F.col(quote_name(column.name))
        cast_is_null = value.try_cast(column.dataType).isNull()
        return F.bool_or(
            cast_is_null & value.isNotNull() if column.nullable else cast_is_null
        )

    try:
        flags = df.agg(*map(has_invalid_values, schema)).first()
    except AnalysisException as error:
        raise ValueError(
            f"a stored column cannot take its declared type: {error}"
        ) from error
    if invalid_columns := [
        name for name, is_invalid in zip(schema.names, flags, strict=True) if is_invalid
    ]:
        raise ValueError(
            f"stored rows do not meet the declaration of {invalid_columns}"
        )


def _with_partition_column(
    df: DataFrame, declaration: TableDeclaration, load_time: str = "localtimestamp()"
) -> DataFrame:
    """Conform ``df`` to the declared schema and append the partition column, if any."""
    layout = declaration.layout
    schema = declaration.schema
    layout.check(schema)
    if not layout.partition_column:
        return conform_to_schema(df, schema)
    time_expr = (
        quote_name(layout.partition_field) if layout.partition_field else load_time
    )
    with_partition_df = df.withColumn(
        layout.partition_column, F.expr(layout.partition_of(time_expr))
    )
    return conform_to_schema(
        with_partition_df,
        StructType([*schema, with_partition_df.schema[layout.partition_column]]),
    )


def _repartition_for_write(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Repartition ``df`` so that each task writes a small number of evenly sized files."""
    partition_cols = [layout.partition_column] if layout.partition_column else []
    if not layout.clustering:
        return df.hint("rebalance", *partition_cols)
    # Each file covers a narrow range of the clustering columns, so its statistics enable data
    # skipping. The hash tie-breaker lets a skewed key be split across several tasks.
    sort_cols = [*partition_cols, *map(quote_name, layout.clustering)]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie_breaker = F.xxhash64(*map(quote_name, df.columns))
    return df.repartitionByRange(
        num_partitions, *sort_cols, tie_breaker
    ).sortWithinPartitions(*sort_cols)
