"""Data quality checks that validate warehouse tables against their declared schemas."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.groups import union_all
from reelmart.plans.star import TABLE_SCHEMAS, DIMENSIONS, FACT_DIMENSIONS, FACT_TABLE
from reelmart.sources.schemas import BOOLEAN, INT, LONG, STRING, nullable_schema

AUDIT_REPORT_SCHEMA = nullable_schema(
    table_name=STRING,
    column_name=STRING,
    column_no=INT,
    data_type=STRING,
    required=BOOLEAN,
    row_count=LONG,
    null_count=LONG,
    distinct_count=LONG,
    orphans=LONG,
)

_FOREIGN_KEYS = [dimension.fact_key for dimension in FACT_DIMENSIONS]


class WarehouseError(Exception):
    """Raised when warehouse tables fail schema or integrity checks."""


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per declared column with its null, distinct and orphaned key counts.

    Raises ``WarehouseError`` on a schema mismatch, a null in a required column, a null or duplicate
    primary key, or a foreign key that is missing from its dimension.
    """
    _raise_on_errors(_find_schema_errors(tables))
    report = _audit_columns(
        tables, {table: schema.names for table, schema in TABLE_SCHEMAS.items()}
    )
    return tables[FACT_TABLE].sparkSession.createDataFrame(
        pa.Table.from_pylist(report), AUDIT_REPORT_SCHEMA
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``WarehouseError`` unless every foreign key matches exactly one dimension row.

    Unlike the full audit, this shuffles only distinct keys, so it is cheap enough for every load.
    """
    primary_keys = {dimension.table: [dimension.key] for dimension in DIMENSIONS}
    _audit_columns(tables, {FACT_TABLE: _FOREIGN_KEYS} | primary_keys)


def _audit_columns(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Build audit records for the given columns of each table, raising if any check fails."""
    stats_rows = _compute_column_stats(tables, columns).collect()
    column_stats = {
        (row.table_name, row.column_name): row.asDict() for row in stats_rows
    }
    report = []
    for table, names in columns.items():
        schema = TABLE_SCHEMAS[table]
        for name in names:
            record = dict.fromkeys(AUDIT_REPORT_SCHEMA.names, 0) | column_stats.get(
                (table, name), {}
            )
            record.update(
                table_name=table,
                column_name=name,
                column_no=schema.names.index(name) + 1,
                data_type=schema[name].dataType.simpleString(),
                required=not schema[name].nullable,
            )
            if table != FACT_TABLE or name not in _FOREIGN_KEYS:
                record["orphans"] = None
            report.append(record)
    _raise_on_errors(error for record in report for error in _find_value_errors(record))
    return report


def _compute_column_stats(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute per-column statistics with a single scan of the fact table.

    Dimension keys are unioned with the fact table's foreign key values but excluded from row
    counts. A value with no dimension key in its group is an orphan, so no join is needed.
    """

    def unpivot(
        df: DataFrame, table: str, source_cols: Mapping[str, str], is_key: bool
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', string({source})" for name, source in source_cols.items()
        )
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(source_cols)}, {stack_args}) AS (column_name, value)",
            f"{is_key} AS is_key",
        )

    value_dfs = [
        unpivot(tables[table], table, {name: name for name in names}, is_key=False)
        for table, names in columns.items()
    ]
    key_dfs = [
        unpivot(tables[dim.table], FACT_TABLE, {dim.fact_key: dim.key}, is_key=True)
        for dim in FACT_DIMENSIONS
    ]
    row_count = F.col("rows")
    return (
        union_all(value_dfs + key_dfs)
        .groupBy("table_name", "column_name", "value")
        .agg(
            F.count_if(~F.col("is_key")).alias("rows"),
            F.bool_or("is_key").alias("matched"),
        )
        .filter(row_count > 0)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("value"), row_count).otherwise(0)).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.sum(F.when(F.col("matched"), 0).otherwise(row_count)).alias("orphans"),
        )
    )


def _find_schema_errors(tables: Mapping[str, DataFrame]) -> Iterator[str]:
    for name, schema in TABLE_SCHEMAS.items():
        if name not in tables:
            yield f"{name} is missing"
        elif (
            actual_schema := tables[name].schema.simpleString()
        ) != schema.simpleString():
            yield f"{name} is stored as {actual_schema} but declared as {schema.simpleString()}"


def _find_value_errors(record: dict) -> Iterator[str]:
    column = f"{record['table_name']}.{record['column_name']}"
    if record["required"] and record["null_count"]:
        yield f"{column} is required but null in {record['null_count']} rows"
    if record["column_no"] == 1 and record["distinct_count"] != record["row_count"]:
        yield f"{column} has null or repeated ids"
    if record["orphans"]:
        yield f"{column} matches no dimension row in {record['orphans']} rows"


def _raise_on_errors(errors: Iterable[str]) -> None:
    if message := "; ".join(errors):
        raise WarehouseError(message)
