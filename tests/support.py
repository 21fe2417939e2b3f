"""Helpers for building test input and comparing results."""

import csv
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.sources.schemas import INPUT_SCHEMAS
from reelmart.sources.stored import Manifest

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(root: str) -> Iterator[None]:
    """Fail writes to the table at `root` after data files are written but before publishing."""
    original_publish = Manifest.publish

    def fail_or_publish(
        manifest: Manifest, parts: dict, marks: dict | None = None
    ) -> None:
        if manifest.root == root and parts:
            raise SimulatedJobFailure
        original_publish(manifest, parts, marks)

    with mock.patch.object(Manifest, "publish", fail_or_publish):
        yield


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, where `schema` is an input table name or a DDL string."""
    resolved_schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        create_arrow_table(resolved_schema, rows), resolved_schema
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as hashable tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = _split_exact_and_float_values(collect_tuples(actual))
    expected_rows = _split_exact_and_float_values(expected)
    actual_counts, expected_counts = (
        Counter(exact for exact, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"
    for (exact, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert all(
            map(_is_close, actual_floats, expected_floats)
        ), f"{exact}: {actual_floats} != {expected_floats}"


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        actual.schema.simpleString() == expected_schema
    ), f"{actual.schema.simpleString()} != {expected_schema}"
    assert_rows_equal(actual, collect_tuples(expected))


def write_landing_csv(
    landing_dir: Path,
    ingest_date: date,
    rows: Iterable[Sequence],
    filename: str = "upload.csv",
) -> Path:
    """Write a CSV file to the landing partition for `ingest_date`. The first row is the header."""
    path = landing_dir / f"ingest_date={ingest_date}" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return path


def build_log_xml(
    log_date: str = "01-15-2023",
    device: str = "Mobile",
    location: str = "Oslo",
    os_name: str = "Linux",
) -> str:
    elements = f"<logDate>{log_date}</logDate><device>{device}</device><location>{location}</location>"
    return f"<reviewlog><log>{elements}<os>{os_name}</os></log></reviewlog>"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _split_exact_and_float_values(
    rows: Iterable[Sequence],
) -> list[tuple[str, list[float]]]:
    return sorted(
        (
            repr([float if isinstance(value, float) else value for value in row]),
            [value for value in row if isinstance(value, float)],
        )
        for row in rows
    )


def _is_close(found: float, wanted: float) -> bool:
    return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
