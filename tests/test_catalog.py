"""Tests for creating, writing, expiring and migrating declared catalog tables."""

import json
import uuid
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.catalog import declarations, provision
from reelmart.catalog.layout import TableLayout
from reelmart.catalog.provision import create_tables
from reelmart.catalog.tables import (
    TableDeclaration,
    DeclaredTable,
    PartitionFilterRequired,
    list_declared_tables,
)
from reelmart.sources import files
from reelmart.sources.tables import read_table
from tests.support import SimulatedJobFailure, assert_rows_equal, create_df

DAY_MS = 86_400_000
DAYS = [date(2021, 12, 31), date(2022, 1, 1), date(2022, 1, 31), date(2022, 2, 1), None]


@pytest.fixture
def write(spark, tmp_path):
    def write_table(df, layout):
        name = f"table_{uuid.uuid4().hex}"
        declaration = TableDeclaration(str(tmp_path), df.schema, layout)
        DeclaredTable.create(spark, "default", name, declaration).overwrite(df)
        return DeclaredTable(spark, "default", name)

    return write_table


@pytest.fixture
def days(spark):
    return create_df(spark, "day date", zip(DAYS))


def test_create_tables_applies_layouts_and_reports_errors(spark, awkward_dir, tmp_path):
    def provision_tables():
        names = "dataset_files", "schema_files"
        declaration_dfs = (read_table(spark, awkward_dir, name) for name in names)
        return dict(create_tables(*declaration_dfs, str(tmp_path), prefix="made_"))

    errors = provision_tables()
    assert errors["mart.lost"] == "the schema file is missing"
    assert errors["mart.exotic"] == "a column type is not supported"
    assert errors["trailing"] == "not a JSON list"
    assert [table.name for table in spark.catalog.listTables("made_mart")] == ["visits"]
    assert DeclaredTable(spark, "made_desk", "tags").layout == TableLayout(
        clustering=("id", "day")
    )

    visits = DeclaredTable(spark, "made_mart", "visits")
    assert visits.layout == TableLayout("day", "month", expiration_ms=10**10)
    schema_ddl = "id bigint NOT NULL, day date, `all tags` array<string>"
    expected_schema = StructType.fromDDL(schema_ddl)
    expected_schema["id"].metadata = {"comment": "it's \\ ${the} key"}
    assert visits.schema == expected_schema
    assert_rows_equal(visits.read(), [])

    visits.overwrite(create_df(spark, schema_ddl, [(1, DAYS[0], ["a"])]))
    assert provision_tables() == errors
    assert spark.table("made_mart.visits").count() == 1


def test_create_tables_handles_unsafe_names_and_isolates_layout_errors(spark, tmp_path):
    tables = [
        {"tableId": "../outside", "tableSchemaPath": "schemas/a b.json"},
        {
            "tableId": "unknown_column",
            "tableSchemaPath": "schemas/a b.json",
            "clustering": ["x"],
        },
        {"tableId": "sound", "tableSchemaPath": "schemas/a b.json"},
        {"tableId": "SOUND", "tableSchemaPath": "schemas/a b.json"},
    ]
    (tmp_path / "schemas").mkdir()
    (tmp_path / "schemas" / "a b.json").write_text(
        '[{"name": "id", "type": "INTEGER"}]'
    )
    dataset = {
        "datasetId": "partly",
        "datasetDescription": "it's \\ ${env:HOME}",
        "tables": tables,
    }
    (tmp_path / "datasets.json").write_text(json.dumps([dataset]))
    declaration_dfs = (
        declarations.read_json_files(spark, str(tmp_path), pattern)
        for pattern in ("*.json", "schemas")
    )
    errors = dict(create_tables(*declaration_dfs, str(tmp_path / "tables")))
    assert set(errors) == {"partly.unknown_column"}
    created = {table.table: table for table in list_declared_tables(spark, "partly")}
    assert set(created) == {table["tableId"] for table in tables}
    assert [path.name for path in (tmp_path / "tables").iterdir()] == ["partly"]
    created["sound"].overwrite(spark.range(1))
    assert [created[name].read().count() for name in ("sound", "SOUND")] == [1, 0]
    with pytest.raises(ValueError, match="unknown columns"):
        created["unknown_column"].overwrite(spark.range(1))
    assert (
        spark.catalog.getDatabase("partly").description == dataset["datasetDescription"]
    )


@pytest.mark.parametrize(
    ("unit", "partitions"), [("day", 5), ("month", 4), ("year", 3)]
)
def test_overwrite_replaces_all_partitions(write, days, unit, partitions):
    table = write(days, TableLayout("day", unit))
    assert len(table.partitions()) == partitions
    assert_rows_equal(table.read().select("day"), zip(DAYS))
    table.overwrite(days.filter("day = '2022-01-01'"))
    assert table.partitions() == [date(2022, 1, 1)]
    assert_rows_equal(table.read().select("day"), [(date(2022, 1, 1),)])


def test_required_partition_filter_is_enforced_and_prunes_partitions(
    write, days, tmp_path
):
    table = write(days, TableLayout("day", "month", require_partition_filter=True))
    with pytest.raises(PartitionFilterRequired):
        table.read()
    [pruned_file] = tmp_path.glob("*/partition_month=2021-12-01/*.parquet")
    pruned_file.write_text("deliberately damaged, so that opening it would fail")
    assert_rows_equal(
        table.read(date(2022, 1, 2), date(2022, 2, 1)).select("day"), zip(DAYS[2:4])
    )


def test_partition_ttl_is_measured_from_partition_end(write, days):
    table = write(days, TableLayout("day", "month", expiration_ms=10 * DAY_MS))
    assert table.expire(datetime(2022, 2, 10, 23, 59)) == [date(2021, 12, 1)]
    assert table.expire(datetime(2022, 2, 11)) == [date(2022, 1, 1)]
    assert table.expire(datetime(2022, 2, 11)) == []
    assert_rows_equal(table.read().select("day"), zip(DAYS[3:]))


@pytest.mark.parametrize("same_run", [True, False])
def test_expired_rows_are_not_restored_by_partition_recovery_or_append(
    spark, write, days, tmp_path, monkeypatch, same_run
):
    table = write(
        days.filter("day IS NULL"), TableLayout("day", "month", expiration_ms=DAY_MS)
    )
    table.append(days.dropna())
    (tmp_path / "notes.txt").write_text("not the table's")
    if not same_run:
        monkeypatch.setattr(files, "_OWN_NAMES", set())
    table.expire(datetime(2022, 1, 2))
    orphan_dirs = [
        f"file:{path}" for path in tmp_path.glob("*/partition_month=2021-12-01")
    ]
    assert table.unused_folders() == orphan_dirs and len(orphan_dirs) == (not same_run)

    spark.catalog.recoverPartitions(table.storage)
    assert_rows_equal(table.read().select("day"), zip(DAYS[1:]))
    table.append(days)
    assert_rows_equal(spark.table(table.name).select("day"), zip(DAYS[1:] + DAYS))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "statement", ["CREATE TABLE", "ALTER TABLE", "ALTER VIEW", "DROP TABLE"]
)
def test_interrupted_overwrite_is_atomic(spark, write, days, monkeypatch, statement):
    table = write(days, TableLayout("day", "month"))
    original_sql = spark.sql

    def fail_on_statement(query):
        if query.startswith(statement):
            raise SimulatedJobFailure
        return original_sql(query)

    monkeypatch.setattr(spark, "sql", fail_on_statement)
    with pytest.raises(SimulatedJobFailure):
        table.overwrite(days.filter("day < '2022-01-01'"))
    expected = DAYS[:1] if statement == "DROP TABLE" else DAYS
    assert_rows_equal(spark.table(table.name).select("day"), zip(expected))


def test_migration_matches_columns_by_name_and_rejects_incompatible_schemas(
    spark, write, tmp_path
):
    df = create_df(
        spark,
        "day date, a string, b string",
        [(DAYS[0], "x", "x"), (DAYS[3], "7", "x")],
    )
    table = write(df, TableLayout("day", "year"))
    now = datetime(2022, 2, 1)

    def build_declaration(schema_ddl):
        layout = TableLayout("day", "month", expiration_ms=DAY_MS, clustering=("a",))
        return replace(
            table.declaration, schema=StructType.fromDDL(schema_ddl), layout=layout
        )

    for incompatible_ddl in (
        "day date, a string, c int not null",
        "day date, a string, b int",
    ):
        with pytest.raises(ValueError, match="do not meet"):
            table.migrate(build_declaration(incompatible_ddl), now)
    assert spark.table(table.name).count() == 2

    new_declaration = build_declaration("c string, a int, day date not null")
    assert table.migrate(new_declaration, now)
    assert_rows_equal(spark.table(table.name), [(None, 7, DAYS[3], DAYS[3])])
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
    assert not DeclaredTable(spark, "default", table.table).migrate(
        new_declaration, now
    )


def test_drift_reports_missing_tables_changed_columns_and_settings_until_migrated(
    spark, tmp_path
):
    def build_declaration_dfs(columns, *tables):
        dataset = {
            "datasetId": "d",
            "tables": [{"tableSchemaPath": "s"} | spec for spec in tables],
        }
        bodies = {"dataset_files": [dataset], "schema_files": columns}
        return [
            create_df(spark, name, [("s", json.dumps(body))])
            for name, body in bodies.items()
        ]

    def get_drift(declared_df):
        stored_tables = provision.list_stored_tables(spark, "drift_")
        return provision.detect_drift(stored_tables, declared_df).drop("dataset_id")

    day_field = {"name": "day", "type": "DATE"}
    id_field = {"name": "id", "type": "INTEGER"}
    initial_dfs = build_declaration_dfs(
        [day_field, id_field], {"tableId": "kept"}, {"tableId": "old"}
    )
    create_tables(*initial_dfs, str(tmp_path), "drift_")
    assert_rows_equal(get_drift(declarations.resolve_tables(*initial_dfs)), [])

    updated_spec = {
        "tableId": "kept",
        "partitionType": "DAY",
        "requirePartitionFilter": False,
    }
    updated_df = declarations.resolve_tables(
        *build_declaration_dfs(
            [day_field | {"mode": "REQUIRED", "description": "new"}],
            updated_spec,
            {"tableId": "new"},
        )
    )
    unmatched_tables = [
        ("old", "table", "old", "present", None),
        ("new", "table", "new", None, "present"),
    ]
    expected_changes = [
        ("kept", "column", "id", "bigint", None),
        ("kept", "mode", "day", "nullable", "required"),
        ("kept", "setting", "partitionType", None, "DAY"),
    ]
    assert_rows_equal(get_drift(updated_df), unmatched_tables + expected_changes)
    [missing_table_error] = provision.migrate_tables(
        updated_df, datetime(2022, 1, 1), "drift_"
    )
    assert missing_table_error.subject == "d.new"
    assert_rows_equal(get_drift(updated_df), unmatched_tables)


def test_clustering_enables_file_skipping_and_splits_skewed_key(spark, write, tmp_path):
    skewed_key = F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") % 1_000)
    write(
        spark.range(20_000).select(skewed_key.alias("place"), "id"),
        TableLayout(clustering=("place",)),
    )
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.glob("*/*.parquet")
    ]
    column_stats = [group.column(0).statistics for group in row_groups]
    assert len(row_groups) == 8
    assert sum(stats.min <= 101 <= stats.max for stats in column_stats) == 1
    assert max(group.num_rows for group in row_groups) < 5_000
