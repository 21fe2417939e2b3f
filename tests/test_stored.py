"""Tests that stored tables commit writes atomically."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelmart.sources import stored
from reelmart.sources.schemas import LONG, STRING, nullable_schema, non_nullable_schema
from reelmart.sources.stored import StoredTable, read_folder
from tests.support import assert_rows_equal, create_df

SCHEMA = nullable_schema(key=LONG, value=STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "key long, value string", values)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens the table on each call, simulating a separate job."""
    return lambda schema=SCHEMA: StoredTable(
        spark, str(tmp_path), schema, F.col("key") % 2
    )


def test_append_adds_rows_and_replace_overwrites_only_specified_partitions(table, rows):
    assert_rows_equal(table().read(), [])
    table().append(rows((1, "a"), (2, "b")))
    table().append(rows((1, "a")), {"source": "done"})
    snapshot_df = table().read()
    table().replace(rows((4, "c")), parts=["0"])
    assert_rows_equal(table().read(), [(1, "a"), (1, "a"), (4, "c")])
    assert_rows_equal(snapshot_df, [(1, "a"), (1, "a"), (2, "b")])
    assert table().marks == {"source": "done"}


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table().append(rows((1, "a"), (2, "b"), (3, "c"), (5, "d"), (None, "e")))
    unaffected_files = table().read(["0"]).inputFiles()
    changes = [(1, "new"), (3, None), (7, "new"), (None, "new")]
    table().upsert(rows(*changes), ["key"])
    assert_rows_equal(table().read(), [*changes, (2, "b"), (5, "d")])
    assert table().read(["0"]).inputFiles() == unaffected_files


def test_null_in_required_column_fails_write_and_leaves_table_unchanged(table, rows):
    table().append(rows((1, "a")))
    with pytest.raises(Exception, match="required column value is null"):
        table(non_nullable_schema(key=LONG, value=STRING)).replace(
            rows((2, "b"), (3, None))
        )
    assert_rows_equal(table().read(), [(1, "a")])


def test_read_ignores_files_from_uncommitted_first_write(spark, table, rows, tmp_path):
    rows((1, "half")).write.parquet(str(tmp_path / table().manifest.new_folder()))
    assert_rows_equal(read_folder(spark, str(tmp_path), SCHEMA), [])


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(table, rows):
    table().append(rows((1, "a")))
    stale_table = table()
    table().append(rows((2, "b")))
    with pytest.raises(FileExistsError):
        stale_table.replace(stale_table.read())
    assert_rows_equal(table().read(), [(1, "a"), (2, "b")])


def test_folder_with_unmanaged_data_is_read_only(spark, table, rows, tmp_path):
    rows((1, "plain")).write.mode("append").parquet(str(tmp_path))
    with pytest.raises(FileExistsError, match="other data"):
        table().append(rows((2, "b")))
    with pytest.raises(FileExistsError, match="other data"):
        table().link("0", str(tmp_path))
    assert_rows_equal(read_folder(spark, str(tmp_path), SCHEMA), [(1, "plain")])


def test_replaced_files_are_retained_and_listed_as_unused(table, rows):
    table().append(rows((1, "old")))
    [old_path] = table().manifest.paths()
    table().replace(rows((1, "new")))
    assert table().manifest.unused_folders() == [f"file:{Path(old_path).parent}"]
    assert Path(old_path).exists()


def test_only_partitions_over_folder_limit_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_PART", 2)
    table().append(rows((1, "a"), (2, "b"), (2, "b")))
    for value in ("a", "c"):
        table().append(rows((1, value)))
    table().compact(lambda df: df.distinct())
    assert len(table().manifest.paths()) == 2
    assert_rows_equal(table().read(), [(1, "a"), (1, "c"), (2, "b"), (2, "b")])


def test_partial_overwrite_lists_only_replaced_partition_as_unused(table, rows):
    table().append(rows((1, "old"), (2, "kept")))
    [old_path] = table().manifest.paths(["1"])
    table().replace(rows((1, "new")), parts=["1"])
    assert table().manifest.unused_folders() == [f"file:{old_path}"]


def test_schema_validation_allows_added_columns_and_rejects_mismatches(
    spark, table, rows, tmp_path
):
    table().append(rows((1, "a")))
    assert_rows_equal(
        table(nullable_schema(key=LONG, value=STRING, added=LONG)).read(),
        [(1, "a", None)],
    )
    incompatible_schema = nullable_schema(key=LONG, device=STRING)
    with pytest.raises(ValueError, match="holds"):
        table(incompatible_schema)
    with pytest.raises(ValueError, match="holds"):
        read_folder(spark, str(tmp_path), incompatible_schema)
