"""Tests for weighted shard assignment, contiguous slots and minimal movement when resharding."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelmart.llm.queries import document_shards
from reelmart.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_of,
    write_shards,
)
from tests.llm import corpus
from tests.support import assert_rows_equal, collect_tuples

NUM_RECORDS = 20_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_RECORDS).toDF("doc_id")


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_tuples(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(records):
    counts = Counter(
        collect_tuples(records.select(shard_of(F.col("doc_id"), {3: 1, 5: 2, 9: 7})))
    )
    fractions = {shard: count / NUM_RECORDS for (shard,), count in counts.items()}
    assert fractions == pytest.approx({3: 0.1, 5: 0.2, 9: 0.7}, abs=0.01)


def test_resharding_only_moves_records_to_added_or_from_removed_shard(records):
    moved_counts = Counter(
        collect_tuples(find_moved_records(records, 9, 10).select("to_shard"))
    )
    assert moved_counts == {(9,): pytest.approx(NUM_RECORDS / 10, rel=0.1)}
    removal_moves_df = (
        find_moved_records(records, 3, {0: 1, 2: 1})
        .select("from_shard", "to_shard")
        .distinct()
    )
    assert_rows_equal(removal_moves_df, [(1, 0), (1, 2)])


def test_assignment_is_independent_of_partitioning_and_key_type(records, scattered):
    int_keys_df = records.select(F.col("doc_id").cast("int")).repartition(7)
    assert_rows_equal(
        assign_shards(int_keys_df, 5), collect_tuples(assign_shards(records, 5))
    )


def test_hot_key_maps_to_one_shard_with_slots_assigned_in_parallel(records, scattered):
    sharded_df = assign_shards(
        records.withColumn("key", F.lit("same")), 4, key_col="key"
    )
    assert_contiguous_slots(sharded_df)
    rows_per_task = Counter(
        collect_tuples(
            sharded_df.filter("slot >= 0").select("shard", F.spark_partition_id())
        )
    )
    assert (
        len({shard for shard, _ in rows_per_task}) == 1
        and max(rows_per_task.values()) < NUM_RECORDS / 5
    )


def test_handles_nulls_duplicates_long_texts_extra_columns_and_empty_input(spark):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "long " * 500_000)]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    sharded_df = assign_shards(docs_df, 3)
    assert_contiguous_slots(sharded_df)
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), collect_tuples(docs_df.drop("shard", "slot"))
    )
    assert sharded_df.select("doc_id", "shard").distinct().count() == 3
    assert_rows_equal(assign_shards(docs_df.limit(0), 3), [])


def test_shards_round_trip_through_parquet(spark, records, tmp_path):
    sharded_df = assign_shards(records, 3)
    path = str(tmp_path / "shards")
    write_shards(sharded_df, path)
    assert_rows_equal(
        spark.read.parquet(path).select(sharded_df.columns), collect_tuples(sharded_df)
    )


def test_assigns_all_sample_documents_to_shards(spark, data_dir):
    result = document_shards(spark, data_dir)
    rows = corpus.read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_slots(result)
    assert_rows_equal(result.select("shard").distinct(), zip(range(40)))
    assert_rows_equal(
        result.filter("shard != grown_shard").select("grown_shard").distinct(), [(40,)]
    )
    assert not corpus.uses_python_execution(result)


@pytest.mark.parametrize("shards", [0, {}, {0: 1, 1: 0}])
def test_rejects_empty_layout_or_non_positive_weights(records, shards):
    with pytest.raises(ValueError, match="positive weight"):
        assign_shards(records, shards)
