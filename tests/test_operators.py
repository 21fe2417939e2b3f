"""Tests for operator correctness and skew handling: hot keys must be split across tasks."""

from collections import Counter, defaultdict
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.functions.text import split_at_spaces
from reelmart.operators import joins
from reelmart.operators.graphs import connected_components
from reelmart.operators.groups import top_per_group
from reelmart.operators.ordered import OrderedGroups, add_row_numbers
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.scratch import materialize, create_scratch_dir, scratch_tables
from reelmart.operators.words import (
    get_active_keywords,
    explode_word_counts,
    with_words,
)
from reelmart.plans import sql
from reelmart.reports.queries import linked_accounts
from reelmart.sources import files
from reelmart.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    open_duckdb,
    settings,
    collect_tuples,
)


def create_skewed_df(spark, num_rows):
    """Create a DataFrame in which half of the rows belong to one account."""
    account = F.when(F.col("id") % 2 == 0, 50).otherwise(
        F.pmod(F.hash("id"), F.lit(100))
    )
    value = F.nullif(F.pmod(F.xxhash64("id"), F.lit(3)), F.lit(0))
    return spark.range(num_rows).select(
        "id", account.alias("account"), value.alias("value")
    )


def get_max_partition_row_count(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_row_numbers_are_consecutive_across_partitions(spark, scattered):
    keys = Random(0).sample(range(-(2**61), 2**61), 3_000)
    numbered_df = add_row_numbers(
        create_df(spark, "key long", zip(keys)), ["key"], "number", start=10
    )
    assert len(numbered_df.inputFiles()) > 10
    assert_rows_equal(
        numbered_df,
        [(key, row_number) for row_number, key in enumerate(sorted(keys), 10)],
    )


def test_ordered_groups_match_native_windows_and_split_skewed_group(spark, scattered):
    df = create_skewed_df(spark, 5_000)
    window = Window.partitionBy("account").orderBy("id")
    value_changed = ~F.col("value").eqNullSafe(F.col("previous.value"))
    native_window_df = (
        df.withColumn("previous", F.lag(F.struct("value")).over(window))
        .withColumn("changes", F.count_if(value_changed).over(window))
        .withColumn("place", F.row_number().over(window))
    )
    ordered_groups = OrderedGroups.of(df, "account", ["id"])
    windowed_groups = (
        ordered_groups.with_previous("previous", "value")
        .with_running_count("changes", value_changed)
        .with_row_number("place")
    )
    assert_rows_equal(windowed_groups.rows, collect_tuples(native_window_df))
    assert 50 in ordered_groups.split_groups
    assert get_max_partition_row_count(windowed_groups.rows.filter("place > 0")) < 1_700
    assert get_max_partition_row_count(native_window_df.filter("place > 0")) > 1_700


def test_lookup_broadcasts_only_small_tables(spark):
    df = create_skewed_df(spark, 200_000)
    lookup_df = df.groupBy("account").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.lookup(df, lookup_df, "account")
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        assert "SortMergeJoin(skew=true)" in get_executed_plan(
            joins.lookup(df, lookup_df, "account")
        )


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_per_group(create_skewed_df(spark, 1_000), ["account"], ["id"], 3)
    )
    assert "3, Partial" in plan


@pytest.mark.parametrize("hot_key_rows", [1, 100, 10**9])
def test_multiplying_join_matches_native_join_at_any_hot_key_threshold(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "COPIES_PER_CHUNK", 100)
    left_df = create_skewed_df(spark, 400).select(
        F.nullif("account", F.lit(3)).alias("account"), "value"
    )
    right_df = create_skewed_df(spark, 200).select(
        "account", (F.col("id") % 7).alias("other")
    )
    joined_df = joins.multiplying_join(left_df, right_df, "account", hot_key_rows)
    assert_rows_equal(joined_df, collect_tuples(left_df.join(right_df, "account")))


def test_multiplying_join_splits_each_of_many_hot_keys_across_partitions(
    spark, scattered
):
    df = spark.range(45_000).select((F.col("id") % 1_500).alias("key"), "id")
    joined_df = joins.multiplying_join(
        df, df.toDF("key", "other"), "key", hot_key_rows=20
    )
    with_partition_id_df = joined_df.withColumn("task", F.spark_partition_id())
    key_stats_df = with_partition_id_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("task") > 1
    )
    assert_rows_equal(key_stats_df, [(key, 900, True) for key in range(1_500)])


def test_multiplying_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(2_000).select(F.floor(F.col("id") / 10**6).alias("key"))
    assert (
        get_max_partition_row_count(
            joins.multiplying_join(duplicates_df, duplicates_df, "key")
        )
        < 2_000**2 / 3
    )


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = Random(0)
    edges = [(node, node + 1) for node in range(400)] + [
        (-1, -node) for node in range(2, 300)
    ]
    edges += [tuple(rng.sample(range(1_000, 1_500), 2)) for _ in range(250)]
    edges_df = create_df(spark, "a long, b long", edges * 2 + [(9_999, 9_999)])
    expected = [
        (node, min(component))
        for node, component in find_connected_components(edges).items()
    ]
    assert_rows_equal(connected_components(edges_df), expected)


def test_connected_components_ignores_self_loops_and_null_endpoints(spark):
    assert_rows_equal(
        connected_components(create_df(spark, "a long, b long", [(1, 1), (2, None)])),
        [],
    )


def test_accounts_are_linked_by_normalized_phone_number(spark, any_data_dir):
    query = f"WITH {sql.PAIRS} SELECT user_id, phone_number FROM pairs WHERE user_id IS NOT NULL"
    user_phones = open_duckdb(any_data_dir).sql(query).fetchall()
    users_by_phone = defaultdict(set)
    for user, phone in user_phones:
        digits = "".join(
            character for character in phone or "" if character in "0123456789"
        )
        if digits.strip("0"):
            users_by_phone[digits].add(user)
    components = find_connected_components(
        (user, min(users)) for users in users_by_phone.values() for user in users
    )
    review_counts = Counter(user for user, _ in user_phones)
    expected = []
    for user in review_counts:
        component = components.get(user, {user})
        expected.append(
            (
                user,
                min(component),
                len(component),
                sum(map(review_counts.get, component)),
            )
        )
    assert_rows_equal(linked_accounts(spark, any_data_dir), expected)


def test_stop_word_join_matches_inline_filter(spark, awkward_dir):
    reviews_df = read_table(spark, awkward_dir, "raw_reviews")
    stop_words_df = read_table(spark, awkward_dir, "stop_words")
    tokens = split_at_spaces(F.col("review_str"))
    joined_df = with_words(reviews_df, stop_words_df, tokens, max_inline=2)
    assert_rows_equal(
        joined_df, collect_tuples(with_words(reviews_df, stop_words_df, tokens))
    )


def test_active_keywords_exclude_stop_words(stop_words):
    assert get_active_keywords(["Good", "THE", "well"], stop_words) == ["good"]


def test_word_occurrences_are_counted_per_row(spark):
    rows = [(1, ["b", "a", "b"]), (2, []), (3, None), (4, ["a"] * 100_000)]
    word_counts_df = explode_word_counts(
        create_df(spark, "id long, words array<string>", rows), "id"
    )
    assert_rows_equal(word_counts_df, [(1, "a", 1), (1, "b", 2), (4, "a", 100_000)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_tables_are_deleted_on_exit_and_materialized_results_remain(spark):
    with scratch_tables(spark, "steps") as write_scratch:
        scratch_df = write_scratch(spark.range(3, numPartitions=1))
        [path] = scratch_df.inputFiles()
        materialized_df = materialize(scratch_df)
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert materialized_df.count() == 3


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_run_concurrently_finishes_other_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
