"""Tests that top-k search matches brute force and stops early without a full scan of its lists."""

from random import Random

import numpy as np
import pytest

from reelmart.llm import sql
from reelmart.llm.queries import nearest_vectors
from reelmart.llm.top_k import SortedLists, find_top_k_with_ties, top_inner_products
from tests.llm import corpus
from tests.support import assert_matches_sql, assert_rows_equal, create_df


def vectors(spark, rows):
    return create_df(spark, "vec_id long, vector array<long>", rows)


def brute_force_top_k(queries, candidates, k, exclude_own=True):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if not exclude_own or vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_sample_embeddings_match_sql(spark, data_dir):
    result = nearest_vectors(spark, data_dir)
    assert_matches_sql(result, corpus.open_corpus(data_dir), sql.NEAREST_VECTORS)


@pytest.mark.parametrize(
    ("largest", "exclude_own"), [(1, True), (200, False), (10**9, True)]
)
def test_matches_brute_force_with_multiple_blocks_ties_and_large_values(
    spark, largest, exclude_own
):
    rng = Random(largest)
    rows = [
        (n - 9, [rng.randint(-largest, largest) for _ in range(n % 7)])
        for n in range(400)
    ]
    rows += [(1_000 + n, [largest] * 6) for n in range(200)]
    result = top_inner_products(
        vectors(spark, rows[::3]), vectors(spark, rows), 4, exclude_own, block_rows=90
    )
    assert_rows_equal(result, brute_force_top_k(rows[::3], rows, 4, exclude_own))


def test_scan_stops_early_when_no_other_candidate_can_reach_top_k():
    candidates = np.random.default_rng(0).integers(-3, 4, (1_000, 8)).astype(float)
    candidates[[10, 20]] = 100
    sorted_lists = SortedLists(candidates)
    [(_, top_indices)] = find_top_k_with_ties(
        sorted_lists, np.ones((1, 8)), np.array([-1]), len(candidates), k=2
    )
    assert top_indices.tolist() == [10, 20]
    assert sorted_lists.depth == 500


def test_handles_invalid_and_duplicate_rows(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [0]),
        (2, [3]),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = corpus.with_conflicting_columns(vectors(spark, rows))
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 5), [(1, 1, 2, 3), (2, 1, 1, 3)]
    )


def test_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [0.5]),
        (1, [-0.001]),
        (2, [float("nan")]),
        (50, [float("inf")]),
        (100, None),
    ]
    embeddings_df = create_df(spark, "vec_id long, embedding array<float>", rows)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_rows_equal(nearest_vectors(spark, str(tmp_path)), [(0, 1, 1, -128)])


def test_returns_no_rows_for_empty_input_or_only_self_match(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert_rows_equal(top_inner_products(queries_df, candidates_df, 3), [])
