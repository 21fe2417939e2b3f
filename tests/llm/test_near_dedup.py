"""Tests that near-duplicate groups match a brute-force reference, including large clusters."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.llm import near_dedup, sql
from reelmart.llm.buckets import cluster_similar_nodes
from reelmart.llm.minhash import MinHash
from reelmart.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from reelmart.llm.queries import near_duplicates
from tests.llm import corpus
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_near_dedup(rows):
    shingles = {}
    for doc_id, text in rows:
        words = text.split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    group_ids = corpus.find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in shingles
    ]


def test_sample_documents_match_sql(spark, data_dir):
    result = near_duplicates(spark, data_dir)
    assert_matches_sql(result, corpus.open_corpus(data_dir), sql.NEAR_DUPLICATES)


def test_large_cluster_chain_and_threshold_pairs_match_brute_force(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SIDE_WEIGHT", 40_000)
    rng = Random(0)
    base_words = corpus.generate_words(0, 120)
    chain_words = corpus.generate_words(1, 500)
    texts = [
        corpus.replace_words(base_words, rng.sample(range(120), n % 6), n)
        for n in range(300)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    for seed in range(2, 40):
        words = corpus.generate_words(seed, 104)
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert_rows_equal(
        find_near_duplicate_groups(corpus.create_documents_df(spark, rows)),
        brute_force_near_dedup(rows),
    )


def test_handles_nulls_extreme_lengths_duplicates_and_extra_columns(spark):
    long_doc_words = corpus.generate_words(0, 200_000)
    rows = [(1, None), (2, None), (3, " \n"), (4, "Two\twords"), (5, "two WORDS ")]
    rows += [(6, "É"), (7, "é")]
    rows += [
        (8, "a b c d e f"),
        (8, "a b c d e f"),
        (8, "shorter"),
        (None, "two words"),
    ]
    rows += [
        (9, " ".join(long_doc_words)),
        (10, corpus.replace_words(long_doc_words, range(0, 200_000, 100))),
    ]
    rows += [(11, corpus.replace_words(long_doc_words, range(100_000, 200_000)))]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
    ]
    expected += [(8, 2, 8), (9, 199_996, 9), (10, 199_996, 9), (11, 199_996, 11)]
    assert_rows_equal(find_near_duplicate_groups(docs_df).drop("kept"), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip([1, 2, 3, 4, 6, 7, 8, 9, 11])
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(
        find_near_duplicate_groups(corpus.create_documents_df(spark, [])), []
    )


@pytest.mark.parametrize("compared", [32, 128])
def test_posterior_crosses_miss_probability_at_pruning_bound(compared):
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(matches):
        density = similarity**matches * (1 - similarity) ** (compared - matches)
        return density[similarity >= 0.75].sum() / density.sum()

    min_matches = MinHash(miss_probability=1e-3).min_matches(compared)
    assert compute_posterior(min_matches - 1) < 1e-3 <= compute_posterior(min_matches)


def test_pruning_drops_dissimilar_candidates_and_keeps_threshold_matches():
    base_words = corpus.generate_words(0, 404)
    minhash = MinHash()
    similar = [" ".join(base_words[start : start + 304]) for start in range(100)]
    dissimilar = [" ".join(base_words[start : start + 164]) for start in range(100)]
    signatures = minhash.signatures(
        minhash.shingle_sets(pa.array([" ".join(base_words), *similar, *dissimilar]))
    )
    assert sorted(minhash.survivors(signatures, 0, np.arange(1, 201))) == list(
        range(1, 101)
    )


def test_hot_bucket_of_similar_nodes_needs_one_comparison_per_node(spark):
    members_df = spark.range(3_000).select(
        F.lit(0).alias("bucket"), F.col("id").alias("node"), F.lit(1).alias("weight")
    )
    tile_sizes = []

    def link_all_pairs(tiles_df):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        left_df = tiles_df.filter("is_left").select("tile", F.col("node").alias("left"))
        return tiles_df.filter("is_right").join(left_df, "tile").select("left", "node")

    assert_rows_equal(
        cluster_similar_nodes(members_df, link_all_pairs, 400),
        [(node, 0) for node in range(3_000)],
    )
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3_100
