"""Tests for fitted models using held-out data, optimality conditions and synthetic patterns."""

import json
import math
from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.models import (
    effects,
    imputation,
    meaning,
    queries,
    segments,
    sentiment,
    topics,
)
from reelmart.plans import sql
from reelmart.plans.pairs import read_pairs
from reelmart.sources.tables import read_table
from reelmart.text.corpus import read_reviews
from tests import brute_force
from tests.support import assert_rows_equal, create_df, open_duckdb, collect_tuples

DAY = date(2023, 1, 1)
VISITS_SCHEMA = "user_id long, device string, location string, os string"


def create_reviews_df(spark, texts):
    return create_df(
        spark, "raw_reviews", [(key, 1, text, DAY) for key, text in enumerate(texts)]
    )


def test_classifier_outperforms_keyword_baseline_on_held_out_reviews(spark, data_dir):
    reviews = brute_force.latest(brute_force.table(data_dir, "raw_reviews"))
    rows = collect_tuples(queries.sentiment_classifier(spark, data_dir))
    assert sorted(key for key, _, _ in rows) == sorted(reviews)
    assert all(
        0 <= probability <= 1 and flag == (probability > 0.5)
        for _, probability, flag in rows
    )
    label_rows = brute_force.table(data_dir, "review_labels")
    labels = {key: liked == 1 for key, liked, held_out in label_rows if held_out}
    predictions = [(key, flag) for key, _, flag in rows if key in labels]
    model_accuracy = np.mean([flag == labels[key] for key, flag in predictions])
    baseline_predictions = {
        key: "good" in brute_force.tokenize(reviews[key][2]) for key, _ in predictions
    }
    baseline_accuracy = np.mean(
        [flag == labels[key] for key, flag in baseline_predictions.items()]
    )
    assert model_accuracy > baseline_accuracy + 0.15


def test_held_out_labels_affect_metrics_but_not_model(spark, awkward_dir, tmp_path):
    reviews_df = read_reviews(spark, awkward_dir)
    labels_df = read_table(spark, awkward_dir, "review_labels")
    flipped_label = F.expr("if(held_out, int(liked != 1), liked)")
    metrics = sentiment.train_and_save(reviews_df, labels_df, str(tmp_path / "first"))
    flipped_metrics = sentiment.train_and_save(
        reviews_df.repartition(5),
        labels_df.withColumn("liked", flipped_label),
        str(tmp_path / "second"),
    )
    assert metrics["model_accuracy"] + flipped_metrics[
        "model_accuracy"
    ] == pytest.approx(1)
    assert json.loads((tmp_path / "first" / "accuracy.json").read_text()) == metrics
    scored_dfs = [
        sentiment.score(reviews_df, sentiment.load(str(path)))
        for path in tmp_path.iterdir()
    ]
    assert_rows_equal(scored_dfs[0], collect_tuples(scored_dfs[1]))


@pytest.mark.parametrize(("labels", "predicted"), [([], 0), ([(0, 1, False)], 1)])
def test_classifier_handles_empty_or_single_class_labels(spark, labels, predicted):
    reviews_df = create_reviews_df(spark, ["fine", None])
    model = sentiment.train(reviews_df, create_df(spark, "review_labels", labels))
    assert_rows_equal(
        sentiment.score(reviews_df, model).select("predicted"), [(predicted,)] * 2
    )


def test_odds_ratio_fit_converges_to_zero_gradient(spark, any_data_dir):
    fitted = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.score_drivers(spark, any_data_dir))
    }
    query = f"""WITH {sql.PAIRS} SELECT device, os, {sql.SEASON}, positive_review = 1 FROM pairs
        WHERE COLUMNS('^(log_date|device|os|positive_review)$') IS NOT NULL"""
    rows = open_duckdb(any_data_dir).sql(query).fetchall()
    design_matrix = np.array(
        [[term in zip(effects.FACTORS, row) for term in fitted] for row in rows]
    )
    outcomes = np.array([row[-1] for row in rows])
    assert list(design_matrix.sum(axis=0)) == [
        review_count for review_count, _ in fitted.values()
    ]
    assert design_matrix.sum() == 3 * len(rows)

    coefficients = np.log([ratio for _, ratio in fitted.values()])
    intercept = 0.0
    for _ in range(200):
        errors = 1 / (1 + np.exp(-intercept - design_matrix @ coefficients)) - outcomes
        intercept -= 4 * errors.mean()
    assert (
        np.abs(design_matrix.T @ errors / len(rows) + 0.001 * coefficients).max()
        < 1e-10
    )


def test_odds_ratio_fit_raises_when_max_coefficients_is_exceeded(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(effects, "MAX_COEFFICIENTS", 5)
    with pytest.raises(ValueError, match="more than 5 members"):
        effects.compute_odds_ratios(read_pairs(spark, awkward_dir))


def test_odds_ratios_are_one_for_constant_outcome(spark, awkward_dir):
    pairs_df = read_pairs(spark, awkward_dir).withColumn("positive_review", F.lit(1))
    assert_rows_equal(
        effects.compute_odds_ratios(pairs_df).select("odds_ratio").distinct(), [(1.0,)]
    )


def test_segments_converge_with_low_within_cluster_variance(spark, any_data_dir):
    result_df = queries.reviewer_segments(spark, any_data_dir)
    query = f"""WITH {sql.PAIRS} SELECT user_id, log10(count(*)), {sql.POSITIVES} / count(*),
        count(*) FILTER (device = 'Mobile') / count(*)
        FROM pairs WHERE user_id IS NOT NULL GROUP BY 1"""
    assert_rows_equal(
        result_df.drop("segment"), open_duckdb(any_data_dir).sql(query).fetchall()
    )
    rows = collect_tuples(result_df)
    points = np.array([row[1:4] for row in rows])
    assignments = np.array([row[4] for row in rows])
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.97
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[assignments]) ** 2).sum() <= total_sum_of_squares / 2


@pytest.mark.parametrize("distinct_points", [0, 1, 5])
def test_small_input_gets_one_segment_per_distinct_point(spark, distinct_points):
    rows = [
        (user_id, "Mobile", 1)
        for user_id in range(distinct_points)
        for _ in range(user_id + 1)
    ]
    pairs_df = create_df(
        spark, "user_id long, device string, positive_review int", rows
    )
    result_df = segments.segment_accounts(pairs_df)
    assert result_df.select("segment").distinct().count() == distinct_points


def test_os_imputation_outperforms_per_device_mode_baseline(spark, data_dir):
    query = f"""WITH {sql.PAIRS}
        SELECT review_id, device, os, log_ingest_date < '2022-10-01' FROM pairs"""
    pairs = open_duckdb(data_dir).sql(query).fetchall()
    result_df = queries.os_imputation(spark, data_dir)
    targets = [(key, os) for key, _, os, is_train in pairs if not is_train]
    assert_rows_equal(result_df.drop("predicted_os"), targets)

    known_os_pairs = [pair for pair in pairs if pair[2] in imputation.KNOWN_SYSTEMS]
    train_counts = Counter(
        (device, os) for _, device, os, is_train in known_os_pairs if is_train
    )
    mode_by_device = dict(pair for pair, _ in reversed(train_counts.most_common()))
    predictions = dict(collect_tuples(result_df.drop("os")))
    held_out_pairs = [pair for pair in known_os_pairs if not pair[3]]
    model_accuracy = np.mean(
        [predictions[key] == os for key, _, os, _ in held_out_pairs]
    )
    assert (
        model_accuracy
        >= np.mean(
            [mode_by_device.get(device) == os for _, device, os, _ in held_out_pairs]
        )
        + 0.05
    )
    assert set(predictions.values()) <= set(imputation.KNOWN_SYSTEMS)


def test_imputation_falls_back_from_account_to_device_to_global_mode(spark):
    train_rows = [
        (user_id, "Mobile", "Oslo", "Google Android") for user_id in range(10, 15)
    ]
    train_rows += [(1, "Mobile", "Oslo", "Apple iOS"), (2, "Computer", None, "Linux")]
    targets = [
        (1, "MOBILE", None, "Apple iOS"),
        (1, None, None, "Apple iOS"),
        (99, "Computer", "Alta", "Linux"),
        (None, "Watch", None, "Google Android"),
    ]
    targets_df = create_df(spark, VISITS_SCHEMA, targets)
    predictions_df = imputation.predict_systems(
        create_df(spark, VISITS_SCHEMA, train_rows), targets_df.drop("os")
    )
    assert_rows_equal(predictions_df, targets)
    untrained_df = imputation.predict_systems(
        create_df(spark, VISITS_SCHEMA, [(1, None, None, "Plan 9")]), targets_df
    )
    assert_rows_equal(untrained_df.select("predicted_os"), [(None,)] * 4)


def test_topic_model_recovers_synthetic_topics(spark, stop_words):
    rng = Random(0)
    genre_words = [
        [genre + letter for letter in "abcdefghijkl"]
        for genre in ("space", "west", "crime")
    ]
    texts = [
        ", the ".join(rng.choices(genre_words[key % 3], k=12)) for key in range(300)
    ] + [None]
    reviews_df = create_reviews_df(spark, texts)
    rows = collect_tuples(topics.fit_topics(reviews_df, stop_words, topics=3))
    topic_mixtures = defaultdict(list)
    for key, _, share, top_words in rows:
        topic_mixtures[key].append((share, top_words))
    assert all(
        math.isclose(sum(share for share, _ in mixture), 1)
        for mixture in topic_mixtures.values()
    )
    assert len(topic_mixtures) == len(texts)
    assert all(
        set(max(topic_mixtures[key])[1]) <= set(genre_words[key % 3])
        for key in range(300)
    )


def test_expected_topic_counts_include_every_token(spark):
    bags_df = spark.range(50_000).select(
        F.array(F.col("id").cast("int"), F.lit(0)).alias("slots")
    )
    word_counts = topics.expected_counts(
        bags_df, np.ones((topics.NUM_HASH_SLOTS, 3), np.float32)
    ).sum(axis=1)
    assert np.allclose(word_counts[:50_000], [50_001] + [1] * 49_999, rtol=1e-4)


def test_expected_topic_counts_match_per_review_reference(spark):
    rng = np.random.default_rng(0)
    lengths = [0, 1, 2 * topics.BLOCK_WORDS, *rng.integers(0, 200, 300)]
    bags = [(rng.zipf(1.05, length) % topics.NUM_HASH_SLOTS) for length in lengths]
    counts = rng.gamma(2, 1, (topics.NUM_HASH_SLOTS, 3)).astype(np.float32)
    weights = topics._compute_word_weights(counts)
    expected = np.zeros(counts.shape)
    for bag in bags:
        gamma = np.ones(3)
        for _ in range(topics.STEPS_PER_REVIEW):
            responsibilities = weights[bag] * topics._exp_digamma(gamma)
            responsibilities /= responsibilities.sum(axis=1, keepdims=True)
            gamma = topics.TOPIC_PRIOR + responsibilities.sum(axis=0)
        np.add.at(expected, bag, responsibilities)
    bags_df = create_df(spark, "slots array<int>", [(bag.tolist(),) for bag in bags])
    assert np.allclose(
        topics.expected_counts(bags_df, counts), expected, rtol=1e-3, atol=1e-6
    )


def test_fit_topics_rebalances_skewed_partitions(spark, stop_words, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    partition_sizes = []

    def record_partition_sizes(bags_df, counts):
        partition_sizes.extend(
            size
            for _, size in collect_tuples(
                bags_df.groupBy(F.spark_partition_id()).count()
            )
        )
        return counts

    monkeypatch.setattr(topics, "expected_counts", record_partition_sizes)
    skewed_ids_df = spark.range(0, 20_000, 1, 1).union(
        spark.range(-parallelism, 0, 1, parallelism)
    )
    reviews_df = skewed_ids_df.toDF("id_review").withColumn(
        "review_str", F.lit("fine film")
    )
    topics.fit_topics(reviews_df, stop_words, passes=1)
    assert sum(partition_sizes) == 20_000 + parallelism
    assert max(partition_sizes) < 1.1 * sum(partition_sizes) / parallelism


def test_default_settings_recover_topic_injected_into_one_third_of_reviews(
    spark, data_dir, tmp_path
):
    topic_words = [f"comet{letter}" for letter in "abcdefghijkl"]
    reviews_df = read_table(spark, data_dir, "raw_reviews")
    injected_text = F.when(F.col("id_review") % 3 == 0, " ".join(topic_words))
    reviews_df = reviews_df.withColumn(
        "review_str", F.concat_ws(" ", "review_str", injected_text)
    )
    reviews_df.write.parquet(str(tmp_path / "raw_reviews.parquet"))
    read_table(spark, data_dir, "stop_words").write.parquet(
        str(tmp_path / "stop_words.parquet")
    )
    top_words_df = (
        queries.review_topics(spark, str(tmp_path)).select("leading_words").distinct()
    )
    assert any(
        set(words) <= set(topic_words) and len(words) == 10
        for (words,) in collect_tuples(top_words_df)
    )


def test_empty_reviews_get_uniform_topic_distribution(spark, stop_words):
    result_df = topics.fit_topics(
        create_reviews_df(spark, [None]), stop_words, topics=2, passes=2
    )
    assert_rows_equal(result_df, [(0, 0, 0.5, ()), (0, 1, 0.5, ())])
    assert_rows_equal(
        topics.fit_topics(create_reviews_df(spark, []), stop_words, passes=2), []
    )


def test_keyword_neighbors_include_synonyms_and_exclude_antonyms(spark, data_dir):
    lifts = {
        row.word: row.lift
        for row in queries.keyword_neighbors(spark, data_dir).collect()
    }
    assert len(lifts) == 20
    assert min(lifts["great"], lifts["fine"], lifts["superb"]) > 1
    assert not {"good", "bad", "boring", "dull", "awful", "film"} & set(lifts)


def test_out_of_vocabulary_keyword_has_no_neighbors(spark, stop_words):
    assert_rows_equal(
        meaning.find_similar_words(
            create_reviews_df(spark, ["a dull film", "", None]), stop_words
        ),
        [],
    )
