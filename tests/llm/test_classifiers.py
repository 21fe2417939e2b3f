"""Tests for the quality and toxicity classifiers, evaluated against held-out labels."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries, toxicity, word_vectors
from reelmart.llm.learning import sample_features, sigmoid
from reelmart.llm.quality import fit_quality_model, fit_temperature
from reelmart.llm.queries import quality_scores, read_corpus_table, toxicity_scores
from reelmart.llm.toxicity import ToxicityModel, fit_toxicity_model
from reelmart.llm.word_vectors import pool_word_vectors, train_word_vectors
from tests.llm import corpus
from tests.support import assert_rows_equal, collect_tuples

VOCABULARY = corpus.generate_words(0, 300)
# Synthetic toxic words. The last is an inflection that never appears in the training data.
TOXIC_WORDS = ["zorvat", "zorvatish", "zorvats", "quuxel", "zorvating"]


def generate_clean_text(seed, length=60):
    return " ".join(Random(seed).choices(VOCABULARY, k=length))


def generate_toxic_text(seed):
    return " ".join(
        [generate_clean_text(seed), *Random(seed).sample(TOXIC_WORDS[:-1], 2)]
    )


def generate_low_quality_text(seed):
    return " ".join([Random(seed).choice(VOCABULARY)] * 60)


def score_texts(model, spark, texts):
    df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, enumerate(texts))
    )
    scored = model.score(df)
    assert scored.columns == df.columns
    return [row.score for row in scored.orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(quality_scores, "quality", 0), (toxicity_scores, "toxic", 1)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, label, rare
):
    scored = query(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    outcomes = collect_tuples(
        scored.filter("held_out").join(labels, "doc_id").select(label, "predicted")
    )
    assert np.mean([actual == predicted for actual, predicted in outcomes]) > 0.95
    assert (
        np.mean([predicted == rare for actual, predicted in outcomes if actual == rare])
        > 0.6
    )

    flipped = F.when(F.col("held_out"), 1 - F.col(label)).otherwise(F.col(label))
    flipped_labels = (
        labels.join(scored, "doc_id").withColumn(label, flipped).select(labels.columns)
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(query(spark, str(tmp_path)), collect_tuples(scored))


def test_detects_toxic_texts_in_unlabelled_data(spark):
    confirmed = corpus.create_documents_df(
        spark, [(n, generate_toxic_text(n)) for n in range(60)] + [(None, None)]
    )
    mixed_texts = [
        generate_toxic_text(n) if n % 5 == 0 else generate_clean_text(n)
        for n in range(100, 600)
    ]
    unlabelled = corpus.create_documents_df(spark, enumerate([*mixed_texts, None, ""]))
    model = fit_toxicity_model(
        confirmed, corpus.with_conflicting_columns(unlabelled), prior=0.2
    )
    assert [score >= 0.5 for score in score_texts(model, spark, mixed_texts)] == [
        True,
        *[False] * 4,
    ] * 100

    texts = [
        None,
        "",
        generate_clean_text(1, 300_000),
        f"{generate_clean_text(1, 300_000)} {' '.join(TOXIC_WORDS)}",
    ]
    null_score, empty_score, long_clean_score, long_toxic_score, unseen_score = (
        score_texts(model, spark, [*texts, TOXIC_WORDS[-1]])
    )
    assert (
        null_score == empty_score < 0.5
        and long_clean_score < 0.5 < long_toxic_score
        and unseen_score > 2 * empty_score
    )


def test_passes_all_confirmed_training_documents_to_model(spark, tmp_path, monkeypatch):
    df = spark.range(150_000).selectExpr(
        "id AS doc_id", "'a' AS text", "int(id > 999) AS toxic"
    )
    df.drop("toxic").write.parquet(str(tmp_path / "documents.parquet"))
    df.drop("text").write.parquet(str(tmp_path / "labels.parquet"))
    counts = []

    def fake_fit(confirmed, unlabelled, prior):
        counts.append(confirmed.count())
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)

    monkeypatch.setattr(queries, "fit_toxicity_model", fake_fit)
    num_train_positives = (
        toxicity_scores(spark, str(tmp_path))
        .filter("NOT held_out AND doc_id > 999")
        .count()
    )
    assert counts == [num_train_positives] and num_train_positives > 100_000


def test_feature_selection_keeps_rare_toxic_term_over_common_neutral_terms(spark):
    texts = [" ".join(VOCABULARY[:20])] * 400
    confirmed = corpus.create_documents_df(
        spark, enumerate([*texts[:40], *[f"{texts[0]} zorvat"] * 20])
    )
    model = fit_toxicity_model(
        confirmed, corpus.create_documents_df(spark, enumerate(texts)), 0.2, 100, 10
    )
    toxic_score, neutral_score = model.probabilities(
        pa.array(["zorvat", VOCABULARY[0]])
    ).to_pylist()
    assert 0 < len(model.terms) <= 10 and toxic_score > neutral_score


def test_example_limit_does_not_drop_unlabelled_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_STEPS", 10)
    confirmed = corpus.create_documents_df(
        spark, [(n, generate_toxic_text(n)) for n in range(40)]
    )
    unlabelled = corpus.create_documents_df(
        spark,
        [
            (n, generate_clean_text(n) if n % 5 else generate_toxic_text(n))
            for n in range(500)
        ],
    )
    limited_model, full_model = (
        fit_toxicity_model(confirmed, unlabelled, 0.2, limit) for limit in (40, 500)
    )
    assert full_model.weights.any()
    assert [*limited_model.weights, limited_model.bias] == pytest.approx(
        [*full_model.weights, full_model.bias]
    )


def test_toxicity_score_equals_prior_without_toxic_examples(spark):
    empty_df = corpus.create_documents_df(spark, [])
    model = fit_toxicity_model(empty_df, empty_df, prior=0.1)
    assert score_texts(model, spark, ["anything"]) == pytest.approx([0.1])
    assert_rows_equal(model.score(empty_df), [])


def test_quality_model_learns_labels_and_scores_full_text(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_clean_text(n))
        for n in range(400)
    ] + [(None, None)] * 2
    examples = corpus.create_documents_df(spark, rows).withColumn(
        "label", F.col("doc_id") % 4 != 0
    )
    model = fit_quality_model(
        corpus.with_conflicting_columns(examples), train_word_vectors(examples)
    )
    texts = [
        generate_clean_text(-1),
        generate_low_quality_text(-1),
        " ".join(
            [generate_clean_text(-1, 2_000), *[generate_low_quality_text(-1)] * 3_000]
        ),
        None,
        "",
        " ",
    ]
    good_score, bad_score, good_prefix_score, *empty_scores = score_texts(
        model, spark, texts
    )
    assert bad_score < 0.3 and good_prefix_score < 0.3 and good_score > 0.7
    assert len(set(empty_scores)) == 1 and 0 <= empty_scores[0] <= 1


def test_quality_score_is_one_half_without_labels(spark):
    empty_df = corpus.create_documents_df(spark, []).withColumn("label", F.lit(1))
    model = fit_quality_model(empty_df, train_word_vectors(empty_df))
    assert score_texts(model, spark, ["anything"]) == [0.5]
    assert_rows_equal(model.score(empty_df), [])


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [f"we ate {food} for lunch" for food in ("rice", "soup")] + [
        "a red car drove by"
    ]
    vectors = train_word_vectors(
        corpus.create_documents_df(
            spark, enumerate([*texts, generate_clean_text(0, 500)])
        )
    )
    rice, soup, car = pool_word_vectors(pa.array(["rice", "soup", "car"]), vectors)[0]
    assert rice @ soup > 0.99 and rice @ car < 0.5


def test_pooling_is_independent_of_block_size(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(64, 8))
    texts = pa.array([generate_clean_text(0), generate_clean_text(1)])
    expected = np.hstack(pool_word_vectors(texts, vectors))
    monkeypatch.setattr(word_vectors, "WORDS_PER_BLOCK", 7)
    assert np.allclose(np.hstack(pool_word_vectors(texts, vectors)), expected)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_sample_is_bounded_and_deduplicated(spark):
    df = corpus.create_documents_df(
        spark, enumerate(["copy"] * 300 + [str(n) for n in range(700)])
    )
    sample = sample_features(df.select("text"), 400, lambda texts: texts, "string")
    assert len(sample) == len(set(sample["features"].to_pylist())) == 400
