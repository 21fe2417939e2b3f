"""A toxicity classifier trained only on confirmed toxic texts and unlabelled texts.

Unlabelled text is a mixture of clean and toxic text with a known class prior. The loss on clean
text is therefore the loss on unlabelled text minus the toxic contribution. A flexible model drives
that estimate below zero by overfitting the confirmed examples, so it is clamped at zero:
non-negative positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The features are a text's distinct words and their prefixes, which cover inflected forms.
"""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.documents import apply_text_udf
from reelmart.llm.learning import (
    Adam,
    load_arrays,
    sample_features,
    save_arrays,
    sigmoid,
)
from reelmart.llm.words import (
    WordSplitter,
    EncodedWords,
    chunk_batches,
    mix,
    lengths_to_offsets,
)
from reelmart.operators.scratch import scratch_tables

PREFIX_BYTES = (4, 5, 6, 7, 8)
# Feature selection thresholds: a term's minimum count in confirmed texts, lift over its rate in
# unlabelled texts, and log-likelihood ratio against chance.
MIN_TERM_USES = 3
MIN_TERM_LIFT = 1.25
MIN_TERM_EVIDENCE = 5.0
# Pseudocount added to each term's unlabelled count to dampen the lift of rare terms.
LIFT_SMOOTHING = 10
TRAINING_STEPS = 300
DEVIATION_PENALTY = 0.01

_SPLITTER = WordSplitter(r"[0-9a-z\x80-\xFF]")
# Sentinel term emitted for every word. Its count is the total used to normalise the other counts.
_ANY_WORD = np.iinfo(np.int64).min
_ENTRIES_TYPE = "array<struct<column long, value double>>"


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row for each of ``size`` texts."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)

    def transposed_times(self, errors: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix, which has ``width`` rows, by a vector."""
        return np.bincount(self.columns, self.values * errors[self.rows], width)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``terms``, a sorted array of term hashes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(
                _extract_features(texts, self.terms).times(self.weights) + self.bias
            )
        )

    def score(
        self, documents: DataFrame, text_col: str = "text", name: str = "score"
    ) -> DataFrame:
        """Add or replace column ``name`` with the toxicity probability of each row's full text.

        The score depends only on the text, so duplicate rows get the same score. Null and empty
        texts are scored like a text with no discriminative terms.
        """
        return documents.withColumn(
            name, apply_text_udf(self.probabilities, "double", text_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(spark, path, [self.terms, self.weights, self.bias])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        terms, weights, bias = load_arrays(spark, path)
        return cls(terms, weights, float(bias))


def fit_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    max_terms: int = 500_000,
    text_col: str = "text",
) -> ToxicityModel:
    """Fit on ``confirmed`` toxic texts and ``unlabelled`` texts with toxic fraction ``prior``.

    Terms are selected by their counts over all texts in both tables. If more than ``max_terms``
    qualify, those with the highest log-likelihood ratio are kept. The weights are fitted on all
    unlabelled texts and at most ``max_examples`` confirmed ones. Duplicates count once, and null
    texts are treated as empty. If either table is empty, every text gets the prior as its score.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    text_dfs = [
        df.select(F.col(text_col).alias("text")) for df in (confirmed, unlabelled)
    ]
    terms, lifts = _select_discriminative_terms(
        _compute_term_frequencies(*text_dfs), max_terms
    )
    toxic_features = _sample_feature_matrix(text_dfs[0], terms, max_examples)
    # A term's lift times the prior estimates the fraction of its occurrences in toxic texts.
    base_weights = np.minimum(prior * lifts, 1) ** 2
    with _feature_blocks(text_dfs[1], terms) as blocks:
        return ToxicityModel(
            terms, *minimise_risk(toxic_features, blocks, prior, base_weights)
        )


def minimise_risk(
    toxic: Features, unlabelled: RDD[Features], prior: float, base_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk

        prior * loss(toxic as 1) + max(0, loss(unlabelled as 0) - prior * loss(toxic as 0)).

    Label 1 uses the logistic loss. Label 0 uses the sigmoid loss, which is bounded, so no single
    example can cancel out the others. The weights are a scalar multiple of ``base_weights`` plus
    L2-penalised deviations; otherwise a term would get no weight if others explain its examples.
    In each step the executors sum the loss and gradient over all blocks of ``unlabelled``.
    """
    num_unlabelled = unlabelled.map(lambda block: block.size).sum()
    if not (toxic.size and num_unlabelled):
        return np.zeros_like(base_weights), float(np.log(prior / (1 - prior)))
    deviations, scale, bias = parameters = [
        np.zeros_like(base_weights),
        np.zeros(1),
        np.zeros(1),
    ]
    optimiser = Adam(parameters, rate=0.05)
    for _ in range(TRAINING_STEPS):
        weights = scale * base_weights + deviations
        toxic_scores = sigmoid(toxic.times(weights) + bias)
        toxic_logit_grads = -prior * toxic_scores * (1 - toxic_scores) / toxic.size
        means = (
            unlabelled.map(
                partial(_negative_loss_and_gradient, weights=weights, bias=bias)
            ).sum()
            / num_unlabelled
        )
        unlabelled_loss = means[0]
        unlabelled_grad = means[1:]
        if unlabelled_loss >= prior * toxic_scores.mean():
            toxic_logit_grads -= prior * (1 - toxic_scores) / toxic.size
        else:
            # A negative risk on clean text indicates overfitting, so apply gradient ascent to it.
            toxic_logit_grads = -toxic_logit_grads
            unlabelled_grad = -unlabelled_grad
        grad = (
            toxic.transposed_times(toxic_logit_grads, len(base_weights))
            + unlabelled_grad[1:]
        )
        bias_grad = toxic_logit_grads.sum() + unlabelled_grad[0]
        optimiser.step(
            [grad + DEVIATION_PENALTY * deviations, grad @ base_weights, bias_grad]
        )
    return scale * base_weights + deviations, float(bias[0])


def _negative_loss_and_gradient(
    block: Features, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return the block's summed loss for label 0, followed by its bias and weight gradients."""
    scores = sigmoid(block.times(weights) + bias)
    logit_grads = scores * (1 - scores)
    return np.r_[
        scores.sum(),
        logit_grads.sum(),
        block.transposed_times(logit_grads, len(weights)),
    ]


def _extract_distinct_words(
    texts: pa.Array,
) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
    """Return the encoded words and the distinct (text index, word code) pairs as two arrays."""
    words = _SPLITTER.split(texts)
    packed_keys = np.sort(words.owners << 32 | words.codes)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return words, packed_keys >> 32, packed_keys & 0xFFFFFFFF


def _hash_word_terms(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the word code and hash of every term derived from the vocabulary."""
    codes = np.arange(len(words.vocabulary))
    prefixes = words.vocabulary.astype("S8").view("<u8")
    parts = [(codes, np.full(len(codes), _ANY_WORD)), (codes, words.vocabulary_hashes)]
    for size in PREFIX_BYTES:
        eligible_codes = np.flatnonzero(prefixes >> (8 * size - 8))
        parts.append(
            (
                eligible_codes,
                mix(prefixes[eligible_codes] << (64 - 8 * size), np.uint64(size)),
            )
        )
    word_codes, hashes = zip(*parts, strict=True)
    return np.concatenate(word_codes), np.concatenate(
        [part.view(np.int64) for part in hashes]
    )


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms and their counts, counting each distinct word once per text."""
    words, _, word_codes = _extract_distinct_words(texts)
    codes, hashes = _hash_word_terms(words)
    terms, term_indices = np.unique(hashes, return_inverse=True)
    return terms, np.bincount(term_indices, np.bincount(word_codes)[codes]).astype(
        np.int64
    )


def _lookup_terms(
    hashes: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``hashes`` in the sorted ``terms`` and return the matching indices into each."""
    positions = np.searchsorted(terms, hashes)
    in_bounds = np.flatnonzero(positions < len(terms))
    matched = in_bounds[terms[positions[in_bounds]] == hashes[in_bounds]]
    return matched, positions[matched]


def _compute_term_frequencies(confirmed: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Return ``toxic`` and ``mixed`` counts per ``term``, dropping terms rare in confirmed texts."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(list(_count_terms(chunk["text"])), ["term", "uses"])

    toxic_counts, unlabelled_counts = (
        texts.mapInArrow(count_partition_terms, "term long, uses long").toDF(
            "term", count_col
        )
        for texts, count_col in ((confirmed, "toxic"), (unlabelled, "mixed"))
    )
    return (
        toxic_counts.unionByName(unlabelled_counts, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            *(
                F.zeroifnull(F.sum(count_col)).alias(count_col)
                for count_col in ("toxic", "mixed")
            )
        )
        .filter(F.col("toxic") >= MIN_TERM_USES)
    )


def _select_discriminative_terms(
    uses: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly overrepresented in confirmed texts, and their lifts."""
    toxic, unlabelled = F.col("toxic"), F.col("mixed")
    with scratch_tables(uses.sparkSession, "terms") as materialize:
        uses = materialize(uses)
        totals = (
            F.zeroifnull(F.sum(count_col)) + 1 for count_col in (toxic, unlabelled)
        )
        toxic_total, unlabelled_total = (
            uses.filter(F.col("term") == _ANY_WORD).agg(*totals).first()
        )
        pooled_rate = (toxic + unlabelled + 1) / (toxic_total + unlabelled_total)
        log_likelihood_ratio = toxic * F.log(toxic / (pooled_rate * toxic_total))
        log_likelihood_ratio += (unlabelled + 1) * F.log(
            (unlabelled + 1) / (pooled_rate * unlabelled_total)
        )
        lift = (toxic / toxic_total) / (
            (unlabelled + LIFT_SMOOTHING) / unlabelled_total
        )
        selected_terms = (
            uses.select(
                "term", lift.alias("lift"), log_likelihood_ratio.alias("evidence")
            )
            .filter(
                (F.col("lift") >= MIN_TERM_LIFT)
                & (F.col("evidence") >= MIN_TERM_EVIDENCE)
            )
            .orderBy(F.desc("evidence"), "term")
            .limit(max_terms)
            .toArrow()
            .sort_by("term")
        )
    return selected_terms["term"].to_numpy(), selected_terms["lift"].to_numpy()


def _extract_features(texts: pa.Array, terms: np.ndarray) -> Features:
    """Count terms over each text's distinct words, with square-root length normalisation."""
    words, text_indices, word_codes = _extract_distinct_words(texts)
    codes, hashes = _hash_word_terms(words)
    matched, term_indices = _lookup_terms(hashes, terms)
    term_indices = term_indices[np.argsort(codes[matched], kind="stable")]
    terms_per_word = np.bincount(codes[matched], minlength=len(words.vocabulary))
    repeats = terms_per_word[word_codes]
    entry_offsets = (
        lengths_to_offsets(terms_per_word)[word_codes]
        - lengths_to_offsets(repeats)[:-1]
    )
    columns = term_indices[np.repeat(entry_offsets, repeats) + np.arange(repeats.sum())]
    entries, counts = np.unique(
        np.repeat(text_indices, repeats) << 32 | columns, return_counts=True
    )
    rows = entries >> 32
    scales = np.sqrt(100 / (100 + np.bincount(text_indices)))
    return Features(len(texts), rows, entries & 0xFFFFFFFF, counts * scales[rows])


def _encode_sparse_features(texts: pa.Array, terms: np.ndarray) -> pa.Array:
    size, rows, columns, values = _extract_features(texts, terms)
    entries = pa.StructArray.from_arrays([columns, values], ["column", "value"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=size)), entries
    )


def _decode_sparse_features(encoded: pa.Array) -> Features:
    columns, values = (field.to_numpy() for field in encoded.flatten().flatten())
    return Features(
        len(encoded), encoded.value_parent_indices().to_numpy(), columns, values
    )


def _sample_feature_matrix(
    texts: DataFrame, terms: np.ndarray, max_rows: int
) -> Features:
    sample = sample_features(
        texts, max_rows, partial(_encode_sparse_features, terms=terms), _ENTRIES_TYPE
    )
    return _decode_sparse_features(sample["features"].combine_chunks())


@contextmanager
def _feature_blocks(texts: DataFrame, terms: np.ndarray) -> Iterator[RDD[Features]]:
    """Materialize the features of all distinct texts and yield them as a cached RDD of blocks."""

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"block": [pickle.dumps(_decode_sparse_features(batch["features"]))]}
            )

    entries = apply_text_udf(
        partial(_encode_sparse_features, terms=terms), _ENTRIES_TYPE, "text"
    )
    features = texts.select(F.xxhash64("text").alias("key"), entries.alias("features"))
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    with scratch_tables(texts.sparkSession, "features") as materialize:
        deduplicated = materialize(features.dropDuplicates(["key"]).drop("key"))
        serialised = deduplicated.coalesce(num_partitions).mapInArrow(
            serialise_blocks, "block binary"
        )
        blocks = serialised.rdd.map(lambda row: pickle.loads(row.block))
        try:
            yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            blocks.unpersist()
