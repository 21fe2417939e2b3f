"""Topic modeling of reviews with latent Dirichlet allocation (LDA), fitted by variational EM.

Each pass scans the full corpus. Feature hashing maps words to a fixed number of slots, which bounds
the model size without truncating the vocabulary. Spark sums the expected counts from each task.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelmart.models.meaning import extract_words
from reelmart.operators.groups import top_per_group
from reelmart.operators.scratch import cached, materialize
from reelmart.operators.words import with_words
from reelmart.sources.schemas import STRING

NUM_HASH_SLOTS = 1 << 17
TOP_WORDS_PER_TOPIC = 10
# Sparse Dirichlet priors favor few topics per review and few words per topic.
TOPIC_PRIOR = 0.1
WORD_PRIOR = 0.1
STEPS_PER_REVIEW = 10
# Approximate words per block of reviews, sized so that the block's weights fit in the CPU cache.
BLOCK_WORDS = 1 << 15


def fit_topics(
    reviews: DataFrame, stop_words: DataFrame, topics: int = 10, passes: int = 30
) -> DataFrame:
    """Fit LDA and return one row per review and topic, with ``share`` and ``leading_words``.

    Leading words are those that best distinguish a topic from the whole corpus, so words common to
    all topics are not selected. Topic shares sum to 1 per review; a review with no words gets a
    uniform distribution.
    """
    slots = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(NUM_HASH_SLOTS))
    ).alias("slots")
    tokenized_df = with_words(reviews, stop_words, extract_words(F.col("review_str")))
    corpus_df = materialize(tokenized_df.select("id_review", "words", slots), "words")
    counts = (
        np.random.default_rng(0)
        .gamma(100, 0.01, (NUM_HASH_SLOTS, topics))
        .astype(np.float32)
    )
    with cached(_repartition_by_cores(corpus_df.select("slots"))) as slots_df:
        for _ in range(passes):
            counts = expected_counts(slots_df, counts)

    weights = _compute_word_weights(counts)

    def infer_topic_shares(docs: pa.Array) -> pa.Array:
        gamma = np.full((len(docs), topics), TOPIC_PRIOR)
        for doc_indices, slots, term_freqs in _iter_padded_blocks(docs):
            gamma[doc_indices] = _infer_topic_mixtures(slots, term_freqs, weights)[0]
        gamma /= gamma.sum(axis=1, keepdims=True)
        return pa.FixedSizeListArray.from_arrays(gamma.ravel(), topics).cast(
            pa.list_(pa.float64())
        )

    shares = F.arrow_udf(infer_topic_shares, "array<double>").asNondeterministic()(
        "slots"
    )
    top_words = F.lit(_find_top_words(corpus_df, counts)).cast(
        ArrayType(ArrayType(STRING))
    )
    return (
        corpus_df.withColumn("shares", shares)
        .select("id_review", F.posexplode("shares").alias("topic", "share"))
        .withColumn("leading_words", top_words[F.col("topic")])
    )


def expected_counts(slots_df: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Run one EM pass from the previous ``counts`` and return expected slot-by-topic counts."""
    topic_cols = [f"topic_{topic}" for topic in range(counts.shape[1])]
    weights = slots_df.sparkSession.sparkContext.broadcast(
        _compute_word_weights(counts)
    )

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(topic_cols), NUM_HASH_SLOTS))
        for batch in batches:
            for _, slots, term_freqs in _iter_padded_blocks(batch["slots"]):
                _, mixtures, scales = _infer_topic_mixtures(
                    slots, term_freqs, weights.value
                )
                scales = scales.astype(float)
                for total, mixture in zip(
                    totals, mixtures.T.astype(float), strict=True
                ):
                    np.add.at(total, slots.ravel(), (scales * mixture[:, None]).ravel())
        active = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [active, *totals[:, active] * weights.value[active].T],
            ["slot", *topic_cols],
        )

    schema = ", ".join(["slot long", *(f"{name} double" for name in topic_cols)])
    aggregated = (
        slots_df.mapInArrow(accumulate_counts, schema)
        .groupBy("slot")
        .sum(*topic_cols)
        .toArrow()
    )
    active, *sums = (column.to_numpy() for column in aggregated.columns)
    weights.destroy()
    updated_counts = np.zeros_like(counts)
    updated_counts[active] = np.column_stack(sums)
    return updated_counts


def _repartition_by_cores(df: DataFrame) -> DataFrame:
    """Repartition evenly to a multiple of the core count, since each pass waits for stragglers."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(df.rdd.getNumPartitions() // num_cores, 1) * num_cores)


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) using the recurrence and a truncated asymptotic series."""
    shifted = values + 1.5
    return shifted * np.exp(1 / (24 * shifted**2) - 1 / values - 1 / (values + 1))


def _compute_word_weights(counts: np.ndarray) -> np.ndarray:
    num_active_slots = max(np.count_nonzero(counts.any(axis=1)), 1)
    totals = counts.sum(axis=0, dtype=float) + num_active_slots * WORD_PRIOR
    return (_exp_digamma(counts + WORD_PRIOR) / _exp_digamma(totals)).astype(np.float32)


def _iter_padded_blocks(
    docs: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, distinct slots, term frequencies) for blocks of similar-length reviews.

    Each non-empty review belongs to exactly one block. Shorter reviews get zero-frequency padding.
    """
    doc_ids = np.repeat(np.arange(len(docs)), docs.value_lengths().to_numpy())
    keys, term_freqs = np.unique(
        doc_ids * NUM_HASH_SLOTS + docs.flatten().to_numpy(), return_counts=True
    )
    slots = keys % NUM_HASH_SLOTS
    term_freqs = term_freqs.astype(np.float32)
    offsets = np.searchsorted(keys, np.arange(len(docs) + 1) * NUM_HASH_SLOTS)
    lengths = np.diff(offsets)
    order = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
    # Also start a new block when the length doubles, so long reviews do not inflate the padding.
    block_ids = np.cumsum(lengths[order]) // BLOCK_WORDS + np.log2(
        lengths[order]
    ).astype(int)
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(order)]
    ):
        doc_indices = order[start:end]
        columns = np.arange(lengths[doc_indices[-1]])
        widths = lengths[doc_indices, None]
        positions = offsets[doc_indices, None] + np.minimum(columns, widths - 1)
        yield doc_indices, slots[positions], term_freqs[positions] * (columns < widths)


def _infer_topic_mixtures(
    slots: np.ndarray, term_freqs: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the E-step on a block and return (gamma, topic mixtures, per-word scale factors).

    Gamma holds each review's expected topic counts plus the prior. A word's expected count in a
    topic is weight * mixture * scale. The updates need only sums of these counts, which are
    computed as matrix products.
    """
    likelihoods = np.ascontiguousarray(weights.take(slots, axis=0).transpose(0, 2, 1))
    gamma = np.ones((len(slots), weights.shape[1]), np.float32)
    for _ in range(STEPS_PER_REVIEW):
        mixtures = _exp_digamma(gamma)
        scales = term_freqs / (mixtures[:, None] @ likelihoods)[:, 0]
        gamma = TOPIC_PRIOR + mixtures * (likelihoods @ scales[:, :, None])[:, :, 0]
    return gamma, mixtures, scales


def _find_top_words(corpus_df: DataFrame, counts: np.ndarray) -> list[list[str]]:
    """Return the most frequent word in each of the top slots of every topic.

    Slots are ranked by their contribution to the topic's KL divergence from the corpus.
    """
    topic_probs = counts / np.maximum(counts.sum(axis=0), 1e-9)
    corpus_probs = counts.sum(axis=1, keepdims=True) / max(counts.sum(), 1e-9)
    divergence = topic_probs * np.log((topic_probs + 1e-12) / (corpus_probs + 1e-12))
    divergence[~counts.any(axis=1)] = -np.inf
    top_slots = np.argsort(-divergence, axis=0)[:TOP_WORDS_PER_TOPIC]
    tokens_df = corpus_df.select(F.inline(F.arrays_zip("slots", "words")))
    grouped = tokens_df.filter(F.col("slots").isin(top_slots.ravel().tolist())).groupBy(
        tokens_df.columns
    )
    most_frequent_df = top_per_group(
        grouped.count(), ["slots"], [F.desc("count"), "words"], 1
    )
    word_by_slot = dict(most_frequent_df.select("slots", "words").collect())
    return [
        [word_by_slot[slot] for slot in slots if slot in word_by_slot]
        for slots in top_slots.T.tolist()
    ]
