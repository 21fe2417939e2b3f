"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse index vector with a few random +1/-1 entries. Its embedding is the
sum of the index vectors of its context words across the corpus, which takes a single pass and can
be aggregated across tasks. Words are hashed into a fixed number of slots to bound the model size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.words import WordSplitter, EncodedWords, chunk_batches

INDEX_SIGNS = 4
CONTEXT_DISTANCES = (1, 2)
WORDS_PER_BLOCK = 1 << 13

# Preserve case and treat punctuation runs as tokens, since both are text quality signals.
_SPLITTER = WordSplitter(r"[0-9A-Za-z\x80-\xFF]", r"[^\x20\x09-\x0D]", lower=False)


def train_word_vectors(
    documents: DataFrame,
    num_slots: int = 1 << 15,
    dimensions: int = 64,
    text_col: str = "text",
) -> np.ndarray:
    """Train a unit vector per hash slot on the full text of all documents; unused slots are zero.

    The sums are integers, so the result does not depend on partitioning. Null texts are ignored.
    """
    sum_cols = [f"sum_{dimension}" for dimension in range(dimensions)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_slots, dimensions), np.int64)
        for chunk in chunk_batches(batches):
            add_contexts(sums, _SPLITTER.split(chunk["text"]))
        used_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([used_slots, *sums[used_slots].T], ["slot", *sum_cols])

    totals = (
        documents.select(F.col(text_col).alias("text"))
        .mapInArrow(
            aggregate_partition,
            ", ".join(f"{name} long" for name in ["slot", *sum_cols]),
        )
        .groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    vectors = np.zeros((num_slots, dimensions), np.float32)
    for dimension, name in enumerate(sum_cols):
        vectors[totals["slot"].to_numpy(), dimension] = totals[name].to_numpy()
    vectors, is_used = _normalise_rows(vectors), vectors.any(axis=1)
    # Mean-centre to remove the uninformative component from co-occurrence with frequent words.
    vectors[is_used] -= vectors.sum(axis=0, dtype=float) / max(is_used.sum(), 1)
    return _normalise_rows(vectors)


def add_contexts(sums: np.ndarray, words: EncodedWords) -> None:
    """Add the index vectors of each word's neighbours in the same text to its row of ``sums``."""
    num_slots, dimensions = sums.shape
    hashes = words.vocabulary_hashes
    row_offsets = (hashes % num_slots).astype(np.int64) * dimensions
    hash_bits = [
        (hashes >> (20 + 11 * i) & 0x7FF).astype(np.int64) for i in range(INDEX_SIGNS)
    ]
    entries = [((bits >> 1) % dimensions, 2 * (bits & 1) - 1) for bits in hash_bits]
    for distance in CONTEXT_DISTANCES:
        starts = np.flatnonzero(words.remaining > distance)
        pair_codes = [
            words.codes[indices].astype(np.intp)
            for indices in (starts, starts + distance)
        ]
        for word, neighbour in (pair_codes, reversed(pair_codes)):
            row_offset = row_offsets[word]
            for dimension, sign in entries:
                np.add.at(
                    sums.reshape(-1), row_offset + dimension[neighbour], sign[neighbour]
                )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> list[np.ndarray]:
    """Pool each text's word vectors, returning one matrix per statistic.

    The statistics are the mean, the standard deviation, the norm of the mean, and the mean cosine
    similarity at each context distance. A text without words gets zeros.
    """
    words, (num_slots, dimensions) = _SPLITTER.split(texts), vectors.shape
    word_slots = (words.vocabulary_hashes % num_slots).astype(np.intp)[words.codes]
    sums, sum_squares = np.zeros((2, len(texts), dimensions))
    similarities = np.zeros((len(CONTEXT_DISTANCES), len(texts)))
    for text_idx, (start, end) in enumerate(
        zip(words.offsets[:-1], words.offsets[1:], strict=True)
    ):
        for block_start in range(start, end, WORDS_PER_BLOCK):
            lookahead_end = min(
                block_start + WORDS_PER_BLOCK + max(CONTEXT_DISTANCES), end
            )
            with_lookahead = vectors.take(word_slots[block_start:lookahead_end], axis=0)
            block = with_lookahead[:WORDS_PER_BLOCK]
            sums[text_idx] += np.einsum("wd->d", block)
            sum_squares[text_idx] += np.einsum("wd,wd->d", block, block)
            for row, distance in enumerate(CONTEXT_DISTANCES):
                shifted = with_lookahead[distance : distance + WORDS_PER_BLOCK]
                similarities[row, text_idx] += np.vdot(block[: len(shifted)], shifted)
    counts = np.maximum(words.counts, 1)[:, None]
    means = sums / counts
    std_devs = np.sqrt(np.maximum(sum_squares / counts - means**2, 0))
    norms = np.linalg.norm(means, axis=1, keepdims=True)
    return [means, std_devs, norms, *(similarities[:, :, None] / counts)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
