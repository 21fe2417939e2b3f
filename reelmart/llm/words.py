"""Splitting and hashing the words of many texts at once, inside a task."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in chunks of about this size, which keeps a task's arrays small.
CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """The words of several texts: those of text i are ``codes[offsets[i]:offsets[i + 1]]``.

    A code is the word's place in ``vocabulary``, so equal codes mean equal bytes.
    """

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """For each word, the text that it stands in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each entry of the vocabulary."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)

    def gram_hashes(self, size: int) -> np.ndarray:
        """For each word, a hash of the ``size`` words from there on, or of all that are left."""
        hashes = self.vocabulary_hashes[self.codes]
        grams = hashes.copy()
        for step in range(1, size):
            longer = mix(grams[:-step], hashes[step:])
            np.copyto(grams[:-step], longer, where=self.remaining[:-step] > step)
        return grams


class WordSplitter:
    """Finds words as the longest runs of bytes that belong to one of the character ``classes``.

    A class is a regular expression for one character. It must hold either all characters beyond
    ASCII or none of them. With ``lower``, A to Z are lower-cased first.
    """

    def __init__(self, *classes: str, lower: bool = True) -> None:
        def class_of(byte: int) -> int:
            matching = (
                n for n, each in enumerate(classes, 1) if re.match(each, chr(byte))
            )
            return next(matching, 0)

        self._classes = bytes(map(class_of, range(256)))
        self._lower = lower

    def split(self, texts: pa.Array) -> EncodedWords:
        """The words of the texts. A null text has none."""
        runs, word_runs, offsets = self._runs(texts)
        words = runs.take(word_runs).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        return EncodedWords(offsets, words.indices.to_numpy(), vocabulary)

    def count(self, texts: pa.Array) -> pa.Array:
        """The number of words in each text."""
        return pa.array(np.diff(self._runs(texts)[2]))

    def _runs(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """All runs of one class, which of them are words, and each text's first word."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        data = b"".join(encoded.to_numpy(zero_copy_only=False))
        data = data.lower() if self._lower else data
        text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy())

        classes = np.frombuffer(data.translate(self._classes), np.uint8)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = classes[1:] != classes[:-1]
        is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
        word_runs = np.flatnonzero(classes[cuts[:-1]])
        return runs, word_runs, np.searchsorted(cuts[word_runs], text_starts)


def mix(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Hashes of sequences, each continued by one more value."""
    scrambled = hashes * _HASH_MULTIPLIER
    scrambled ^= scrambled >> np.uint64(32)
    return scrambled + more


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slices of about ``CHUNK_BYTES`` that cover the texts. No text is cut."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    firsts = np.flatnonzero(np.diff(starts // CHUNK_BYTES, prepend=-1))
    return (
        slice(first, last) for first, last in pairwise([*firsts.tolist(), len(texts)])
    )


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches with about ``CHUNK_BYTES`` in their column ``text``."""
    return (batch[rows] for batch in batches for rows in chunk_slices(batch["text"]))
