"""Shingle sets, their MinHash signatures, and the sequential test that prunes candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from reelmart.llm.words import WordSplitter, mix, lengths_to_offsets

_SPLITTER = WordSplitter(r"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for comparing documents.

    Two documents are similar if the Jaccard similarity of their shingle sets is at least
    ``threshold``, where a shingle is ``shingle_words`` consecutive words. ``miss_probability``
    controls both banding and pruning. The number of bands, each of ``band_rows`` hashes, is chosen
    so that a pair at the threshold shares no band with at most that probability. A candidate is
    pruned once its posterior probability of being similar falls below it.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_hashes: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        """The number of bands in a signature."""
        return math.ceil(
            math.log(self.miss_probability, 1 - self.threshold**self.band_rows)
        )

    @cached_property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @cached_property
    def batches(self) -> list[tuple[slice, int]]:
        """The signature slice of each batch, with the cumulative matches required to avoid pruning."""
        ends = [*range(self.batch_hashes, self.hashes, self.batch_hashes), self.hashes]
        return [
            (slice(start, end), self.min_matches(end))
            for start, end in pairwise([0, *ends])
        ]

    def min_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches in ``n_compared`` hashes required to avoid pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its mass above the threshold t is the probability that Binomial(n + 1, t) is at
        most m (BayesLSH; Satuluri and Parthasarathy, 2012).
        """
        trials = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        posteriors = accumulate(
            math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
            for m in range(n_compared)
        )
        return sum(posterior < self.miss_probability for posterior in posteriors)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = _SPLITTER.split(texts)
        ngrams = words.gram_hashes(self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            shingles = np.sort(
                ngrams[start:end][: max(end - start - self.shingle_words + 1, 1)]
            )
            is_first = np.ones(len(shingles), bool)
            is_first[1:] = shingles[1:] != shingles[:-1]
            shingle_sets.append(shingles[is_first])
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per shingle set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        shingles = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
        signatures = np.zeros((len(shingle_sets), self.hashes), np.uint32)
        permuted = shingles.copy()
        for i, multiplier in enumerate(self._multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            signatures[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of LSH bucket keys per signature."""
        rows = signatures.reshape(-1, self.bands, self.band_rows).transpose(2, 0, 1)
        return reduce(mix, rows, np.arange(1, self.bands + 1, dtype=np.uint64)).view(
            np.int64
        )

    def survivors(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the row indices in ``candidates`` that may match row ``query``, most likely first."""
        matches = np.zeros(len(candidates), int)
        for batch, min_matches in self.batches:
            if not len(candidates):
                break
            matches += (signatures[candidates, batch] == signatures[query, batch]).sum(
                axis=1
            )
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates[np.argsort(-matches)]

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check if the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        merged = np.concatenate([left, right])
        merged.sort()
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return (
            overlap * self._ratio.denominator
            >= (len(merged) - overlap) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers, each defining a permutation of the odd 32-bit integers."""
        samples = np.random.default_rng(self.seed).integers(1 << 32, size=self.hashes)
        return (samples | 1).astype(np.uint32)
