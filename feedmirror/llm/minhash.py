"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmirror.llm.arrays import GOLDEN, hash_columns, sizes_to_offsets, concat_ranges
from feedmirror.llm.tiles import Pairs
from feedmirror.llm.words import split_words

N_HASHES = 256

_HASHES_PER_STEP = 32
# Signatures keep only one byte per minimum, so different minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_MULTIPLIERS = hash_columns([np.arange(N_HASHES)]).astype(np.uint32) | 1


@dataclass(frozen=True)
class Shingles:
    """64-bit shingle hashes for a batch of texts. The hashes of text `t` span `offsets[t]` to `offsets[t + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "Shingles":
        """Lowercase A-Z, split on ASCII whitespace and hash the shingles. Texts under `n_words` words yield one shingle."""
        words = split_words(pc.ascii_lower(texts))
        padded_sizes = np.maximum(words.per_text, n_words)
        starts = sizes_to_offsets(padded_sizes)
        word_hashes = np.zeros(starts[-1], np.uint64)
        word_hashes[concat_ranges(starts[:-1], words.per_text)] = (
            words.distinct_hashes()[words.index]
        )
        rolling_hashes = word_hashes[: len(word_hashes) - n_words + 1].copy()
        for shift in range(1, n_words):
            rolling_hashes *= GOLDEN
            rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
        shingle_counts = padded_sizes - n_words + 1
        return cls(
            hash_columns([rolling_hashes[concat_ranges(starts[:-1], shingle_counts)]]),
            sizes_to_offsets(shingle_counts),
        )

    def signatures(self, n_hashes: int = N_HASHES) -> np.ndarray:
        """Compute MinHash signatures with one byte per text and hash function."""
        hashes32 = self.hashes.astype(np.uint32)
        permuted = np.empty_like(hashes32)
        minima = np.empty((n_hashes, len(self.offsets) - 1), np.uint32)
        for multiplier, minimum in zip(_MULTIPLIERS, minima):
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted),
                self.offsets[:-1],
                out=minimum,
            )
        return hash_columns([minima.astype(np.uint64)]).astype(np.uint8).T


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: Pairs, threshold: float, tolerance: float
) -> Pairs:
    """Compare signatures incrementally, pruning pairs whose probability of reaching `threshold` is below `tolerance`.

    Implements BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity
    search" (2012).
    """
    left, right = pairs
    matches = np.zeros(len(left), np.int64)
    for seen in range(_HASHES_PER_STEP, N_HASHES + 1, _HASHES_PER_STEP):
        chunk = signatures[:, seen - _HASHES_PER_STEP : seen]
        matches += np.bitwise_count(
            np.packbits(chunk[left] == chunk[right]).view(np.uint32)
        )
        keep_mask = matches >= fewest_matches(seen, threshold, tolerance)
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


@cache
def fewest_matches(seen: int, threshold: float, tolerance: float) -> int:
    """Return the minimum number of matches in `seen` hashes for which P(similarity >= threshold) >= `tolerance`.

    Under a uniform prior, the posterior match rate is Beta(m + 1, seen - m + 1), whose upper tail is a binomial sum.
    """
    match_rate = threshold + (1 - threshold) * _COLLISION_PROBABILITY
    n = seen + 1
    posteriors = accumulate(
        comb(n, m) * match_rate**m * (1 - match_rate) ** (n - m) for m in range(seen)
    )
    return sum(posterior < tolerance for posterior in posteriors)
