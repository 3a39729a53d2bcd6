"""Min-max hash signatures (Ji et al., 2013) with locality-sensitive hashing (LSH) bands.

Under a random permutation, the probability that two sets share a minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations needed.
The two come from different elements, so they also have lower variance than two independent minima.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from stakeline.llm.words import TokenizedTexts, blank_separated, mix64, shingle_set

# Each permutation contributes two values to a band: its minimum and its maximum.
_PERMUTATIONS_PER_BAND = 3


@dataclass(frozen=True)
class MinMaxHasher:
    """Converts texts to shingle sets and hashes each set to one LSH bucket per band."""

    shingle_words: int
    bands: int
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, shingle_words: int, threshold: float, miss_rate: float
    ) -> Self:
        """Create a hasher whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        band_mismatch_prob = max(
            1 - threshold ** (2 * _PERMUTATIONS_PER_BAND), miss_rate
        )
        return cls(shingle_words, math.ceil(math.log(miss_rate, band_mismatch_prob)))

    def shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as signed 64-bit hashes."""
        words = TokenizedTexts(texts, blank_separated())
        return [
            shingle_set(hashes, self.shingle_words).view(np.int64)
            for hashes in words.by_text(words.hashes)
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per set with its min and max under each permutation, or zeros if empty."""
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        nonempty_rows = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[nonempty_rows]
        # Multiplying by an odd number permutes the 32-bit integers; the inputs are already hashed.
        num_permutations = self.bands * _PERMUTATIONS_PER_BAND
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=num_permutations, dtype=np.uint32
            )
            | 1
        )
        signatures = np.zeros((len(sets), num_permutations, 2), np.uint64)
        if len(nonempty_rows):
            shingles = np.concatenate(sets).astype(np.uint32)
            for index, multiplier in enumerate(multipliers):
                permuted = shingles * multiplier
                signatures[nonempty_rows, index, 0] = np.minimum.reduceat(
                    permuted, starts
                )
                signatures[nonempty_rows, index, 1] = np.maximum.reduceat(
                    permuted, starts
                )
        return signatures.reshape(len(sets), 2 * num_permutations)

    def sketch(self, texts: list[str]) -> dict[str, list]:
        """Return each text's shingle set ``size``, 128-bit ``fingerprint`` and LSH ``buckets``."""
        sets = self.shingle_sets(texts)
        bands = self.signatures(sets).reshape(
            len(sets), self.bands, 2 * _PERMUTATIONS_PER_BAND
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for values in np.moveaxis(bands, 2, 0):
            buckets = mix64(buckets + values)
        return {
            "size": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "buckets": list(buckets.view(np.int64)),
        }
