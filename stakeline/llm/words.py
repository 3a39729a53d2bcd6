"""Vectorized word tokenization of small text batches, without a Python object per word."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np

_SPACE = ord(" ")

# Unicode has no letters or digits beyond its first four planes.
_MAX_CODE_POINT = 0x3FFFF

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@cache
def blank_separated() -> np.ndarray:
    """Return a character map that splits only on ASCII whitespace and lowercases only A-Z."""
    char_map = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    char_map[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    char_map[ord("\t") : ord("\r") + 1] = _SPACE
    return char_map


@cache
def letters(digits: bool = False) -> np.ndarray:
    """Return a lowercasing character map keeping Unicode letters, marks and optionally digits."""
    categories = "LMN" if digits else "LM"
    char_map = np.full(sys.maxunicode + 1, _SPACE, dtype=np.uint32)
    char_map[:_MAX_CODE_POINT] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else _SPACE
        )
        for character in map(chr, range(_MAX_CODE_POINT))
    ]
    return char_map


class TokenizedTexts:
    """A batch of texts concatenated with space separators, plus their word offsets.

    ``char_map`` maps each code point to its normalized form, or to a space if it is a delimiter.
    """

    def __init__(self, texts: Sequence[str], char_map: np.ndarray) -> None:
        joined = " ".join(["", *texts, ""])
        self.code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.folded = char_map.take(self.code_points)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        boundaries = np.flatnonzero(np.diff(self.folded != _SPACE)) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first_words = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first_words)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a position-independent 64-bit hash of each span's normalized characters."""
        _, inverses = _hash_powers(len(self.folded).bit_length())
        polynomials = (self._prefix_sums[ends] - self._prefix_sums[starts]) * inverses[
            starts
        ]
        return mix64(
            polynomials + (ends - starts).astype(np.uint64) * _MIX_MULTIPLIERS[0]
        )

    def by_text(self, word_values: np.ndarray) -> list[np.ndarray]:
        """Split an array with one entry per word into one array per text."""
        return [
            word_values[start:stop]
            for start, stop in pairwise(self.first_words.tolist())
        ]

    def folded_texts(self) -> list[str]:
        """Return each text normalized by the character map."""
        joined = self.folded.tobytes().decode("utf-32-le")
        return [
            joined[start : stop - 1]
            for start, stop in pairwise(self.text_starts.tolist())
        ]

    @cached_property
    def _prefix_sums(self) -> np.ndarray:
        powers, _ = _hash_powers(len(self.folded).bit_length())
        sums = np.zeros(len(self.folded) + 1, np.uint64)
        np.multiply(self.folded, powers[: len(self.folded)], out=sums[1:])
        return np.cumsum(sums, out=sums)


@lru_cache(maxsize=4)
def _hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(2**bits, _HASH_BASE, np.uint64))
    return powers, np.cumprod(np.full(2**bits, pow(_HASH_BASE, -1, 2**64), np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with good avalanche behavior."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct hashes of all ``width``-word shingles; fewer words form one shingle."""
    num_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (
            shingles * _MIX_MULTIPLIERS[1] + word_hashes[offset : offset + num_shingles]
        )
    hashes = np.sort(mix64(shingles))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def expand_group_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each item's group index and offset within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
