"""Detect benchmark leaks in a text batch: retrieve by cosine similarity, verify by word overlap."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np

from stakeline.llm.latent import (
    LatentSpace,
    padded_terms,
    tokenize_words,
    hashes_to_terms,
)

# Sliding window widths in words, with 50% overlap between consecutive windows. An item is compared
# at the width closest to its length; longer items are split into passages first.
_WINDOW_WIDTHS = (8, 16, 32, 64)

# An excerpt is diluted in the full item's embedding, so short passages are searched for too. Their
# embeddings are close to any that shares their rarest word, so candidates must also share a minimum
# number of terms. Of any 13 consecutive words, 9 fall within both one window and one such passage.
_EXCERPT_WIDTH = 16
_EXCERPT_STRIDE = 12
_EXCERPT_TERMS = 6

# Shorter items can match by chance, so they are not evidence of a leak.
MIN_ITEM_WORDS = 6

# If an item has no explicit answer, this many trailing words are used as the answer.
_TRAILING_WORDS = 4

# Minimum fraction of an item's TF-IDF weight that must match, so stop words alone are not enough.
_MIN_WEIGHT = 0.4

# Tile dimensions for the cosine similarity matrix, sized to fit the CPU cache.
_TILE_WINDOWS = 256
_TILE_PASSAGES = 1024


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a passage as a leak.

    A passage is a candidate if its latent similarity is at least ``cosine``. A candidate is a leak
    if its in-order word overlap with the item reaches ``copied``, if that overlap reaches
    ``paraphrased`` and the answer is present, or if it has ``excerpt`` consecutive item words.
    """

    cosine: float = 0.4
    copied: float = 0.7
    paraphrased: float = 0.45
    excerpt: int = 13


class Leak(NamedTuple):
    """Match metrics for a benchmark item found in a text; ``item`` is the item's ID."""

    overlap: float
    answer_found: bool
    cosine: float
    item: int


class BenchmarkItem(NamedTuple):
    """A benchmark item as word hashes, with a normalized weight for each distinct word."""

    number: int
    words: list[int]
    weights: dict[int, float]
    answer: bytes


class Passages(NamedTuple):
    """The item passages compared at one window width, in columnar form."""

    items: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    least_shared: np.ndarray
    directions: np.ndarray


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the longest common subsequence length using bit-parallelism (Hyyrö, 2004)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(left):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word in right:
        matches = row & position_masks.get(word, 0)
        row = ((row + matches) | (row - matches)) & full_mask
    return len(left) - row.bit_count()


class LeakDetector:
    """Indexes a set of benchmark items and searches texts for them."""

    def __init__(
        self,
        space: LatentSpace,
        items: Sequence[tuple[int, str, str | None]],
        rules: LeakRules,
    ) -> None:
        self._space, self._rules = space, rules
        self._items: list[BenchmarkItem] = []
        by_width = defaultdict(list)
        for item_id, text, answer_text in items:
            words = tokenize_words([text, answer_text or ""])
            question, answer = words.by_text(words.hashes)
            if len(question) < MIN_ITEM_WORDS:
                continue
            unique_hashes = np.unique(question)
            weights = space.idf[hashes_to_terms(unique_hashes)] ** 2
            normalized_weights = dict(
                zip(
                    unique_hashes.tolist(),
                    (weights / weights.sum()).tolist(),
                    strict=True,
                )
            )
            answer = answer if len(answer) else question[-_TRAILING_WORDS:]
            for start, stop, min_shared in _split_into_passages(
                len(question), rules.excerpt
            ):
                width = min(
                    _WINDOW_WIDTHS,
                    key=lambda width: abs(math.log(width / (stop - start))),
                )
                terms = hashes_to_terms(question[start:stop])
                embedding = _l2_normalize(space.embed(terms[None]))[0]
                by_width[width].append(
                    (
                        len(self._items),
                        start,
                        np.resize(terms, width),
                        min_shared,
                        embedding,
                    )
                )
            self._items.append(
                BenchmarkItem(
                    item_id, question.tolist(), normalized_weights, answer.tobytes()
                )
            )
        self._passages = {
            width: Passages(*map(np.array, zip(*rows, strict=True)))
            for width, rows in by_width.items()
        }

    def search(self, texts: list[str]) -> dict[str, list[list[Leak]]]:
        """Return the best match for every benchmark item leaked in each text."""
        words = tokenize_words(texts)
        hashes = words.by_text(words.hashes)
        # Pad by half the widest window so that no window spans two texts.
        stride = _WINDOW_WIDTHS[-1] // 2
        padded_lengths = (-(-words.counts // stride) + 1) * stride
        text_starts = np.cumsum(padded_lengths) - padded_lengths
        terms = np.roll(padded_terms(words, padded_lengths), stride)
        # Passages of the same leak map to the same region, so deduplicate before verifying.
        regions = {}
        candidates = self._candidates(np.append(terms, terms[:stride]))
        for width, position, item_index, offset, cosine in candidates:
            text_id = int(text_starts.searchsorted(position + width - stride)) - 1
            item = self._items[item_index]
            start = position - stride - int(text_starts[text_id]) - offset
            stop = start + len(item.words) + len(item.answer) // 8
            margin = max(width, len(item.words) // 2)
            region = (text_id, item_index, max(start - margin, 0), stop + margin)
            regions[region] = max(cosine, regions.get(region, cosine))
        leaks = [{} for _ in texts]
        for (text_id, item_index, start, stop), cosine in regions.items():
            if leak := self._check(
                self._items[item_index], hashes[text_id][start:stop], cosine
            ):
                leaks[text_id][leak.item] = max(
                    leak, leaks[text_id].get(leak.item, leak)
                )
        return {"leaks": [list(text_leaks.values()) for text_leaks in leaks]}

    def _candidates(
        self, terms: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (window width, position, item index, passage offset, cosine) for each candidate."""
        if not self._passages:
            return
        width = min(self._passages)
        half_windows = self._space.embed(terms.reshape(-1, width // 2))
        while width <= max(self._passages):
            windows = half_windows[:-1] + half_windows[1:]
            if passages := self._passages.get(width):
                for window_rows, passage_rows, cosines in self._near(
                    windows, passages.directions
                ):
                    positions = window_rows * (width // 2)
                    window_terms = terms[positions[:, None] + np.arange(width)]
                    num_shared = _count_shared_terms(
                        window_terms, passages.terms[passage_rows]
                    )
                    is_candidate = num_shared >= passages.least_shared[passage_rows]
                    columns = (
                        positions,
                        passages.items[passage_rows],
                        passages.offsets[passage_rows],
                        cosines,
                    )
                    yield from zip(
                        repeat(width),
                        *(column[is_candidate].tolist() for column in columns),
                    )
            half_windows, width = windows[::2], 2 * width

    def _near(
        self, windows: np.ndarray, passages: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (window rows, passage rows, cosines) per tile for pairs that meet the threshold."""
        norms = np.sqrt(np.vecdot(windows, windows))
        nonzero_rows = np.flatnonzero(norms)
        for row_start in range(0, len(nonzero_rows), _TILE_WINDOWS):
            tile = nonzero_rows[row_start : row_start + _TILE_WINDOWS]
            unit_vectors = windows.take(tile, axis=0) / norms[tile, None]
            for column_start in range(0, len(passages), _TILE_PASSAGES):
                cosines = (
                    unit_vectors
                    @ passages[column_start : column_start + _TILE_PASSAGES].T
                )
                flat_indices = np.flatnonzero(cosines >= self._rules.cosine)
                if len(flat_indices):
                    rows, columns = np.divmod(flat_indices, cosines.shape[1])
                    yield tile[rows], column_start + columns, cosines.take(flat_indices)

    def _check(
        self, item: BenchmarkItem, region: np.ndarray, cosine: float
    ) -> Leak | None:
        words = region.tolist()
        matched_weight = sum(map(item.weights.get, item.weights.keys() & words))
        if matched_weight < _MIN_WEIGHT and not _has_ngram_match(
            item, words, self._rules.excerpt
        ):
            return None
        overlap = lcs_length(item.words, words) / len(item.words)
        answer_found = item.answer in region.tobytes()
        min_overlap = self._rules.paraphrased if answer_found else self._rules.copied
        if overlap >= min_overlap or _has_ngram_match(item, words, self._rules.excerpt):
            return Leak(overlap, answer_found, cosine, item.number)
        return None


def _split_into_passages(
    length: int, excerpt_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, stop, minimum shared terms) for an item's long and short passages."""
    num_passages = math.ceil(length / _WINDOW_WIDTHS[-1])
    for start, stop in pairwise(
        length * i // num_passages for i in range(num_passages + 1)
    ):
        yield start, stop, 0
    last_start = length - _EXCERPT_WIDTH
    if last_start > 0:
        for start in [*range(0, last_start, _EXCERPT_STRIDE), last_start]:
            yield start, start + _EXCERPT_WIDTH, min(_EXCERPT_TERMS, excerpt_length)


def _count_shared_terms(windows: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Count how many of each passage's terms occur in the corresponding window."""
    passage_terms, window_terms = (
        np.ascontiguousarray(terms.T, np.uint16) for terms in (passages, windows)
    )
    return (passage_terms == window_terms[:, None]).any(axis=0).sum(axis=0)


def _has_ngram_match(item: BenchmarkItem, region: list[int], length: int) -> bool:
    """Return whether the item and ``region`` share an n-gram of ``length`` words."""

    def get_ngrams(words: list[int]) -> set[tuple[int, ...]]:
        return {
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        }

    is_item_word = bytes(map(item.weights.__contains__, region))
    return b"\1" * length in is_item_word and not get_ngrams(item.words).isdisjoint(
        get_ngrams(region)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors * (1 / np.maximum(norms, 1e-30))[:, None]
