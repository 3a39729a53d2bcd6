"""Character, word and repetition features for a text quality classifier."""

import unicodedata
from functools import cache
from itertools import pairwise

import numpy as np

from stakeline.llm.words import TokenizedTexts, blank_separated, shingle_set

_CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line end",
    "stop",
    "punctuation",
    "symbol",
)
_CLASS_BY_UNICODE_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
}

# Number of feature-hashing bins for words. The bins capture function word frequencies.
_WORD_BINS = 32

# Pseudo-counts added to the denominators of character and word ratios, so that short texts do not
# produce extreme values.
_SMOOTHING_CHARACTERS = 40
_SMOOTHING_WORDS = 8

_SHORT_WORD_LENGTH = 3

NUM_FEATURES = len(_CHARACTER_CLASSES) + 6 + _WORD_BINS


@cache
def _build_character_class_table() -> np.ndarray:
    def classify(character: str) -> str:
        if character in ".,\n":
            return "line end" if character == "\n" else "stop"
        if character.isupper():
            return "capital"
        return _CLASS_BY_UNICODE_CATEGORY.get(
            unicodedata.category(character)[0], "symbol"
        )

    return np.array(
        [
            _CHARACTER_CLASSES.index(classify(chr(code_point)))
            for code_point in range(2**16)
        ],
        np.uint8,
    )


def describe(texts: list[str]) -> dict[str, list[np.ndarray]]:
    """Compute the ``features`` vector for each text."""
    tokenized = TokenizedTexts(texts, blank_separated())
    classes = _build_character_class_table().take(tokenized.code_points, mode="clip")
    classes_by_text = [
        classes[start : stop - 1] for start, stop in pairwise(tokenized.text_starts)
    ]
    lengths = tokenized.by_text(tokenized.ends - tokenized.starts)
    return {
        "features": list(
            map(
                _compute_features,
                classes_by_text,
                tokenized.by_text(tokenized.hashes),
                lengths,
            )
        )
    }


def _compute_features(
    classes: np.ndarray, words: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    smoothed_count = len(words) + _SMOOTHING_WORDS
    _, word_counts = np.unique(words, return_counts=True)
    word_stats = [
        np.log(smoothed_count),
        np.log1p(lengths.sum() / smoothed_count),
        np.count_nonzero(lengths > _SHORT_WORD_LENGTH) / smoothed_count,
        (len(words) - len(word_counts)) / smoothed_count,
        (word_counts.max(initial=1) - 1) / smoothed_count,
        max(len(words) - 2 - len(shingle_set(words, 3)), 0) / smoothed_count,
    ]
    class_ratios = np.bincount(classes, minlength=len(_CHARACTER_CLASSES)) / (
        len(classes) + _SMOOTHING_CHARACTERS
    )
    bin_ratios = (
        np.bincount((words % _WORD_BINS).astype(np.intp), minlength=_WORD_BINS)
        / smoothed_count
    )
    return np.concatenate([class_ratios, word_stats, bin_ratios], dtype=np.float32)
