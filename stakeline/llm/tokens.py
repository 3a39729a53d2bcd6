"""Token counts for the most likely unigram segmentation (Kudo, 2018), using a shared trie.

The best segmentation of a prefix does not depend on what follows it, so each task inserts its
distinct pre-tokens into a trie whose nodes store the Viterbi forward score and token count. Each
prefix is scored once, regardless of how many pre-tokens share it or how often they occur.
"""

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stakeline.llm.batches import make_text_udf
from stakeline.llm.rows import with_struct_fields

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score to
# score an unknown character.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_PRE_TOKEN_PATTERN = re.compile(f"{SPACE_MARKER}+[^{SPACE_MARKER}]*")

# Scores are quantized to this step so that sums and tie comparisons are exact.
_SCORE_STEP = 2.0**-16

_CONTEXT_CACHE_SIZE = 2**17
_ROOT = 0


def load_vocabulary(model_path: str) -> dict[str, float]:
    """Load the non-reserved pieces of a SentencePiece model file with their log-probabilities.

    Unigram models store log-probabilities directly. BPE models only rank their pieces with integer
    scores, so their probabilities are derived from the ranks using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = {
            piece: -math.log(rank * harmonic)
            for rank, piece in enumerate(scores, start=1)
        }
    return {
        piece: round(score / _SCORE_STEP) * _SCORE_STEP
        for piece, score in scores.items()
    }


def count_tokens(
    documents: DataFrame,
    vocabulary: Mapping[str, float],
    text_column: str = "text",
    max_trie_nodes: int = 750_000,
) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_probability``, computed over each full text.

    ``vocabulary`` maps pieces to log-probabilities. As in SentencePiece, a space is prepended to
    the text, a pre-token is a run of spaces plus the non-space characters after it, and an
    out-of-vocabulary character falls back to one token per UTF-8 byte. Ties between segmentations
    are broken by fewest tokens. A task resets its trie once it exceeds ``max_trie_nodes``, which
    does not affect the results.

    Null or empty texts have zero tokens. Runtime is linear in text and word length. All rows are
    preserved, including duplicates, and empty input yields empty output. The output columns
    overwrite input columns with the same names.
    """
    spark = documents.sparkSession
    vocabulary_broadcast = spark.sparkContext.broadcast(dict(vocabulary))
    count_udf = make_text_udf(
        spark,
        "n_pretokens long, n_tokens long, log_probability double",
        lambda: PrefixTrie(vocabulary_broadcast.value, max_trie_nodes).count,
    )
    return with_struct_fields(documents, count_udf(text_column))


class PrefixTrie:
    """Character trie of pre-tokens that caches the best score and token count of each prefix."""

    def __init__(self, vocabulary: Mapping[str, float], capacity: int) -> None:
        self._vocabulary = vocabulary
        self._beginnings = {
            piece[:end] for piece in vocabulary for end in range(len(piece))
        }
        self._last_pieces = lru_cache(_CONTEXT_CACHE_SIZE)(self._find_last_pieces)
        self._unknown = min(vocabulary.values(), default=0.0) - _UNKNOWN_PENALTY
        self._capacity = capacity
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def count(self, texts: list[str]) -> dict[str, list]:
        """Sum the counts and scores over the terminal nodes of each text's pre-tokens."""
        totals = {"n_pretokens": [], "n_tokens": [], "log_probability": []}
        for text in texts:
            if len(self) > self._capacity:
                self._clear()
            pre_tokens = (
                _PRE_TOKEN_PATTERN.findall(
                    SPACE_MARKER + text.replace(" ", SPACE_MARKER)
                )
                if text
                else []
            )
            get_terminal = self._terminals.get
            nodes = [
                get_terminal(pre_token) or self._insert(pre_token)
                for pre_token in pre_tokens
            ]
            totals["n_pretokens"].append(len(nodes))
            totals["n_tokens"].append(sum(map(self._tokens.__getitem__, nodes)))
            totals["log_probability"].append(sum(map(self._scores.__getitem__, nodes)))
        return totals

    def _clear(self) -> None:
        self._children: dict[str, dict[int, int]] = defaultdict(dict)
        self._terminals: dict[str, int] = {}
        self._scores, self._tokens, self._contexts = (
            array("d", [0.0]),
            array("i", [0]),
            [""],
        )

    def _insert(self, pre_token: str) -> int:
        """Insert ``pre_token``, scoring each new prefix over its candidate final pieces."""
        scores = self._scores
        token_counts = self._tokens
        contexts = self._contexts
        children, node, path = self._children, _ROOT, []
        for character in pre_token:
            path.append(node)
            child = children[character].get(node)
            if child is None:
                context, last_pieces = self._last_pieces(contexts[node] + character)
                best_score, best_count = -math.inf, 0
                for offset, piece_score, piece_tokens in last_pieces:
                    ancestor = path[offset]
                    score = scores[ancestor] + piece_score
                    if score > best_score or (
                        score == best_score
                        and token_counts[ancestor] + piece_tokens < best_count
                    ):
                        best_score = score
                        best_count = token_counts[ancestor] + piece_tokens
                child = children[character][node] = len(scores)
                scores.append(best_score)
                token_counts.append(best_count)
                contexts.append(context)
            node = child
        self._terminals[pre_token] = node
        return node

    def _find_last_pieces(self, tail: str) -> tuple[str, list[tuple[int, float, int]]]:
        """Return the context for the next character and the pieces matching a suffix of ``tail``.

        The context is the longest suffix of ``tail`` that is a proper prefix of some piece. Each
        piece is returned as (offset from the end, score, token count).
        """
        suffixes = [tail[start:] for start in range(len(tail))]
        vocab = self._vocabulary
        pieces = [
            (-len(suffix), vocab[suffix], 1) for suffix in suffixes if suffix in vocab
        ]
        if tail[-1] not in vocab:
            pieces.append((-1, self._unknown, len(tail[-1].encode())))
        return (
            next((suffix for suffix in suffixes if suffix in self._beginnings), ""),
            pieces,
        )
