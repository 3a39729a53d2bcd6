import math
import os

import pytest
from pyspark.sql.functions import lit
from tokenizers.models import Unigram

from stakeline.llm.queries import VOCABULARY_FILE, token_counts
from stakeline.llm.tokens import SPACE_MARKER, PrefixTrie, count_tokens, load_vocabulary
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    conflicting_columns_preserved,
    make_edge_case_documents,
    load_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def count_elsewhere(vocabulary):
    """Return a reference token counter using Hugging Face's Unigram without pre-tokenization."""
    min_log_prob = min(vocabulary.values())
    fallback_tokens = [
        ("<unk>", min_log_prob),
        *[(f"<0x{byte:02X}>", min_log_prob) for byte in range(256)],
    ]
    model = Unigram(
        [*fallback_tokens, *vocabulary.items()], unk_id=0, byte_fallback=True
    )
    return lambda text: (
        len(model.tokenize(SPACE_MARKER + text.replace(" ", SPACE_MARKER)))
        if text
        else 0
    )


def test_segmentation_is_optimal_not_greedy_and_ties_prefer_fewer_tokens():
    pieces = {"▁": -1.0, "▁a": -2.0, "▁ab": -2.0, "a": -1.0, "bc": -1.0, "c": -5.0}
    assert PrefixTrie(pieces, 100).count(["abc", "a", "abc  é", ""]) == {
        "n_pretokens": [1, 1, 2, 0],
        "n_tokens": [2, 1, 6, 0],
        "log_probability": [-3.0, -2.0, -20.0, 0],
    }


def test_shared_prefix_is_scored_once(vocabulary):
    trie = PrefixTrie(vocabulary, 100)
    trie.count(["token tokens tokenised", "token to tokens"])
    assert len(trie) == 1 + len("▁tokenised") + len("s")


def test_trie_reset_does_not_change_counts(vocabulary, data_dirs):
    texts = [row["text"] for row in load_records(data_dirs["small"], "documents")]
    assert PrefixTrie(vocabulary, 500).count(texts) == PrefixTrie(
        vocabulary, 10**7
    ).count(texts)


def test_vocabulary_ranks_are_converted_to_log_probabilities(vocabulary):
    assert sum(map(math.exp, vocabulary.values())) == pytest.approx(1, abs=1e-4)
    assert "<unk>" not in vocabulary and "<0x00>" not in vocabulary


def test_query_counts_match_reference_tokenizer(spark, data_dirs, count_elsewhere):
    documents = load_records(data_dirs["medium"], "documents")
    assert_same_rows(
        token_counts(spark, data_dirs["medium"]).select("doc_id", "n_tokens"),
        [(row["doc_id"], count_elsewhere(row["text"])) for row in documents],
    )


def test_handles_edge_case_rows(frame, vocabulary, count_elsewhere):
    documents_df = with_conflicting_columns(
        frame(make_edge_case_documents(), DOCUMENTS_SCHEMA)
    ).withColumn("n_tokens", lit("x"))
    counts_df = count_tokens(documents_df, vocabulary)
    expected = [
        (doc_id, count_elsewhere(text))
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert conflicting_columns_preserved(counts_df.collect())
    assert count_tokens(frame([], DOCUMENTS_SCHEMA), vocabulary).count() == 0
