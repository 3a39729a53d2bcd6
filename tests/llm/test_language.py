import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stakeline.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from stakeline.llm.queries import document_languages
from stakeline.operators.joins import BROADCAST_LIMIT_SETTING
from stakeline.session import session_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    conflicting_columns_preserved,
    document,
    make_edge_case_documents,
    generate_words,
    load_records,
    with_conflicting_columns,
)
from tests.metrics import sum_shuffle_writes, task_metrics
from tests.support import collect_sorted_rows

EXAMPLES = {
    "aa": generate_words(1, 300, "aa") + ["both"],
    "bb": generate_words(2, 300, "bb") + ["both"],
}


@pytest.fixture(scope="module")
def model(frame):
    rows = [document(1, words, language) for language, words in EXAMPLES.items()]
    return train_language_model(frame(rows, DOCUMENTS_SCHEMA))


def features(word, n):
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]


def reference_scores(word):
    for n in (0, 4, 3, 2, 1):
        counts = [
            Counter(feature for example in words for feature in features(example, n))
            for words in EXAMPLES.values()
        ]
        in_vocab = [
            f for f in features(word, n) if any(f in counter for counter in counts)
        ]
        if in_vocab:
            return [
                np.mean([math.log(c[f] / c.total() or 1e-7) for f in in_vocab])
                for c in counts
            ]


def test_scores_back_off_from_words_to_shorter_ngrams(model):
    texts = [
        EXAMPLES["bb"][0],
        "kalomisotaku",
        "xxungxx",
        "qkaq",
        "qöq",
        "я",
        " ".join(generate_words(3, 5, "aa") + generate_words(4, 4, "bb")),
    ]
    result = model.identify(texts)
    for text, language, score in zip(
        texts, result["lang_pred"], result["score"], strict=True
    ):
        likelihoods = np.exp(
            np.mean([reference_scores(word) for word in text.split()], axis=0)
        )
        assert language == list(EXAMPLES)[likelihoods.argmax()]
        assert score == pytest.approx(likelihoods.max() / likelihoods.sum(), abs=1e-5)


def test_ties_resolve_to_first_language_and_long_text_is_not_truncated(model):
    long_text = " ".join(
        generate_words(5, 20_000, "aa") + generate_words(6, 40_000, "bb")
    )
    result = model.identify(["BOTH!", long_text])
    assert result["lang_pred"].tolist() == ["aa", "bb"]
    assert result["score"][0] == 0.5


def test_filters_out_unknown_script_despite_score_of_at_least_half(frame, model):
    unknown = ["жили", "были", "λόγος"]
    known = generate_words(7, 9)
    texts = [unknown, unknown + known[:1], unknown + known, ["qöq"]]
    documents = frame(
        [document(doc_id, text) for doc_id, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    result = collect_sorted_rows(
        identify_languages(documents, model), "doc_id", "coverage", "score"
    )
    assert [coverage for _, coverage, _ in result] == [0, 0.25, 0.75, 1]
    assert all(score >= 0.5 for _, _, score in result)
    assert collect_sorted_rows(
        filter_by_language_score(documents, model), "doc_id"
    ) == [(2,), (3,)]


def test_held_out_documents_are_identified(spark, data_dirs):
    labels = {
        row["doc_id"]: row["lang"]
        for row in load_records(data_dirs["medium"], "documents")
    }
    rows = document_languages(spark, data_dirs["medium"]).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_handles_edge_case_rows_in_training_and_inference(frame):
    documents = with_conflicting_columns(
        frame(make_edge_case_documents(), DOCUMENTS_SCHEMA)
    ).withColumn("score", lit("x"))
    trained_model = train_language_model(documents)
    rows = identify_languages(documents, trained_model).collect()
    assert Counter(row.lang_pred for row in rows) == {"und": 5, "aa": 8, "bb": 2}
    assert {row.doc_id for row in rows if row.score == 0} == {1, 2, 3, 4, None}
    assert conflicting_columns_preserved(rows)

    filtered = filter_by_language_score(documents, trained_model)
    assert filtered.columns == documents.columns
    assert collect_sorted_rows(filtered, "score") == [("x",)] * 10


def test_small_model_keeps_most_frequent_features(frame):
    rows = [document(1, words, language) for language, words in EXAMPLES.items()]
    small_model = train_language_model(frame(rows, DOCUMENTS_SCHEMA), model_cells=300)
    assert sum(table.scores.size for table in small_model.tables.values()) <= 300
    assert small_model.identify([" ".join(generate_words(9, 9, "bb"))])[
        "lang_pred"
    ].tolist() == ["bb"]


@pytest.mark.parametrize("model_cells", [2**23, 4])
def test_very_rare_word_stays_in_vocabulary(frame, model_cells):
    rows = [
        document(1, "ka " * 1_200_000 + "zug", "aa"),
        document(2, "zugs " * 9, "bb"),
    ]
    trained_model = train_language_model(
        frame(rows, DOCUMENTS_SCHEMA), model_cells=model_cells
    )
    result = trained_model.identify(["zug"])
    assert result["lang_pred"].tolist() == ["aa"]
    # Unseen in "bb", the word gets a tenth of the frequency of "z" in "aa" (1 in 4,800,005 chars).
    assert result["score"][0] == pytest.approx(
        1 / (1 + 1_200_001 / 48_000_050), abs=1e-5
    )


def test_model_too_large_for_one_task_gives_same_results(frame, model):
    rows = [document(1, words, language) for language, words in EXAMPLES.items()]
    split_model = train_language_model(frame(rows, DOCUMENTS_SCHEMA), model_cells=40)
    texts = ["BOTH!", "xxungxx", "qöq", "я", "я kalo", "\u0301", *EXAMPLES["bb"][:30]]
    rows = make_edge_case_documents() + [
        document(100 + n, text) for n, text in enumerate(texts)
    ]
    documents = with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA))
    expected, actual = (
        identify_languages(documents, language_model)
        .orderBy("doc_id", "text")
        .collect()
        for language_model in (model, split_model)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-9)


def test_model_over_broadcast_limit_is_not_fully_collected(spark, frame):
    rows = [
        document(1, "ka " * 99 + "zug", "aa"),
        document(2, "lo " * 99 + "mist", "bb"),
    ]
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: 1_000}):
        trained_model = train_language_model(
            frame(rows, DOCUMENTS_SCHEMA), least_frequency=0.1
        )
    assert sum(len(table.hashes) for table in trained_model.tables.values()) == 2
    result = trained_model.identify(["ka", "zug", "zugs", "lo", "mist", "mis"])
    assert result["lang_pred"].tolist() == ["aa"] * 3 + ["bb"] * 3


def test_rare_words_are_shuffled_without_text_digest(spark, frame, tmp_path):
    # The vocabulary is synthetic.
    words = ["".join(letters) for letters in product("kalomi", repeat=4)]
    texts = np.random.default_rng(1).choice(words, (5_000, 20)).tolist()
    documents = frame(
        [document(n, text) for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    ).coalesce(1)
    split_model = train_language_model(documents, model_cells=1)
    settings = {BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, settings), task_metrics(
        spark, tmp_path / "log"
    ) as metrics:
        predictions = identify_languages(documents, split_model)
    assert collect_sorted_rows(predictions, "lang_pred", "coverage") == [
        ("aa", 1.0)
    ] * len(texts)
    assert sum_shuffle_writes(metrics, "Bytes") < 30 * sum(map(len, texts))


def test_handles_empty_input_in_training_and_inference(frame, model):
    empty_model = train_language_model(frame([], DOCUMENTS_SCHEMA))
    predictions = identify_languages(
        frame([document(1, "kalo")], DOCUMENTS_SCHEMA), empty_model
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("und", 0.0)]
    assert identify_languages(frame([], DOCUMENTS_SCHEMA), model).count() == 0
