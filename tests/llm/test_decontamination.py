import random
import re

import numpy as np
from pyspark.sql.functions import lit

from stakeline.llm.decontamination import drop_contaminated, flag_contamination
from stakeline.llm.latent import (
    PASSAGE_WORDS,
    NUM_TERMS,
    fit_latent_space,
    tokenize_words,
    hashes_to_terms,
)
from stakeline.llm.leak_search import lcs_length
from stakeline.llm.queries import benchmark_leaks
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    conflicting_columns_preserved,
    document,
    replace_words,
    make_edge_case_documents,
    generate_words,
    load_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(200):
        left, right = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        dp = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            diagonal = dp[i, j] + (left[i] == right[j])
            dp[i + 1, j + 1] = max(diagonal, dp[i, j + 1], dp[i + 1, j])
        assert lcs_length(left, right) == dp[-1, -1]


def test_singular_values_match_exact_svd(frame):
    texts = [" ".join(generate_words(i % 12, PASSAGE_WORDS)) for i in range(240)]
    passages = frame(enumerate(texts), "seed long, text string").repartition(3)
    space = fit_latent_space(passages, rank=32)

    words = tokenize_words(texts)
    terms = words.by_text(hashes_to_terms(words.hashes))
    counts = np.array([np.bincount(passage, minlength=NUM_TERMS) for passage in terms])
    idf = np.log((len(texts) + 1) / (np.count_nonzero(counts, axis=0) + 0.5))
    matrix = (counts / np.linalg.norm(counts, axis=1, keepdims=True) * idf)[
        :, counts.any(axis=0)
    ]
    np.testing.assert_allclose(space.idf[:NUM_TERMS], idf)
    expected = np.linalg.svdvals(matrix)
    np.testing.assert_allclose(space.singular_values[:12], expected[:12], rtol=1e-3)


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_dirs):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    data_dir = data_dirs["medium"]
    items = {
        row["item_id"]: normalize(row["text"])
        for row in load_records(data_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in load_records(data_dir, "documents")
    }
    matches = {
        n: [i for i, item in items.items() if item in text] for n, text in texts.items()
    }
    actual = benchmark_leaks(spark, data_dir).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert sum(map(bool, matches.values())) > 10
    assert_same_rows(
        actual, [(doc_id, bool(ids), ids) for doc_id, ids in matches.items()]
    )


def test_detects_items_of_any_length_at_any_offset(frame):
    items = {
        length: generate_words(length, length)
        for length in (6, 11, 15, 23, 45, 46, 64, 200)
    }
    rows = [
        document(
            1000 * length + offset,
            generate_words(-1000 - offset, offset)
            + item
            + generate_words(999, suffix_length),
        )
        for length, item in items.items()
        for offset in range(33)
        for suffix_length in [50 * (offset % 2)]
    ]
    benchmark = frame(
        [(length, " ".join(item)) for length, item in items.items()], BENCHMARK_SCHEMA
    )
    flagged = flag_contamination(
        frame(rows, DOCUMENTS_SCHEMA), benchmark, block_characters=1_500
    )
    expected = [(row[0], [row[0] // 1000], 1.0) for row in rows]
    assert_same_rows(flagged.select("doc_id", "item_ids", "overlap"), expected)


def test_long_excerpt_is_flagged_but_loose_paraphrase_requires_answer(frame):
    item = generate_words(1, 40)
    paraphrase = replace_words(item, range(1, 40, 3))
    cases = {
        1: [word.upper() + "!!" for word in item],
        2: replace_words(item, range(2, 40, 5)),
        3: [*paraphrase, "so", "Zebra", "42."],
        4: [*paraphrase, "so", "zebra", "43"],
        5: sorted(item),
        6: [*item[:8], "zebra", "42"],
        7: item[:22] + ["filler"] * 100,
    }
    rows = [
        document(n, generate_words(n + 10, 64) + snippet + generate_words(n + 20, 70))
        for n, snippet in cases.items()
    ]
    rows += [
        document(doc_id, generate_words(doc_id, 200)) for doc_id in range(100, 200)
    ]
    benchmark = frame(
        [(7, " ".join(item), "zebra 42")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    flagged = flag_contamination(
        frame(rows, DOCUMENTS_SCHEMA), benchmark, answer_column="answer"
    )
    assert_same_rows(
        flagged.filter("contaminated").select("doc_id", "overlap", "answer_found"),
        [(1, 1.0, False), (2, 0.8, False), (3, 0.675, True), (7, 0.55, False)],
    )


def test_flags_13_word_but_not_12_word_excerpts_of_long_item(frame):
    item = generate_words(1, 90)

    def make_document_with_excerpt(doc_id, words):
        return document(
            doc_id,
            [
                *generate_words(doc_id, doc_id % 37),
                "x",
                *words,
                "y",
                *generate_words(999, 30),
            ],
        )

    rows = [
        make_document_with_excerpt(1000 * length + start, item[start : start + length])
        for length in (12, 13)
        for start in range(len(item) - length + 1)
    ]
    flagged = flag_contamination(
        frame(rows, DOCUMENTS_SCHEMA), frame([(1, " ".join(item))], BENCHMARK_SCHEMA)
    )
    lengths = [row.doc_id // 1000 for row in flagged.filter("contaminated").collect()]
    assert set(lengths) == {13}
    assert len(lengths) >= 0.95 * 78


def test_handles_edge_case_rows_in_documents_and_benchmark(frame):
    items = [
        (1, " ".join(generate_words(5, 60_000)[-30:])),
        (2, " ".join(generate_words(9, 40))),
        (3, " ".join(generate_words(10, 40, "bb"))),
        (3, " ".join(generate_words(10, 40, "bb"))),
        (None, " ".join(generate_words(12, 40))),
        (5, None),
        (6, ""),
        (7, "12 34"),
    ]
    documents = with_conflicting_columns(
        frame(make_edge_case_documents(), DOCUMENTS_SCHEMA)
    ).withColumn("overlap", lit("x"))
    rows = flag_contamination(documents, frame(items, BENCHMARK_SCHEMA)).collect()
    leaks = sorted((row.item_ids, row.doc_id) for row in rows if row.contaminated)
    assert leaks == [([], 11), ([1], 5), ([2], None), ([3], 10), ([3], 10)]
    assert len(rows) == len(make_edge_case_documents())
    assert conflicting_columns_preserved(rows)


def test_handles_empty_tables(frame):
    rows = [document(1, generate_words(1, 20))]
    assert_same_rows(
        drop_contaminated(frame(rows, DOCUMENTS_SCHEMA), frame([], BENCHMARK_SCHEMA)),
        rows,
    )
    assert (
        flag_contamination(
            frame([], DOCUMENTS_SCHEMA), frame([], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
