import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from stakeline.llm import linking
from stakeline.llm.duplicates import drop_near_duplicates, group_near_duplicates
from stakeline.llm.minmax import MinMaxHasher
from stakeline.llm.queries import near_duplicate_groups
from stakeline.workspace import store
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


def brute_force_duplicates(texts, shingle_size, threshold_pct):
    """Group near-duplicates by the exact Jaccard similarity of every pair that shares a shingle."""
    shingles = {}
    inverted_index = defaultdict(list)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        overlaps = Counter(
            other_id
            for shingle in shingles[doc_id]
            for other_id in inverted_index[shingle]
        )
        for other_id, intersection in overlaps.items():
            union = len(shingles[doc_id]) + len(shingles[other_id]) - intersection
            if (
                100 * intersection >= threshold_pct * union
                and other_id not in groups[doc_id]
            ):
                merged = groups[doc_id] | groups[other_id]
                groups.update(dict.fromkeys(merged, merged))
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    return [(n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in texts]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    rng = np.random.default_rng(0)
    hasher = MinMaxHasher(shingle_words=5, bands=20)
    unions = rng.integers(2**63, size=(1_000, 100))
    matches = hasher.signatures(list(unions[:, :80])) == hasher.signatures(
        list(unions[:, 20:])
    )
    assert matches[:, 0::2].mean() == pytest.approx(0.6, abs=0.01)
    assert matches[:, 1::2].mean() == pytest.approx(0.6, abs=0.01)
    assert matches.mean(axis=1).var() < 1.15 * 0.6 * 0.4 / 120
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(0.6**6, rel=0.15)


def test_query_matches_brute_force(spark, data_dirs):
    texts = {
        row["doc_id"]: row["text"]
        for row in load_records(data_dirs["medium"], "documents")
    }
    assert_same_rows(
        near_duplicate_groups(spark, data_dirs["medium"]),
        brute_force_duplicates(texts, 3, 85),
    )


def test_large_clusters_chains_and_boilerplate_need_few_comparisons(frame, monkeypatch):
    rng = random.Random(0)
    original, boilerplate, chain_base, borderline = (
        generate_words(seed, 150) for seed in range(4)
    )
    texts = [original] * 400
    texts += [
        replace_words(original, rng.sample(range(150), rng.randint(1, 5)), n)
        for n in range(500)
    ]
    texts += [
        boilerplate + generate_words(100 + n, rng.randint(12, 60)) for n in range(300)
    ]
    texts += [replace_words(chain_base, range(0, 10 * step, 5)) for step in range(15)]
    texts += [borderline[:104], borderline[:84], borderline[21:104]]
    rng.shuffle(texts)
    rows = [document(doc_id, words) for doc_id, words in enumerate(texts)]

    comparison_counts = []
    original_tiled = linking._tiled

    def tiled_spy(members):
        comparison_counts.append(original_tiled(members).count())
        return original_tiled(members)

    monkeypatch.setattr(linking, "_tiled", tiled_spy)
    expected = brute_force_duplicates({row[0]: row[1] for row in rows}, 5, 80)
    assert_same_rows(group_near_duplicates(frame(rows, DOCUMENTS_SCHEMA)), expected)
    assert sum(comparison_counts) < 10 * len(rows)


def test_finds_all_pairs_in_large_bucket_whose_pivot_has_few_matches(
    frame, monkeypatch
):
    monkeypatch.setattr(linking, "_BLOCK_SHINGLES", 1_000)
    rng = random.Random(1)
    originals = [rng.sample(range(40), 20) for _ in range(30)]
    shingle_rows = [(node, [*originals[node // 2], 100 + node]) for node in range(60)]
    member_rows = [(0, node, 21, 1) for node in range(60)]
    members = frame(member_rows, "bucket long, node long, size long, mates long")
    clusters = linking.cluster_similar_nodes(
        members,
        frame(shingle_rows, "node long, shingles array<long>"),
        Fraction(9, 10),
        store,
    )
    assert_same_rows(clusters, [(node, node - 1) for node in range(1, 60, 2)])


def test_groups_edge_case_rows(frame):
    rows = make_edge_case_documents() + [
        document(20, "12\t34\r\n!?"),
        document(21, generate_words(9, 40)),
        document(22, replace_words(generate_words(5, 60_000), [59_999])),
        document(23, "kalo\x00MI \U0001f600 \U00010400nata\xa0ri İso"),
        document(24, "kalo\x00MI \U0001f600 \U00010400nata ri İso"),
    ]
    grouped = group_near_duplicates(
        with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA))
    ).collect()
    assert len(grouped) == len(rows)
    dropped = {row.doc_id: row.component_id for row in grouped if not row.kept}
    assert dropped == {20: 4, None: 21, 22: 5, 23: 12}
    shingle_counts = {row.doc_id: row.n_shingles for row in grouped}
    assert [shingle_counts[doc_id] for doc_id in (1, 2, 3, 4, 6, 7)] == [
        0,
        0,
        0,
        1,
        1,
        36,
    ]


def test_deduplication_preserves_columns_and_keeps_one_copy_of_duplicate_rows(frame):
    rows = make_edge_case_documents() + [
        document(20, generate_words(7, 40)),
        document(8, generate_words(8, 40), source="other"),
    ]
    documents = with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA))
    documents = documents.withColumn("kept", create_map(lit("lang"), "lang"))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        {row[:2] for row in make_edge_case_documents()},
    )
    assert conflicting_columns_preserved(deduplicated.collect())


def test_handles_empty_input_and_rejects_invalid_threshold(frame):
    assert group_near_duplicates(frame([], DOCUMENTS_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(frame([], DOCUMENTS_SCHEMA), threshold=0)
