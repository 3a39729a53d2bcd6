import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from stakeline.llm import neighbours
from stakeline.llm.dimension_scan import (
    Vectors,
    block_slices,
    critical_shares,
    prune_candidate_pairs,
)
from stakeline.llm.neighbours import build_index, find_neighbours, measure_recall
from stakeline.llm.queries import nearest_neighbours
from tests.llm.support import load_records, with_conflicting_columns
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        results += [
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, start=1)
        ]
    return results


def recall(actual, expected):
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    return len(hits) / len(expected)


def test_query_meets_recall_target_with_exact_scores(spark, data_dirs):
    rows = load_records(data_dirs["medium"], "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    actual = sorted(nearest_neighbours(spark, data_dirs["medium"]).collect())
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_first_block_prunes_distant_candidates_and_keeps_near_ones():
    rng = np.random.default_rng(0)
    query = rng.normal(size=(1, 64)) / 8
    near_candidates = query + rng.normal(size=(2_000, 64)) / 30
    candidates = np.vstack([near_candidates, rng.normal(size=(2_000, 64)) / 8])

    def make_vectors(first_id, matrix):
        blocks = [matrix[:, block_slice] for block_slice in block_slices(64)]
        return Vectors(first_id + np.arange(len(matrix)), matrix, blocks)

    thresholds = np.array([(near_candidates @ query[0]).min()])
    first_block_shares = critical_shares(64, 0.001)[:1]
    _, retained = prune_candidate_pairs(
        make_vectors(-1, query),
        thresholds,
        make_vectors(0, candidates),
        first_block_shares,
    )
    assert np.count_nonzero(retained < 2_000) >= 1_998
    assert np.count_nonzero(retained >= 2_000) < 400
    assert critical_shares(64, 0.0) == [1.0] * 4


def test_search_handles_varying_norms_and_skew_across_tiles(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_VALUES", 40 * 30)
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(12, 40))[np.arange(3_000) % 12]
        + rng.normal(size=(3_000, 40)) / 3
    )
    matrix *= rng.uniform(0.5, 2, size=(3_000, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = frame(vectors.items(), EMBEDDINGS_SCHEMA)
    queries_df = embeddings_df.filter(col("vec_id") % 20 == 0)

    index = build_index(embeddings_df, k=10, sample_rows=1_000)
    actual = sorted(find_neighbours(index, queries_df).collect())
    expected = brute_force_neighbours(vectors, range(0, 3_000, 20), 10)
    assert index.entries.count() == 3_000
    assert index.probes < len(index.centroids) / 2
    assert recall(actual, expected) >= 0.9
    assert [row.vec_id for row in actual[:10]] == list(range(3, 33, 3))
    assert measure_recall(index, queries_df) == pytest.approx(recall(actual, expected))


def test_search_handles_invalid_vectors_ties_duplicates_and_too_few_candidates(frame):
    valid = {0: [1.0, 0.0], 1: [2.0, 1.0], 2: [2.0, -1.0], -20: [-1.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [9, 9]),
        (1, valid[1]),
        (2, [3, 3]),
    ]
    embeddings_df = with_conflicting_columns(frame(rows, EMBEDDINGS_SCHEMA))
    assert_same_rows(
        find_neighbours(build_index(embeddings_df), embeddings_df),
        brute_force_neighbours(valid, valid, 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(frame, rows):
    embeddings_df = frame(rows, EMBEDDINGS_SCHEMA)
    assert find_neighbours(build_index(embeddings_df), embeddings_df).count() == 0
