import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from stakeline.llm.hypergeometric import sample_hypergeometric
from stakeline.llm.queries import shard_manifest
from stakeline.llm.sharding import (
    build_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    conflicting_columns_preserved,
    make_edge_case_documents,
    get_physical_plan,
    load_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def expected_shard_positions(num_rows, num_shards):
    return sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


def draw_samples(spark, num_samples, *parameters):
    sample_col = sample_hypergeometric(
        *[lit(value).cast("long") for value in parameters], col("id")
    )
    return np.array(
        [value for (value,) in spark.range(num_samples).select(sample_col).collect()]
    )


def test_samples_follow_hypergeometric_distribution(spark):
    observed = Counter(draw_samples(spark, 20_000, 12, 20, 10))
    expected = {
        k: 20_000 * math.comb(12, k) * math.comb(8, 10 - k) / math.comb(20, 10)
        for k in range(2, 11)
    }
    assert observed.keys() <= expected.keys()
    assert sum((observed[k] - mean) ** 2 / mean for k, mean in expected.items()) < 27


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    samples = draw_samples(spark, 400, 10**10, 4 * 10**10, 120_000)
    assert samples.mean() == pytest.approx(30_000, abs=30)
    assert samples.std() == pytest.approx(150, rel=0.15)


def test_communication_matrix_has_exact_marginals_and_random_cells(frame):
    sender_sizes = [(3 * sender, 1_000 + sender) for sender in range(70)]
    matrix = np.zeros((70, 4), int)
    cells_df = build_communication_matrix(
        frame(sender_sizes, "sender int, rows long"), 4
    )
    for sender, shard, num_rows in cells_df.collect():
        matrix[sender // 3, shard] = num_rows
    assert matrix.sum(axis=1).tolist() == [num_rows for _, num_rows in sender_sizes]
    assert matrix.sum(axis=0).tolist() == [18_104, 18_104, 18_104, 18_103]
    stddev = (matrix - matrix.mean(axis=1, keepdims=True)).std()
    assert stddev == pytest.approx(math.sqrt(1_035 * 3 / 16), rel=0.2)


def test_shuffle_is_balanced_deterministic_and_uncorrelated_with_input_order(spark):
    input_df = spark.range(0, 10_003, numPartitions=5)
    shuffled_rows = collect_sorted_rows(shuffle_into_shards(input_df, 7))
    assert sorted(row[1:] for row in shuffled_rows) == expected_shard_positions(
        10_003, 7
    )
    assert np.abs(np.corrcoef(np.array(shuffled_rows).T)[0, 1:]).max() < 0.04
    same_shard_rate = np.mean(np.diff([shard for _, shard, _ in shuffled_rows]) == 0)
    assert same_shard_rate == pytest.approx(1 / 7, abs=0.015)
    assert collect_sorted_rows(shuffle_into_shards(input_df, 7)) == shuffled_rows
    assert (
        collect_sorted_rows(shuffle_into_shards(input_df, 7, seed=1)) != shuffled_rows
    )


def test_preserves_edge_case_rows_with_more_shards_than_rows(frame):
    input_df = with_conflicting_columns(
        frame(make_edge_case_documents(), DOCUMENTS_SCHEMA)
    ).withColumn("shard", lit("old"))
    shuffled_df = shuffle_into_shards(input_df, 24)
    assert_same_rows(
        shuffled_df.select(input_df.columns[:5]), make_edge_case_documents()
    )
    assert collect_sorted_rows(
        shuffled_df, "shard", "slot"
    ) == expected_shard_positions(len(make_edge_case_documents()), 24)
    assert conflicting_columns_preserved(shuffled_df.collect())


def test_accepts_empty_input_and_rejects_zero_shards(frame):
    assert shuffle_into_shards(frame([], DOCUMENTS_SCHEMA), 3).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        shuffle_into_shards(frame([], DOCUMENTS_SCHEMA), 0)


def test_shard_files_sorted_by_path_preserve_slot_order(spark, tmp_path):
    shuffled_df = shuffle_into_shards(spark.range(0, 230, numPartitions=3), 2)
    write_shards(shuffled_df, str(tmp_path / "shards"), rows_per_file=10)
    sorted_rows = collect_sorted_rows(shuffled_df, "shard", "slot", "id")
    for shard in range(2):
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*/*.parquet"))
        ids_per_file = [pq.ParquetFile(path).read()["id"].to_pylist() for path in paths]
        assert list(map(len, ids_per_file)) == [10] * 11 + [5]
        assert sum(ids_per_file, []) == [
            row_id for row_shard, _, row_id in sorted_rows if row_shard == shard
        ]


def test_write_handles_edge_cases_and_empty_input_and_refuses_to_overwrite(
    spark, frame, tmp_path
):
    shuffled_df = shuffle_into_shards(
        with_conflicting_columns(frame(make_edge_case_documents(), DOCUMENTS_SCHEMA)), 3
    )
    write_shards(shuffled_df, str(tmp_path / "odd"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(shuffled_df.limit(0), str(tmp_path / "odd"))
    output_df = spark.read.parquet(str(tmp_path / "odd"))
    assert_same_rows(
        output_df.select(shuffled_df.columns[:5]), make_edge_case_documents()
    )
    assert conflicting_columns_preserved(output_df.collect())

    write_shards(shuffled_df.limit(0), str(tmp_path / "none"))
    assert not list(tmp_path.glob("none/shard=*"))


def test_manifest_lists_every_document_without_python_udfs(spark, data_dirs):
    manifest_df = shard_manifest(spark, data_dirs["medium"])
    documents = load_records(data_dirs["medium"], "documents")
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in documents}
    assert_same_rows(
        manifest_df.drop("shard", "slot"),
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded_texts.items()
        ],
    )
    assert collect_sorted_rows(
        manifest_df, "shard", "slot"
    ) == expected_shard_positions(len(encoded_texts), 24)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(manifest_df))
