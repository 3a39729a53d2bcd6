from collections import Counter

import pytest

import corpus_pipeline
from stakeline.workspace import store
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    conflicting_columns_preserved,
    document,
    replace_words,
    make_edge_case_documents,
    generate_words,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_drops_only_expected_documents(spark, frame, tmp_path):
    benchmark_words = generate_words(1_000, 30)
    rows = make_edge_case_documents() + [
        document(n, generate_words(n, 100), source="hot") for n in range(100, 180)
    ]
    rows += [
        document(200, generate_words(100, 100)),
        document(201, replace_words(generate_words(101, 100), [50])),
        document(
            202, generate_words(202, 70) + benchmark_words + generate_words(203, 70)
        ),
    ]
    frame([(1, " ".join(benchmark_words))], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    documents_df = with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA))
    input_dtypes = documents_df.dtypes
    input_ids = Counter(row[0] for row in rows)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = store(stage(spark, documents_df, str(tmp_path)))
        output_ids = Counter(
            doc_id for (doc_id,) in documents_df.select("doc_id").collect()
        )
        input_ids, dropped_by_stage[name] = output_ids, input_ids - output_ids

    assert dropped_by_stage["language_id"] == Counter([1, 2, 3, 4, None])
    assert dropped_by_stage["near_dedup"] == Counter([10, 200, 201])
    assert dropped_by_stage["decontamination"] == Counter([202])
    # With 89 documents in three sources, the dominant source is downsampled to sqrt(80 * 89 / 3).
    # The tolerance allows for documents emitted before another source's next scheduled slot.
    assert dropped_by_stage["mixing"].keys() < set(range(100, 180))
    assert 48 <= 80 - dropped_by_stage["mixing"].total() <= 55
    assert not dropped_by_stage["sharding"]
    assert documents_df.dtypes == [*input_dtypes, ("shard", "int"), ("slot", "bigint")]
    assert conflicting_columns_preserved(documents_df.collect())


def test_empty_corpus_produces_empty_shards(spark, frame, tmp_path):
    frame([], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], BENCHMARK_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    shards_df = corpus_pipeline.run(spark, str(tmp_path))
    assert shards_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert shards_df.count() == 0


def test_cli_writes_shards_logs_counts_and_refuses_to_overwrite(
    spark, frame, tmp_path, caplog
):
    rows = [document(n, generate_words(n, 60)) for n in range(30)] + [
        document(30, generate_words(0, 60))
    ]
    frame(rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], BENCHMARK_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    argv = ["--data", str(tmp_path), "--output", f"{tmp_path}/shards"]

    corpus_pipeline.main(argv)
    output_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sorted(row.doc_id for row in output_rows) == list(range(30))
    assert {row.shard for row in output_rows} == set(range(24))
    assert "language_id kept 31 documents" in caplog.messages
    assert "near_dedup kept 30 documents" in caplog.messages
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
