import numpy as np
import pytest
from pyspark.sql.functions import col, lit, substring_index

from stakeline.llm.quality import score_quality
from stakeline.llm.queries import document_quality, read_corpus_table
from stakeline.llm.urls import url_host, url_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    document,
    make_edge_case_documents,
    load_records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def score_by_source(documents_df, labels_df, **options):
    return score_quality(documents_df, labels_df, col("source"), col("lang"), **options)


def test_predicts_held_out_labels(spark, data_dirs):
    documents_df = read_corpus_table(spark, data_dirs["medium"], "documents")
    labels_df = read_corpus_table(spark, data_dirs["medium"], "labels")
    scored_df = score_by_source(
        documents_df, labels_df.filter("doc_id % 3 != 0"), training_rows=250
    )
    holdout_rows = scored_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert np.mean([row.keep for row in holdout_rows if row.quality]) >= 0.97
    assert np.mean([not row.keep for row in holdout_rows if not row.quality]) >= 0.85


def test_identical_text_is_scored_by_site_and_sparse_sites_shrink_to_parent_rate(frame):
    positives_by_site = {
        "good/a": 39,
        "good/b": 33,
        "bad/a": 1,
        "bad/b": 8,
        "mix/a": 30,
        "mix/b": 12,
    }
    site_labels = [
        (site, int(n < positives))
        for site, positives in positives_by_site.items()
        for n in range(40)
    ]
    site_labels += [("rare/a", 0)]
    eval_sites = [*positives_by_site, "rare/a", "new/a", "good/new", "bad/new"]
    site_labels += [(site, None) for site in eval_sites]
    pages_df = frame(
        [
            (n, "the same words", f"https://{site}/{n}")
            for n, (site, _) in enumerate(site_labels)
        ],
        "doc_id long, text string, url string",
    )
    labels_df = frame(
        [(n, label) for n, (_, label) in enumerate(site_labels)], LABELS_SCHEMA
    )
    path_prefix = substring_index(url_path("url"), "/", 2)
    scored_df = score_quality(pages_df, labels_df, url_host("url"), path_prefix)
    rows_by_site = {
        row.host + row.path: row
        for row in sorted(scored_df.collect())[-len(eval_sites) :]
    }
    scores = {site: row.quality_score for site, row in rows_by_site.items()}

    assert len({row.text_score for row in rows_by_site.values()}) == 1
    for site, positives in positives_by_site.items():
        assert scores[site] == pytest.approx(positives / 40, abs=0.04)
    assert scores["new/a"] == pytest.approx(123 / 241, abs=0.01)
    assert scores["bad/a"] < scores["rare/a"] < scores["new/a"]
    assert scores["bad/new"] < 0.2 and scores["good/new"] > 0.8
    assert rows_by_site["good/new"].path_rate == pytest.approx(
        rows_by_site["good/new"].host_rate
    )


def test_handles_edge_case_documents_and_labels(frame):
    labels = [
        (1, 0),
        (2, 0),
        (5, 1),
        (7, 1),
        (8, None),
        (10, 1),
        (10, 0),
        (None, 1),
        (99, 0),
    ]
    documents_df = with_conflicting_columns(
        frame(make_edge_case_documents(), DOCUMENTS_SCHEMA)
    ).withColumn("quality", lit(0))
    scored_df = score_by_source(documents_df, frame(labels, LABELS_SCHEMA))
    expected = collect_sorted_rows(documents_df, "doc_id", "source", "lang")
    assert collect_sorted_rows(scored_df, "doc_id", "host", "path") == expected
    rows = scored_df.collect()
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert len({row.quality_score for row in rows if row.doc_id in (1, 2)}) == 1
    assert len({row for row in rows if row.doc_id == 10}) == 1


def test_handles_empty_tables(frame):
    documents_df = frame([document(1, "a"), document(2, "b c")], DOCUMENTS_SCHEMA)
    unlabelled_df = score_by_source(documents_df, frame([], LABELS_SCHEMA))
    assert (
        collect_sorted_rows(unlabelled_df, "quality_score", "keep") == [(0.5, True)] * 2
    )
    assert (
        score_by_source(
            frame([], DOCUMENTS_SCHEMA), frame([(1, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_query_scores_every_document(spark, data_dirs):
    ids = [(row["doc_id"],) for row in load_records(data_dirs["small"], "documents")]
    assert collect_sorted_rows(
        document_quality(spark, data_dirs["small"]).dropna(), "doc_id"
    ) == sorted(ids)
