"""Run each corpus operator with its production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
)

from stakeline.llm.decontamination import flag_contamination
from stakeline.llm.duplicates import group_near_duplicates
from stakeline.llm.language import identify_languages, train_language_model
from stakeline.llm.mixing import compute_damped_weights, mix_sources
from stakeline.llm.neighbours import build_index, find_neighbours
from stakeline.llm.personal_data import PII_TYPES, detect_pii
from stakeline.llm.quality import score_quality
from stakeline.llm.sharding import shuffle_into_shards
from stakeline.llm.tokens import count_tokens, load_vocabulary
from stakeline.llm.urls import classify_urls
from stakeline.sources.tables import repartition_small_scan

NUM_SHARDS = 24
VOCABULARY_FILE = "piece_bpe_32k.model"

_URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""

# Bytes a document's id occupies in a shard, in addition to its text.
_ID_BYTES = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    documents = read_corpus_table(spark, data_dir, "documents")
    return repartition_small_scan(documents.select("doc_id", "text", *extra_columns))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, spark.sql(_URL_RULES)).drop("url")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return find_neighbours(build_index(embeddings, k=20), queries)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark).drop("text")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count, and return one manifest row per slot."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(documents, NUM_SHARDS).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + _ID_BYTES).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents.drop("lang"), model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and the other documents on the same site.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    documents = _read_documents(spark, data_dir, "source", "lang")
    labels = read_corpus_table(spark, data_dir, "labels")
    return score_quality(documents, labels, host=col("source"), path=col("lang"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold on three-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-type counts and a hash of unobfuscated spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return array_size(F.filter(spans, lambda span: span.kind == kind)).cast("long")

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(plain_spans, kind).alias(f"n_{kind}") for kind in PII_TYPES],
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (array_size("spans") - array_size(plain_spans))
        .cast("long")
        .alias("n_disguised"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a training stream that downweights large sources."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source"
    )
    return mix_sources(documents, compute_damped_weights(documents))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens.

    The vocabulary is read from ``tokenizer_dir``, or else from ``$TOKENIZER_DIR``.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return count_tokens(
        _read_documents(spark, data_dir), load_vocabulary(model_path)
    ).drop("text")
