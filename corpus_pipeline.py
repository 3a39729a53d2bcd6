"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the session, the previous stage's output, and the input table directory. All stages
but the last only filter rows and leave every column unchanged. Every stage accepts nulls in any
column, processes texts without truncation, and returns an empty result for empty input.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stakeline.llm.decontamination import drop_contaminated
from stakeline.llm.duplicates import drop_near_duplicates
from stakeline.llm.language import filter_by_language_score, train_language_model
from stakeline.llm.mixing import compute_damped_weights, select_mixture
from stakeline.llm.queries import NUM_SHARDS, read_corpus_table
from stakeline.llm.sharding import shuffle_into_shards, write_shards
from stakeline.session import build_session
from stakeline.sources import files
from stakeline.workspace import scratch_tables, store

logger = logging.getLogger("corpus_pipeline")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and keep texts in a known language.

    Drops texts that are null, contain no letters, are mostly in an unknown script or have an
    ambiguous language. If no document is labelled, all rows are dropped. A document needs no label
    of its own to pass, and duplicate rows are preserved.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Null ids sort last and ties are broken by hash. Identical rows are reduced to one. Texts without
    words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase an item in the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample sources larger than the mean to the square root of their relative size.

    Other sources keep all their rows. Null counts as a source, and duplicate rows count separately.
    """
    return select_mixture(docs, compute_damped_weights(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into equal-sized shards, adding or overwriting ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for name, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
            if logger.isEnabledFor(logging.INFO):
                logger.info("%s kept %d documents", name, docs.count())
        return store(final_stage(spark, docs, sf_dir))


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder of documents into training shards, and log what each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="has documents.parquet and benchmark.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    if files.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    write_shards(run(spark, options.data), options.output)
    logger.info("the shards are in %s", options.output)


if __name__ == "__main__":
    main()
