"""Detect documents that contain verbatim or paraphrased benchmark items."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
)

from stakeline.llm.batches import make_text_udf
from stakeline.llm.latent import fit_latent_space
from stakeline.llm.leak_search import LeakRules, LeakDetector
from stakeline.llm.rows import pack_rows, pack_with_key, row_hash, unpack_rows
from stakeline.operators.joins import join_lookup
from stakeline.workspace import Store, scratch_tables, store

_DEFAULT_RULES = LeakRules()


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = _DEFAULT_RULES,
    answer_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_characters: int = 2_000_000,
) -> DataFrame:
    """Add a ``contaminated`` flag, the matching ``item_ids`` and match metrics to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns and an optional ``answer_column``; without
    it, an item's last four words are used as the answer. A latent space is fitted to all passages
    of both tables. Every document window is compared in that space with the items and with short
    passages from them. Candidate matches are verified by longest common subsequence and checked for
    the answer, according to ``rules``. ``overlap``, ``answer_found`` and ``cosine`` describe the
    best match and are null for clean documents.

    The benchmark is broadcast in blocks of about ``block_characters``, with one scan per block.

    Null or empty texts are clean, and long texts are not truncated. Items that are null or have
    fewer than six words never match, and an empty benchmark leaves all documents clean. All rows
    are preserved, including duplicates, and ids may be null or non-unique. Empty input produces
    empty output. Result columns overwrite input columns with the same names.
    """
    keyed = pack_with_key(documents, id_column, text_column)
    matches = _find_leaks(
        keyed.drop("row"), benchmark, rules, answer_column, block_characters
    )
    flagged = join_lookup(keyed.drop("text"), matches, ["key"], "left").withColumns(
        {
            "contaminated": col("overlap").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
        }
    )
    return unpack_rows(
        flagged, "contaminated", "item_ids", "overlap", "answer_found", "cosine"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = _DEFAULT_RULES,
    answer_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_characters: int = 2_000_000,
) -> DataFrame:
    """Drop the documents that ``flag_contamination`` would flag, preserving the input columns."""
    keyed = pack_with_key(documents, id_column, text_column)
    matches = _find_leaks(
        keyed.drop("row"), benchmark, rules, answer_column, block_characters
    )
    return unpack_rows(
        join_lookup(keyed.drop("text"), matches.select("key"), ["key"], "left_anti")
    )


def _find_leaks(
    keyed: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules,
    answer_column: str | None,
    block_characters: int,
) -> DataFrame:
    """Return one row per ``key`` whose ``text`` matches at least one benchmark item."""
    answer = col(answer_column) if answer_column else lit(None)
    items = benchmark.select("item_id", "text", answer.cast("string").alias("answer"))
    items = pack_rows(items.dropna(subset="text").distinct()).select(
        "row.*", row_hash().alias("item")
    )
    with scratch_tables(keyed.sparkSession) as persist:
        items = persist(items)
        corpus = keyed.select("text", col("key.hash").alias("seed"))
        space = fit_latent_space(corpus.union(items.select("text", "item")))

        total_chars = items.agg(
            F.sum(length(concat_ws(" ", "text", "answer")))
        ).first()[0]
        num_blocks = math.ceil((total_chars or 1) / block_characters)
        leaks = []
        for index in range(num_blocks):
            block = items.filter(pmod("item", num_blocks) == index).select(
                "item", "text", "answer"
            )
            leaks.append(
                _scan(keyed, LeakDetector(space, block.collect(), rules), persist)
            )

        item_ids = items.select("item", "item_id")
        leaks_with_ids = join_lookup(reduce(DataFrame.union, leaks), item_ids, ["item"])
        matches = leaks_with_ids.groupBy("key").agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max(struct("overlap", "answer_found", "cosine")).alias("best"),
        )
        return store(matches.select("key", "item_ids", "best.*"))


def _scan(keyed: DataFrame, detector: LeakDetector, persist: Store) -> DataFrame:
    broadcast = keyed.sparkSession.sparkContext.broadcast(detector)
    schema = (
        "struct<overlap: double, answer_found: boolean, cosine: double, item: long>"
    )
    search_udf = make_text_udf(
        keyed.sparkSession, f"leaks array<{schema}>", lambda: broadcast.value.search
    )
    leaks = persist(keyed.select("key", inline(search_udf("text")["leaks"])))
    broadcast.destroy()
    return leaks
