"""Near-duplicate detection using min-max hash LSH bands, verified on full shingle sets.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no
comparisons. Nodes that share a bucket are clustered by ``llm.linking``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    monotonically_increasing_id,
)

from stakeline.llm.batches import make_text_udf
from stakeline.llm.linking import cluster_similar_nodes
from stakeline.llm.minmax import MinMaxHasher
from stakeline.llm.rows import expand_struct, pack_with_key, unpack_rows
from stakeline.operators.components import with_component
from stakeline.operators.joins import join_lookup, join_salted
from stakeline.workspace import Store, scratch_tables, store

# Maximum probability that a pair exactly at the similarity threshold shares no bucket.
_FALSE_NEGATIVE_RATE = 1e-5


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set contains
    its distinct n-grams of ``shingle_words`` words, or one shingle of all its words if it has
    fewer. Two documents are linked if the Jaccard similarity of their full sets is at least
    ``threshold``. Each connected component is labeled with its smallest id, and that document is
    kept.

    Null, empty or blank texts have no shingles or links; long texts are not truncated. Null ids
    sort last. Distinct rows with the same id remain separate documents, with a hash as the
    tiebreaker. Duplicate rows get the same result, and empty input produces empty output. Other
    columns are not read.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    keyed = pack_with_key(texts, "id", "text").drop("row")
    return _find_representatives(keyed, shingle_words, threshold).select(
        col("key.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("keeper.id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the distinct rows that ``group_near_duplicates`` keeps, with all input columns."""
    keyed = pack_with_key(documents, id_column, text_column)
    representatives = _find_representatives(keyed.drop("row"), shingle_words, threshold)
    counts = representatives.groupBy(
        "key", (col("key") == col("keeper")).alias("kept")
    ).count()
    duplicate_keys = store(counts.filter(~col("kept") | (col("count") > 1)))

    rows = keyed.drop("text")
    unique = join_lookup(rows, duplicate_keys.select("key"), ["key"], "left_anti")
    repeated = join_lookup(
        rows, duplicate_keys.filter("kept").select("key"), ["key"], "left_semi"
    )
    return unpack_rows(unique.unionByName(repeated.dropDuplicates(["key"])))


def _find_representatives(
    keyed: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and the smallest key in its component."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    spark = keyed.sparkSession
    hasher = MinMaxHasher.for_threshold(shingle_words, threshold, _FALSE_NEGATIVE_RATE)
    schema = "size long, fingerprint binary, buckets array<long>"
    sketch_udf = make_text_udf(spark, schema, lambda: hasher.sketch)
    with scratch_tables(spark) as persist:
        sketches = persist(keyed.select("key", expand_struct(sketch_udf("text"))))
        nodes = persist(_deduplicate_sketches(sketches))
        members = persist(_find_candidate_buckets(nodes, persist))
        candidates = nodes.join(members, "node", "left_semi")
        shingle_sets = persist(
            _compute_shingle_sets(keyed, candidates, hasher, persist)
        )
        components = cluster_similar_nodes(
            members, shingle_sets, Fraction(str(threshold)), persist
        )

        labeled = with_component(nodes.select("node", "fingerprint", "key"), components)
        min_keys = labeled.groupBy("component").agg(F.min("key").alias("keeper"))
        representatives = join_salted(
            labeled, min_keys, ["component"], deal_by="node", keys_from=components
        )
        joined = join_salted(
            sketches,
            representatives.select("fingerprint", "keeper"),
            ["fingerprint"],
            "left",
            "key",
        )
        return store(
            joined.select("key", "size", coalesce("keeper", "key").alias("keeper"))
        )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter(col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(F.min("key").alias("key"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_buckets(nodes: DataFrame, persist: Store) -> DataFrame:
    """Return members of multi-node buckets, with each node's total collision count as ``mates``."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = persist(members.groupBy("bucket").count().filter(col("count") > 1))
    collision_count = F.sum(col("count") - 1).over(Window.partitionBy("node"))
    return join_salted(members, shared_buckets, ["bucket"], deal_by="node").select(
        "bucket", "node", "size", collision_count.alias("mates")
    )


def _compute_shingle_sets(
    keyed: DataFrame, nodes: DataFrame, hasher: MinMaxHasher, persist: Store
) -> DataFrame:
    """Compute ``shingles`` for the given nodes.

    Shingle sets are larger than their texts, so they are recomputed here instead of being stored
    with the sketches.
    """

    def shingle_texts(texts: list[str]) -> dict[str, list]:
        return {"shingles": hasher.shingle_sets(texts)}

    shingle_udf = make_text_udf(
        keyed.sparkSession, "shingles array<long>", lambda: shingle_texts
    )
    texts = join_lookup(keyed, persist(nodes.select("key", "node")), ["key"])
    return (
        texts.select("node", "text")
        .distinct()
        .select("node", expand_struct(shingle_udf("text")))
    )
