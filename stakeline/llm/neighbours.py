"""Inner-product nearest neighbour search using inverted lists and an adaptive dimension scan."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from stakeline.llm.batches import vectors_to_matrix, matrix_to_vectors
from stakeline.llm.dimension_scan import Vectors, block_slices, find_top_k
from stakeline.llm.ordering import sample_by_hash
from stakeline.workspace import scratch_tables, ship_library, store

_KMEANS_STEPS = 10
_SAMPLES_PER_LIST = 16
_TRIAL_QUERIES = 400

# Approximate number of vector components on each side (list entries and queries) of a scan tile.
_TILE_VALUES = 2**19

_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index that assigns each valid vector to its nearest centroid's list.

    ``entries`` holds each original vector and its projection by ``rotation``, with one column per
    block of dimensions. A search scans a query's ``probes`` nearest lists for ``k`` neighbours.
    """

    entries: DataFrame
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int
    k: int


def build_index(
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 16_384,
    seed: int = 0,
) -> VectorIndex:
    """Build an index of all valid vectors for top-``k`` search.

    Centroids are trained on at most ``sample_rows`` vectors. A brute-force search within that
    sample then estimates how many lists must be probed to reach ``target_recall``.

    A vector is dropped if its integer id is null, if it is null, all zeros or contains a null or
    non-finite component, or if its dimension is not the most common one. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. Other columns are not read.
    """
    spark = vectors.sparkSession
    rng = np.random.default_rng(seed)
    ship_library(spark)
    with scratch_tables(spark) as store_temp:
        valid = store_temp(_get_valid_vectors(vectors, id_column, vector_column))
        length_counts = valid.groupBy(array_size("vector").alias("length")).count()
        dimensions, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid = valid.filter(array_size("vector") == dimensions)

        sample_table = sample_by_hash(
            valid, xxhash64(lit(seed), "id"), sample_rows
        ).toArrow()
        sample = (
            vectors_to_matrix(sample_table["vector"])
            if num_vectors
            else np.ones((1, 1))
        )
        num_lists = max(
            min(math.isqrt(num_vectors) // 4, len(sample) // _SAMPLES_PER_LIST), 1
        )
        centroids = _spherical_kmeans(sample, num_lists)
        rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q
        entries = store(_build_index_entries(valid, centroids, rotation))
    nprobe = _estimate_nprobe(sample, centroids, k, target_recall)
    return VectorIndex(entries, centroids, rotation, nprobe, k)


def find_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    significance: float = 0.001,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's nearest neighbours, excluding the entry with its own id.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the double-precision inner product of
    the original vectors. Ranks start at 1, with ties broken by the smaller id. A query with fewer
    than ``k`` candidates gets all of them. Each pruning test in the scan discards a true neighbour
    with probability at most ``significance``.

    The nearest lists are scanned first, to give each query a score threshold for the rest. Queries
    are validated as in ``build_index`` and must match the index's dimension. Invalid queries and
    queries against an empty index return no rows.
    """
    spark = queries.sparkSession
    centroids = spark.sparkContext.broadcast(index.centroids)
    nprobe = index.probes

    @arrow_udf("array<long>")
    def nearest_lists(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            _find_nearest_lists(vectors_to_matrix(vectors), centroids.value, nprobe)
        )

    with scratch_tables(spark) as store_temp:
        valid = _get_valid_vectors(queries, id_column, vector_column)
        valid = store_temp(valid.filter(array_size("vector") == len(index.rotation)))
        routed = store_temp(valid.withColumn("lists", nearest_lists("vector")))

        initial_nprobe = math.ceil(nprobe / 8)
        first_pass = routed.withColumns(
            {"lists": F.slice("lists", 1, initial_nprobe), "floor": lit(-math.inf)}
        )
        initial_top_k = store_temp(
            _select_top_k(_scan(index, first_pass, significance), index.k)
        )
        thresholds = initial_top_k.filter(col("rank") == index.k).selectExpr(
            "query_id AS id", "score"
        )
        second_pass = routed.join(thresholds, "id", "left").withColumns(
            {
                "lists": F.slice("lists", initial_nprobe + 1, nprobe),
                "floor": coalesce("score", lit(-math.inf)),
            }
        )
        candidates = initial_top_k.drop("rank").unionByName(
            _scan(index, second_pass, significance)
        )
        return store(_select_top_k(candidates, index.k))


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return recall on ``queries`` against an exact search, or 1 if they have no neighbours."""
    column_kwargs = {"id_column": id_column, "vector_column": vector_column}
    exhaustive_index = replace(index, probes=len(index.centroids))
    exact = find_neighbours(
        exhaustive_index, queries, significance=0.0, **column_kwargs
    )
    missed = exact.join(
        find_neighbours(index, queries, **column_kwargs), ["query_id", "vec_id"], "anti"
    )
    return 1 - missed.count() / max(exact.count(), 1)


def _get_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid = typed.dropna().filter(
        is_finite & exists("vector", lambda value: value != 0)
    )
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _spherical_kmeans(sample: np.ndarray, lists: int) -> np.ndarray:
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    _, unique_indices = np.unique(unit_vectors, axis=0, return_index=True)
    centroids = unit_vectors[np.sort(unique_indices)[:lists]]
    for _ in range(_KMEANS_STEPS):
        # Start from a small multiple of the old centroid so that an empty cluster keeps it.
        sums = 1e-6 * centroids
        np.add.at(
            sums, _find_nearest_lists(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _find_nearest_lists(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the ids of each vector's ``count`` nearest lists, nearest first."""
    similarities = (
        chunk @ centroids.T
        for chunk in np.array_split(vectors, len(vectors) // 1024 + 1)
    )
    if count == 1:
        return np.concatenate(
            [chunk.argmax(axis=1, keepdims=True) for chunk in similarities]
        )
    return np.concatenate(
        [np.argsort(-chunk, kind="stable")[:, :count] for chunk in similarities]
    )


def _estimate_nprobe(
    sample: np.ndarray, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many lists to probe to reach ``recall`` and cover more than ``k`` vectors."""
    if len(sample) <= k:
        return len(centroids)
    list_ids = _find_nearest_lists(sample, centroids, 1)[:, 0]
    queries = sample[:_TRIAL_QUERIES]
    probe_depths = []
    for i, probe_order in enumerate(
        _find_nearest_lists(queries, centroids, len(centroids))
    ):
        scores = sample @ queries[i]
        scores[i] = -math.inf
        probe_depths.append(
            np.argsort(probe_order)[list_ids[np.argpartition(-scores, k)[:k]]]
        )
    sorted_list_sizes = np.sort(np.bincount(list_ids, minlength=len(centroids)))
    min_depth = np.searchsorted(np.cumsum(sorted_list_sizes), k + 1)
    return int(max(np.quantile(probe_depths, recall, method="higher"), min_depth)) + 1


def _build_index_entries(
    usable: DataFrame, centroids: np.ndarray, rotation: np.ndarray
) -> DataFrame:
    broadcast_matrices = usable.sparkSession.sparkContext.broadcast(
        (centroids, rotation)
    )
    blocks = {f"block_{block.start}": block for block in block_slices(len(rotation))}

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroid_matrix, rotation_matrix = broadcast_matrices.value
        for batch in batches:
            vectors = vectors_to_matrix(batch["vector"])
            rotated = vectors @ rotation_matrix
            columns = {
                name: matrix_to_vectors(rotated[:, block])
                for name, block in blocks.items()
            }
            list_ids = _find_nearest_lists(vectors, centroid_matrix, 1)[:, 0]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "vector": batch["vector"],
                    "list": list_ids,
                    **columns,
                }
            )

    block_fields = ", ".join(f"{name} array<double>" for name in blocks)
    return usable.mapInArrow(
        build_entries, f"id long, vector array<double>, list long, {block_fields}"
    )


def _scan(index: VectorIndex, queries: DataFrame, significance: float) -> DataFrame:
    """Scan each query's ``lists`` for candidates that score at least its ``floor`` threshold.

    A list's entries and its queries are each hash-partitioned into parts of bounded size. Every
    pair of an entry part and a query part is cogrouped and scanned as a separate tile.
    """
    probes = queries.select("id", "vector", "floor", explode("lists").alias("list"))
    rotation = queries.sparkSession.sparkContext.broadcast(index.rotation)
    k = index.k
    blocks = block_slices(len(index.rotation))

    def count_parts(df: DataFrame) -> Column:
        sizes = dict(df.groupBy("list").count().collect())
        num_values = (
            sizes.get(n, 0) * len(index.rotation) for n in range(len(index.centroids))
        )
        counts_sql = ", ".join(
            str(math.ceil(count / _TILE_VALUES)) for count in num_values
        )
        return expr(f"array({counts_sql})")[col("list").cast("int")]

    def assign_tiles(df: DataFrame, hash_column: str, replica_column: str) -> DataFrame:
        replica_ids = when(
            num_parts[replica_column] > 0,
            sequence(lit(0), num_parts[replica_column] - 1),
        )
        bucketed = df.withColumn(
            hash_column, pmod(F.hash("id"), num_parts[hash_column])
        )
        return bucketed.withColumn(replica_column, explode(replica_ids))

    def scan_tile(query_table: pa.Table, entry_table: pa.Table) -> pa.Table:
        matches = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        if len(query_table) and len(entry_table):
            query_vectors = vectors_to_matrix(query_table["vector"])
            query_blocks = [
                query_vectors @ rotation.value[:, block] for block in blocks
            ]
            entry_blocks = [
                vectors_to_matrix(entry_table[f"block_{block.start}"])
                for block in blocks
            ]
            matches = find_top_k(
                Vectors(query_table["id"].to_numpy(), query_vectors, query_blocks),
                query_table["floor"].to_numpy(),
                Vectors(
                    entry_table["id"].to_numpy(),
                    vectors_to_matrix(entry_table["vector"]),
                    entry_blocks,
                ),
                k,
                significance,
            )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    num_parts = {
        "query_part": count_parts(probes),
        "entry_part": count_parts(index.entries),
    }
    query_tiles = assign_tiles(probes, "query_part", "entry_part").groupBy(
        "list", *num_parts
    )
    entry_tiles = assign_tiles(index.entries, "entry_part", "query_part").groupBy(
        "list", *num_parts
    )
    return query_tiles.cogroup(entry_tiles).applyInArrow(scan_tile, _FOUND)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)
