"""Uniform random shuffle into exact-size shards using a communication matrix (Gustedt, 2003).

In a uniformly random permutation, the row counts that each partition sends to each shard follow a
multivariate hypergeometric distribution. Sampling that matrix first leaves only local work: permute
each partition, split it by its row of the matrix, exchange the splits, and permute each shard.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    rand,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from stakeline.llm.hypergeometric import array_sum, sample_multivariate_hypergeometric
from stakeline.llm.ordering import assign_random_row_numbers
from stakeline.llm.rows import pack_rows, unpack_rows
from stakeline.operators.joins import join_lookup
from stakeline.operators.skew import spread
from stakeline.session import parallelism
from stakeline.workspace import materialize, store

# Buckets are hash-partitioned across tasks, so using several per task reduces skew from collisions.
_BUCKETS_PER_TASK = 8

_SPLITS_PER_STAGE = 6


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` below ``num_shards`` and a contiguous, 0-based ``slot`` in it.

    Shard sizes differ by at most one row, with extra rows going to the lowest-numbered shards.
    Every permutation is equally likely, and the result is deterministic for the same ``seed``,
    input partitions and configuration.

    Column values are never inspected, so there are no hot keys: nulls, empty or long texts and
    duplicates are treated like any other row. With fewer rows than shards, the last shards are
    empty. Empty input yields empty output. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there has to be at least one shard")
    num_tasks = parallelism(df.sparkSession)
    # Persist so that counting and shard assignment see the same row positions, even if tasks fail.
    permuted_df = store(_permute_partitions(pack_rows(df).coalesce(num_tasks), seed))
    sizes_df = materialize(permuted_df.groupBy("sender").agg(count("*").alias("rows")))
    total_rows, num_senders = sizes_df.agg(
        coalesce(F.sum("rows"), lit(0)), count("*")
    ).first()

    matrix_df = build_communication_matrix(sizes_df, num_shards, seed)
    sharded_df = _assign_shards(
        permuted_df,
        matrix_df,
        cell_rows=total_rows // max(num_senders * num_shards, 1) + 1,
    )
    keyed_df = sharded_df.select(
        "row", "shard", xxhash64(lit(seed), "sender", "place").alias("draw")
    )
    buckets_per_shard = math.ceil(_BUCKETS_PER_TASK * num_tasks / num_shards)
    return unpack_rows(
        assign_random_row_numbers(keyed_df, "shard", "draw", buckets_per_shard, "slot"),
        "shard",
        "slot",
    )


def write_shards(
    shuffled_df: DataFrame, path: str, rows_per_file: int = 50_000
) -> None:
    """Write the output of ``shuffle_into_shards`` as Parquet, laid out for sequential reads.

    Each ``shard=S/part=P`` directory holds one file with the rows of shard S in slot order,
    starting at slot ``P * rows_per_file``. P is zero-padded so that paths sort in slot order. Empty
    shards get no directory, any existing ``part`` column is overwritten, and ``path`` must not
    already exist.
    """
    if rows_per_file < 1:
        raise ValueError("a file needs at least one row")
    part = format_string("%08d", call_function("div", col("slot"), lit(rows_per_file)))
    num_tasks = parallelism(shuffled_df.sparkSession)
    partitioned_df = shuffled_df.withColumn("part", part).repartition(
        num_tasks, "shard", "part"
    )
    writer = partitioned_df.sortWithinPartitions("shard", "part", "slot").write
    writer.option("maxRecordsPerFile", 0).partitionBy("shard", "part").parquet(path)


def build_communication_matrix(
    sizes_df: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Sample how many ``rows`` each ``sender`` sends to each ``shard``, given its total ``rows``.

    Senders are bisected recursively. At each level, the first half samples its rows from the
    shards' available capacity, and the second half takes the remaining capacity.
    """
    total_rows = F.sum("rows")
    capacities = transform(
        sequence(lit(0), lit(num_shards - 1)),
        lambda shard: call_function(
            "div", col("total") + (num_shards - 1) - shard, lit(num_shards)
        ),
    )
    all_senders = sort_array(collect_list(struct("sender", "rows")))
    groups_df = sizes_df.agg(
        all_senders.alias("senders"), total_rows.alias("total")
    ).filter(col("total") > 0)
    groups_df = groups_df.select("senders", capacities.alias("places"))
    for depth in range(1, max(sizes_df.count() - 1, 0).bit_length() + 1):
        groups_df = _bisect_senders(groups_df, xxhash64(lit(seed), "senders"))
        if depth % _SPLITS_PER_STAGE == 0:
            groups_df = spread(groups_df)
    sender = col("senders")[0]["sender"].alias("sender")
    return groups_df.select(sender, posexplode("places").alias("shard", "rows"))


def _bisect_senders(groups_df: DataFrame, stream_seed: Column) -> DataFrame:
    num_senders = array_size("senders")
    mid = shiftright(num_senders, 1)
    left = F.slice("senders", 1, mid)
    right = F.slice("senders", mid + 1, num_senders)
    sampled_counts = sample_multivariate_hypergeometric(
        col("places"), array_sum(left["rows"]), stream_seed
    )
    remaining_counts = zip_with(
        "places", "taken", lambda capacity, used: capacity - used
    )
    halves = array(
        struct(left.alias("senders"), col("taken").alias("places")),
        struct(right.alias("senders"), remaining_counts.alias("places")),
    )
    return (
        groups_df.withColumn("taken", sampled_counts)
        .select(inline(halves))
        .filter(num_senders > 0)
    )


def _permute_partitions(packed_df: DataFrame, seed: int) -> DataFrame:
    # The lower 33 bits of this ID are the row index within the partition.
    position = monotonically_increasing_id() % 2**33
    return packed_df.sortWithinPartitions(rand(seed)).select(
        "row", spark_partition_id().alias("sender"), position.alias("place")
    )


def _assign_shards(
    permuted_df: DataFrame, matrix_df: DataFrame, cell_rows: int
) -> DataFrame:
    """Assign each row to the shard whose matrix cell covers the row's position.

    Positions are grouped into bins of roughly one cell, turning the range join into an equi-join.
    """

    def to_bin(position: Column) -> Column:
        return floor(position / cell_rows)

    end_offset = F.sum("rows").over(Window.partitionBy("sender").orderBy("shard"))
    cells_df = matrix_df.filter(col("rows") > 0).select(
        "sender",
        "shard",
        (end_offset - col("rows")).alias("first"),
        (end_offset - 1).alias("last"),
    )
    covered_bins = sequence(to_bin(col("first")), to_bin(col("last")))
    return join_lookup(
        permuted_df.withColumn("stretch", to_bin(col("place"))),
        materialize(cells_df.withColumn("stretch", explode(covered_bins))),
        ["sender", "stretch"],
    ).filter(col("place").between(col("first"), col("last")))
