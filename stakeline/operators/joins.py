"""Broadcast and salted equi-joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from stakeline.operators.skew import estimate_hot_key_shards

BROADCAST_LIMIT_SETTING = "spark.stakeline.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Spark's fixed size per row field, and the approximate hash table overhead per row.
_FIELD_BYTES = 8
_ENTRY_BYTES = 32

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, MapType, VariantType, UserDefinedType)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join ``lookup`` if it fits the broadcast limit, otherwise use ``join_salted``.

    The size check is an extra scan, so ``lookup`` should be a table or a materialized DataFrame.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return join_salted(facts, lookup, on, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated in-memory hash table fits the session's broadcast limit.

    Only variable-width columns are read. Fixed-width sizes are derived from the row count.
    """
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = _ENTRY_BYTES + _estimate_field_bytes(col("row"), df.schema)
    total_bytes = df.select(struct("*").alias("row")).agg(F.sum(row_bytes)).first()[0]
    return (total_bytes or 0) <= int(limit)


def _estimate_field_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a field's size in bytes, including nested and variable-width data."""
    fixed_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            fixed_bytes,
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_field_bytes(x, data_type.elementType),
        )
        return coalesce(total, fixed_bytes)
    if isinstance(data_type, _VARIABLE_WIDTH_TYPES):
        return coalesce(fixed_bytes + octet_length(value.cast("string")), fixed_bytes)
    return fixed_bytes


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    deal_by: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each hot key of ``facts`` into shards.

    Only ``lookup`` rows with hot keys are replicated, once per shard. The salt is a hash of the
    ``deal_by`` column, which should have high cardinality within a key. If it is omitted, the salt
    is the input partition ID, which can split even identical rows. Unlike a random salt, both are
    deterministic across task retries.

    Hot key detection needs an extra scan of ``facts``. Pass ``keys_from`` to scan a cheaper
    DataFrame with the same keys instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    num_shards = estimate_hot_key_shards(facts if keys_from is None else keys_from, on)
    if num_shards is None:
        return facts.join(lookup, list(on), how)
    salt = xxhash64(deal_by) if deal_by else spark_partition_id()
    salted_facts = facts.withColumn("_shard", pmod(salt, num_shards).cast("int"))
    replicated_lookup = lookup.withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, "_shard"], how).drop("_shard")
