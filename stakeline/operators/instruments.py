"""Build and update the list of tracked instruments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from stakeline.functions.money import DEFAULT_STAKE
from stakeline.operators.tickers import apply_renames


def with_stake(instruments: DataFrame, stake: float = DEFAULT_STAKE) -> DataFrame:
    """Set the same ``initial_investment`` for every instrument."""
    return instruments.withColumn("initial_investment", lit(float(stake)))


def get_tracked_instruments(
    instruments: DataFrame, changes: DataFrame, stake: float = DEFAULT_STAKE
) -> DataFrame:
    """Apply ticker renames, deduplicate by company and current symbol, and add the stake."""
    renamed = apply_renames(instruments.select("company_name", "symbol"), changes)
    return with_stake(renamed.distinct(), stake)


def merge_lists(
    existing: DataFrame, incoming: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` by symbol, taking the latest non-null company name.

    Incoming files are ordered by name, with the greatest being the latest. ``action`` records
    whether the symbol was 'inserted', 'updated' or 'kept'. Symbols are never deleted.
    """
    entries = existing.select("company_name", "symbol").unionByName(
        incoming.select("company_name", "symbol", "file_name"), allowMissingColumns=True
    )
    is_existing = col("file_name").isNull()
    has_incoming_name = ~is_existing & col("company_name").isNotNull()
    merged = (
        apply_renames(entries.filter(col("symbol").isNotNull()), changes)
        .groupBy("symbol")
        .agg(
            bool_or(is_existing).alias("was_listed"),
            F.max(when(is_existing, col("company_name"))).alias("previous_name"),
            F.max(when(has_incoming_name, struct("file_name", "company_name"))).alias(
                "delivery"
            ),
        )
        .withColumn("company_name", coalesce("delivery.company_name", "previous_name"))
    )
    action = (
        when(~col("was_listed"), "inserted")
        .when(col("company_name").eqNullSafe(col("previous_name")), "kept")
        .otherwise("updated")
    )
    return merged.select(
        "symbol", "company_name", "previous_name", action.alias("action")
    )
