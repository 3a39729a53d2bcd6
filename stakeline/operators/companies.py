"""Entity resolution: group instrument list entries that refer to the same company."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    substr,
    translate,
    trim,
    when,
    xxhash64,
)

from stakeline.operators.components import connected_components
from stakeline.operators.joins import join_salted
from stakeline.operators.tickers import (
    flatten_ticker_changes,
    renamed_symbol,
    with_ticker_change,
)
from stakeline.workspace import materialize


def resolve_companies(instruments: DataFrame, changes: DataFrame) -> DataFrame:
    """Map each distinct entry to a company, to avoid investing in the same company twice.

    Entries match, directly or transitively, if they share a name or current symbol. Matching
    ignores leading and trailing spaces and ASCII case. The smallest symbol identifies the company.
    """
    deduplicated = instruments.groupBy("company_name", "symbol").agg(
        count("*").alias("listed_rows")
    )
    normalized = deduplicated.withColumn("ticker", _normalize_text("symbol"))
    current_symbol = renamed_symbol("ticker")
    # Each entry is an edge between a symbol node and a name node. The prefixes sort symbols first.
    entries = with_ticker_change(
        normalized, flatten_ticker_changes(changes), "ticker"
    ).select(
        *deduplicated.columns,
        current_symbol.alias("current_symbol"),
        concat(lit("0"), current_symbol).alias("symbol_node"),
        concat(lit("1"), _normalize_text("company_name")).alias("name_node"),
        xxhash64("company_name", "symbol").alias("entry"),
    )
    entries = materialize(
        entries.withColumn("node", coalesce("symbol_node", "name_node"))
    )
    components = connected_components(entries.select("symbol_node", "name_node"))

    labeled = join_salted(entries, components, ["node"], "left", deal_by="entry")
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = labeled.groupBy("component").count()
    root_node = col("component")
    return join_salted(
        labeled, component_sizes, ["component"], "left", deal_by="entry"
    ).select(
        *deduplicated.columns,
        "current_symbol",
        when(root_node.startswith("0"), substr(root_node, lit(2))).alias(
            "company_symbol"
        ),
        coalesce("count", lit(1)).alias("company_entries"),
    )


def _normalize_text(column: str) -> Column:
    uppercased = translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)
    return nullif(uppercased, lit(""))
