"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stakeline.operators.joins import join_salted
from stakeline.workspace import Store, store


def connected_components(edge_list: DataFrame, store_fn: Store = store) -> DataFrame:
    """Label each ``node`` with its smallest reachable node as ``component``.

    ``edge_list`` must have two columns of the same orderable type and is scanned several times.
    The root (smallest node) of each component is omitted from the result.

    Each iteration reconnects every edge to its endpoints' smallest neighbours (based on Liu and
    Tarjan, 2019), halving path lengths. It converges when every edge points directly to a root.
    """
    edges = _orient_edges(edge_list, *map(col, edge_list.columns))
    while not _is_star_forest(edges):
        edges = store_fn(_compress_paths(edges).distinct())
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if unmatched."""
    labeled = df.join(components, "node", "left")
    return labeled.withColumn("component", coalesce("component", "node"))


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).count() == 0


def _compress_paths(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = edges
    for endpoint, opposite in (("low", "high"), ("high", "low")):
        lookup = parents.toDF(endpoint, f"{endpoint}_parent")
        joined = join_salted(
            joined, lookup, [endpoint], "left", deal_by=opposite, keys_from=edges
        )
    # Keep each node on the edge to its own parent, or it would drop out of the graph.
    child = when(col("low") == col("high_parent"), col("high"))
    return _orient_edges(
        joined, coalesce(child, "high_parent"), coalesce("low_parent", "low")
    )
