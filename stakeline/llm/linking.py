"""Compute the connected components of a per-bucket all-pairs comparison without building all pairs.

Each bucket's members are first compared with its centre, which clusters near-duplicates in linear
time. Buckets that still span several components are grouped into neighbourhoods by their main
(largest) component. Nodes outside that component are then compared with all neighbourhood members,
in bounded-size tiles that emit only the edges that merge two components. Neighbourhoods with many
outside nodes are first pruned using an exact overlap bound.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stakeline.operators.components import connected_components, with_component
from stakeline.operators.joins import join_salted
from stakeline.workspace import Store

# A tile holds two blocks of about this many shingles each, including a fixed overhead per set.
_BLOCK_SHINGLES = 2**17
_SHINGLES_PER_SET = 100


def cluster_similar_nodes(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, stored: Store
) -> DataFrame:
    """Return ``connected_components`` of same-bucket nodes that meet the Jaccard ``threshold``.

    ``members`` has one row per ``bucket`` and ``node``, with the node's set ``size`` and ``mates``,
    its neighbour count across all buckets. ``shingle_sets`` holds each node's ``shingles``.
    """
    threshold = threshold.limit_denominator(10**6)
    members = stored(_assign_bucket_centres(members))
    components = connected_components(
        stored(_links_to_centres(members, shingle_sets, threshold)), stored
    )

    candidates = _with_block_counts(stored(_build_neighbourhoods(members, components)))
    needs_pruning = col("outside_blocks") > 1
    if candidates.filter(needs_pruning).count():
        pruned = stored(
            _prune_by_overlap_bound(
                candidates.filter(needs_pruning), shingle_sets, threshold, stored
            )
        )
        candidates = candidates.filter(~needs_pruning).unionByName(
            _with_block_counts(pruned)
        )

    tiles = _tiled(candidates.join(shingle_sets, "node")).groupBy("main", "tile")
    edges = tiles.applyInArrow(
        lambda tile: _find_spanning_edges(tile, threshold), "one long, other long"
    )
    return connected_components(stored(components.union(edges).distinct()), stored)


def _meets_threshold[N: (Column, np.ndarray)](
    threshold: Fraction, common: N, size_sum: N
) -> N:
    """Check the Jaccard threshold in integer arithmetic, given the intersection size ``common``."""
    numerator, denominator = threshold.as_integer_ratio()
    return (denominator + numerator) * common >= numerator * size_sum


def _assign_bucket_centres(members: DataFrame) -> DataFrame:
    """Add each bucket's ``centre``, the node with the most neighbours, and drop its own row."""
    centres = members.groupBy("bucket").agg(
        F.max(struct("mates", "node")).node.alias("centre")
    )
    with_centres = join_salted(members, centres, ["bucket"], deal_by="node")
    return with_centres.filter(col("node") != col("centre")).drop("mates")


def _links_to_centres(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def size(shingles: Column | str) -> Column:
        return array_size(shingles).cast("long")

    # A node has at most one centre per band, but a centre can be a hot key, so salt that join.
    pairs = members.select("node", "centre").distinct().join(shingle_sets, "node")
    centre_sets = shingle_sets.select(
        col("node").alias("centre"), col("shingles").alias("others")
    )
    joined = join_salted(
        pairs, centre_sets, ["centre"], deal_by="node", keys_from=members
    )
    common = size(array_intersect("shingles", "others"))
    is_similar = _meets_threshold(threshold, common, size("shingles") + size("others"))
    return joined.filter(is_similar).select("node", "centre")


def _build_neighbourhoods(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, deduplicated per ``main`` component."""
    labelled = with_component(members, components)
    component_counts = labelled.groupBy("bucket", "component").count()
    buckets = component_counts.groupBy("bucket").agg(
        F.max(struct("count", "component")).component.alias("main"),
        count("*").alias("parts"),
    )
    mixed_buckets = buckets.filter(col("parts") > 1)
    neighbours = join_salted(
        labelled, mixed_buckets, ["bucket"], deal_by="node", keys_from=members
    )
    return neighbours.select("main", "node", "size", "component").distinct()


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Add each neighbourhood's ``main_blocks``, ``outside_blocks`` and ``smallest`` set size."""

    def count_blocks(condition: Column) -> Column:
        total_size = F.sum(when(condition, col("size") + _SHINGLES_PER_SET))
        return ceil(total_size / _BLOCK_SHINGLES)

    is_main = col("component") == col("main")
    neighbourhoods = members.groupBy("main").agg(
        coalesce(count_blocks(is_main), lit(1)).alias("main_blocks"),
        count_blocks(~is_main).alias("outside_blocks"),
        F.min("size").alias("smallest"),
    )
    projected = members.select("main", "node", "size", "component")
    return join_salted(projected, neighbourhoods.dropna(), ["main"], deal_by="node")


def _prune_by_overlap_bound(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, stored: Store
) -> DataFrame:
    """Keep only the members that could still match a node in another component.

    A member's overlap with such a node is bounded by ``reach``, the number of its shingles that
    occur in any other component. This filters out documents that share only boilerplate.
    """
    nodes = members.select("node", "component").distinct().join(shingle_sets, "node")
    shingles = stored(nodes).select(
        "node", "component", explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component") != F.max("component")).alias("widespread")
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_components).filter("widespread")
    )
    matched = join_salted(
        shingles, shared_shingles, ["shingle"], "left_semi", deal_by="node"
    )
    overlap_bounds = matched.groupBy("node").agg(count("*").alias("reach"))
    size_sum = col("size") + greatest("smallest", "reach")
    return members.join(overlap_bounds, "node").filter(
        _meets_threshold(threshold, col("reach"), size_sum)
    )


def _tiled(members: DataFrame) -> DataFrame:
    """Replicate members to each ``tile`` that pairs their block with another, except main-main."""
    is_outside = col("component") != col("main")
    outside_blocks = col("outside_blocks")
    main_blocks = col("main_blocks")
    node_hash = xxhash64("node")
    block = when(is_outside, pmod(node_hash, outside_blocks)).otherwise(
        outside_blocks + pmod(node_hash, main_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_outside, outside_blocks + main_blocks).otherwise(outside_blocks) - 1,
    )
    return members.withColumn(
        "partner", explode(array_remove(partner_blocks, block))
    ).select(
        "main",
        (greatest(block, "partner") * outside_blocks + least(block, "partner")).alias(
            "tile"
        ),
        is_outside.alias("is_outside"),
        "component",
        "shingles",
    )


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest that connects the tile's components containing similar sets."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    unique_shingles, shingle_ids = np.unique(
        pc.list_flatten(tile["shingles"]), return_inverse=True
    )
    components = tile["component"].to_numpy().copy()
    edges = []
    for row in np.flatnonzero(tile["is_outside"]):
        in_other_component = components != components[row]
        if not in_other_component.any():
            break
        shingle_mask = np.zeros(len(unique_shingles), np.int64)
        shingle_mask[shingle_ids[starts[row] : starts[row] + sizes[row]]] = 1
        common = np.add.reduceat(shingle_mask.take(shingle_ids), starts)
        matched = np.unique(
            components[
                in_other_component
                & _meets_threshold(threshold, common, sizes + sizes[row])
            ]
        )
        edges += [(components[row], other) for other in matched]
        components[np.isin(components, matched)] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])
