"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al., 1996).

Block j of a source with weight w is released at slot floor(j / w) and due before slot
ceil((j + 1) / w). Earliest-deadline-first scheduling meets every deadline, so after any t slots
the source has been assigned more than w * t - 1 and fewer than w * t + 1 of them.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from stakeline.llm.batches import configure_python_workers
from stakeline.llm.ordering import assign_random_row_numbers
from stakeline.llm.rows import pack_rows, row_hash, unpack_rows
from stakeline.llm.scheduling import assign_slots
from stakeline.operators.joins import fits_broadcast, join_lookup
from stakeline.operators.skew import spread
from stakeline.session import parallelism
from stakeline.workspace import materialize, store

# Relative weights, as a mapping or a DataFrame with one ``weight`` per ``source``. A None or null
# key covers the null source together with all unlisted sources.
Weights = Mapping[str | None, float] | DataFrame

# Approximate number of blocks a task processes at a time.
_RANGE_BLOCKS = 2**16

_BUCKETS_PER_TASK = 4
_OTHERS = ""


def compute_damped_weights(
    documents: DataFrame, exponent: float = 0.5, source_column: str = "source"
) -> DataFrame:
    """Compute weights that downweight large sources without oversampling any source.

    A source of r times the mean size gets weight r if r <= 1, and ``r ** exponent`` otherwise.
    Every ``source`` gets its own ``weight`` regardless of size, including the null source.
    """
    source = col(source_column).cast("string").alias("source")
    source_counts = materialize(documents.groupBy(source).count())
    num_sources, total_rows = source_counts.agg(F.count("*"), F.sum("count")).first()
    ratio = col("count").cast("double") * num_sources / (total_rows or 1)
    return source_counts.select("source", least(ratio, ratio**exponent).alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_rows: int = 8,
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a stream in which every prefix follows ``weights``.

    Each source is shuffled using ``seed`` and split into blocks of ``block_rows``; only its last
    block may be shorter. Adds the source's normalised ``weight``, the ``block`` index, the block's
    ``release``, ``deadline`` and ``slot``, and the document's ``position``, which is the stream's
    sort key. ``in_mix`` is true up to the first slot whose source is exhausted.

    Weights are taken exactly from their decimal representation, without rounding. A weight so small
    that a position would overflow 64 bits is an error. Sources without documents are ignored.

    All rows are preserved, and empty input gives empty output. Duplicate rows get distinct
    positions, and texts may be null, empty or long. A document whose source has no weight gets
    weight 0 and a null slot, and is not in the mix. Deadline ties are broken by source name. Output
    columns overwrite input columns of the same name.
    """
    if block_rows < 1:
        raise ValueError("blocks need a row")
    spark = documents.sparkSession
    configure_python_workers(spark)
    weights_df = _build_source_weights(spark, weights)
    packed = pack_rows(documents, source=_source_key(col(source_column)))
    lane_lookup = weights_df.select(col("lane").alias("source"), "lane")
    keyed = join_lookup(packed, lane_lookup, ["source"], "left").select(
        "row",
        row_hash(lit(seed)).alias("draw"),
        coalesce("lane", lit(_OTHERS)).alias("lane"),
    )

    num_blocks = _int_div(F.count("*") + block_rows - 1, block_rows).alias("blocks")
    lanes = materialize(
        keyed.groupBy("lane")
        .agg(num_blocks)
        .join(weights_df.filter("weight > 0"), "lane")
    )
    total_weight, num_sources, total_blocks = _compute_totals(lanes)
    # Each source may carry a block over into each range, so ranges hold at least that many blocks.
    num_ranges = 1 + total_blocks // max(_RANGE_BLOCKS, num_sources)
    windows = store(_build_scheduling_windows(lanes, total_weight, block_rows))
    slots = assign_slots(windows, num_ranges).select("lane", "block", "slot")
    schedule = store(windows.join(slots.hint("merge"), ["lane", "block"]))
    cutoff_slot = schedule.filter("is_missing").agg(F.min("slot")).first()[0] or 0

    num_buckets = _BUCKETS_PER_TASK * parallelism(spark)
    numbered = assign_random_row_numbers(keyed, "lane", "draw", num_buckets, "number")
    blocks = numbered.withColumn("block", _int_div(col("number"), block_rows))
    schedule_lookup = (
        broadcast(schedule) if fits_broadcast(schedule) else schedule.hint("merge")
    )
    blocks = blocks.join(schedule_lookup, ["lane", "block"], "left")
    positioned = blocks.withColumns(
        {
            "weight": coalesce("weight", lit(0.0)),
            "position": col("slot") * block_rows + col("number") % block_rows,
            "in_mix": coalesce(col("slot") < cutoff_slot, lit(False)),
        }
    )
    return unpack_rows(
        positioned,
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )


def select_mixture(
    documents: DataFrame, weights: Weights, source_column: str = "source", seed: int = 0
) -> DataFrame:
    """Select the largest subset matching ``weights`` to within one document, keeping the schema."""
    packed = pack_rows(documents, source=col(source_column))
    return unpack_rows(
        mix_sources(packed, weights, block_rows=1, seed=seed).filter("in_mix")
    )


def earliest_deadline_first(shares: Mapping[int, int]) -> dict[int, list[int]]:
    """Return each lane's slots for one period. A lane's slot count equals its share."""
    period = sum(shares.values())
    slots_by_lane = {lane: [] for lane in shares}
    pending = sorted((0, lane) for lane in shares)
    ready = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, lane = heapq.heappop(pending)
            deadline = math.ceil((len(slots_by_lane[lane]) + 1) * period / shares[lane])
            heapq.heappush(ready, (deadline, lane))
        _, lane = heapq.heappop(ready)
        slots_by_lane[lane].append(slot)
        heapq.heappush(
            pending, (len(slots_by_lane[lane]) * period // shares[lane], lane)
        )
    return slots_by_lane


def _source_key(source: Column) -> Column:
    """Build a null-safe join key that preserves the sort order of ``source``."""
    return coalesce(concat(lit(":"), source.cast("string")), lit(_OTHERS))


def _build_source_weights(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        values = pa.array(map(float, weights.values()), pa.float64())
        table = pa.table({"source": pa.array(weights, pa.string()), "weight": values})
        weights = spark.createDataFrame(table)
    weight = col("weight").cast("double")
    lanes = weights.select(
        _source_key(col("source")).alias("lane"), weight.alias("weight")
    )
    if not lanes.filter(~((weight >= 0) & (weight < math.inf))).isEmpty():
        raise ValueError("weights must be finite and not negative")
    return lanes


def _compute_totals(lanes: DataFrame) -> tuple[Fraction, int, int]:
    """Return the exact total weight, the lane count and the block count."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weight = count = blocks = 0
        for batch in batches:
            weight += sum(Fraction(str(value)) for value in batch["weight"].to_pylist())
            count += len(batch)
            blocks += sum(batch["blocks"].to_pylist())
        yield pa.record_batch(
            {"weight": [str(weight)], "lanes": [count], "blocks": [blocks]}
        )

    partials = lanes.mapInArrow(
        aggregate_partition, "weight string, lanes long, blocks long"
    ).collect()
    return (
        sum(Fraction(row.weight) for row in partials),
        sum(row.lanes for row in partials),
        sum(row.blocks for row in partials),
    )


def _build_scheduling_windows(
    lanes: DataFrame, total_weight: Fraction, block_rows: int
) -> DataFrame:
    """Compute each block's release and deadline, plus a final ``is_missing`` sentinel per lane."""

    def generate_windows(block_range: dict) -> Iterator[tuple]:
        share = Fraction(str(block_range["weight"])) / total_weight
        numer = share.numerator
        denom = share.denominator
        weight = float(share)
        num_blocks = block_range["blocks"]
        if math.ceil((num_blocks + 1) / share) * block_rows >= 2**63:
            raise ValueError(
                f"the weight {block_range['weight']} puts positions beyond 64 bits"
            )
        for block in range(
            block_range["first"],
            min(block_range["first"] + _RANGE_BLOCKS, num_blocks + 1),
        ):
            release = block * denom // numer
            deadline = -(-(block + 1) * denom // numer)
            yield block_range[
                "lane"
            ], block, release, deadline, weight, block == num_blocks

    def expand_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            window
            for batch in batches
            for row in batch.to_pylist()
            for window in generate_windows(row)
        )
        for chunk in batched(windows, _RANGE_BLOCKS):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema.names
            )

    schema = StructType.fromDDL(
        "lane string, block long, release long, deadline long, weight double, is_missing boolean"
    )
    range_start = explode(sequence(lit(0), "blocks", lit(_RANGE_BLOCKS)))
    return spread(lanes.withColumn("first", range_start)).mapInArrow(
        expand_ranges, schema
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
