"""Earliest-deadline-first (EDF) scheduling of a single queue, parallelized over slot ranges.

The queue length depends only on release times. With blocks sorted by release time, a block's
``lead`` is its release time minus its index. The running maximum of the lead is the number of idle
slots so far, and the backlog when a block arrives is that maximum minus the block's own lead.

The queue always retains its lowest-priority blocks, so the backlog at the start of a range can be
reconstructed from each block's ``room``: the minimum queue length since its release.
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stakeline.llm.batches import configure_python_workers
from stakeline.operators.ranges import (
    compute_quantile_cuts,
    build_range_edges,
    with_range,
)
from stakeline.session import parallelism

_QUEUED_SCHEMA = (
    "range int, lane string, block long, release long, deadline long, room long"
)
_SCHEDULED_SCHEMA = "lane string, block long, release long, deadline long, slot long"


def assign_slots(blocks: DataFrame, num_ranges: int) -> DataFrame:
    """Assign a ``slot`` to each (``lane``, ``block``) given its ``release`` and ``deadline``.

    Each slot goes to the released block with the earliest deadline, with ties broken by lane. The
    result does not depend on ``num_ranges``. All deadlines must be feasible, and ``blocks`` is
    scanned several times. Each task holds its range in memory, plus any blocks that may carry over
    from earlier ranges.
    """
    spark = blocks.sparkSession
    configure_python_workers(spark)
    cuts = compute_quantile_cuts(blocks, col("release")) if num_ranges > 1 else []
    step = math.ceil((len(cuts) + 1) / num_ranges)
    ranged_df = with_range(
        blocks, col("release"), build_range_edges(cuts[step - 1 :: step]), "range"
    )
    ranged_df = ranged_df.select("range", "lane", "block", "release", "deadline")

    def apply_by_range(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        groups = df.repartition(min(num_ranges, parallelism(spark)), "range").groupBy(
            "range"
        )
        return groups.applyInArrow(lambda table: func(table), schema)

    summary_schema = "range long, start long, size long, lead long"
    summary_rows = sorted(
        apply_by_range(
            ranged_df.select("range", "release"), _summarize_range, summary_schema
        ).collect()
    )
    range_ids, starts, sizes, leads = np.array(summary_rows, np.int64).reshape(-1, 4).T
    offsets = np.cumsum(sizes) - sizes
    summaries = _RangeSummaries(range_ids, starts, offsets, leads - offsets)
    return apply_by_range(
        apply_by_range(ranged_df, summaries.hand_on, _QUEUED_SCHEMA),
        summaries.serve,
        _SCHEDULED_SCHEMA,
    )


def _summarize_range(blocks: pa.Table) -> pa.Table:
    releases = np.sort(blocks["release"].to_numpy())
    max_lead = (releases - np.arange(len(releases))).max()
    range_id = blocks["range"][0].as_py()
    return pa.table(
        {
            "range": [range_id],
            "start": [releases[0]],
            "size": [len(releases)],
            "lead": [max_lead],
        }
    )


@dataclass(frozen=True)
class _RangeSummaries:
    """Per-range statistics: ID, first release time, count of ``earlier`` blocks and max lead."""

    numbers: np.ndarray
    starts: np.ndarray
    earlier: np.ndarray
    leads: np.ndarray

    def hand_on(self, blocks: pa.Table) -> pa.Table:
        """Return a range's blocks, replicating each to later ranges where it may be pending."""
        range_idx = self._place(blocks)
        blocks = blocks.sort_by("release")
        indices = np.arange(len(blocks))
        deadlines = blocks["deadline"].to_numpy()
        leads = blocks["release"].to_numpy() - self.earlier[range_idx] - indices
        idle_slots = np.maximum(
            np.maximum.accumulate(leads), self.leads[:range_idx].max(initial=0)
        )
        min_backlogs = np.full(len(blocks), np.iinfo(np.int64).max)
        tables = [blocks.append_column("room", pa.nulls(len(blocks), pa.int64()))]
        min_backlogs[:-1] = (
            idle_slots[:-1] - np.maximum.accumulate(leads[::-1])[::-1][1:]
        )
        for target_idx in range(range_idx + 1, len(self.numbers)):
            min_backlogs = np.minimum(
                min_backlogs,
                idle_slots[indices]
                - (self.starts[target_idx] - self.earlier[target_idx]),
            )
            may_be_pending = (min_backlogs > 0) & (
                deadlines[indices] > self.starts[target_idx]
            )
            indices = indices[may_be_pending]
            min_backlogs = min_backlogs[may_be_pending]
            if not len(indices):
                break
            range_ids = pa.array(
                np.full(len(indices), self.numbers[target_idx], np.int32)
            )
            copies = blocks.take(indices).set_column(0, "range", range_ids)
            tables.append(copies.append_column("room", pa.array(min_backlogs)))
            min_backlogs = np.minimum(
                min_backlogs, idle_slots[indices] - self.leads[target_idx]
            )
        return pa.concat_tables(tables, promote_options="default")

    def serve(self, blocks: pa.Table) -> pa.Table:
        """Schedule a range's own and carried-over blocks, returning those assigned a slot."""
        range_idx = self._place(blocks)
        slot = int(self.starts[range_idx])
        end = (
            int(self.starts[range_idx + 1])
            if range_idx + 1 < len(self.starts)
            else math.inf
        )
        blocks = blocks.sort_by([("deadline", "ascending"), ("lane", "ascending")])
        releases = blocks["release"].to_numpy()
        min_backlogs = blocks["room"].fill_null(0).to_numpy()

        pending = []
        carried_rows = np.flatnonzero(min_backlogs)
        for min_backlog, row in sorted(
            zip(min_backlogs[carried_rows].tolist(), carried_rows.tolist(), strict=True)
        ):
            heapq.heappush(pending, row)
            if len(pending) > min_backlog:
                heapq.heappop(pending)

        slots = np.full(len(blocks), -1)
        new_rows = np.flatnonzero(min_backlogs == 0)
        arrivals = sorted(
            zip(releases[new_rows].tolist(), new_rows.tolist(), strict=True)
        )
        for release, row in [*arrivals, (end, -1)]:
            while pending and slot < release:
                slots[heapq.heappop(pending)] = slot
                slot += 1
            slot = release
            heapq.heappush(pending, row)
        return (
            blocks.drop(["range", "room"])
            .append_column("slot", [slots])
            .filter(slots >= 0)
        )

    def _place(self, blocks: pa.Table) -> int:
        return int(np.searchsorted(self.numbers, blocks["range"][0].as_py()))
