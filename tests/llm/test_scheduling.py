import random

import pytest

from stakeline.llm.mixing import earliest_deadline_first
from stakeline.llm.scheduling import assign_slots

BLOCKS_SCHEMA = "lane string, block long, release long, deadline long"
SHARES = dict(enumerate([301, 1, 50, 2, 7, 1, 120, 3, 7, 1, 2, 33, 5, 1, 11]))


def make_blocks(block_counts):
    period = sum(SHARES.values())
    return [
        (
            f"{lane:02}",
            block,
            block * period // share,
            -(-(block + 1) * period // share),
        )
        for lane, share in SHARES.items()
        for block in range(block_counts[lane])
    ]


def collect_slots(frame, blocks, num_ranges):
    rows = assign_slots(frame(blocks, BLOCKS_SCHEMA), num_ranges).collect()
    return sorted((int(row.lane), row.block, row.slot) for row in rows)


@pytest.mark.parametrize("ranges", [1, 7, 128])
def test_partitioned_schedule_matches_edf_for_one_period(frame, ranges):
    slots_by_lane = earliest_deadline_first(SHARES)
    expected = [
        (lane, *assignment)
        for lane, slots in slots_by_lane.items()
        for assignment in enumerate(slots)
    ]
    assert collect_slots(frame, make_blocks(SHARES), ranges) == expected


@pytest.mark.parametrize("ranges", [9, 128])
def test_partitioned_schedule_matches_single_queue_when_lanes_are_exhausted(
    frame, ranges
):
    rng = random.Random(ranges)
    blocks = make_blocks(
        {lane: rng.randint(share, 3 * share) for lane, share in SHARES.items()}
    )
    expected, pending, slot = (
        [],
        sorted(blocks, key=lambda block: (block[3], block[0])),
        0,
    )
    while pending:
        if next_block := next((block for block in pending if block[2] <= slot), None):
            pending.remove(next_block)
            expected.append((int(next_block[0]), next_block[1], slot))
        slot += 1
    assert collect_slots(frame, blocks, ranges) == sorted(expected)
