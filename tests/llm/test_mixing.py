import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stakeline.llm.mixing import (
    compute_damped_weights,
    earliest_deadline_first,
    mix_sources,
    select_mixture,
)
from stakeline.llm.queries import source_mixture
from stakeline.session import session_settings
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    conflicting_columns_preserved,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import get_largest_task_share, collect_sorted_rows


def sources(frame, source_counts):
    names = [name for name, count in source_counts.items() for _ in range(count)]
    return frame(enumerate(names), "doc_id long, source string")


def test_schedule_keeps_each_queue_within_one_block_of_its_share():
    rng = random.Random(0)
    for _ in range(100):
        shares = {
            queue: rng.choice([1, 2, 7, 50, 301]) for queue in range(rng.randint(1, 12))
        }
        period = sum(shares.values())
        schedule = earliest_deadline_first(shares)
        assert sorted(slot for slots in schedule.values() for slot in slots) == list(
            range(period)
        )
        times = np.arange(period + 1)
        for queue, slots in schedule.items():
            deviation = period * np.searchsorted(slots, times) - shares[queue] * times
            assert np.abs(deviation).max() < period


def test_mixture_follows_weights_until_a_source_is_exhausted(frame):
    documents = sources(frame, {"a": 900, "b": 300, "c": 122, "unwanted": 5})
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    mixed = mix_sources(documents, {**weights, "absent": 9}, block_rows=4)
    rows = mixed.collect()
    assert sorted(row.doc_id for row in rows) == list(range(1327))
    assert {
        (row.weight, row.slot, row.in_mix) for row in rows if row.source == "unwanted"
    } == {(0.0, None, False)}

    scheduled = [row for row in rows if row.source in weights]
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    assert len({row.position for row in scheduled}) == len(scheduled)
    source_by_slot = dict(sorted((row.slot, row.source) for row in rows if row.in_mix))
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert Counter(row.source for row in rows if row.in_mix)["c"] == 122
    for source, weight in weights.items():
        cumulative_slots = np.cumsum(
            [name == source for name in source_by_slot.values()]
        )
        assert (
            np.abs(
                cumulative_slots - weight * np.arange(1, len(source_by_slot) + 1)
            ).max()
            < 1
        )

    assert collect_sorted_rows(
        mix_sources(documents.repartition(3), weights, block_rows=4)
    ) == collect_sorted_rows(mixed)


def test_very_small_weights_are_not_rounded(frame):
    documents = sources(frame, {"a": 50, "rare": 2, None: 2})
    mixed = mix_sources(documents, {"a": 999_980, "rare": 19, None: 1}, block_rows=1)
    rows = mixed.collect()
    assert {
        (r.source, r.weight, r.release, r.deadline) for r in rows if r.source != "a"
    } == {
        ("rare", 19e-6, 0, 52_632),
        ("rare", 19e-6, 52_631, 105_264),
        (None, 1e-6, 0, 1_000_000),
        (None, 1e-6, 1_000_000, 2_000_000),
    }
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.position for row in rows}) == 54


def test_damping_downsamples_only_the_dominant_source(frame):
    documents = sources(frame, {"hot": 3_200, "a": 400, "b": 396, "tiny": 1, None: 3})
    weights = compute_damped_weights(documents)
    assert dict(weights.collect()) == pytest.approx(
        {"hot": 2, "a": 0.5, "b": 0.495, "tiny": 0.00125, None: 0.00375}
    )
    source_counts = Counter(
        row.source for row in select_mixture(documents, weights).collect()
    )
    assert source_counts.pop("hot") == pytest.approx(1_600, rel=0.005)
    assert source_counts == {"a": 400, "b": 396, "tiny": 1, None: 3}


def test_damping_preserves_long_tail_alongside_dominant_source(frame):
    tail_counts = {f"site{i}": 2 for i in range(2_000)}
    documents = sources(frame, {"hot": 2_000, **tail_counts})
    mixture = select_mixture(documents, compute_damped_weights(documents))
    source_counts = Counter(row.source for row in mixture.collect())
    assert source_counts.pop("hot") == pytest.approx(
        (2_000 * 6_000 / 2_001) ** 0.5, abs=1
    )
    assert source_counts == tail_counts


def test_single_source_does_not_cause_task_skew(spark, frame):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert (
            get_largest_task_share(mix_sources(sources(frame, {"a": 8_000}), {"a": 1}))
            < 0.3
        )


def test_handles_edge_case_rows(frame):
    documents = with_conflicting_columns(
        frame(make_edge_case_documents(), DOCUMENTS_SCHEMA)
    ).withColumn("slot", lit("old"))
    rows = mix_sources(documents, {"web": 13, None: 2}, block_rows=1).collect()
    assert sorted(row.position for row in rows if row.in_mix) == list(range(15))
    assert conflicting_columns_preserved(rows)

    mixture = select_mixture(documents, {"web": 1, None: 1})
    assert mixture.columns == documents.columns
    assert (
        collect_sorted_rows(mixture, "source", "slot")
        == [(None, "old")] * 2 + [("web", "old")] * 2
    )


def test_handles_empty_inputs_and_rejects_negative_weights(frame):
    empty_df = sources(frame, {})
    assert mix_sources(empty_df, compute_damped_weights(empty_df)).count() == 0
    assert collect_sorted_rows(
        mix_sources(sources(frame, {"a": 1}), {}), "weight", "in_mix"
    ) == [(0.0, False)]
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(empty_df, {"a": -1})


def test_query_assigns_unique_position_to_every_document(spark, data_dirs):
    mixed = source_mixture(spark, data_dirs["small"])
    documents = spark.read.parquet(f"{data_dirs['small']}/documents.parquet")
    assert mixed.select("position").dropna().distinct().count() == documents.count()
