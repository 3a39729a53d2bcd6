"""Test that results stay correct and tasks stay balanced under heavy key skew."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sin, when

from stakeline.operators.feed import to_attempts, match_retries
from stakeline.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_salted,
)
from stakeline.operators.quotes import (
    resolve_request_outcomes,
    price_instruments,
    read_quotes,
)
from stakeline.operators.requests import plan_requests
from stakeline.operators.revisions import build_close_versions
from stakeline.operators.skew import estimate_hot_key_shards
from stakeline.schemas import (
    BAR_RESPONSES,
    CLOSES,
    INSTRUMENTS,
    MARKET_DAYS,
    TICKER_CHANGES,
)
from stakeline.session import session_settings
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.streaming.copies import deduplicate_within_arrow_batches
from tests.support import (
    NOON,
    assert_same_rows,
    day,
    list_files_by_date,
    get_largest_task_share,
    make_bar_response,
)


@pytest.fixture
def as_at_scale(spark):
    """Disable broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings = {
        BROADCAST_LIMIT_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where 50% of rows have key 7 and 20% have a null key."""
    bucket = col("id") % 10
    key = when(bucket < 5, 7).when(bucket > 6, col("id"))
    return spark.range(0, 3_000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    keys = spark.range(1, 2_000, 2).select(col("id").cast("int").alias("key"))
    return keys.withColumn("label", explode(lit(["a", "b"])))


def test_only_hot_keys_get_multiple_shards(facts):
    hot_keys = (
        facts.filter(estimate_hot_key_shards(facts, ["key"]) > 1)
        .select("key")
        .distinct()
    )
    assert_same_rows(hot_keys, [(7,), (None,)])
    assert estimate_hot_key_shards(facts, ["id"]) is None
    assert estimate_hot_key_shards(facts.filter("id < 0"), ["key"]) is None


@pytest.mark.parametrize("deal_by", [None, "id"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_at_scale, facts, lookup, how, deal_by):
    salted_df = join_salted(facts, lookup, ["key"], how, deal_by)
    assert_same_rows(salted_df, facts.join(lookup, ["key"], how).collect())


@pytest.mark.parametrize("deal_by", [None, "id"])
def test_salted_join_reduces_task_skew(as_at_scale, facts, lookup, deal_by):
    assert get_largest_task_share(facts.join(lookup, "key", "left")) > 0.5
    assert (
        get_largest_task_share(join_salted(facts, lookup, ["key"], "left", deal_by))
        < 0.33
    )


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        join_salted(facts, lookup, ["key"], "full")


def test_broadcast_limit_counts_bytes_not_rows(spark, frame):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: 1_000}):
        assert fits_broadcast(frame([("short",)] * 10, "name string"))
        assert not fits_broadcast(frame([("long" * 300,)], "name string"))


@pytest.mark.parametrize(
    "value",
    [
        "sequence(1, size)",
        "named_struct('a.b', array(null, repeat('x', size)))",
        "cast(repeat('x', size) AS binary)",
        "map(1, repeat('x', size))",
    ],
)
def test_broadcast_limit_accounts_for_nested_values(spark, frame, value):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: 1_000}):
        assert fits_broadcast(frame([(10,), (None,)], "size int").selectExpr(value))
        assert not fits_broadcast(
            frame([(1_000,), (None,)], "size int").selectExpr(value)
        )


def test_broadcast_limit_accounts_for_nulls(spark, frame):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: 1_000}):
        assert not fits_broadcast(
            frame([(None, None)] * 50, "name string, number long")
        )


def test_rows_are_partially_deduplicated_before_shuffle(facts):
    deduplicated_df = deduplicate_within_arrow_batches(facts.select("key"), "key")
    assert deduplicated_df.filter("key = 7").count() == 16
    assert_same_rows(
        deduplicated_df.distinct(), facts.select("key").distinct().collect()
    )


def test_pricing_distributes_hot_symbol_across_tasks(as_at_scale, frame):
    rows = [(f"Fund {i}", "HOT", 1.0) for i in range(400)]
    instruments = frame(
        rows, "company_name string, symbol string, initial_investment double"
    )
    changes = frame([], TICKER_CHANGES)
    responses = frame([make_bar_response(1, "HOT", day(1), 5)], BAR_RESPONSES)
    for priced_df in (
        price_instruments(instruments, changes, read_quotes(responses)),
        resolve_request_outcomes(instruments, changes, responses, [day(1)]),
    ):
        assert priced_df.filter("price = 5").count() == len(rows)
        assert get_largest_task_share(priced_df) < 0.4


def test_only_large_date_partitions_are_written_by_multiple_tasks(spark, tmp_path):
    price_date = when(col("id") % 500 == 0, day(2)).otherwise(day(1))
    closes = spark.range(0, 40_000, numPartitions=16).select(
        F.hex("id").alias("symbol"),
        price_date.alias("price_date"),
        sin("id").alias("price"),
    )
    table = DatePartitionedTable(spark, str(tmp_path / "closes"), CLOSES)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.append(closes)
    files_by_date = list_files_by_date(table.path)
    assert len(files_by_date[day(1)]) >= 4
    assert len(files_by_date[day(2)]) == 1


def test_requests_from_small_instrument_list_fan_out_across_tasks(frame):
    instruments = frame([(None, f"S{i}") for i in range(200)], INSTRUMENTS)
    calendar = frame([(day(i), True) for i in range(5)], MARKET_DAYS)
    requests = plan_requests(
        instruments, frame([("A", "B", day(1))], TICKER_CHANGES), calendar, day(9)
    )
    assert get_largest_task_share(requests) < 0.2


@pytest.fixture(scope="module")
def polls():
    """Return (id, ticker, second, close, status) rows skewed to one ticker with repeated closes."""
    rng = random.Random(5)
    seconds = [rng.randrange(2_400) / 2 for _ in range(900)]
    return [
        (
            response_id,
            rng.choice(["HOT", "HOT", f"T{rng.randrange(60)}"]),
            second,
            9.0 if 300 < second < 700 else rng.choice([1.0, 1.0, 1.0, 2.0, None]),
            rng.choice([200, 200, 429]),
        )
        for response_id, second in enumerate(seconds)
    ]


@pytest.fixture
def polled(frame, polls):
    rows = [
        make_bar_response(response_id, ticker, day(1), close, second, status)
        for response_id, ticker, second, close, status in polls
    ]
    return frame(rows + rows[::9], BAR_RESPONSES)


def test_hot_ticker_close_versions_are_merged_across_time_buckets(polled, polls):
    expected = []
    for ticker in {poll[1] for poll in polls}:
        closes = {
            second: close for _, t, second, close, _ in polls if t == ticker and close
        }
        runs = groupby(sorted(closes), closes.get)
        run_starts = [
            (close, NOON + timedelta(seconds=next(run))) for close, run in runs
        ]
        for version, (start, next_start) in enumerate(
            pairwise([*run_starts, (None, None)]), start=1
        ):
            expected.append((ticker, day(1), version, *start, next_start[1]))
    assert_same_rows(build_close_versions(polled), expected)


def test_hot_ticker_retries_match_brute_force(polled, polls):
    expected = []
    for response_id, ticker, second, _, status in polls:
        candidates = [
            (retry_second, retry_id, close is not None)
            for retry_id, retry_ticker, retry_second, close, _ in polls
            if retry_ticker == ticker and 60 <= retry_second - second <= 120
        ]
        if status == 429:
            expected.append(
                (
                    response_id,
                    ticker,
                    day(1),
                    *min(candidates, default=(0, None, False))[1:],
                )
            )
    assert_same_rows(match_retries(to_attempts(polled)), expected)


def test_retry_matching_avoids_skew_for_simultaneous_throttled_responses(
    as_at_scale, frame
):
    throttled_rows = [
        make_bar_response(i, "HOT", day(1), None, status=429) for i in range(400)
    ]
    responses = frame(
        [*throttled_rows, make_bar_response(999, "HOT", day(1), 5, second=90)],
        BAR_RESPONSES,
    )
    matched_df = match_retries(to_attempts(responses))
    assert_same_rows(matched_df, [(i, "HOT", day(1), 999, True) for i in range(400)])
    assert get_largest_task_share(matched_df) < 0.4
