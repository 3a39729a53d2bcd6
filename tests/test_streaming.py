"""Test that streaming results are unaffected by arrival order or mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lpad

from stakeline.operators.feed import match_retries
from stakeline.plans import streams_sql
from stakeline.schemas import BAR_RESPONSES, HOLDINGS, PRICE_UPDATES, TICKER_CHANGES
from stakeline.session import session_settings
from stakeline.sources.tables import read_table
from stakeline.streaming.job import StreamJob
from stakeline.streaming.prices import (
    DuplicateAlerts,
    PortfolioValues,
    RunningComparison,
)
from stakeline.streaming.quotes import CloseIngest, FetchHealth, RetryMatching
from stakeline.streaming.replay import replay
from tests.metrics import task_metrics
from tests.support import (
    NOON,
    assert_matches_sql,
    get_changed_dates,
    day,
    list_files_by_date,
    price,
    make_bar_response,
    collect_sorted_rows,
)

# Maps each job to its streaming source, static tables and reference SQL for the final result.
JOBS = {
    CloseIngest: ("bar_responses", ["ticker_changes"], streams_sql.STREAM_CLOSE_INGEST),
    FetchHealth: ("bar_responses", [], streams_sql.STREAM_FETCH_HEALTH),
    RetryMatching: ("bar_responses", [], streams_sql.STREAM_RETRY_MATCHING),
    DuplicateAlerts: ("price_updates", [], streams_sql.STREAM_DUPLICATE_ALERTS),
    RunningComparison: ("daily_prices", [], streams_sql.STREAM_RUNNING_COMPARISON),
    PortfolioValues: (
        "price_updates",
        ["holdings", "daily_prices"],
        streams_sql.STREAM_PORTFOLIO_VALUE,
    ),
}


@pytest.mark.parametrize("job_type", JOBS)
def test_batch_reprocessing_is_idempotent(spark, data_dirs, tmp_path, job_type):
    source, static_table_names, reference_sql = JOBS[job_type]
    static_tables = [
        read_table(spark, data_dirs["odd"], name) for name in static_table_names
    ]
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")

    class FailBeforeCommitJob(job_type):
        def handle_batch(self, batch, batch_id):
            super().handle_batch(batch, batch_id)
            raise InterruptedError("stopped by the test")

    def write_input_split(split):
        # Rows are stored in random order, so this separates duplicates and mixes old and new rows.
        df = read_table(spark, data_dirs["odd"], source)
        df.filter(col("_metadata.row_index") % 2 == split).write.parquet(
            f"{input_dir}/{split}"
        )

    job = job_type(spark, job_dir, *static_tables)
    write_input_split(0)
    job.drain(input_dir)
    write_input_split(1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        FailBeforeCommitJob(spark, job_dir, *static_tables).drain(input_dir)
    job.drain(input_dir)

    assert_matches_sql(job.result(), reference_sql, data_dirs["odd"])


def test_running_comparison_updates_both_endpoints_after_each_batch(
    spark, frame, tmp_path
):
    job = RunningComparison(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    assert job.result().isEmpty()
    for day_number, close, expected_change in [
        (5, 10.0, 0.0),
        (9, 15.0, 50.0),
        (1, 5.0, 200.0),
    ]:
        frame([price("A", day(day_number), close)]).write.parquet(
            f"{input_dir}/{day_number}"
        )
        job.drain(input_dir)
        assert collect_sorted_rows(job.result(), "change_percentage") == [
            (expected_change,)
        ]


def test_portfolio_values_use_latest_closes_until_update_arrives(
    spark, frame, tmp_path
):
    holdings = frame([(1, 7, "A", 100.0, day(1))], HOLDINGS)
    prices = frame([price("A", day(1), 1.0), price("A", day(2), 2.0)])
    job = PortfolioValues(spark, str(tmp_path / "job"), holdings, prices)

    assert collect_sorted_rows(
        replay(frame([], PRICE_UPDATES), col("update_id"), job)
    ) == [(7, 100.0, 200.0)]
    update = frame([(1, 1, NOON, *price("A", day(2), 5.0))], PRICE_UPDATES)
    assert collect_sorted_rows(replay(update, col("update_id"), job)) == [
        (7, 100.0, 500.0)
    ]


def test_late_or_invalid_response_does_not_overwrite_close(spark, frame, tmp_path):
    job = CloseIngest(spark, str(tmp_path / "job"), frame([], TICKER_CHANGES))
    input_dir = str(tmp_path / "inbox")

    def ingest_responses(batch_name, *responses):
        frame(responses, BAR_RESPONSES).write.parquet(f"{input_dir}/{batch_name}")
        job.drain(input_dir)

    ingest_responses(
        "first",
        make_bar_response(1, "A", day(1), 5, second=10),
        make_bar_response(2, "A", day(2), 6),
    )
    files_before = list_files_by_date(job.table.path)
    ingest_responses(
        "second",
        make_bar_response(3, "A", day(1), 4, second=9),
        make_bar_response(4, "A", day(2), None, 99),
    )

    assert collect_sorted_rows(job.result(), "response_id", "price") == [
        (1, 5.0),
        (2, 6.0),
    ]
    assert day(2) not in get_changed_dates(files_before, job.table.path)
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.folder}/rejects"), "response_id"
    ) == [(4,)]


@pytest.mark.parametrize(("option", "stores"), [(None, 3), (5, 5)])
def test_state_partition_count_uses_session_config_unless_overridden(
    spark, frame, tmp_path, option, stores
):
    frame([make_bar_response(1, "A", day(1), 5)], BAR_RESPONSES).write.parquet(
        f"{tmp_path}/inbox/1"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        FetchHealth(spark, f"{tmp_path}/job").drain(f"{tmp_path}/inbox", option)
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == stores


def test_retry_matching_reprocesses_only_affected_requests(
    spark, frame, tmp_path, monkeypatch
):
    job = RetryMatching(spark, str(tmp_path / "job"))
    ids_per_call = []

    def match_retries_spy(attempts):
        ids_per_call.append(
            {
                response_id
                for (response_id,) in collect_sorted_rows(attempts, "response_id")
            }
        )
        return match_retries(attempts)

    def ingest_responses(*responses):
        job.handle_batch(
            job.transform(frame(responses, BAR_RESPONSES)), len(ids_per_call)
        )

    monkeypatch.setattr("stakeline.streaming.quotes.match_retries", match_retries_spy)
    requests = {1: ("A", day(1)), 2: ("B", day(1)), 3: ("A", day(2))}
    ingest_responses(
        *[
            make_bar_response(response_id, *request, None, status=429)
            for response_id, request in requests.items()
        ]
    )
    files_before = list_files_by_date(job.retries.path)
    ingest_responses(
        make_bar_response(4, "A", day(1), 5, second=60),
        make_bar_response(5, "A", day(2), 5, second=121),
    )

    assert ids_per_call == [{1, 2, 3}, {1, 3, 4, 5}]
    assert get_changed_dates(files_before, job.retries.path) == [day(1)]
    assert collect_sorted_rows(job.result(), "response_id", "retry_id") == [
        (1, 4),
        (2, None),
        (3, None),
    ]


def process_batch(job, frame, *responses):
    job.handle_batch(job.transform(frame(responses, BAR_RESPONSES)), 0)


def test_current_batch_is_not_reread_from_attempts_log(spark, frame, tmp_path):
    job = RetryMatching(spark, str(tmp_path / "job"))
    unrelated_rows = [
        make_bar_response(i, f"T{i}", day(i % 2 + 31), 5) for i in range(3, 500)
    ]
    with task_metrics(spark, tmp_path / "log") as metrics:
        process_batch(job, frame, make_bar_response(1, "A", day(31), 5, second=60))
        process_batch(
            job,
            frame,
            make_bar_response(2, "A", day(31), None, status=429),
            *unrelated_rows,
        )
    assert sum(task["Input Metrics"]["Records Read"] for task in metrics) == 1
    assert collect_sorted_rows(
        job.result(), "response_id", "retry_id", "recovered"
    ) == [(2, 1, True)]
    assert job.attempts.read().count() == 499


def test_retry_matching_handles_nulls_duplicates_and_empty_batches(
    spark, frame, tmp_path
):
    job = RetryMatching(spark, str(tmp_path / "job"))
    throttled = make_bar_response(1, "A", day(1), None, status=429)
    null_ticker = make_bar_response(2, None, day(1), None, status=429)
    null_timestamp = (3, "A", day(1), None, 429, None)
    process_batch(job, frame, throttled, throttled, null_ticker, null_timestamp)
    process_batch(job, frame)
    process_batch(
        job,
        frame,
        throttled,
        null_ticker,
        make_bar_response(4, "A", day(1), 5, second=120),
    )
    assert collect_sorted_rows(job.result(), "response_id", "retry_id") == [
        (1, 4),
        (3, None),
    ]

    with pytest.raises(ValueError, match="isoformat"):
        process_batch(job, frame, make_bar_response(5, "A", None, None, status=429))


def test_replay_writes_batches_without_buffering_rows(spark, tmp_path):
    df = spark.range(30_000, numPartitions=1).withColumn("body", lpad("id", 500, "x"))
    batches = []

    class RecordingJob(StreamJob):
        input_schema = df.schema

        def handle_batch(self, batch, batch_id):
            batches.append(sorted(batch.select("id").toArrow()["id"].to_pylist()))

        def result(self):
            return df

    with task_metrics(spark, tmp_path / "log") as metrics:
        replay(df, col("id"), RecordingJob(spark, str(tmp_path / "job")))
    assert len(batches) == 3
    assert [row_id for batch in batches for row_id in batch] == list(range(30_000))
    (write_task,) = [
        task for task in metrics if task["Output Metrics"]["Records Written"]
    ]
    assert write_task["Peak Execution Memory"] < 2**20
