"""Streaming jobs that process quote service responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, window

from stakeline.functions.dates import is_in_dates, month_start
from stakeline.operators.calendar import distinct_dates
from stakeline.operators.feed import to_attempts, match_retries
from stakeline.operators.joins import join_lookup
from stakeline.operators.quotes import (
    FETCH_ORDER,
    REQUEST_KEY,
    compact_quotes,
    is_usable,
    get_latest_closes,
    with_symbol,
)
from stakeline.schemas import BAR_RESPONSES, build_schema
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import read_if_exists, overwrite_table
from stakeline.streaming.copies import deduplicate_stream
from stakeline.streaming.job import StreamJob
from stakeline.workspace import materialize

CLOSES_WITH_LINEAGE = build_schema(
    symbol="string",
    price_date="date",
    price="double",
    response_id="long",
    fetched_at="timestamp_ntz",
)
HOURLY_FETCH_COUNTS = build_schema(
    hour_start="timestamp_ntz", responses="long", throttled="long", usable="long"
)
ATTEMPTS = build_schema(
    response_id="long",
    ticker="string",
    request_date="date",
    fetched_at="timestamp_ntz",
    throttled="boolean",
    usable="boolean",
    month_start="date",
)
RETRIES = build_schema(
    response_id="long",
    ticker="string",
    request_date="date",
    retry_id="long",
    recovered="boolean",
)


class CloseIngest(StreamJob):
    """Upserts the latest closing prices into a date-partitioned table.

    Each row records its source response, so stale or duplicate responses never overwrite it.
    """

    input_schema = BAR_RESPONSES

    def __init__(
        self, spark: SparkSession, folder: str, ticker_changes: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.ticker_changes = ticker_changes
        self.table = DatePartitionedTable(
            spark, f"{folder}/prices", CLOSES_WITH_LINEAGE
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return compact_quotes(stream)

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes_df = materialize(batch_df)
        rejected_df = quotes_df.filter(~is_usable()).drop("close")
        overwrite_table(rejected_df, f"{self.folder}/rejects/batch={batch_id}")
        closes_df = materialize(
            get_latest_closes(with_symbol(quotes_df, self.ticker_changes), by="symbol")
        )
        self.table.upsert(closes_df, ["symbol"], FETCH_ORDER)

    def result(self) -> DataFrame:
        return self.table.read().drop("fetched_at")


class FetchHealth(StreamJob):
    """Counts responses, throttled requests and usable closes in hourly windows of fetch time."""

    input_schema = BAR_RESPONSES
    # The result has only one row per hour, so it is small enough to rewrite in full.
    output_mode = "complete"

    def transform(self, stream: DataFrame) -> DataFrame:
        attempts_df = to_attempts(stream).select(
            "response_id", "fetched_at", "throttled", "usable"
        )
        return (
            deduplicate_stream(attempts_df, "response_id")
            .groupBy(window("fetched_at", "1 hour")["start"].alias("hour_start"))
            .agg(
                count("*").alias("responses"),
                count_if("throttled").alias("throttled"),
                count_if("usable").alias("usable"),
            )
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        overwrite_table(batch_df, f"{self.folder}/hours")

    def result(self) -> DataFrame:
        return read_if_exists(self.spark, f"{self.folder}/hours", HOURLY_FETCH_COUNTS)


class RetryMatching(StreamJob):
    """Maintains a table that matches throttled requests to their retries.

    A request and its retry may arrive in either order, with unbounded delay, so attempts are
    logged. Each batch recomputes matches only for the requests it contains and rewrites only the
    date partitions where a match changed. Matching ignores duplicate attempts, so logging a batch
    twice is safe. The log is partitioned by month, since the few late rows in each batch would
    otherwise create small files in many daily partitions.
    """

    input_schema = BAR_RESPONSES

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.attempts = DatePartitionedTable(
            spark, f"{folder}/attempts", ATTEMPTS, "month_start"
        )
        self.retries = DatePartitionedTable(
            spark, f"{folder}/retries", RETRIES, "request_date"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return to_attempts(stream).withColumn(
            "month_start", month_start("request_date")
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df)
        dates = distinct_dates(incoming_df, "request_date")
        # Query the log before appending, so the current batch is not read back from it.
        logged_df = self._logged_attempts(incoming_df, dates)
        self.attempts.append(incoming_df)
        # Listing the partitions raises on a null date, which would otherwise go unnoticed.
        self.attempts.dates()

        self.retries.recover()
        matches_df = match_retries(
            incoming_df.dropna(subset=REQUEST_KEY).unionByName(logged_df)
        )
        changed_df = materialize(matches_df.subtract(self.retries.read(dates)))
        self.retries.rewrite_dates(
            distinct_dates(changed_df, "request_date"),
            lambda df: df.join(changed_df, "response_id", "left_anti").unionByName(
                changed_df
            ),
        )

    def result(self) -> DataFrame:
        return self.retries.read()

    def _logged_attempts(
        self, incoming_df: DataFrame, dates: Sequence[date]
    ) -> DataFrame:
        """Return the logged attempts for the requests in ``incoming_df``, given their ``dates``."""
        months = {day.replace(day=1) for day in dates}.intersection(
            self.attempts.dates()
        )
        logged_df = self.attempts.read(months).filter(
            is_in_dates("request_date", dates)
        )
        if not months:
            return logged_df
        keys_df = (
            incoming_df.filter(is_in_dates("month_start", months))
            .select(*REQUEST_KEY)
            .distinct()
        )
        return materialize(
            join_lookup(logged_df, materialize(keys_df), REQUEST_KEY, "left_semi")
        )
