"""Backfill the daily job's price table with history since 2019 and report on the result."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from stakeline.functions.money import DEFAULT_STAKE
from stakeline.jobs import daily_run
from stakeline.jobs.ingest import read_history
from stakeline.operators.history import HISTORY_START
from stakeline.operators.instruments import get_tracked_instruments
from stakeline.operators.joins import join_salted
from stakeline.operators.layout import preview_prices
from stakeline.sources.dated_table import DatePartitionedTable

REJECTED_BARS = "rejected_bars"


@dataclass(frozen=True)
class BackfillResult:
    """Backfill results, their output paths, and a preview of the updated table."""

    duplicate_groups: int
    comparison: DataFrame
    comparison_path: str
    report_path: str
    preview: DataFrame


def run_backfill(
    instrument_list: DataFrame,
    ticker_changes: DataFrame,
    responses: DataFrame,
    table: DatePartitionedTable,
    output_dir: str,
    stake: float = DEFAULT_STAKE,
    since: date = HISTORY_START,
) -> BackfillResult:
    """Append the instruments' closing prices from range responses, then validate and report.

    Symbol and date pairs already in ``table`` are skipped, so the backfill is idempotent.
    """
    table.recover()
    join_keys = ["symbol", "price_date"]
    closes = read_history(
        responses, ticker_changes, f"{output_dir}/{REJECTED_BARS}", since
    )
    new_closes = closes.join(
        table.read().select(join_keys).distinct(), join_keys, "left_anti"
    )
    instruments = get_tracked_instruments(instrument_list, ticker_changes, stake)
    table.append(
        join_salted(instruments, new_closes, ["symbol"], deal_by="company_name")
    )

    duplicate_groups, comparison = daily_run.check_and_compare(
        table, table.span(), output_dir
    )
    return BackfillResult(
        duplicate_groups,
        comparison,
        f"{output_dir}/{daily_run.COMPARISON}",
        f"{output_dir}/{daily_run.REPORT}",
        preview_prices(table.read()),
    )
