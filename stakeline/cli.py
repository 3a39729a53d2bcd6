"""CLI for the daily job, table maintenance, streaming jobs and predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import stakeline
from stakeline import schemas
from stakeline.errors import DataQualityError
from stakeline.functions.money import DEFAULT_STAKE
from stakeline.jobs import backfill, compaction, daily_run, ingest, maintenance
from stakeline.operators.history import HISTORY_START
from stakeline.operators.layout import preview_prices
from stakeline.plans.catalog import get_all_plans
from stakeline.session import build_session
from stakeline.sources import files
from stakeline.sources.csv_files import read_instrument_list
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import load_known_changes, read_records, read_table
from stakeline.streaming.prices import (
    DuplicateAlerts,
    PortfolioValues,
    RunningComparison,
)
from stakeline.streaming.quotes import CloseIngest, FetchHealth, RetryMatching

logger = logging.getLogger("stakeline")

# Maps each streaming job name to its class and the static tables it requires.
_STREAMS = {
    "closes": (CloseIngest, ["ticker_changes"]),
    "health": (FetchHealth, []),
    "retries": (RetryMatching, []),
    "alerts": (DuplicateAlerts, []),
    "comparison": (RunningComparison, []),
    "portfolios": (PortfolioValues, ["holdings", "daily_prices"]),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a subcommand; return 1 if an input is missing or fails an enforced data quality check."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataQualityError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _cmd_run(options: argparse.Namespace) -> None:
    """Refresh and validate the price table, then write the comparison and report."""
    result = daily_run.run_daily(
        options.instruments,
        _load_ticker_changes(options),
        _read_input(options, options.responses, schemas.BAR_RESPONSES),
        options.run_day,
        options.output,
        stake=options.stake,
        strict=options.strict,
        check_all_dates=not options.quick_check,
    )
    result.comparison.orderBy("rank", "symbol").show()
    print(
        files.read_text(build_session(), f"{options.output}/{daily_run.REPORT}"), end=""
    )


def _cmd_backfill(options: argparse.Namespace) -> None:
    """Backfill closing prices since 2019, validate them, then write the comparison and report."""
    spark = build_session()
    result = backfill.run_backfill(
        read_instrument_list(spark, options.instruments),
        _load_ticker_changes(options),
        _read_input(options, options.responses, schemas.HISTORY_RESPONSES),
        DatePartitionedTable(spark, f"{options.output}/{daily_run.PRICE_TABLE}"),
        options.output,
        options.stake,
        options.since,
    )
    result.preview.show()
    print(files.read_text(spark, result.report_path), end="")


def _cmd_catch_up(options: argparse.Namespace) -> None:
    """Load every trading day missing from the price table."""
    table = _open_price_table(options)
    feed = ingest.QuoteFeed(
        read_instrument_list(table.spark, options.instruments),
        _load_ticker_changes(options),
        _read_input(options, options.responses, schemas.BAR_RESPONSES),
        options.stake,
    )
    market_days = _read_input(options, options.market_days, schemas.MARKET_DAYS)
    yesterday = options.run_day - timedelta(days=1)
    quarantine_dir = f"{options.output}/{daily_run.QUARANTINE}"
    attempted_dates = ingest.catch_up(
        feed, market_days, yesterday, table, quarantine_dir
    )
    logger.info("dates missed: %d", len(attempted_dates))


def _cmd_update(options: argparse.Namespace) -> None:
    """Apply batches of new and corrected prices to the price table."""
    table = _open_price_table(options)
    updates = _read_input(options, options.updates, schemas.PRICE_UPDATES)
    if options.replace_dates:
        maintenance.overwrite_dates_by_batch(table, updates)
    else:
        maintenance.upsert_prices(table, updates, f"{options.output}/rejected_updates")


def _cmd_dedup(options: argparse.Namespace) -> None:
    """Deduplicate the price table."""
    maintenance.remove_duplicates(_open_price_table(options))


def _cmd_restate(options: argparse.Namespace) -> None:
    """Replace old tickers in the price table with their new symbols."""
    maintenance.restate_symbols(
        _open_price_table(options), _load_ticker_changes(options)
    )


def _cmd_compact(options: argparse.Namespace) -> None:
    """Compact small files in the price table."""
    dates = compaction.compact(
        _open_price_table(options), options.file_megabytes * 2**20
    )
    logger.info("dates compacted: %d", len(dates))


def _cmd_preview(options: argparse.Namespace) -> None:
    """Show the first rows of the price table in company order."""
    preview_prices(_open_price_table(options).read(), options.rows).show(options.rows)


def _cmd_stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""
    spark = build_session()
    job_class, table_names = _STREAMS[options.job]
    job = job_class(
        spark,
        options.output,
        *[read_table(spark, options.data, t) for t in table_names],
    )
    if options.every:
        stream = job.read_inbox(options.inbox)
        job.start(
            stream, options.partitions, processingTime=options.every
        ).awaitTermination()
    else:
        job.drain(options.inbox, options.partitions)


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    result = get_all_plans()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
        logger.info("wrote the result to %s", options.output)
    else:
        result.show(truncate=60)


def _cmd_list(options: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, plan in get_all_plans().items():
        print(f"{name:30}{inspect.getdoc(plan).splitlines()[0]}")


def _read_input(
    options: argparse.Namespace, path: str, schema: StructType
) -> DataFrame:
    return read_records(build_session(), path, schema, options.format)


def _load_ticker_changes(options: argparse.Namespace) -> DataFrame:
    if options.ticker_changes:
        return _read_input(options, options.ticker_changes, schemas.TICKER_CHANGES)
    return load_known_changes(build_session())


def _open_price_table(options: argparse.Namespace) -> DatePartitionedTable:
    table = DatePartitionedTable(
        build_session(), f"{options.output}/{daily_run.PRICE_TABLE}"
    )
    if not table.exists():
        raise FileNotFoundError(
            f"there is no price table at {table.path}; 'run' creates one"
        )
    return table


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    output, formats, renames, feed, run_day = parent_parsers
    output.add_argument(
        "--output", required=True, help="the job's folder, the same on every run"
    )
    formats.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="of all inputs but CSV",
    )
    renames.add_argument(
        "--ticker-changes", help="renamed tickers; default: two well-known ones"
    )
    feed.add_argument(
        "--instruments", required=True, help="CSV of company_name and symbol"
    )
    feed.add_argument(
        "--responses", required=True, help="the quote service's landed responses"
    )
    run_day.add_argument(
        "--run-day", type=date.fromisoformat, default=date.today(), help="yyyy-mm-dd"
    )
    feed.add_argument(
        "--stake", type=float, default=DEFAULT_STAKE, help="default: %(default)s"
    )

    parser = argparse.ArgumentParser(prog="stakeline", description=stakeline.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _cmd_run, feed, run_day, renames, formats, output)
    run.add_argument(
        "--strict", action="store_true", help="fail on a missing close or a duplicate"
    )
    run.add_argument(
        "--quick-check", action="store_true", help="check only the compared dates"
    )

    backfill_parser = add_command(
        "backfill", _cmd_backfill, feed, renames, formats, output
    )
    backfill_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        default=HISTORY_START,
        help="default: %(default)s",
    )

    catch_up = add_command(
        "catch-up", _cmd_catch_up, feed, run_day, renames, formats, output
    )
    catch_up.add_argument(
        "--market-days", required=True, help="the exchange's calendar"
    )

    update = add_command("update", _cmd_update, formats, output)
    update.add_argument("--updates", required=True, help="the batches")
    update.add_argument(
        "--replace-dates",
        action="store_true",
        help="replace whole dates instead of merging",
    )

    add_command("dedup", _cmd_dedup, output)
    add_command("restate", _cmd_restate, renames, formats, output)

    compact = add_command("compact", _cmd_compact, output)
    compact.add_argument(
        "--file-megabytes", type=int, default=128, help="default: %(default)s"
    )

    preview = add_command("preview", _cmd_preview, output)
    preview.add_argument("--rows", type=int, default=20, help="default: %(default)s")

    stream = add_command("stream", _cmd_stream, output)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder that files arrive in"
    )
    stream.add_argument(
        "--data", default=".", help="the folder with any further input tables"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; default: stop once caught up"
    )
    stream.add_argument(
        "--partitions", type=int, help="of the state; the first start fixes them"
    )

    query = add_command("query", _cmd_query)
    query.add_argument(
        "name", choices=get_all_plans(), metavar="NAME", help="one that 'list' shows"
    )
    query.add_argument("--data", required=True, help="the folder with the input tables")
    query.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )

    add_command("list", _cmd_list)
    return parser
