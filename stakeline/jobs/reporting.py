"""Publish reports on the best-performing share and the total value of all stakes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stakeline.functions.money import DEFAULT_STAKE
from stakeline.operators import history
from stakeline.operators.calendar import Span, date_span
from stakeline.operators.comparison import rank_positions, summarize, value_positions
from stakeline.operators.instruments import with_stake
from stakeline.sources.reports import write_comparison, write_report
from stakeline.workspace import materialize


def publish_comparison(
    valued_positions: DataFrame, span: Span, output_dir: str
) -> DataFrame:
    """Rank valued positions, export them as CSV, and return them."""
    comparison = materialize(rank_positions(valued_positions))
    write_comparison(comparison, span, output_dir)
    return comparison


def report_full_history(
    responses: DataFrame,
    ticker_changes: DataFrame,
    report_path: str,
    since: date = history.HISTORY_START,
    stake: float = DEFAULT_STAKE,
) -> DataFrame:
    """Report the top performer and total value from range responses, and return the summary."""
    bars = history.get_valid_bars(
        history.parse_range_responses(responses, ticker_changes), since
    )
    closes = materialize(history.first_and_last_closes(bars))
    # Range responses have no company names, so use the symbol instead.
    prices = with_stake(closes, stake).withColumn("company_name", col("symbol"))
    summary = summarize(value_positions(prices, date_span(closes)))
    has_winner = col("growth_percentage").isNotNull()
    winner_cols = {
        name: when(has_winner, col(name)) for name in ("winner_name", "winner_symbol")
    }
    summary = materialize(
        summary.withColumns(winner_cols).fillna({"initial_total": 0.0})
    )
    write_report(summary, report_path)
    return summary
