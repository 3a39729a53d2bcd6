"""Portfolio value at risk (VaR) and expected shortfall."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    try_divide,
)

from stakeline.operators.calendar import distinct_dates
from stakeline.operators.closes import price_moves, select_valid_quotes
from stakeline.operators.joins import fits_broadcast
from stakeline.operators.portfolios import get_filled_lots, fill_orders
from stakeline.session import parallelism
from stakeline.workspace import materialize, ship_library

# Approximate block size (positions x scenarios), which bounds the memory used to sum its losses.
_CELLS_PER_BLOCK = 2**20

# Blocks processed sequentially by each task. They share one copy of each symbol's price series.
_BLOCKS_PER_TASK = 12


def value_at_risk(
    holdings: DataFrame, prices: DataFrame, return_period_days: int = 100
) -> DataFrame:
    """Compute VaR and expected shortfall of each portfolio's holdings by historical simulation.

    Each stored day's price moves form one scenario, and the tail is the worst
    ``1 / return_period_days`` of them. ``value_at_risk`` is the smallest tail loss and
    ``expected_shortfall`` is the mean. A day on which none of a portfolio's symbols moved counts
    as a loss of zero.
    """
    scenario_dates = distinct_dates(select_valid_quotes(prices))[1:]
    num_scenarios = len(scenario_dates)
    tail_size = math.ceil(num_scenarios / return_period_days)
    # Leave positions unmaterialized so that fills and moves stay in one plan and reuse the closes.
    positions = (
        get_filled_lots(holdings, fill_orders(holdings, prices))
        .groupBy("portfolio_id", "symbol")
        .agg(F.sum(col("shares") * col("last_price")).alias("value"))
    )
    moves = price_moves(prices).filter(col("ratio") != 1)
    portfolio_symbols = materialize(
        holdings.select("portfolio_id", "symbol").distinct()
    )
    losses = _compute_worst_losses(
        positions, portfolio_symbols, moves, scenario_dates, tail_size
    )
    sorted_losses = sort_array(collect_list("loss"), asc=False)
    portfolios = losses.groupBy("portfolio_id").agg(
        F.sum("value").alias("current_total"),
        F.slice(sorted_losses, 1, tail_size).alias("worst"),
    )
    total_loss = aggregate("worst", lit(0.0), lambda total, loss: total + loss)
    return portfolios.select(
        "portfolio_id",
        "current_total",
        lit(num_scenarios).cast("long").alias("scenarios"),
        array_min("worst").alias("value_at_risk"),
        try_divide(total_loss, lit(tail_size)).alias("expected_shortfall"),
    )


def _compute_worst_losses(
    positions: DataFrame,
    portfolio_symbols: DataFrame,
    moves: DataFrame,
    scenario_dates: Sequence[date],
    tail_size: int,
) -> DataFrame:
    """Compute each portfolio's ``loss`` for at least its ``tail_size`` worst scenarios.

    One row per position and date would be hundreds of times the input size. Instead, each symbol's
    moves are shuffled as a single row to every task that needs them according to
    ``portfolio_symbols``, and losses are summed within the task. An additional row with a null
    ``scenario`` holds the portfolio's ``value``.
    """

    def compute_task_losses(task_positions: pa.Table, series: pa.Table) -> pa.Table:
        blocks = (
            task_positions.filter(pc.equal(task_positions["block"], n))
            for n in range(_BLOCKS_PER_TASK)
        )
        return pa.concat_tables(
            _compute_block_losses(block, series, scenario_dates, tail_size)
            for block in blocks
        )

    ship_library(positions.sparkSession)
    block_capacity = max(_CELLS_PER_BLOCK // max(len(scenario_dates), 1), 1)
    # Use at least two tasks, or Spark would also run all downstream aggregations in a single task.
    num_tasks = max(
        math.ceil(portfolio_symbols.count() / (block_capacity * _BLOCKS_PER_TASK)), 2
    )
    large_portfolios = _find_large_portfolios(portfolio_symbols, block_capacity)
    assigned_positions = _assign_blocks(positions, large_portfolios, num_tasks)
    task_symbols = (
        _assign_blocks(portfolio_symbols, large_portfolios, num_tasks)
        .select("task", "symbol")
        .distinct()
    )
    series = task_symbols.join(_pack_price_series(moves).hint("merge"), "symbol")
    series = series.withColumnsRenamed({"task": "for_task", "symbol": "of_symbol"})
    id_type = dict(positions.dtypes)["portfolio_id"]
    schema = f"portfolio_id {id_type}, scenario long, loss double, value double"
    return (
        assigned_positions.repartitionById(num_tasks, "task")
        .groupBy("task")
        .cogroup(series.repartitionById(num_tasks, "for_task").groupBy("for_task"))
        .applyInArrow(compute_task_losses, schema)
        .groupBy("portfolio_id", "scenario")
        .agg(F.sum("loss").alias("loss"), F.sum("value").alias("value"))
    )


def _pack_price_series(moves: DataFrame) -> DataFrame:
    """Collect each symbol's moves into ``dates`` and ``closes`` arrays.

    ``closes`` starts with the close before the first move. Closes have few significant digits, so
    they compress well in a shuffle, unlike their ratios.
    """
    moves_by_symbol = moves.groupBy("symbol").agg(
        min_by("previous_price", "price_date").alias("start"),
        sort_array(collect_list(struct("price_date", "price"))).alias("moves"),
    )
    return moves_by_symbol.select(
        "symbol",
        col("moves.price_date").alias("dates"),
        concat(array("start"), "moves.price").alias("closes"),
    )


def _find_large_portfolios(positions: DataFrame, block_capacity: int) -> DataFrame:
    """Find portfolios with over ``block_capacity`` positions and how many ``parts`` each needs."""
    large_portfolios = materialize(
        positions.groupBy(col("portfolio_id").alias("large_id"))
        .agg(ceil(count("*") / block_capacity).alias("parts"))
        .filter(col("parts") > 1)
    )
    return (
        broadcast(large_portfolios)
        if fits_broadcast(large_portfolios)
        else large_portfolios
    )


def _assign_blocks(
    positions: DataFrame, large_portfolios: DataFrame, num_tasks: int
) -> DataFrame:
    """Assign each position a ``task`` and ``block``.

    Large portfolios are salted by symbol and flagged with ``is_split``.
    """
    with_parts = positions.join(
        large_portfolios, col("portfolio_id").eqNullSafe(col("large_id")), "left"
    )
    salt = pmod(F.hash("symbol"), coalesce("parts", lit(1)))
    bucket = pmod(F.hash("portfolio_id") + salt, lit(num_tasks * _BLOCKS_PER_TASK))
    return with_parts.select(
        *positions.columns,
        (bucket % num_tasks).cast("int").alias("task"),
        floor(bucket / num_tasks).alias("block"),
        col("parts").isNotNull().alias("is_split"),
    )


def _compute_block_losses(
    positions: pa.Table,
    series: pa.Table,
    scenario_dates: Sequence[date],
    tail_size: int,
) -> pa.Table:
    """Compute the value and the ``tail_size`` worst losses of each portfolio in a block.

    Split portfolios keep all scenarios, because gains in one part may offset losses in another.
    """
    portfolio_ids = positions["portfolio_id"].unique()
    portfolio_idx = (
        pc.index_in(positions["portfolio_id"], portfolio_ids)
        .to_numpy()
        .astype(np.int64)
    )
    series = series.filter(pc.is_in(series["of_symbol"], positions["symbol"].unique()))
    moves = series.take(
        pc.index_in(positions["symbol"], series["of_symbol"].combine_chunks())
    )
    position_idx = pc.list_parent_indices(moves["dates"]).to_numpy()
    scenario_idx = pc.index_in(
        pc.list_flatten(moves["dates"]), pa.array(scenario_dates, pa.date32())
    ).to_numpy()
    closes = pc.list_flatten(moves["closes"]).to_numpy()
    same_series = np.diff(pc.list_parent_indices(moves["closes"]).to_numpy()) == 0
    position_losses = (
        positions["value"].to_numpy()[position_idx]
        * (1 - closes[1:] / closes[:-1])[same_series]
    )
    losses = np.zeros((len(portfolio_ids), len(scenario_dates)))
    np.add.at(
        losses.reshape(-1),
        portfolio_idx[position_idx] * len(scenario_dates) + scenario_idx,
        position_losses,
    )

    keep_mask = np.zeros(losses.shape, bool)
    np.put_along_axis(
        keep_mask,
        losses.argsort(axis=1)[:, len(scenario_dates) - tail_size :],
        True,
        axis=1,
    )
    keep_mask[portfolio_idx[positions["is_split"].to_numpy()]] = True
    row_idx, col_idx = keep_mask.nonzero()
    loss_columns = {
        "portfolio_id": portfolio_ids.take(row_idx),
        "scenario": col_idx,
        "loss": losses[keep_mask],
    }
    values = positions.group_by("portfolio_id", use_threads=False).aggregate(
        [("value", "sum")]
    )
    values = values.rename_columns({"value_sum": "value"})
    return pa.concat_tables([pa.table(loss_columns), values], promote_options="default")
