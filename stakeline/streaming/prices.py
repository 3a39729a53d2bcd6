"""Jobs on streams of prices and price updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stakeline.functions.money import DEFAULT_STAKE
from stakeline.operators.calendar import date_span
from stakeline.operators.closes import daily_closes, is_valid_quote, select_valid_quotes
from stakeline.operators.comparison import endpoint_rows
from stakeline.operators.joins import join_lookup
from stakeline.operators.latest import get_latest_per_key
from stakeline.operators.periods import compare_closes
from stakeline.operators.portfolios import get_filled_lots, fill_orders
from stakeline.operators.updates import UPDATE_ORDER
from stakeline.schemas import CLOSES, PRICE_UPDATES, PRICES, build_schema
from stakeline.sources import files
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import read_if_exists, read_records, overwrite_table
from stakeline.streaming.copies import deduplicate_stream
from stakeline.streaming.job import DoubleBufferedTable, StreamJob
from stakeline.workspace import materialize

ALERTS = build_schema(
    batch_no="integer",
    price_date="date",
    company_name="string",
    updates="long",
    low_price="double",
    high_price="double",
    last_issued_at="timestamp_ntz",
)
COMPARISON = build_schema(
    symbol="string",
    start_price="double",
    end_price="double",
    current_value="double",
    change_percentage="double",
    rank="integer",
)
VALUES = build_schema(
    portfolio_id="long", initial_total="double", current_total="double"
)


class DuplicateAlerts(StreamJob):
    """Maintains alerts for companies with multiple updates for the same date in one update batch.

    Redelivered updates are deduplicated and never trigger an alert, however late they arrive.
    """

    input_schema = PRICE_UPDATES
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.alerts = DatePartitionedTable(spark, f"{folder}/alerts", ALERTS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(stream, "update_id")
            .groupBy("batch_no", "price_date", "company_name")
            .agg(
                count("*").alias("updates"),
                F.min("price").alias("low_price"),
                F.max("price").alias("high_price"),
                F.max("issued_at").alias("last_issued_at"),
            )
            .filter(col("updates") > 1)
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A group's update count only increases, so it serves as the version column for the upsert.
        self.alerts.upsert(
            materialize(batch_df), ["batch_no", "company_name"], ["updates"]
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class RunningComparison(StreamJob):
    """Publishes a comparison of closing prices on the earliest and latest dates seen so far.

    The date range only expands, so only the closes on those two dates are kept as state.
    """

    input_schema = PRICES

    def __init__(
        self, spark: SparkSession, folder: str, stake: float = DEFAULT_STAKE
    ) -> None:
        super().__init__(spark, folder)
        self.stake = stake
        self.ends = DoubleBufferedTable(spark, f"{folder}/ends", CLOSES)

    def transform(self, stream: DataFrame) -> DataFrame:
        return select_valid_quotes(stream)

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.unionByName(self.ends.before(batch_id))
        span = date_span(combined_df)
        endpoints_df = self.ends.save(
            daily_closes(endpoint_rows(combined_df, span)), batch_id
        )
        overwrite_table(
            compare_closes(endpoints_df, span, self.stake), f"{self.folder}/comparison"
        )

    def result(self) -> DataFrame:
        return read_if_exists(self.spark, f"{self.folder}/comparison", COMPARISON)


class PortfolioValues(StreamJob):
    """Publishes each portfolio's value at the latest price of each of its symbols.

    Share counts are computed once from the stored prices. Only the latest update per symbol is
    kept as state.
    """

    input_schema = PRICE_UPDATES

    def __init__(
        self, spark: SparkSession, folder: str, holdings: DataFrame, prices: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        lots_df = get_filled_lots(holdings, fill_orders(holdings, prices))
        self.lots = materialize(
            lots_df.select(
                "portfolio_id",
                "symbol",
                "initial_investment",
                "shares",
                "last_date",
                "last_price",
            )
        )
        self.newest = DoubleBufferedTable(spark, f"{folder}/newest", PRICE_UPDATES)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_quote())

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = batch_df.unionByName(self.newest.before(batch_id))
        latest_df = self.newest.save(
            get_latest_per_key(combined_df, ["symbol"], ["price_date", *UPDATE_ORDER]),
            batch_id,
        )
        overwrite_table(self._values_at(latest_df), f"{self.folder}/values")

    def result(self) -> DataFrame:
        """Return the published values, using the last closes until the first update arrives."""
        if not files.exists(self.spark, f"{self.folder}/values"):
            return self._values_at(self.newest.before(batch_id=0))
        return read_records(self.spark, f"{self.folder}/values", VALUES)

    def _values_at(self, latest_df: DataFrame) -> DataFrame:
        is_current = col("price_date") >= col("last_date")
        price = when(is_current, col("price")).otherwise(col("last_price"))
        return (
            join_lookup(self.lots, latest_df.select(CLOSES.names), ["symbol"], "left")
            .groupBy("portfolio_id")
            .agg(
                F.sum("initial_investment").alias("initial_total"),
                F.sum(col("shares") * price).alias("current_total"),
            )
        )
