"""Principal component analysis (PCA) of the symbols' monthly return series."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    lit,
    log,
    nanvl,
    sort_array,
    struct,
)

from stakeline.operators.calendar import distinct_dates
from stakeline.operators.closes import monthly_moves
from stakeline.schemas import build_schema
from stakeline.sources.tables import empty_table, from_records
from stakeline.workspace import materialize

FACTORS_SCHEMA = build_schema(
    factor="integer", month_start="date", weight="double", explained_share="double"
)


def compute_principal_factors(prices: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each month's weight in the top principal components of monthly log returns.

    Only symbols with a return in every month are included. The covariance matrix is aggregated on
    the executors and has one row and column per month, regardless of the number of symbols.
    """
    returns_df = materialize(
        monthly_moves(prices).select(
            "symbol", "month_start", log("ratio").alias("growth")
        )
    )
    months = distinct_dates(returns_df, "month_start")
    series = sort_array(collect_list(struct("month_start", "growth")))["growth"]
    complete_df = materialize(
        returns_df.groupBy("symbol")
        .agg(series.alias("series"))
        .filter(array_size("series") == len(months))
        .select(array_to_vector(col("series")).alias("series"))
    )
    if len(months) < num_factors or complete_df.count() <= num_factors:
        return empty_table(prices.sparkSession, FACTORS_SCHEMA)

    model = PCA(k=num_factors, inputCol="series", outputCol="scores").fit(complete_df)
    components = zip(
        model.pc.toArray().T.tolist(), model.explainedVariance.tolist(), strict=True
    )
    records = [
        {
            "factor": factor,
            "month_start": month,
            "weight": weight,
            "explained_share": variance_ratio,
        }
        for factor, (weights, variance_ratio) in enumerate(components, start=1)
        for month, weight in zip(months, weights, strict=True)
    ]
    # The explained variance ratio is undefined when total variance is zero, so map NaN to null.
    ratio_or_null = nanvl("explained_share", lit(None))
    return from_records(prices.sparkSession, records, FACTORS_SCHEMA).withColumn(
        "explained_share", ratio_or_null
    )
