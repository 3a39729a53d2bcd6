"""Clustering of symbols by risk and return."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    stddev_samp,
)

from stakeline.operators.closes import monthly_moves
from stakeline.workspace import materialize

_FEATURES = ("mean_return", "risk")


def cluster_by_risk_and_return(
    prices: DataFrame, num_clusters: int = 5, min_returns: int = 12, seed: int = 1
) -> DataFrame:
    """Run k-means on the mean and stddev of monthly log returns, each scaled to unit variance."""
    log_return = log("ratio")
    stats_df = materialize(
        monthly_moves(prices)
        .groupBy("symbol")
        .agg(
            avg(log_return).alias("mean_return"),
            stddev_samp(log_return).alias("risk"),
            count("*").alias("returns"),
        )
        .filter(col("returns") >= max(min_returns, 2))
        .drop("returns")
    )
    stddevs = stats_df.agg(
        *[stddev_pop(name).alias(name) for name in _FEATURES]
    ).first()
    if not any(stddevs):
        return stats_df.withColumn("cluster", lit(0))
    scaled_features = [col(name) / (stddevs[name] or 1.0) for name in _FEATURES]
    features_df = stats_df.withColumn(
        "features", array_to_vector(array(scaled_features))
    )
    k_means = KMeans(
        k=num_clusters, predictionCol="cluster", maxIter=100, tol=0.001, seed=seed
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
