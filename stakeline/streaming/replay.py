"""Replay a stored table through a streaming job, to backfill it or to test restarts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when

from stakeline.session import session_settings
from stakeline.sources import files
from stakeline.sources.tables import repartition_small_scan
from stakeline.streaming.job import StreamJob

# Small row groups let a batch use every core, even when its delivery has few files.
_ROW_GROUP_BYTES = 2 * 2**20


def replay(
    df: DataFrame, order_col: Column, job: StreamJob, num_deliveries: int = 3
) -> DataFrame:
    """Replay ``df`` through ``job`` and return the job's result.

    Rows are split into deliveries in ascending order of the numeric ``order_col``. The job is
    stopped after each delivery and resumed from its checkpoint for the next.
    """
    spark = df.sparkSession
    quantiles = [step / num_deliveries for step in range(1, num_deliveries + 1)]
    bounds = df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
    delivery = sum(
        (when(order_col > bound, 1).otherwise(0) for bound in bounds[:-1]), lit(0)
    )

    staging = files.StagingFolder(spark, job.folder)
    input_dir = f"{job.folder}/inbox"
    writer = (
        repartition_small_scan(df)
        .withColumn("delivery", delivery)
        .write.partitionBy("delivery")
    )
    # Allow more concurrent writers than deliveries; otherwise each task sorts all its rows first.
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": num_deliveries + 1}
    ):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(staging.path)
    for index in range(num_deliveries):
        if staging.hand_over(
            f"delivery={index}", f"{input_dir}/{staging.name}-{index}"
        ):
            job.drain(input_dir)
    staging.discard()
    return job.result()
