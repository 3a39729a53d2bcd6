"""Helpers for collecting task metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list populated with the block's task metrics on exit. ``folder`` must not exist."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    folder.mkdir()
    conf = jvm_context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    metrics = []
    jvm_context.listenerBus().waitUntilEmpty()
    listener.start()
    jvm_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        jvm_context.listenerBus().waitUntilEmpty()
        jvm_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


def sum_shuffle_writes(metrics: list[dict], unit: str) -> int:
    """Return total shuffle writes across tasks. ``unit`` is 'Bytes' or 'Records'."""
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"] for task in metrics
    )
