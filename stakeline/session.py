"""Spark session setup and scoped session settings."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results; the library also runs in an externally created session.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Every micro-batch needs the same few hundred generated classes, even after a query restart.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a subprocess for every local file that it creates.
_LOCAL_FS_SETTINGS = {
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("stakeline")
    if master:
        builder = builder.master(master)
        if master.startswith("local") and sys.platform == "linux":
            builder = builder.config(map=_LOCAL_FS_SETTINGS)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings that have no reader or writer option, and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
