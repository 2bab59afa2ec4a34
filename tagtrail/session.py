"""Spark settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, AQE splits a skewed join partition only if it is five times the median size and the split adds
# no extra shuffle. A single product can account for a third of the traffic, so split more aggressively.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}

# Parquet has no min/max statistics for the default timestamp type, which prevents data skipping on time filters.
STORAGE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

RUNTIME_SETTINGS = {**SKEW_SETTINGS, **STORAGE_SETTINGS}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Micro-batches and graph iterations repeatedly build the same query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each stream runs in a cloned session. An isolated class loader would force it to recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "tagtrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resource sizing come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(
    spark: SparkSession, settings: Mapping[str, str] = RUNTIME_SETTINGS
) -> list[str]:
    """Apply ``settings`` to an existing session without overriding explicit values, and return the keys that were set.

    No other library code changes a session's configuration beyond the duration of a call.
    """
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def configured(spark: SparkSession) -> Iterator[None]:
    """Apply ``configure`` for the duration of the block and revert its changes on exit."""
    applied_keys = configure(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
