"""Recommended Spark session configuration. The jobs also run on any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # A feature plan generates more classes than the default codegen cache holds. A larger cache
    # lets later jobs in the session reuse code that the JVM has already optimised.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # pandas writes nanosecond timestamps, which Spark cannot read by default.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Fail fast when a barrier stage lacks slots, since pooled fits have a fallback.
    "spark.scheduler.barrier.maxConcurrentTasksCheck.interval": "2s",
    "spark.scheduler.barrier.maxConcurrentTasksCheck.maxFailures": "2",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "pricewright") -> SparkSession.Builder:
    """Return a builder with :data:`SETTINGS`, leaving the master and cluster settings unset."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
