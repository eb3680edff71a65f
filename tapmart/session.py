"""Create a SparkSession with the library's default performance settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sketches fall back to sort-based aggregation above 128 groups by default, and the corridor count exceeds that.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Listing a month of date partitions on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # A warehouse build compiles more than the 100 generated classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher's setting applies.

    The default settings only affect performance; the library returns the same results in any session.
    """
    builder = SparkSession.builder.appName("tapmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
