"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle or the result is cached.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Shuffled investor-days fan out to dozens of positions, so partitions far below the default 1 MB justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Let Spark clean up its checkpoints, which would otherwise accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Quotes compress to a few bytes each, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # The NAV table has one directory per month; listing them on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Every sort and aggregate zeroes a full memory page (up to 64 MB by default) before processing its first row.
    "spark.buffer.pageSize": "4m",
    # A single live valuation micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression takes longer than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using `DEFAULT_SPARK_CONF`, extended or overridden by `conf`."""
    return (
        SparkSession.builder.appName("markbook")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
