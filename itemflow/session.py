"""SparkSession factory with the recommended configuration for this library.

All functions also work with a caller-provided session; these settings do not affect results.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of compressed payloads takes about a second on one core, so allow smaller partitions for parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Size estimates from compressed files are far too low for key columns, so broadcast only on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # Codegen for wide item rows produces methods too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run generates several hundred classes; cache them for reuse by later runs and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it comes from spark-submit or Spark's defaults."""
    builder = SparkSession.builder.appName("itemflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
