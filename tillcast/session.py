"""SparkSession builder with default settings tuned for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings reduce runtime and disk usage; they don't affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows are already clustered by partition value, so the writer can skip its sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Tables have at most a few hundred monthly partitions, too few to justify a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # A single forecast generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The library adds no artifacts, and a class loader per session slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
