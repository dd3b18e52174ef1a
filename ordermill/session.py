"""SparkSession setup with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Adaptive query execution sizes the output files and handles any remaining join skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Large enough to broadcast a national postcode table.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Tables have one partition per month, too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Use the JVM's Unicode case mapping, since loading ICU tables takes seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing a Python call site for every column doubles the time to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the launcher's setting."""
    builder = SparkSession.builder.appName("ordermill").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process and share its disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"
