"""Access to the partitioned, versioned order table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.functions.times import day_of, month_of
from ordermill.sources.files import Location
from ordermill.sources.retention import RetentionPolicy
from ordermill.sources.versioned import NULL_PARTITION, VersionedTable

# Empty marker file in the table directory that selects daily instead of monthly partitioning.
_DAILY_PARTITION_MARKER = "_kept_by_day"


def open_order_table(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.ORDER_SCHEMA,
    retention: RetentionPolicy | None = None,
    by_day: bool = False,
) -> VersionedTable:
    """Open an order table, partitioned by order month so loads rewrite only affected partitions.

    If a month is too large to rewrite, create the table with ``by_day``. This persists for all jobs.
    """
    marker = Location(spark, path) / _DAILY_PARTITION_MARKER
    has_marker = marker.exists()
    partition_fn = day_of if by_day or has_marker else month_of
    table = VersionedTable(spark, path, schema, partition_fn("order_date"), retention)
    if by_day and not has_marker:
        if table.is_laid_out:
            raise ValueError(f"{path} is already kept by month")
        marker.create_text("")
    return table


def read_latest_partition(table: VersionedTable) -> DataFrame:
    """Read the partition containing the latest order, or all rows if not yet partitioned."""
    partitions = set(table.version.folders.values()) - {NULL_PARTITION}
    return table.read(sorted(partitions)[-1:]) if table.is_laid_out else table.read()
