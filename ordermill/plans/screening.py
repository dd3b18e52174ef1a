"""Validate incoming messages and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.quality import validate_messages
from ordermill.sources.versioned import VersionedTable

_ACCEPTED = "accepted"
_QUARANTINE = "quarantine"


class ValidatedFeed:
    """Accepted and quarantined messages, stored as partitions of one table to commit atomically."""

    def __init__(self, spark: SparkSession, path: str):
        partition_expr = F.when(F.col("accepted"), _ACCEPTED).otherwise(_QUARANTINE)
        self._table = VersionedTable(spark, path, partition=partition_expr)

    def screen(self, feed: DataFrame, postcodes: DataFrame) -> DataFrame:
        """Validate the feed's distinct messages, overwrite both partitions and read them back."""
        return self._table.replace(
            validate_messages(feed, postcodes), rebalance=False
        ).read()

    def accepted(self) -> DataFrame:
        """Return the valid messages, ready to be loaded as a feed."""
        return self._table.read([_ACCEPTED]).drop("accepted", "problems")

    def quarantined(self) -> DataFrame:
        """Return the invalid messages, with their validation errors in ``problems``."""
        return self._table.read([_QUARANTINE]).drop("accepted")
