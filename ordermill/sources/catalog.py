"""Read and write tables in the Spark session catalog."""

from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def table_overwrite(df: DataFrame, table: str, path: str) -> None:
    """Create or replace an external table under ``path``, using the DataFrame's schema.

    The table is swapped only after the new files are fully written. A failed write therefore leaves
    the old table readable, and a table can be overwritten by a query that reads from it. The new
    table is first registered under a staging name, so the next scan or write can complete an
    interrupted swap.
    """
    spark = df.sparkSession
    data_path = f"{path}/{uuid4().hex}"
    df.write.parquet(data_path)
    _finish_swap(spark, table)
    spark.catalog.createTable(_successor(table), data_path, "parquet", df.schema)
    _finish_swap(spark, table)


def table_scan(
    spark: SparkSession,
    table: str | None = None,
    query: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read a table by name, or run a parameterized query with ``:name`` markers."""
    if (table is None) == (query is None):
        raise ValueError("give either a table or a query")
    if query is not None:
        return spark.sql(query, dict(parameters or {}))
    if not spark.catalog.tableExists(table):
        _finish_swap(spark, table)
    return spark.table(table)


def _successor(table: str) -> str:
    return f"{table}__ordermill_successor"


def _finish_swap(spark: SparkSession, table: str) -> None:
    identifiers = {"table": table, "successor": _successor(table)}
    if spark.catalog.tableExists(identifiers["successor"]):
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", identifiers)
        spark.sql(
            "ALTER TABLE IDENTIFIER(:successor) RENAME TO IDENTIFIER(:table)",
            identifiers,
        )
