"""Helpers for building small test tables and comparing results against DuckDB."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.domain import STAGE_HOURS
from ordermill.operators.skew import LARGE_GROUP_SETTING
from ordermill.sources.shop import TABLE_SCHEMAS

# Force small tables through the large-scale code paths: slicing, salting and many partitions.
LARGE_SCALE_CONF = {
    LARGE_GROUP_SETTING: 10,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

at = datetime.fromisoformat


def order(
    number: int | str | None, placed: str | None = "2024-01-10 12:00", **columns
) -> dict:
    """Build a newly received order record. Timestamps may be ISO 8601 strings."""
    row = {
        "order_number": f"{number:08d}" if isinstance(number, int) else number,
        "product_type": "Model 2000",
        "order_date": placed,
        "customer_age": 30,
        "order_quantity": 1,
        "delivery_postcode": 1,
        "billing_postcode": 1,
        "dispatch_status": "Order Received",
        "dispatch_date": placed,
        "delivery_status": None,
        "delivery_date": None,
        **columns,
    }
    timestamp_columns = ("order_date", "dispatch_date", "delivery_date", "arrived_at")
    return row | {
        name: at(row[name])
        for name in timestamp_columns
        if isinstance(row.get(name), str)
    }


def finished(number: int | str, placed: str = "2024-01-10 12:00", **columns) -> dict:
    """Build a delivered order record."""
    statuses = {"dispatch_status": "Dispatched", "delivery_status": "Delivered"}
    return order(number, placed, delivery_date=placed, **statuses, **columns)


def make_feed_message(
    feed_id: int, order_state: dict, arrived_at: str = "2024-07-01 12:00"
) -> dict:
    return {"feed_id": feed_id, "arrived_at": at(arrived_at), **order_state}


def make_timing(number: int, u: float = 0.5, **stage_hours: float) -> dict:
    """Build a timing record. Stages default to their means: 7.1 hours to dispatch, then 1 and 26."""
    mean_hours = {stage: mean for stage, (mean, _) in STAGE_HOURS.items()}
    return {"order_number": f"{number:08d}", **mean_hours, "u": u, **stage_hours}


def create_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_input_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run the query in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(query)
        return list(relation.columns), relation.fetchall()


def to_multiset(rows: DataFrame | Iterable[dict | tuple]) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    row_values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in row_values
    )


def collect_column(df: DataFrame, column_name: str) -> list:
    return [row[column_name] for row in df.collect()]


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    expected_columns, expected = run_sql(data_dir, query)
    assert result.columns == expected_columns
    actual = to_multiset(result)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"surplus {list(actual - expected)}, missing {list(expected - actual)}"


def with_failing_column(df: DataFrame, column_name: str) -> DataFrame:
    """Simulate a task failure by making ``column_name`` raise an error when evaluated."""
    error_expr = F.when(
        F.spark_partition_id() >= 0, F.raise_error("crash made up for the test")
    )
    return df.withColumn(column_name, error_expr.otherwise(F.col(column_name)))


def list_local_files(folders: Iterable[str], pattern: str) -> list[Path]:
    return [
        file for folder in folders for file in Path(urlsplit(folder).path).glob(pattern)
    ]
