"""Queries that generate synthetic orders for the batches in the order plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import resume, synthetic
from ordermill.plans import generation
from ordermill.queries.loading import FED_THROUGH, NEXT_ORDER_ID_SQL
from ordermill.sources.order_table import open_order_table
from ordermill.sources.shop import InputTables
from ordermill.sources.workspace import new_work_dir

SEED = 42


def order_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per planned order, numbered after the highest existing order number."""
    tables = InputTables(spark, data_dir)
    (next_id,) = resume.next_order_id(tables.orders).first()
    spine_df = synthetic.order_spine(tables.plan, next_id)
    return spine_df.select("plan_id", "seq", "order_day", "order_number")


ORDER_SPINE_SQL = f"""
SELECT plan_id, seq::INT AS seq, order_day,
    printf('%08d', ({NEXT_ORDER_ID_SQL}) - 1 + row_number() OVER (ORDER BY order_day, plan_id, seq))
        AS order_number
FROM (SELECT *, unnest(generate_series(1, order_count)) AS seq FROM order_plan)
WHERE order_day IS NOT NULL
"""


def order_attributes(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate a deterministic product, timestamp, customer age and quantity per planned order."""
    orders_df = synthetic.order_attributes(
        synthetic.expand_plan(InputTables(spark, data_dir).plan), seed
    )
    return orders_df.select(
        "plan_id", "seq", "product_type", "order_date", "customer_age", "order_quantity"
    )


def sample_postcodes(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample deterministic postcode ids per planned order. Delivery ids are unique per batch."""
    tables = InputTables(spark, data_dir)
    rejected_path = f"{new_work_dir(spark)}/refused_batches"
    orders_df = generation.assign_postcodes(
        tables.plan, tables.postcodes, seed, rejected_path
    )
    return orders_df.select(
        "plan_id", "seq", "overrides", "delivery_postcode", "billing_postcode"
    )


def synthetic_orders(
    spark: SparkSession, data_dir: str, as_of: date = FED_THROUGH, seed: int = SEED
) -> DataFrame:
    """Write a complete synthetic order table from the plan and read it back."""
    tables = InputTables(spark, data_dir)
    order_table = open_order_table(spark, f"{new_work_dir(spark)}/orders")
    generation.write_test_orders(
        order_table, tables.plan, tables.orders, tables.postcodes, as_of, seed
    )
    return order_table.read()


def incremental_load(
    spark: SparkSession, data_dir: str, as_of: date = FED_THROUGH, seed: int = SEED
) -> DataFrame:
    """Incrementally load synthetic orders in place of a feed and return the updated table."""
    tables = InputTables(spark, data_dir)
    order_table = open_order_table(spark, f"{new_work_dir(spark)}/orders").adopt(
        tables.path("sales_orders")
    )
    return generation.load_test_orders(
        order_table, tables.plan, tables.postcodes, as_of, seed
    ).read()
