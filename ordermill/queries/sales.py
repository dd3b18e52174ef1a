"""Sales aggregations by product, date and customer age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.domain import FIRST_TRADING_DAY
from ordermill.operators import sales
from ordermill.queries.fulfilment import STORED_THROUGH
from ordermill.sources.shop import InputTables
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.workspace import new_work_dir


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sales cube over product, month, dispatch and delivery status, and read it back."""
    cube_table = VersionedTable(spark, f"{new_work_dir(spark)}/sales_cube")
    return cube_table.replace(
        sales.sales_cube(InputTables(spark, data_dir).orders)
    ).read()


SALES_CUBE_SQL = """
SELECT grouping(product_type, order_month, dispatch_status, delivery_status)::INT AS rolled_up,
    product_type, order_month, dispatch_status, delivery_status, count(*) AS total,
    coalesce(sum(order_quantity), 0)::BIGINT AS units,
    count(*) FILTER (delivery_postcode = billing_postcode) AS bill_match
FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM sales_orders)
GROUP BY CUBE (product_type, order_month, dispatch_status, delivery_status)
HAVING total > 0
"""


def daily_sales_trend(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_TRADING_DAY,
    last: date = STORED_THROUGH,
) -> DataFrame:
    """Compute daily sales per product, with a 7-day moving average and cumulative units."""
    return sales.daily_sales_trend(InputTables(spark, data_dir).orders, first, last)


DAILY_SALES_TREND_SQL = """
SELECT product, order_day,
    count(*) FILTER (order_date::DATE = order_day) AS total,
    coalesce(sum(order_quantity) FILTER (order_date::DATE = order_day), 0)::BIGINT AS units,
    count(*) FILTER (order_date::DATE > order_day - 7) / 7 AS avg_7d,
    coalesce(sum(order_quantity), 0)::BIGINT AS running_units
FROM (
    SELECT unnest(['model 2000', 'model 4000']) AS product, day::DATE AS order_day
    FROM generate_series(DATE '2022-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS days (day)
) LEFT JOIN sales_orders ON lower(product_type) = product AND order_date::DATE <= order_day
GROUP BY 1, 2
"""


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in units sold per product."""
    return sales.monthly_sales_growth(InputTables(spark, data_dir).orders)


MONTHLY_SALES_GROWTH_SQL = """
WITH months AS (
    SELECT lower(product_type) AS product, date_trunc('month', order_date) AS month,
        count(*) AS total, coalesce(sum(order_quantity), 0)::BIGINT AS units
    FROM sales_orders WHERE product IN ('model 2000', 'model 4000') GROUP BY ALL
)
SELECT m.product, strftime(m.month, '%Y-%m') AS order_month, m.total, m.units,
    m.units / nullif(p.units, 0) - 1 AS month_growth,
    m.units / nullif(y.units, 0) - 1 AS year_growth
FROM months m
LEFT JOIN months p ON p.product = m.product AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.product = m.product AND y.month = m.month - INTERVAL 12 MONTH
"""


def product_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and five-year customer age band."""
    return sales.product_age_profile(InputTables(spark, data_dir).orders)


PRODUCT_AGE_PROFILE_SQL = """
SELECT *, total / sum(total) OVER (PARTITION BY product) AS share_of_product,
    total / sum(total) OVER (PARTITION BY age_band) AS share_of_band
FROM (
    SELECT lower(product_type) AS product,
        if(customer_age BETWEEN 9 AND 74, customer_age // 5 * 5, NULL) AS age_band,
        count(*) AS total, coalesce(sum(order_quantity), 0)::BIGINT AS units
    FROM sales_orders WHERE product IN ('model 2000', 'model 4000') GROUP BY ALL
)
"""
