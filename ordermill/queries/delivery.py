"""Queries for delivery failures, lead times and open orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.domain import FIRST_TRADING_DAY
from ordermill.operators import delivery
from ordermill.queries.fulfilment import STORED_THROUGH
from ordermill.sources.shop import InputTables


def failure_by_dispatch_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery failure rate by dispatch hour."""
    return delivery.failure_by_dispatch_hour(InputTables(spark, data_dir).orders)


FAILURE_BY_DISPATCH_HOUR_SQL = """
SELECT *, failed / finished AS failure_rate,
    sum(failed) OVER in_band / sum(finished) OVER in_band AS band_failure_rate
FROM (
    SELECT hour(dispatch_date)::INT AS dispatch_hour,
        if(hour(dispatch_date) <= 4, 'early', 'regular') AS band,
        count(*) AS finished, count(*) FILTER (delivery_status = 'Unsuccessful') AS failed
    FROM sales_orders
    WHERE dispatch_date IS NOT NULL AND delivery_status IN ('Delivered', 'Unsuccessful')
    GROUP BY ALL
)
WINDOW in_band AS (PARTITION BY band)
"""


def fulfilment_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of dispatch, delivery and end-to-end lead times."""
    return delivery.lead_times(InputTables(spark, data_dir).orders)


FULFILMENT_LEAD_TIMES_SQL = """
WITH spans (order_date, stage, opened, closed) AS (
    SELECT order_date, 'dispatch', order_date, dispatch_date
    FROM sales_orders WHERE dispatch_status = 'Dispatched'
    UNION ALL SELECT order_date, 'delivery', dispatch_date, delivery_date
    FROM sales_orders WHERE delivery_status = 'Delivered'
    UNION ALL SELECT order_date, 'overall', order_date, delivery_date
    FROM sales_orders WHERE delivery_status = 'Delivered'
), durations AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, stage, count(*) AS total,
        list_sort(list((epoch_us(closed) - epoch_us(opened)) // 1000000)) AS seconds
    FROM spans WHERE closed >= opened GROUP BY ALL
)
SELECT order_month, stage, total, list_avg(seconds) AS mean_s,
    seconds[(total * 50 + 99) // 100] AS p50_s, seconds[(total * 90 + 99) // 100] AS p90_s,
    seconds[(total * 99 + 99) // 100] AS p99_s, seconds[total] AS max_s
FROM durations
"""


def backlog_ageing(
    spark: SparkSession, data_dir: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Aggregate the orders that are pending or stuck in transit into ageing buckets."""
    return delivery.backlog_ageing(InputTables(spark, data_dir).orders, as_of)


BACKLOG_AGEING_SQL = """
SELECT if(delivery_date IS NULL, 'pending', 'in_transit') AS stage,
    CASE WHEN wait <= 3 THEN '0-3' WHEN wait <= 7 THEN '4-7' WHEN wait <= 30 THEN '8-30'
        ELSE '31+' END AS wait_band,
    count(*) AS total, count(DISTINCT order_number) AS order_numbers,
    coalesce(sum(order_quantity), 0)::BIGINT AS units, min(order_date) AS oldest_order
FROM (SELECT *, DATE '2024-06-30' - order_date::DATE AS wait FROM sales_orders)
WHERE (delivery_date IS NULL OR delivery_status = 'In Transit') AND order_number NOT IN (
    SELECT order_number FROM sales_orders WHERE delivery_status IN ('Delivered', 'Unsuccessful'))
GROUP BY ALL
"""


def open_orders_by_day(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_TRADING_DAY,
    last: date = STORED_THROUGH,
) -> DataFrame:
    """Count the orders awaiting dispatch, in transit and completed at the end of each day."""
    return delivery.open_orders_by_day(InputTables(spark, data_dir).orders, first, last)


OPEN_ORDERS_BY_DAY_SQL = """
SELECT day::DATE AS report_day, count(*) FILTER (state = 'waiting') AS waiting,
    count(*) FILTER (state = 'under way') AS under_way,
    count(*) FILTER (state = 'finished') AS finished
FROM (
    SELECT day, CASE
        WHEN delivery_status IN ('Delivered', 'Unsuccessful') AND delivery_date::DATE <= day
            THEN 'finished'
        WHEN dispatch_status = 'Dispatched' AND dispatch_date::DATE <= day THEN 'under way'
        WHEN order_date IS NOT NULL THEN 'waiting' END AS state
    FROM generate_series(DATE '2022-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS days (day)
    LEFT JOIN sales_orders ON order_date::DATE <= day
)
GROUP BY 1
"""


def reorder_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next order, if any, to each failed delivery's postcode within two weeks."""
    return delivery.reorder_after_failure(InputTables(spark, data_dir).orders)


REORDER_AFTER_FAILURE_SQL = """
SELECT f.order_number, f.delivery_postcode, f.delivery_date, n.order_number AS next_order_number,
    n.order_date AS next_order_date
FROM (
    SELECT *, row_number() OVER () AS failure FROM sales_orders
    WHERE delivery_status = 'Unsuccessful' AND delivery_date IS NOT NULL
        AND delivery_postcode IS NOT NULL
) f
LEFT JOIN sales_orders n ON n.delivery_postcode = f.delivery_postcode
    AND n.order_number <> f.order_number AND n.order_date > f.delivery_date
    AND n.order_date <= f.delivery_date + INTERVAL 336 HOUR
QUALIFY row_number() OVER (PARTITION BY failure ORDER BY n.order_date, n.order_number) = 1
"""
