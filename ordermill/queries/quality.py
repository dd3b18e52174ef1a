"""Data quality checks for the feed, order numbers and postcode references."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import feed, quality
from ordermill.plans.screening import ValidatedFeed
from ordermill.sources.shop import InputTables
from ordermill.sources.workspace import new_work_dir


def order_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message, store it as accepted or quarantined, and list its failed checks."""
    inputs = InputTables(spark, data_dir)
    validated_df = ValidatedFeed(spark, f"{new_work_dir(spark)}/feed").screen(
        inputs.feed, inputs.postcodes
    )
    return validated_df.select("feed_id", "order_number", "accepted", "problems")


ORDER_FEED_VALIDATION_SQL = """
SELECT feed_id, order_number, problems = '' AS accepted, problems FROM (
    SELECT DISTINCT feed_id, order_number, concat_ws(',',
        if(regexp_full_match(order_number, '[0-9]{8,}'), NULL, 'number'),
        if(product_type IN ('Model 2000', 'Model 4000'), NULL, 'product'),
        if(order_date IS NOT NULL, NULL, 'date'),
        if(customer_age BETWEEN 9 AND 74, NULL, 'age'),
        if(order_quantity BETWEEN 1 AND 9, NULL, 'quantity'),
        if(delivery_postcode IN (SELECT id FROM postcodes)
            AND billing_postcode IN (SELECT id FROM postcodes), NULL, 'postcode'),
        if(dispatch_status IN ('Order Received', 'Order Confirmed', 'Dispatched')
            AND dispatch_date IS NOT NULL, NULL, 'dispatch'),
        if(if(dispatch_status = 'Dispatched',
            delivery_status IN ('In Transit', 'Delivered', 'Unsuccessful')
                AND delivery_date IS NOT NULL,
            delivery_status IS NULL AND delivery_date IS NULL), NULL, 'delivery'),
        if(dispatch_date < order_date OR delivery_date < dispatch_date, 'sequence', NULL)
    ) AS problems
    FROM order_feed
)
"""


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the order number sequence, which may indicate lost orders."""
    return quality.order_number_gaps(InputTables(spark, data_dir).orders)


ORDER_NUMBER_GAPS_SQL = """
SELECT lag(n) OVER (ORDER BY n) + 1 AS gap_start, n - 1 AS gap_end, n - gap_start AS missing
FROM (
    SELECT DISTINCT order_number::BIGINT AS n
    FROM sales_orders WHERE regexp_full_match(order_number, '[0-9]{1,18}')
)
QUALIFY missing > 0
"""


def postcode_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcode IDs that do not resolve in the dimension, and count the affected orders."""
    inputs = InputTables(spark, data_dir)
    return quality.find_unresolved_postcodes(inputs.orders, inputs.postcodes)


POSTCODE_REFERENCE_AUDIT_SQL = """
SELECT used_as, postcode_id,
    CASE WHEN postcode_id IS NULL THEN 'missing' WHEN id IS NULL THEN 'unknown'
        ELSE 'unnamed' END AS problem,
    count(*) AS total, min(order_date) AS first_order, max(order_date) AS last_order
FROM (
    SELECT 'delivery' AS used_as, delivery_postcode AS postcode_id, order_date FROM sales_orders
    UNION ALL SELECT 'billing', billing_postcode, order_date FROM sales_orders
) LEFT JOIN postcodes ON postcode_id = id
WHERE coalesce(postcode, '') = ''
GROUP BY ALL
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history with validity intervals (SCD Type 2)."""
    return feed.status_history(InputTables(spark, data_dir).feed)


ORDER_STATUS_HISTORY_SQL = """
WITH marked AS (
    SELECT *, [dispatch_status, delivery_status] AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_number ORDER BY feed_id) AS opens
    FROM (SELECT DISTINCT * FROM order_feed WHERE order_number IS NOT NULL)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY order_number ORDER BY feed_id)::INT AS version_no
    FROM marked
)
SELECT order_number, version_no, dispatch_status, delivery_status, count(*) AS messages,
    arg_min(arrived_at, feed_id) AS valid_from,
    lead(valid_from) OVER (PARTITION BY order_number ORDER BY version_no) AS valid_to
FROM numbered GROUP BY 1, 2, 3, 4
"""


def feed_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, null-key, late and out-of-order messages by arrival day."""
    return feed.audit_arrivals(InputTables(spark, data_dir).feed)


FEED_ARRIVAL_AUDIT_SQL = """
WITH timed AS (SELECT *, coalesce(delivery_date, dispatch_date) AS status_time FROM order_feed)
SELECT arrived_at::DATE AS arrival_day, count(*) AS total, count(DISTINCT feed_id) AS messages,
    count(DISTINCT feed_id) FILTER (order_number IS NULL) AS keyless,
    count(DISTINCT feed_id) FILTER (arrived_at::DATE - order_date::DATE > 3) AS late,
    count(DISTINCT feed_id) FILTER (overtaken) AS stale
FROM (
    SELECT *, EXISTS (
        FROM timed old
        WHERE old.order_number = m.order_number AND old.feed_id < m.feed_id
            AND old.status_time > m.status_time
    ) AS overtaken
    FROM timed m
)
GROUP BY 1
"""
