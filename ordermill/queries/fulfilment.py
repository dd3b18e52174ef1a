"""Queries that select stored orders and advance them through dispatch and delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import domain, schemas
from ordermill.functions.orders import is_dispatched, is_early_dispatch
from ordermill.operators import fulfilment, selection
from ordermill.sources.shop import InputTables
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.workspace import new_work_dir

# Latest date in the stored orders, used as the reference date for order age.
STORED_THROUGH = date(2024, 6, 30)


def filter_by_product(
    spark: SparkSession, data_dir: str, product: str = "MODEL_4000"
) -> DataFrame:
    """Filter orders by a caller-facing product name, such as ``MODEL_4000``."""
    return selection.filter_by_product(InputTables(spark, data_dir).orders, product)


FILTER_BY_PRODUCT_SQL = (
    "SELECT * FROM sales_orders WHERE lower(product_type) = 'model 4000'"
)


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the backlog table with orders that have no delivery date, and read it back."""
    backlog_table = VersionedTable(
        spark, f"{new_work_dir(spark)}/backlog", schemas.ORDER_SCHEMA
    )
    return backlog_table.replace(
        selection.pending_orders(InputTables(spark, data_dir).orders)
    ).read()


PENDING_ORDERS_SQL = "SELECT * FROM sales_orders WHERE delivery_date IS NULL"


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ordered rules to finalise in-transit orders and label dispatches early or regular."""
    is_in_transit = F.col("delivery_status") == domain.IN_TRANSIT
    is_early = is_early_dispatch()
    status_rules = [
        (is_in_transit, domain.DELIVERED),
        (is_in_transit & is_early, domain.UNSUCCESSFUL),
    ]
    band_rules = [(is_dispatched(), "regular"), (is_dispatched() & is_early, "early")]
    updated_df = selection.update_where(
        InputTables(spark, data_dir).orders, "delivery_status", status_rules
    )
    return selection.update_where(updated_df, "dispatch_band", band_rules)


UPDATE_WHERE_SQL = """
SELECT * REPLACE (
    CASE WHEN delivery_status = 'In Transit' AND hour(dispatch_date) <= 4 THEN 'Unsuccessful'
        WHEN delivery_status = 'In Transit' THEN 'Delivered'
        ELSE delivery_status END AS delivery_status),
    CASE WHEN dispatch_status = 'Dispatched' AND hour(dispatch_date) <= 4 THEN 'early'
        WHEN dispatch_status = 'Dispatched' THEN 'regular' END AS dispatch_band
FROM sales_orders
"""


def join_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to the postcode dimension on the delivery postcode ID."""
    inputs = InputTables(spark, data_dir)
    return selection.join_postcodes(inputs.orders, inputs.postcodes)


JOIN_POSTCODES_SQL = """
SELECT * EXCLUDE (id) FROM sales_orders JOIN postcodes ON delivery_postcode = id
"""


def union_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed and the stored backlog into a single batch."""
    inputs = InputTables(spark, data_dir)
    return selection.union_backlog(inputs.feed, selection.pending_orders(inputs.orders))


UNION_BACKLOG_SQL = f"SELECT * FROM order_feed UNION ALL BY NAME {PENDING_ORDERS_SQL}"


def dispatch_aged(
    spark: SparkSession, data_dir: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Return all orders, marking those more than three days old as dispatched."""
    return fulfilment.dispatch_aged(InputTables(spark, data_dir).orders, as_of)


DISPATCH_AGED_SQL = """
SELECT * REPLACE (
    if(order_date::DATE < DATE '2024-06-27', 'Dispatched', dispatch_status) AS dispatch_status)
FROM sales_orders
"""


def dispatch_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the timestamp of each order's dispatch status from its stage durations."""
    orders_df = fulfilment.dispatch_timestamp(_orders_with_timings(spark, data_dir))
    return orders_df.select(
        "order_number", "order_date", "dispatch_status", "dispatch_date"
    )


DISPATCH_TIMESTAMP_SQL = """
SELECT order_number, order_date, dispatch_status,
    coalesce(order_date + to_seconds(round(3600 * CASE dispatch_status
        WHEN 'Order Received' THEN received_h
        WHEN 'Order Confirmed' THEN received_h + confirmed_h
        WHEN 'Dispatched' THEN received_h + confirmed_h + dispatched_h END)),
        dispatch_date) AS dispatch_date
FROM sales_orders LEFT JOIN fulfilment_timings USING (order_number)
"""


def delivery_outcome(
    spark: SparkSession, data_dir: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Derive each dispatched order's delivery status from its age, dispatch hour and ``u``."""
    orders_df = fulfilment.delivery_outcome(
        _orders_with_timings(spark, data_dir), as_of
    )
    return orders_df.select(
        "order_number", "order_date", "dispatch_date", "delivery_status"
    )


DELIVERY_OUTCOME_SQL = """
SELECT order_number, order_date, dispatch_date, CASE
    WHEN dispatch_status IS DISTINCT FROM 'Dispatched' OR early IS NULL OR u IS NULL THEN NULL
    WHEN order_date::DATE < DATE '2024-06-27'
        THEN if(u < if(early, 0.8, 0.99), 'Delivered', 'Unsuccessful')
    WHEN u < if(early, 0.4, 0.3) THEN 'In Transit'
    WHEN u < if(early, 0.6, 0.99) THEN 'Delivered'
    ELSE 'Unsuccessful' END AS delivery_status
FROM (SELECT *, hour(dispatch_date) <= 4 AS early FROM sales_orders)
LEFT JOIN fulfilment_timings USING (order_number)
"""


def delivery_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the timestamp of each order's delivery status from its stage durations."""
    orders_df = fulfilment.delivery_timestamp(_orders_with_timings(spark, data_dir))
    return orders_df.select(
        "order_number", "dispatch_date", "delivery_status", "delivery_date"
    )


DELIVERY_TIMESTAMP_SQL = """
SELECT order_number, dispatch_date, delivery_status,
    dispatch_date + to_seconds(round(3600 * CASE delivery_status
        WHEN 'In Transit' THEN transit_h
        WHEN 'Delivered' THEN transit_h + delivered_h
        WHEN 'Unsuccessful' THEN transit_h + failed_h END)) AS delivery_date
FROM sales_orders LEFT JOIN fulfilment_timings USING (order_number)
"""


def advance_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance pending orders through dispatch to a delivery status."""
    inputs = InputTables(spark, data_dir)
    return fulfilment.advance_backlog(
        selection.pending_orders(inputs.orders), inputs.timings
    )


# Selects all rows of the ``merged`` relation, advancing those where ``due`` is true.
ADVANCED_ROWS_SQL = """
SELECT order_number, product_type, order_date, customer_age, order_quantity, delivery_postcode,
    billing_postcode,
    if(moves, 'Dispatched', dispatch_status) AS dispatch_status,
    if(moves, sent, dispatch_date) AS dispatch_date,
    if(moves, outcome, delivery_status) AS delivery_status,
    if(moves, sent + to_seconds(round(3600 * (transit_h + last_leg))), delivery_date)
        AS delivery_date
FROM (
    SELECT *, due AND u IS NOT NULL AS moves,
        order_date + to_seconds(round(3600 * (received_h + confirmed_h + dispatched_h))) AS sent,
        CASE WHEN u < if(hour(sent) <= 4, 0.4, 0.3) THEN 'In Transit'
            WHEN u < if(hour(sent) <= 4, 0.6, 0.99) THEN 'Delivered'
            ELSE 'Unsuccessful' END AS outcome,
        CASE outcome WHEN 'Delivered' THEN delivered_h WHEN 'Unsuccessful' THEN failed_h
            ELSE 0 END AS last_leg
    FROM merged LEFT JOIN fulfilment_timings USING (order_number)
)
"""

ADVANCE_BACKLOG_SQL = f"""
WITH merged AS (SELECT *, true AS due FROM ({PENDING_ORDERS_SQL})) {ADVANCED_ROWS_SQL}
"""


def _orders_with_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return fulfilment.with_timings(inputs.orders, inputs.timings)
