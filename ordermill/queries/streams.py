"""Queries that run each streaming job until all available feed files are processed."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.report import report_entries
from ordermill.queries.fulfilment import ADVANCED_ROWS_SQL
from ordermill.queries.loading import MERGED_ROWS_SQL
from ordermill.queries.reports import REPORT_ENTRIES_SQL
from ordermill.sources.shop import InputTables
from ordermill.sources.workspace import new_work_dir
from ordermill.streaming.counts import HourlyOrders, StatusCounts, WeeklyTopPostcodes
from ordermill.streaming.job import read_feed
from ordermill.streaming.monitors import DeliveryMatches, OrderBursts, OverdueDispatches
from ordermill.streaming.orders import DistinctStates, OrderUpsert, ReportRefresh


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed stream into the order table and return the updated table."""
    work_dir = new_work_dir(spark)
    job = OrderUpsert(spark, work_dir, f"{work_dir}/orders")
    job.orders().adopt(InputTables(spark, data_dir).path("sales_orders"))
    return job.run(_read_feed_stream(spark, data_dir))


STREAM_ORDER_UPSERT_SQL = f"""
WITH stored AS (FROM sales_orders), incoming AS (FROM order_feed) {MERGED_ROWS_SQL}
"""


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream, advance the order backlog and return the last published report."""
    tables = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark)
    lookup_paths = tables.path("fulfilment_timings"), tables.path("postcodes")
    job = ReportRefresh(
        spark, work_dir, f"{work_dir}/orders", f"{work_dir}/report", *lookup_paths
    )
    job.orders().adopt(tables.path("sales_orders"))
    return report_entries(job.run(_read_feed_stream(spark, data_dir)))


STREAM_REFRESH_SQL = f"""
WITH merged AS (
    SELECT *, delivery_date IS NULL
        AND order_date::DATE < (SELECT max(arrived_at)::DATE FROM order_feed) AS due
    FROM ({STREAM_ORDER_UPSERT_SQL})
), reported AS ({ADVANCED_ROWS_SQL})
{REPORT_ENTRIES_SQL}
"""


def stream_feed_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, writing each distinct order state exactly once."""
    return DistinctStates(spark, new_work_dir(spark)).run(
        _read_feed_stream(spark, data_dir)
    )


STREAM_FEED_DEDUPLICATE_SQL = """
SELECT DISTINCT * EXCLUDE (feed_id, arrived_at) FROM order_feed WHERE order_number IS NOT NULL
"""


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders by order hour and product, excluding late-arriving messages."""
    return HourlyOrders(spark, new_work_dir(spark)).run(
        _read_feed_stream(spark, data_dir)
    )


STREAM_HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', order_date) AS hour_start, product_type,
    count(DISTINCT order_number) AS order_numbers
FROM order_feed
WHERE order_number IS NOT NULL AND arrived_at BETWEEN order_date AND order_date + INTERVAL 72 HOUR
GROUP BY ALL
"""


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's orders by their latest dispatch and delivery status."""
    return StatusCounts(spark, new_work_dir(spark)).run(
        _read_feed_stream(spark, data_dir)
    )


STREAM_STATUS_COUNTS_SQL = """
SELECT dispatch_status, delivery_status, count(*) AS total,
    coalesce(sum(order_quantity), 0)::BIGINT AS units
FROM (
    SELECT * FROM order_feed WHERE order_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY feed_id DESC) = 1
)
GROUP BY ALL
"""


def stream_top_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five delivery postcodes by order count in each 7-day sliding window."""
    job = WeeklyTopPostcodes(
        spark, new_work_dir(spark), InputTables(spark, data_dir).postcodes
    )
    return job.run(_read_feed_stream(spark, data_dir))


STREAM_TOP_POSTCODES_SQL = """
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY total DESC, id)::INT AS place,
    id, postcode, total
FROM (
    SELECT order_date::DATE - back::INT AS window_start, id, postcode,
        count(DISTINCT order_number) AS total
    FROM (SELECT *, unnest(range(7)) AS back FROM order_feed)
    JOIN postcodes ON delivery_postcode = id
    WHERE order_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
"""


def stream_overdue_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for orders not reported dispatched within 72 hours of their first message."""
    return OverdueDispatches(spark, new_work_dir(spark)).run(
        _read_feed_stream(spark, data_dir)
    )


STREAM_OVERDUE_DISPATCH_SQL = """
SELECT order_number, min(arrived_at) AS first_seen, first_seen + INTERVAL 72 HOUR AS deadline,
    min(arrived_at) FILTER (dispatch_status = 'Dispatched') AS dispatch_seen
FROM order_feed WHERE order_number IS NOT NULL
GROUP BY 1
HAVING deadline < (SELECT max(arrived_at) FROM order_feed)
    AND (dispatch_seen IS NULL OR dispatch_seen > deadline)
"""


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order receipt to the delivery outcomes reported in the next 72 hours."""
    return DeliveryMatches(spark, new_work_dir(spark)).run(
        _read_feed_stream(spark, data_dir)
    )


STREAM_DELIVERY_MATCH_SQL = """
SELECT DISTINCT r.order_number, r.feed_id AS receipt_id, o.feed_id AS outcome_id, o.delivery_status,
    (epoch_us(o.arrived_at) - epoch_us(r.arrived_at)) // 1000000 AS wait_s
FROM order_feed r
LEFT JOIN order_feed o ON o.order_number = r.order_number
    AND o.delivery_status IN ('Delivered', 'Unsuccessful')
    AND o.arrived_at > r.arrived_at AND o.arrived_at <= r.arrived_at + INTERVAL 72 HOUR
WHERE r.order_number IS NOT NULL AND r.dispatch_status = 'Order Received'
"""


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect order bursts per delivery postcode, as sessions with a 30-minute inactivity gap."""
    return OrderBursts(spark, new_work_dir(spark)).run(
        _read_feed_stream(spark, data_dir)
    )


STREAM_ORDER_BURSTS_SQL = """
WITH marked AS (
    SELECT *, coalesce(order_date > INTERVAL 30 MINUTE
        + lag(order_date) OVER (PARTITION BY delivery_postcode ORDER BY order_date), true) AS opens
    FROM (SELECT DISTINCT delivery_postcode, order_number, order_date FROM order_feed)
    WHERE delivery_postcode IS NOT NULL AND order_number IS NOT NULL AND order_date IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY delivery_postcode ORDER BY order_date) AS burst
    FROM marked
)
SELECT delivery_postcode, min(order_date) AS first_order, max(order_date) AS last_order,
    count(*) AS total
FROM numbered GROUP BY delivery_postcode, burst HAVING total > 1
"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, InputTables(spark, data_dir).path("order_feed"))
