"""Queries that load data into the order table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import merging, resume
from ordermill.operators.reconciliation import daily_control_totals
from ordermill.plans import loading
from ordermill.queries.fulfilment import ADVANCED_ROWS_SQL, STORED_THROUGH
from ordermill.sources.order_table import open_order_table
from ordermill.sources.shop import InputTables
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.workspace import materialise, new_work_dir

# Latest date in the feed (the cutoff for catch-up loads) and the preceding month end.
FED_THROUGH = date(2024, 8, 31)
EARLIER_LOAD = date(2024, 7, 31)


def resume_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of the next incremental load."""
    return resume.resume_date(InputTables(spark, data_dir).orders)


RESUME_DATE_SQL = """
SELECT coalesce(max(order_date)::DATE + 1, DATE '2022-01-01') AS resume_date FROM sales_orders
"""


def next_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next order number to assign."""
    return resume.next_order_id(InputTables(spark, data_dir).orders)


NEXT_ORDER_ID_SQL = """
SELECT coalesce(max(order_number::BIGINT), 0) + 1 AS next_order_id
FROM sales_orders WHERE regexp_full_match(order_number, '[0-9]{1,18}')
"""


def max_postcode_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum ID in the postcode dimension."""
    return resume.max_postcode_id(InputTables(spark, data_dir).postcodes)


MAX_POSTCODE_ID_SQL = "SELECT max(id) AS max_postcode_id FROM postcodes"


def load_resume_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume state for the next load. A missing order table is treated as empty."""
    inputs = InputTables(spark, data_dir)
    return resume.get_resume_state(
        inputs.read_or_empty("sales_orders"), inputs.postcodes
    )


LOAD_RESUME_STATE_SQL = f"""
SELECT ({RESUME_DATE_SQL}) AS resume_date, ({NEXT_ORDER_ID_SQL}) AS next_order_id,
    ({MAX_POSTCODE_ID_SQL}) AS max_postcode_id,
    (SELECT count(*) FROM sales_orders WHERE delivery_date IS NULL) AS pending
"""


def orders_first_load(
    spark: SparkSession, data_dir: str, as_of: date = FED_THROUGH
) -> DataFrame:
    """Create the order table from the feed, advancing pending orders placed before ``as_of``."""
    inputs = InputTables(spark, data_dir)
    table = open_order_table(spark, f"{new_work_dir(spark)}/orders")
    return loading.incremental_load(table, inputs.feed, inputs.timings, as_of).read()


# Upserts the latest message per order from the ``incoming`` relation into ``stored``.
MERGED_ROWS_SQL = """
SELECT *, NULL::BIGINT AS feed_id FROM stored ANTI JOIN incoming USING (order_number)
UNION ALL BY NAME
SELECT * EXCLUDE (arrived_at) FROM incoming WHERE order_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY feed_id DESC) = 1
"""

# Defines the ``stored`` and ``merged`` CTEs for a catch-up load of ``{table}`` through ``{as_of}``.
_CATCH_UP_STEPS_SQL = f"""
WITH stored AS ({{table}}), resume AS (
    SELECT coalesce(max(order_date)::DATE + 1, DATE '2022-01-01') FROM stored
), incoming AS (
    SELECT * FROM order_feed WHERE order_date::DATE BETWEEN (FROM resume) AND DATE '{{as_of}}'
), merged AS (
    SELECT *, delivery_date IS NULL AND order_date::DATE < DATE '{{as_of}}'
        AND (FROM resume) <= DATE '{{as_of}}' AS due
    FROM ({MERGED_ROWS_SQL})
)
"""
_CATCH_UP_SQL = _CATCH_UP_STEPS_SQL + ADVANCED_ROWS_SQL

ORDERS_FIRST_LOAD_SQL = _CATCH_UP_SQL.format(
    table="FROM sales_orders LIMIT 0", as_of=FED_THROUGH
)


def orders_catch_up_load(
    spark: SparkSession, data_dir: str, as_of: date = FED_THROUGH
) -> DataFrame:
    """Load the missing days into the order table, advance the backlog, and read the table back."""
    inputs = InputTables(spark, data_dir)
    table = open_order_table(spark, f"{new_work_dir(spark)}/orders").adopt(
        inputs.path("sales_orders")
    )
    return loading.incremental_load(table, inputs.feed, inputs.timings, as_of).read()


ORDERS_CATCH_UP_LOAD_SQL = _CATCH_UP_SQL.format(
    table="FROM sales_orders", as_of=FED_THROUGH
)


def daily_changed_orders(
    spark: SparkSession, data_dir: str, as_of: date = FED_THROUGH
) -> DataFrame:
    """Load through the day before ``as_of``, then through ``as_of``; return both change sets."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark)
    table = open_order_table(spark, f"{work_dir}/orders").adopt(
        inputs.path("sales_orders")
    )
    changes_path = f"{work_dir}/changes"

    def load_and_read_changes(load_date: date) -> DataFrame:
        loading.incremental_load(
            table, inputs.feed, inputs.timings, load_date, changes_path=changes_path
        )
        return VersionedTable(spark, changes_path).read()

    return load_and_read_changes(as_of - timedelta(days=1)).union(
        load_and_read_changes(as_of)
    )


_CHANGED_ORDERS_SQL = f"""
{_CATCH_UP_STEPS_SQL}, changed AS (
    SELECT *, CASE WHEN feed_id IS NULL THEN 'advanced'
        WHEN order_number IN (SELECT order_number FROM stored) THEN 'replaced'
        ELSE 'added' END AS kind
    FROM merged
    WHERE feed_id IS NOT NULL
        OR due AND order_number IN (SELECT order_number FROM fulfilment_timings)
)
SELECT DATE '{{as_of}}' AS load_day, *
FROM (VALUES ('added'), ('replaced'), ('advanced')) kinds (change_type),
    LATERAL (WITH merged AS (FROM changed WHERE kind = change_type) {ADVANCED_ROWS_SQL})
"""
_PREVIOUS_DAY_PARAMS = {
    "table": "FROM sales_orders",
    "as_of": FED_THROUGH - timedelta(days=1),
}

DAILY_CHANGED_ORDERS_SQL = f"""
({_CHANGED_ORDERS_SQL.format(**_PREVIOUS_DAY_PARAMS)}) UNION ALL
({_CHANGED_ORDERS_SQL.format(table=_CATCH_UP_SQL.format(**_PREVIOUS_DAY_PARAMS), as_of=FED_THROUGH)})
"""


def in_transit_settlement(
    spark: SparkSession, data_dir: str, as_of: date = STORED_THROUGH
) -> DataFrame:
    """Assign a final delivery status to orders stuck in transit, and read the table back."""
    inputs = InputTables(spark, data_dir)
    table = open_order_table(spark, f"{new_work_dir(spark)}/orders").adopt(
        inputs.path("sales_orders")
    )
    return loading.settle_in_transit(table, inputs.timings, as_of).read()


IN_TRANSIT_SETTLEMENT_SQL = f"""
SELECT stored.* REPLACE (
    if(settles, if(arrives, 'Delivered', 'Unsuccessful'), delivery_status) AS delivery_status,
    if(settles,
        dispatch_date + to_seconds(round(3600 * (transit_h + if(arrives, delivered_h, failed_h)))),
        delivery_date) AS delivery_date)
FROM sales_orders stored LEFT JOIN fulfilment_timings USING (order_number), LATERAL (
    SELECT u < if(hour(dispatch_date) <= 4, 0.8, 0.99) AS arrives,
        order_date::DATE < DATE '{STORED_THROUGH}' AND delivery_status = 'In Transit'
            AND dispatch_date IS NOT NULL AND u IS NOT NULL AS settles
)
"""


def orders_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: load one month, interrupt the next load, restart it and reconcile.

    The interrupted load writes its data files but never commits. The restart reopens the table,
    as a new process would, and must see the version committed by the first load.
    """
    inputs = InputTables(spark, data_dir)
    table_path = f"{new_work_dir(spark)}/orders"
    feed_df, timings_df = inputs.feed, inputs.timings
    table = open_order_table(spark, table_path).adopt(inputs.path("sales_orders"))
    loading.incremental_load(table, feed_df, timings_df, EARLIER_LOAD)
    loading.stage_catch_up(table, feed_df, timings_df, FED_THROUGH)

    reopened_table = open_order_table(spark, table_path)
    if reopened_table.version != table.version:
        raise RuntimeError(f"an unfinished load is visible at {table_path}")
    loading.incremental_load(reopened_table, feed_df, timings_df, FED_THROUGH)
    return daily_control_totals(reopened_table.read())


_EARLIER_LOAD_SQL = _CATCH_UP_SQL.format(table="FROM sales_orders", as_of=EARLIER_LOAD)

ORDERS_LOAD_RESTART_SQL = f"""
SELECT order_date::DATE AS order_day, count(*) AS total,
    count(DISTINCT order_number) AS order_numbers,
    coalesce(sum(order_quantity), 0)::BIGINT AS units,
    count(*) FILTER (delivery_date IS NULL) AS pending
FROM ({_CATCH_UP_SQL.format(table=_EARLIER_LOAD_SQL, as_of=FED_THROUGH)})
GROUP BY 1
"""


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into the order table via a staging table, and read the result back."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark)
    table = open_order_table(spark, f"{work_dir}/orders").adopt(
        inputs.path("sales_orders")
    )
    return loading.merge_feed(
        table, inputs.feed, f"{work_dir}/staging", f"{work_dir}/rejects"
    ).read()


ORDERS_UPSERT_SQL = f"""
WITH stored AS (FROM sales_orders), incoming AS (FROM order_feed)
SELECT * EXCLUDE (feed_id) FROM ({MERGED_ROWS_SQL})
"""


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same result as ``orders_upsert`` without rewriting the order table."""
    inputs = InputTables(spark, data_dir)
    return merging.upsert(
        inputs.orders, materialise(merging.get_latest_messages(inputs.feed))
    )


UPSERT_SQL = ORDERS_UPSERT_SQL


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed order as insert, update or unchanged, and list its changed columns."""
    inputs = InputTables(spark, data_dir)
    return merging.upsert_change_log(inputs.orders, inputs.feed)


UPSERT_CHANGE_LOG_SQL = """
WITH latest AS (
    SELECT * FROM order_feed WHERE order_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY feed_id DESC) = 1
), compared AS (
    SELECT m.order_number, m.feed_id, to_json(m) AS message,
        coalesce(list(to_json(s)) FILTER (s.order_number IS NOT NULL), []) AS stored
    FROM latest m LEFT JOIN sales_orders s ON m.order_number = s.order_number
    GROUP BY ALL
), changes AS (
    SELECT order_number, feed_id, len(stored) AS stored_rows,
        coalesce(array_to_string([
            name FOR name IN json_keys(stored[1])
            IF list_bool_or([(old ->> name) IS DISTINCT FROM (message ->> name) FOR old IN stored])
        ], ','), '') AS changed_columns
    FROM compared
)
SELECT order_number, feed_id, stored_rows,
    CASE WHEN stored_rows = 0 THEN 'insert'
        WHEN stored_rows = 1 AND changed_columns = '' THEN 'unchanged'
        ELSE 'update' END AS change_type,
    changed_columns
FROM changes
"""


def late_order_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders partitioned by month, backfill late messages, and reconcile monthly counts."""
    inputs = InputTables(spark, data_dir)
    table = open_order_table(spark, f"{new_work_dir(spark)}/orders").replace(
        inputs.orders
    )
    return loading.backfill_late_orders(table, inputs.feed)


LATE_ORDER_BACKFILL_SQL = f"""
WITH stored AS (FROM sales_orders), incoming AS (
    FROM order_feed WHERE order_date::DATE <= (SELECT max(order_date)::DATE FROM stored)
), merged AS ({MERGED_ROWS_SQL}), sides AS (
    SELECT 'before' AS side, * FROM stored
    UNION ALL BY NAME
    SELECT 'removed' AS side, * FROM stored SEMI JOIN incoming USING (order_number)
    UNION ALL BY NAME
    SELECT 'after' AS side, * FROM merged
)
SELECT strftime(order_date, '%Y-%m') AS order_month,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'removed') AS rows_removed,
    count(feed_id) AS rows_added,
    count(*) FILTER (side = 'after') AS rows_after,
    coalesce(sum(order_quantity) FILTER (side = 'after'), 0)::BIGINT AS units_after
FROM sides GROUP BY 1
"""


def orders_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back orders deduplicated by number, keeping the most advanced status."""
    deduped_table = VersionedTable(spark, f"{new_work_dir(spark)}/orders")
    return deduped_table.replace(
        merging.deduplicate_orders(InputTables(spark, data_dir).orders)
    ).read()


ORDERS_DEDUPLICATE_SQL = """
SELECT *, count(*) OVER (PARTITION BY order_number) AS copies
FROM sales_orders
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY
    CASE WHEN delivery_status IN ('Delivered', 'Unsuccessful') THEN 4
        WHEN delivery_status = 'In Transit' THEN 3
        WHEN dispatch_status = 'Dispatched' THEN 2
        WHEN dispatch_status = 'Order Confirmed' THEN 1 ELSE 0 END DESC,
    delivery_date DESC, dispatch_date DESC, product_type DESC, order_date DESC, customer_age DESC,
    order_quantity DESC, delivery_postcode DESC, billing_postcode DESC, dispatch_status DESC,
    delivery_status DESC) = 1
"""
