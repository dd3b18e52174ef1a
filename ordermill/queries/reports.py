"""Sales report queries: computation, publishing, incremental refresh and snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.domain import FIRST_TRADING_DAY
from ordermill.operators import report, snapshots
from ordermill.plans import reporting
from ordermill.queries.fulfilment import STORED_THROUGH
from ordermill.queries.loading import (
    FED_THROUGH,
    ORDERS_CATCH_UP_LOAD_SQL,
    ORDERS_UPSERT_SQL,
)
from ordermill.schemas import REPORT_MAP_FIELDS, REPORT_SCALAR_FIELDS
from ordermill.sources import documents
from ordermill.sources.order_table import open_order_table
from ordermill.sources.shop import InputTables
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.workspace import new_work_dir


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven sales report metrics, with one row per metric and entry."""
    tables = InputTables(spark, data_dir)
    return report.report_entries(report.sales_report(tables.orders, tables.postcodes))


# Entries for the additive metrics (all except top postcodes), computed from ``reported``.
_ADDITIVE_ENTRIES_SQL = """
SELECT 'full_total' AS metric, '' AS entry, count(*) AS total FROM reported
UNION ALL SELECT 'total_sold_units', '', coalesce(sum(order_quantity), 0)::BIGINT FROM reported
UNION ALL
SELECT 'bill_match_deliv', '', count(*) FROM reported WHERE delivery_postcode = billing_postcode
UNION ALL
SELECT metric, coalesce(entry, 'null'), count(*) FROM (
    SELECT product_type AS type_total, delivery_status, dispatch_status,
        customer_age::VARCHAR AS ages,
        printf('%02d', day(order_date)) AS orders_by_day,
        printf('%02d', month(order_date)) AS orders_by_month,
        printf('%02d', year(order_date) % 100) AS orders_by_year
    FROM reported
) UNPIVOT INCLUDE NULLS (entry FOR metric IN (COLUMNS(*)))
GROUP BY ALL
"""

# All report entries, computed from a relation named ``reported``.
REPORT_ENTRIES_SQL = f"""
{_ADDITIVE_ENTRIES_SQL}
UNION ALL
SELECT 'top_postcodes', coalesce(postcode, 'null'), min(total) FROM (
    SELECT id, postcode, count(*) AS total FROM reported JOIN postcodes ON delivery_postcode = id
    GROUP BY ALL ORDER BY total DESC, id LIMIT 5
) GROUP BY 2
"""

SALES_REPORT_SQL = f"WITH reported AS (FROM sales_orders) {REPORT_ENTRIES_SQL}"


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report as JSON and return its entries with their positions in the document."""
    tables = InputTables(spark, data_dir)
    report_df = reporting.publish_report(
        tables.orders, tables.postcodes, f"{new_work_dir(spark)}/report"
    )
    return report.report_entries(report_df, places=True)


REPORT_PUBLISH_SQL = f"""
WITH ranks AS (
    SELECT 'top_postcodes' AS metric, coalesce(postcode, 'null') AS entry,
        row_number() OVER (ORDER BY count(*) DESC, id) AS rank
    FROM sales_orders JOIN postcodes ON delivery_postcode = id GROUP BY id, postcode
)
SELECT metric, entry, total,
    CASE WHEN metric IN ('ages', 'top_postcodes') OR metric LIKE 'orders_by_%'
        THEN row_number() OVER (
            PARTITION BY metric ORDER BY rank, try_cast(entry AS INT) NULLS FIRST)::INT
    END AS place
FROM ({SALES_REPORT_SQL})
LEFT JOIN (SELECT metric, entry, min(rank) AS rank FROM ranks GROUP BY ALL) USING (metric, entry)
"""


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as a JSON snapshot and read back its three scalar metrics."""
    tables = InputTables(spark, data_dir)
    report_df = report.sales_report(tables.orders, tables.postcodes)
    document = documents.snapshot_write(report_df, f"{new_work_dir(spark)}/report")
    return document.read().select(*REPORT_SCALAR_FIELDS)


SNAPSHOT_WRITE_SQL = """
SELECT count(*) AS full_total, coalesce(sum(order_quantity), 0)::BIGINT AS total_sold_units,
    count(*) FILTER (delivery_postcode = billing_postcode) AS bill_match_deliv
FROM sales_orders
"""


def daily_refresh(
    spark: SparkSession, data_dir: str, as_of: date = FED_THROUGH
) -> DataFrame:
    """Run the daily refresh on the order table and return the published report's entries."""
    tables = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark)
    table_path = f"{work_dir}/orders"
    report_path = f"{work_dir}/report"
    open_order_table(spark, table_path).adopt(tables.path("sales_orders"))
    report_df = reporting.daily_refresh(
        tables.feed, tables.timings, tables.postcodes, as_of, table_path, report_path
    )
    return report.report_entries(report_df)


DAILY_REFRESH_SQL = (
    f"WITH reported AS ({ORDERS_CATCH_UP_LOAD_SQL}) {REPORT_ENTRIES_SQL}"
)


def report_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive metrics before and after merging the feed, updated incrementally."""
    tables = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark)
    changed_orders = open_order_table(spark, f"{work_dir}/changed_orders")
    counts = VersionedTable(spark, f"{work_dir}/counts")
    return reporting.merge_and_count(
        changed_orders, counts, tables.feed, archive=tables.orders
    )


REPORT_INCREMENTAL_UPDATE_SQL = f"""
SELECT metric, entry, coalesce(old.total, 0) AS total_before, coalesce(new.total, 0) AS total_after
FROM (WITH reported AS (FROM sales_orders) {_ADDITIVE_ENTRIES_SQL}) old
FULL JOIN (WITH reported AS ({ORDERS_UPSERT_SQL}) {_ADDITIVE_ENTRIES_SQL}) new USING (metric, entry)
"""


def report_history_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_TRADING_DAY,
    last: date = STORED_THROUGH,
) -> DataFrame:
    """Backfill each day's running totals and top postcodes, and read them back."""
    tables = InputTables(spark, data_dir)
    path = f"{new_work_dir(spark)}/history"
    return reporting.backfill_history(
        tables.orders, tables.postcodes, first, last, path
    ).read()


REPORT_HISTORY_BACKFILL_SQL = """
WITH so_far AS (
    SELECT day::DATE AS report_day, sales_orders.*
    FROM generate_series(DATE '2022-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS days (day)
    LEFT JOIN sales_orders ON order_date::DATE <= day
)
SELECT report_day, unnest(['full_total', 'total_sold_units', 'bill_match_deliv']) AS metric,
    '' AS entry,
    unnest([
        count(order_date),
        coalesce(sum(order_quantity), 0),
        count(*) FILTER (delivery_postcode = billing_postcode)
    ])::BIGINT AS total
FROM so_far GROUP BY report_day
UNION ALL
SELECT report_day, 'type_total', coalesce(product_type, 'null'), count(*)
FROM so_far WHERE order_date IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT report_day, 'top_postcodes', id::VARCHAR, count(*)
FROM so_far JOIN postcodes ON delivery_postcode = id GROUP BY report_day, id
QUALIFY row_number() OVER (PARTITION BY report_day ORDER BY count(*) DESC, id) <= 5
"""


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable entries of every report snapshot."""
    parsed_df = snapshots.parse_snapshots(InputTables(spark, data_dir).snapshots)
    return report.report_entries(parsed_df, keep=["snapshot_id"])


# Shared CTEs: ``documents`` holds each snapshot's JSON object (or null), ``fields`` its fields
# with valid types, and ``entries`` their key-value pairs.
_PARSED_SNAPSHOTS_SQL = f"""
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM report_snapshots
), named AS (
    SELECT *, unnest({[*REPORT_SCALAR_FIELDS, *REPORT_MAP_FIELDS]}) AS metric FROM documents
), objects AS (
    SELECT snapshot_id, metric,
        if(metric IN {REPORT_SCALAR_FIELDS}, json_object('', doc -> metric), doc -> metric) AS object
    FROM named
), fields AS (
    SELECT snapshot_id, metric, json_keys(object) AS keys,
        [try_cast(n AS BIGINT) FOR n IN json_extract(object, '$.*')
            IF json_type(n) IN ('BIGINT', 'UBIGINT')] AS totals
    FROM objects WHERE json_type(object) = 'OBJECT' AND list_count(totals) = len(keys)
), entries AS (
    SELECT snapshot_id, metric, unnest(keys) AS entry, unnest(totals) AS total FROM fields
)
"""

SNAPSHOT_READ_SQL = f"{_PARSED_SNAPSHOTS_SQL} SELECT * FROM entries"


def report_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each report without scanning the orders."""
    return snapshots.fetch_reports(InputTables(spark, data_dir).snapshots)


REPORT_FETCH_SQL = f"""
{_PARSED_SNAPSHOTS_SQL}, newest AS (
    SELECT * FROM documents
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY saved_at DESC, snapshot_id DESC) = 1
)
SELECT object_key, snapshot_id, metric, entry, total FROM newest JOIN entries USING (snapshot_id)
UNION ALL
SELECT object_key, snapshot_id, 'unreadable', '', NULL FROM newest WHERE doc IS NULL
"""


def report_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders, units and top postcodes added between consecutive snapshots."""
    return snapshots.snapshot_changes(InputTables(spark, data_dir).snapshots)


REPORT_SNAPSHOT_CHANGES_SQL = f"""
{_PARSED_SNAPSHOTS_SQL}, usable AS (
    SELECT snapshot_id, object_key, saved_at,
        max(totals[1]) FILTER (metric = 'full_total') AS orders,
        max(totals[1]) FILTER (metric = 'total_sold_units') AS units,
        coalesce(max(keys) FILTER (metric = 'top_postcodes'), []) AS leaders
    FROM documents JOIN fields USING (snapshot_id) GROUP BY ALL HAVING orders IS NOT NULL
), paired AS (
    SELECT *, lag(usable) OVER (PARTITION BY object_key ORDER BY saved_at, snapshot_id) AS old
    FROM usable
)
SELECT snapshot_id, object_key, old.snapshot_id AS previous_id, orders - old.orders AS orders_added,
    units - old.units AS units_added,
    if(old IS NULL, NULL, len([key FOR key IN leaders IF NOT list_contains(old.leaders, key)]))::INT
        AS new_top_postcodes
FROM paired
"""


def report_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each snapshot is parseable, complete and internally consistent."""
    return snapshots.audit_snapshots(InputTables(spark, data_dir).snapshots)


REPORT_SNAPSHOT_AUDIT_SQL = f"""
{_PARSED_SNAPSHOTS_SQL}, complete AS (
    SELECT snapshot_id,
        count(*) FILTER (
            f.metric IN {REPORT_MAP_FIELDS} AND f.metric <> 'top_postcodes'
            AND coalesce(list_sum(f.totals), 0) <> e.total
        )::INT AS bad_maps
    FROM fields f JOIN entries e USING (snapshot_id) WHERE e.metric = 'full_total'
    GROUP BY 1 HAVING count(*) = 11
)
SELECT snapshot_id,
    CASE WHEN doc IS NULL THEN 'unreadable' WHEN bad_maps IS NULL THEN 'incomplete'
        WHEN bad_maps > 0 THEN 'inconsistent' ELSE 'ok' END AS verdict,
    bad_maps
FROM documents LEFT JOIN complete USING (snapshot_id)
"""
