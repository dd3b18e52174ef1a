"""Publish the sales report and maintain its aggregate tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import month_of
from ordermill.operators import merging
from ordermill.operators.changes import filter_upserts, left
from ordermill.operators.report import (
    add_entries,
    additive_entries,
    report_from_tallies,
    sales_report,
    signed,
    tallies,
)
from ordermill.operators.report_history import build_report_history
from ordermill.plans.loading import incremental_load, read_latest_changes, stage_merge
from ordermill.sources.documents import snapshot_read, snapshot_write
from ordermill.sources.order_table import open_order_table
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.workspace import staged

_COUNTED_VERSION = "orders_version"


def publish_report(orders: DataFrame, postcodes: DataFrame, path: str) -> DataFrame:
    """Overwrite the report snapshot at ``path`` and read it back."""
    snapshot_write(sales_report(orders, postcodes), path)
    return snapshot_read(orders.sparkSession, path)


def daily_refresh(
    feed: DataFrame,
    timings: DataFrame,
    postcodes: DataFrame,
    as_of: date,
    table_path: str,
    report_path: str,
    changes_path: str | None = None,
) -> DataFrame:
    """Run the daily incremental load, publish the report and return the saved snapshot.

    The report is published even if there was nothing to load, so a rerun recovers from a failure
    between the two steps. The day's changed orders are written to ``changes_path``, if provided.
    """
    table = open_order_table(feed.sparkSession, table_path)
    incremental_load(table, feed, timings, as_of, changes_path=changes_path)
    snapshot_write(
        report_from_tallies(refresh_report_counts(table), postcodes), report_path
    )
    return snapshot_read(table.spark, report_path)


def merge_and_count(
    orders: VersionedTable,
    counts: VersionedTable,
    feed: DataFrame,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Upsert a feed and incrementally update the counts from the replaced and incoming rows.

    ``archive`` holds additional read-only orders, each counted until the table contains its order
    number. Counts are fully recomputed only if they are missing or out of sync with the table.

    Returns each entry's ``total_before`` and ``total_after``. A replayed feed replaces its own
    rows, so the counts do not change.
    """
    existing = (
        orders.read() if archive is None else merging.upsert(archive, orders.read())
    )
    if counts.notes.get(_COUNTED_VERSION) != orders.version.number:
        counts.replace(
            additive_entries(existing), {_COUNTED_VERSION: orders.version.number}
        )
    counts_before = counts.read()
    with staged(orders.spark, merging.get_latest_messages(feed)) as batch:
        changed_rows = signed(
            added=batch, removed=merging.get_matched_rows(existing, batch)
        )
        deltas = additive_entries(changed_rows, F.col("weight"))
        orders.commit(stage_merge(orders, batch))
        counts.replace(
            add_entries(counts_before, deltas),
            {_COUNTED_VERSION: orders.version.number},
        )
    return (
        counts_before.withColumnRenamed("total", "total_before")
        .join(
            counts.read().withColumnRenamed("total", "total_after"),
            ["metric", "entry"],
            "full",
        )
        .fillna(0)
    )


def refresh_report_counts(orders: VersionedTable) -> DataFrame:
    """Refresh the report aggregates stored alongside an order table.

    If they are one merge behind, they are updated incrementally from that merge's change log.
    """
    counts = VersionedTable(orders.spark, orders.companion("tallies"))
    counted_version = counts.notes.get(_COUNTED_VERSION)
    change_log = read_latest_changes(orders)
    if counted_version == orders.version.number:
        return counts.read()
    if counted_version == orders.version.number - 1 and change_log is not None:
        deltas = tallies(
            signed(filter_upserts(change_log), left(change_log)), F.col("weight")
        )
        updated = add_entries(counts.read(), deltas)
    else:
        updated = tallies(orders.read())
    return counts.replace(updated, {_COUNTED_VERSION: orders.version.number}).read()


def backfill_history(
    orders: DataFrame, postcodes: DataFrame, start_date: date, end_date: date, path: str
) -> VersionedTable:
    """Rebuild and persist the daily reports from ``start_date`` through ``end_date``."""
    history = build_report_history(orders, postcodes, start_date, end_date)
    return _history_table(orders.sparkSession, path).replace(history)


def read_historical_report(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read one day's entries from the report history, scanning only that month's partition."""
    month_df = _history_table(spark, path).read([str(day.replace(day=1))])
    return month_df.where(F.col("report_day") == day)


def _history_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, partition=month_of("report_day"))
