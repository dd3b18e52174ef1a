"""Incremental loads, upserts and backfills for the order table.

Each job updates the table in a single commit and rewrites only the affected monthly partitions. The
backlog and resume date are derived from the table, so there is no external state to keep in sync.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermill import schemas
from ordermill.domain import FIRST_TRADING_DAY
from ordermill.functions.times import day_of, start_of_day, is_on_or_before
from ordermill.operators import changes, fulfilment, merging
from ordermill.operators.changes import Revision
from ordermill.operators.reconciliation import monthly_changes
from ordermill.operators.resume import resume_date
from ordermill.operators.selection import pending_orders
from ordermill.sources.order_table import read_latest_partition
from ordermill.sources.versioned import (
    VersionMetadata,
    Version,
    VersionedTable,
    create_empty_df,
)
from ordermill.sources.workspace import materialise, staged

# Metadata keys: the last load's date and change log, and the last merge's version and change log.
_LOADED_THROUGH = "loaded_through"
_LOAD_LOG = "load_log"
_MERGED_VERSION = "merged_version"
_MERGE_LOG = "merge_log"


def backlog_revision(timings: DataFrame, as_of: date) -> Revision:
    """Build a merge revision that advances the orders left pending before ``as_of``."""
    return Revision(fulfilment.is_due(as_of), timings, fulfilment.advance)


def stage_merge(
    table: VersionedTable,
    batch: DataFrame,
    revision: Revision | None = None,
    metadata: VersionMetadata | None = None,
    always_log: bool = False,
) -> Version:
    """Stage an upsert of a batch with unique order numbers, without committing it.

    Unchanged partitions are scanned once, and Parquet predicate pushdown skips most of their data.
    A change log is written with the version, unless this merge first partitions the table by month
    and ``always_log`` is false. The batch is scanned several times, so it should be read directly
    from storage.
    """

    def stage_partitioned(
        merge: Callable[[DataFrame], DataFrame], metadata: VersionMetadata | None
    ) -> Version:
        # Revisions and change logging scan their input repeatedly, so pass only the affected rows.
        flagged = changes.flag_superseded_rows(table.read(), batch)
        return table.stage_layout(
            flagged, changes.is_affected(revision), merge, metadata
        )

    if not (table.is_laid_out or always_log):
        merge = partial(changes.merged, batch=batch, revision=revision)
        return (
            stage_partitioned(merge, metadata)
            if revision
            else table.stage_rewrite(batch, merge, metadata)
        )
    log_path = str(table.new_folder())
    metadata = {
        **(metadata or {}),
        _MERGED_VERSION: table.version.number + 1,
        _MERGE_LOG: log_path,
    }

    def write_change_log(existing: DataFrame) -> DataFrame:
        with staged(
            table.spark, changes.get_affected_rows(existing, batch, revision)
        ) as affected:
            changes.build_change_log(affected, batch, revision).write.parquet(log_path)
        return _read_change_log(table, log_path)

    if not table.is_laid_out:
        return stage_partitioned(
            lambda df: changes.apply_change_log(df, write_change_log(df), revision),
            metadata,
        )
    change_log = write_change_log(table.read())
    return table.stage_rewrite(
        change_log,
        lambda df: changes.apply_change_log(df, change_log, revision),
        metadata,
    )


def read_latest_changes(table: VersionedTable) -> DataFrame | None:
    """Return the current version's change log, or None if it did not come from a logged merge."""
    if table.notes.get(_MERGED_VERSION) != table.version.number:
        return None
    return _read_change_log(table, table.notes[_MERGE_LOG])


def stage_load(
    table: VersionedTable,
    batch: DataFrame,
    timings: DataFrame,
    as_of: date,
    always_log: bool = False,
) -> Version:
    """Stage the load for ``as_of``: merge the new orders and advance the backlog."""
    metadata = {_LOADED_THROUGH: str(as_of), _MERGE_LOG: None}
    version = stage_merge(
        table, batch, backlog_revision(timings, as_of), metadata, always_log
    )
    return replace(
        version, notes={**version.notes, _LOAD_LOG: version.notes[_MERGE_LOG]}
    )


def is_current(table: VersionedTable, resume_day: date, as_of: date) -> bool:
    """Return whether the table has data through ``as_of`` or was last loaded for that date."""
    return resume_day > as_of or table.notes.get(_LOADED_THROUGH) == str(as_of)


def stage_catch_up(
    table: VersionedTable,
    feed: DataFrame,
    timings: DataFrame,
    as_of: date,
    start: date = FIRST_TRADING_DAY,
    always_log: bool = False,
) -> Version | None:
    """Stage the version ``incremental_load`` would commit. Return None if the table is current."""
    (first_day,) = resume_date(read_latest_partition(table), start).first()
    if is_current(table, first_day, as_of):
        return None
    in_load_range = (F.col("order_date") >= start_of_day(first_day)) & is_on_or_before(
        "order_date", as_of
    )
    with staged(
        table.spark, merging.get_latest_messages(feed.where(in_load_range))
    ) as batch:
        return stage_load(table, batch, timings, as_of, always_log)


def incremental_load(
    table: VersionedTable,
    feed: DataFrame,
    timings: DataFrame,
    as_of: date,
    start: date = FIRST_TRADING_DAY,
    changes_path: str | None = None,
) -> VersionedTable:
    """Load the missing days through ``as_of`` and advance the backlog.

    A missing or empty table is loaded from ``start``. One advance clears any pending order, so any
    number of days takes a single pass. Messages dated before the resume date are handled by
    ``backfill_late_orders``. The load is idempotent for a given ``as_of``.

    The table at ``changes_path`` is overwritten with the orders that this day's load inserted or
    advanced. The change log is committed with the load, so a rerun publishes the same rows.
    """
    if version := stage_catch_up(
        table, feed, timings, as_of, start, changes_path is not None
    ):
        table.commit(version)
    if changes_path is not None:
        VersionedTable(table.spark, changes_path).replace(changed_orders(table, as_of))
    return table


def changed_orders(table: VersionedTable, as_of: date) -> DataFrame:
    """Return the orders the last load inserted or advanced; empty unless it was for ``as_of``."""
    is_latest_load = table.notes.get(_LOADED_THROUGH) == str(as_of)
    if is_latest_load and not table.notes.get(_LOAD_LOG):
        raise ValueError(
            f"the load for {as_of} laid the table out, and kept no log of its changes"
        )
    change_log = _read_change_log(
        table, table.notes[_LOAD_LOG] if is_latest_load else None
    )
    load_day = F.lit(as_of).alias("load_day")
    return changes.filter_upserts(change_log).select(
        load_day, "change_type", *schemas.ORDER_COLUMNS
    )


def settle_in_transit(
    table: VersionedTable, timings: DataFrame, as_of: date
) -> VersionedTable:
    """Assign a final delivery status to orders from before ``as_of`` that are stuck in transit."""
    revision = Revision(
        fulfilment.is_stuck_in_transit(as_of), timings, fulfilment.settle
    )
    return table.commit(
        stage_merge(table, create_empty_df(table.spark, table.schema), revision)
    )


def read_backlog(table: VersionedTable) -> DataFrame:
    """Return the table's pending orders."""
    return pending_orders(table.read())


def merge_feed(
    table: VersionedTable, feed: DataFrame, staging_path: str, rejects_path: str
) -> VersionedTable:
    """Upsert each order's latest message regardless of date, and reject messages without a key."""
    VersionedTable(table.spark, rejects_path).replace(merging.keyless(feed))
    staging = VersionedTable(table.spark, staging_path, schemas.ORDER_SCHEMA)
    return merge_staged(
        table, staging.replace(merging.get_latest_messages(feed)).read()
    )


def merge_staged(table: VersionedTable, batch: DataFrame) -> VersionedTable:
    """Upsert a staged batch, failing before any write if it has null or duplicate keys."""
    merging.require_unique_keys(batch)
    return table.commit(stage_merge(table, batch))


def backfill_late_orders(table: VersionedTable, feed: DataFrame) -> DataFrame:
    """Upsert late-arriving messages for days already loaded and return a monthly reconciliation."""
    orders_before = table.read()
    (last_day,) = read_latest_partition(table).agg(day_of(F.max("order_date"))).first()
    late_messages = feed.where(
        is_on_or_before("order_date", last_day) if last_day else F.lit(False)
    )
    batch = materialise(merging.get_latest_messages(late_messages))
    table.commit(stage_merge(table, batch, always_log=True))
    return monthly_changes(
        orders_before, changes.left(read_latest_changes(table)), batch, table.read()
    )


def _read_change_log(table: VersionedTable, log_path: str | None) -> DataFrame:
    schema = StructType([*table.schema, StructField("change_type", StringType())])
    if log_path is None:
        return create_empty_df(table.spark, schema)
    return table.spark.read.schema(schema).parquet(log_path)
