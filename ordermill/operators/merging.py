"""Upserts of feed messages into stored orders, and deduplication by key.

Deduplication uses an aggregation instead of a window, so each task reduces a hot key to one row
before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.functions.orders import is_dispatched, is_finished, total
from ordermill.operators.skew import fits_broadcast, lookup, prefilter_by_hash
from ordermill.schemas import ORDER_COLUMNS
from ordermill.sources.workspace import materialise

MERGE_KEY = "order_number"
ORDER_NUMBERS_PER_BLOCK = 100_000

_VALUE_COLUMNS = tuple(column for column in ORDER_COLUMNS if column != MERGE_KEY)


class InvalidKeyError(ValueError):
    """Raised when a batch can't be merged because it has a null or duplicate key."""


def drop_null_keys(feed: DataFrame) -> DataFrame:
    return feed.where(F.col(MERGE_KEY).isNotNull())


def keyless(feed: DataFrame) -> DataFrame:
    return feed.where(F.col(MERGE_KEY).isNull())


def get_latest_messages(
    feed: DataFrame, columns: Sequence[str] = _VALUE_COLUMNS
) -> DataFrame:
    """Return ``columns`` and ``feed_id`` from the message with the highest id per order number."""
    latest = F.max_by(F.struct(*columns, "feed_id"), "feed_id").alias("latest")
    return (
        drop_null_keys(feed)
        .groupBy(MERGE_KEY)
        .agg(latest)
        .select(MERGE_KEY, "latest.*")
    )


def require_unique_keys(batch: DataFrame, key: str = MERGE_KEY) -> None:
    """Raise ``InvalidKeyError`` if any key is null or duplicated."""
    counts = batch.groupBy(key).agg(total())
    invalid_row = counts.where(F.col(key).isNull() | (F.col("total") > 1)).first()
    if invalid_row is not None:
        raise InvalidKeyError(
            f"the batch has {invalid_row['total']} row(s) with {key} {invalid_row[key]!r}"
        )


def upsert(target: DataFrame, batch: DataFrame, key: str = MERGE_KEY) -> DataFrame:
    """Upsert a batch of unique keys, replacing all target rows that have a matching key.

    Columns are matched by name, and nulls in the batch overwrite stored values.
    """
    unmatched = lookup(target, batch.select(key), key, "left_anti")
    return unmatched.unionByName(batch.select(*target.columns))


def get_matched_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the target rows whose key is in the batch, which ``upsert`` would replace."""
    batch_keys = batch.select(MERGE_KEY)
    candidates = target if fits_broadcast(batch_keys) else near(target, batch_keys)
    return lookup(candidates, batch_keys, MERGE_KEY, "left_semi", sized_by=target)


def upsert_change_log(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Dry-run a merge of the feed, returning the change type and changed columns for each order."""
    messages = materialise(get_latest_messages(feed))
    stored = near(orders, messages).select(
        MERGE_KEY, F.struct(*_VALUE_COLUMNS).alias("stored")
    )
    changed_columns = [
        F.when(F.bool_or(~F.col(column).eqNullSafe(F.col(f"stored.{column}"))), column)
        for column in _VALUE_COLUMNS
    ]
    differences = (
        lookup(stored, messages, MERGE_KEY, "inner", sized_by=orders)
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
        )
    )
    change_type = (
        F.when(F.col("stored_rows") == 0, "insert")
        .when(
            (F.col("stored_rows") == 1) & (F.col("changed_columns") == ""), "unchanged"
        )
        .otherwise("update")
    )
    return (
        messages.join(differences, "feed_id", "left")
        .fillna({"stored_rows": 0, "changed_columns": ""})
        .select(
            MERGE_KEY,
            "feed_id",
            "stored_rows",
            change_type.alias("change_type"),
            "changed_columns",
        )
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the row at the latest fulfilment stage per order number, with the row count in ``copies``.

    Ties are broken by latest delivery, latest dispatch and then the greatest remaining values, so
    the result doesn't depend on row order.
    """
    time_columns = ["delivery_date", "dispatch_date"]
    sort_key = F.struct(
        _stage(),
        *time_columns,
        *(column for column in _VALUE_COLUMNS if column not in time_columns),
    )
    deduplicated = orders.groupBy(MERGE_KEY).agg(
        F.max(sort_key).alias("best"), F.count("*").alias("copies")
    )
    return deduplicated.select(
        MERGE_KEY, *(f"best.{column}" for column in _VALUE_COLUMNS), "copies"
    )


def near(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Prefilter a large target to reduce the join's shuffle, without dropping any matching row.

    Order numbers are sequential, so a batch falls into few blocks of consecutive keys.
    """
    if fits_broadcast(target.select(MERGE_KEY)):
        return target
    block_hash = F.hash(
        F.floor(F.col(MERGE_KEY).try_cast("long") / ORDER_NUMBERS_PER_BLOCK)
    )
    return prefilter_by_hash(target, block_hash, batch.select(block_hash))


def _stage() -> Column:
    return (
        F.when(is_finished(), 4)
        .when(F.col("delivery_status") == domain.IN_TRANSIT, 3)
        .when(is_dispatched(), 2)
        .when(F.col("dispatch_status") == domain.CONFIRMED, 1)
        .otherwise(0)
    )
