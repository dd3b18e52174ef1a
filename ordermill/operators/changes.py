"""Row-level change logs for merges.

A *change log* holds the rows to insert into the table and those to delete from it, distinguished by
``change_type``. It is computed from one filtered scan of the table. All downstream steps, from
rewriting monthly partitions to updating counts, need only the log.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.orders import holds, order_id
from ordermill.operators.merging import (
    MERGE_KEY,
    ORDER_NUMBERS_PER_BLOCK,
    drop_null_keys,
    near,
    upsert,
)
from ordermill.operators.selection import union_backlog
from ordermill.operators.skew import lookup

# Inserted rows: a new key, a replacement for an existing key's rows, or a revised stored row.
ADDED = "added"
REPLACED = "replaced"
ADVANCED = "advanced"
# Deleted rows: overwritten by the batch, or superseded by their revised version.
OVERWRITTEN = "overwritten"
SUPERSEDED = "superseded"

_MAX_BLOCKS = 100_000
_MAX_RANGES = 16


@dataclass(frozen=True)
class Revision:
    """An update rule for the rows that match the ``applies`` predicate.

    ``revise`` receives them joined to their timings, and leaves rows without timings unchanged.
    """

    applies: Column
    timings: DataFrame
    revise: Callable[[DataFrame], DataFrame]


def filter_upserts(change_log: DataFrame) -> DataFrame:
    return change_log.where(F.col("change_type").isin(ADDED, REPLACED, ADVANCED))


def left(change_log: DataFrame) -> DataFrame:
    return change_log.where(F.col("change_type").isin(OVERWRITTEN, SUPERSEDED))


def merged(stored: DataFrame, batch: DataFrame, revision: Revision | None) -> DataFrame:
    """Upsert the batch and apply the revision directly, for full rewrites that need no change log."""
    upserted = upsert(stored, batch)
    if revision is None:
        return upserted
    revised = _apply_revision(upserted.where(revision.applies), revision, stored, batch)
    return upserted.where(~holds(revision.applies)).union(
        revised.select(*upserted.columns)
    )


def flag_superseded_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a ``loses`` flag to every stored row, true if the batch overwrites it.

    The flag is null if the row's key is not in the batch. It is false if the table tracks
    ``feed_id`` and the stored id is at least as recent as the batch's.
    """
    has_feed_id = "feed_id" in stored.columns
    batch_versions = batch.select(
        MERGE_KEY, (F.col("feed_id") if has_feed_id else F.lit(0)).alias("offered")
    )
    is_up_to_date = (
        holds(F.col("feed_id") >= F.col("offered")) if has_feed_id else F.lit(False)
    )
    # Salting would need a second scan, so rely on adaptive query execution to split skewed keys.
    joined = stored.join(batch_versions, MERGE_KEY, "left")
    return joined.withColumn(
        "loses", F.when(F.col("offered").isNotNull(), ~is_up_to_date)
    ).drop("offered")


def is_affected(revision: Revision | None) -> Column:
    """Return a predicate for flagged rows whose key is in the batch or that may be revised."""
    return F.col("loses").isNotNull() | _revision_condition(revision)


def get_affected_rows(
    stored: DataFrame, batch: DataFrame, revision: Revision | None
) -> DataFrame:
    """Return the flagged rows affected by the merge. Most others are filtered out before the join."""
    candidates = stored.where(key_range_filter(batch) | _revision_condition(revision))
    return flag_superseded_rows(candidates, batch).where(is_affected(revision))


def build_change_log(
    affected: DataFrame, batch: DataFrame, revision: Revision | None
) -> DataFrame:
    """Build the change log for merging a batch of unique keys and then applying the revision.

    Both input DataFrames are read multiple times.
    """
    columns = affected.drop("loses").columns
    is_overwritten = F.col("loses")
    change_type = F.col("change_type")
    matched_keys = (
        affected.where(is_overwritten.isNotNull())
        .groupBy(MERGE_KEY)
        .agg(F.bool_and(is_overwritten).alias("loses"))
    )
    upserts = batch.join(matched_keys, MERGE_KEY, "left").where(
        is_overwritten.isNull() | is_overwritten
    )
    upsert_type = F.when(is_overwritten, REPLACED).otherwise(ADDED)
    incoming = upserts.select(*columns, upsert_type.alias("change_type"))
    overwritten = affected.where(is_overwritten).select(
        *columns, F.lit(OVERWRITTEN).alias("change_type")
    )
    if revision is None:
        return incoming.union(overwritten)

    retained = affected.where(~holds(is_overwritten)).select(
        *columns, F.lit(ADVANCED).alias("change_type")
    )
    to_revise = (
        incoming.union(retained)
        .where(revision.applies)
        .withColumn("was", F.struct(*columns))
    )
    has_timings = F.col("u").isNotNull()
    post_image = F.when(
        has_timings | (change_type != ADVANCED), F.struct(*columns, change_type)
    )
    pre_image = F.struct("was.*", F.lit(SUPERSEDED).alias("change_type"))
    change_rows = F.explode(
        F.array(post_image, F.when(has_timings & (change_type == ADVANCED), pre_image))
    ).alias("row")
    revised = _apply_revision(to_revise, revision, affected, batch).select(change_rows)
    revised = revised.where(F.col("row").isNotNull()).select("row.*")
    return incoming.where(~holds(revision.applies)).union(revised).union(overwritten)


def apply_change_log(
    target: DataFrame, change_log: DataFrame, revision: Revision | None
) -> DataFrame:
    """Remove the change log's deleted rows from the target and append all of its inserted rows."""
    delete_all = F.bool_or(F.col("change_type") == OVERWRITTEN).alias("all_go")
    deletes = left(change_log)
    flagged = lookup(
        target,
        deletes.groupBy(MERGE_KEY).agg(delete_all),
        MERGE_KEY,
        "left",
        sized_by=deletes,
    )
    is_deleted = F.col("all_go").isNotNull() & (
        F.col("all_go") | holds(_revision_condition(revision))
    )
    return (
        flagged.where(~is_deleted)
        .drop("all_go")
        .union(filter_upserts(change_log).select(*target.columns))
    )


def key_range_filter(batch: DataFrame) -> Column:
    """Build a predicate of a few key ranges covering the batch, for Parquet data skipping.

    Order numbers are sequential, so a batch clusters into few ranges. The widest gaps are excluded.
    Keys are compared as strings, so ranges are first split between keys of different lengths, and
    between malformed keys with different first characters: a single range from "" to "T-1" would
    match every order.
    """
    length_label = F.concat(F.length(MERGE_KEY), F.lit(" digits"))
    key_format = (
        F.when(order_id().isNull(), F.substring(MERGE_KEY, 1, 1))
        .otherwise(length_label)
        .alias("form")
    )
    block = F.floor(order_id() / ORDER_NUMBERS_PER_BLOCK).alias("block")
    blocks = (
        drop_null_keys(batch)
        .groupBy(key_format, block)
        .agg(F.min(MERGE_KEY), F.max(MERGE_KEY))
        .fillna({"block": 0})
    )
    blocks = blocks.orderBy("form", "block").take(_MAX_BLOCKS + 1)
    if len(blocks) > _MAX_BLOCKS or not blocks:
        return F.lit(bool(blocks))

    def get_gap_before(index: int) -> tuple[bool, int]:
        return (
            blocks[index].form != blocks[index - 1].form,
            blocks[index].block - blocks[index - 1].block,
        )

    gap_indices = sorted(range(1, len(blocks)), key=get_gap_before, reverse=True)
    boundaries = [0, *sorted(gap_indices[: _MAX_RANGES - 1]), len(blocks)]
    key_ranges = (zip(*blocks[start:end]) for start, end in pairwise(boundaries))
    return reduce(
        or_,
        (
            F.col(MERGE_KEY).between(min(min_keys), max(max_keys))
            for *_, min_keys, max_keys in key_ranges
        ),
    )


def _apply_revision(
    to_revise: DataFrame, revision: Revision, stored: DataFrame, batch: DataFrame
) -> DataFrame:
    candidates = union_backlog(batch, stored).where(revision.applies)
    timings = near(revision.timings, candidates)
    # Batch keys are unique, so only stored rows can cause key skew.
    backlog = stored.where(revision.applies)
    return revision.revise(
        lookup(to_revise, timings, MERGE_KEY, "left", sized_by=backlog)
    )


def _revision_condition(revision: Revision | None) -> Column:
    return F.lit(False) if revision is None else revision.applies
