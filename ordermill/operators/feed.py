"""Order status history and arrival audits derived from the sequence of feed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import day_of
from ordermill.operators.merging import MERGE_KEY, drop_null_keys, keyless
from ordermill.operators.ordered import (
    counted,
    running_max,
    nearest_non_null,
    build_ordered_groups,
)


def status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one version per run of an order's same-state messages.

    A return to an earlier state starts a new version. The current version has a null ``valid_to``.
    """
    status_columns = ("dispatch_status", "delivery_status")
    state = F.struct(*status_columns)
    messages = (
        drop_null_keys(feed)
        .select(MERGE_KEY, "feed_id", "arrived_at", *status_columns)
        .distinct()
    )
    versions = (
        build_ordered_groups(
            messages, MERGE_KEY, ["feed_id"], sized_by=drop_null_keys(feed)
        )
        .scan(
            before={"previous_state": nearest_non_null(state)},
            after={"messages_left": counted()},
        )
        .where(~state.eqNullSafe(F.col("previous_state")))
        .scan(
            before={"earlier_versions": counted()},
            after={
                "successor": nearest_non_null(F.struct("arrived_at", "messages_left"))
            },
        )
    )
    messages_in_later_versions = F.coalesce(
        F.col("successor.messages_left") + 1, F.lit(0)
    )
    return versions.rows.select(
        MERGE_KEY,
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        *status_columns,
        (F.col("messages_left") + 1 - messages_in_later_versions).alias("messages"),
        F.col("arrived_at").alias("valid_from"),
        F.col("successor.arrived_at").alias("valid_to"),
    )


def audit_arrivals(feed: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Count rows, distinct messages, and null-key, late and stale messages per arrival day.

    A message is stale if an earlier message for the same order had a later status time, so merging
    it would revert the order to an older state.
    """
    arrival_day = day_of("arrived_at")
    messages = feed.groupBy(
        MERGE_KEY,
        "feed_id",
        arrival_day.alias("arrival_day"),
        (F.datediff(arrival_day, day_of("order_date")) > late_after_days).alias(
            "is_late"
        ),
        F.coalesce("delivery_date", "dispatch_date").alias("status_time"),
    ).agg(F.count("*").alias("copies"))
    by_order = build_ordered_groups(
        drop_null_keys(messages), MERGE_KEY, ["feed_id"], sized_by=drop_null_keys(feed)
    )
    with_running_max = by_order.scan(
        before={"latest_so_far": running_max(F.col("status_time"))}
    ).rows
    return (
        with_running_max.unionByName(keyless(messages), allowMissingColumns=True)
        .groupBy("arrival_day")
        .agg(
            F.sum("copies").alias("total"),
            F.count("*").alias("messages"),
            F.count_if(F.col(MERGE_KEY).isNull()).alias("keyless"),
            F.count_if("is_late").alias("late"),
            F.count_if(F.col("latest_so_far") > F.col("status_time")).alias("stale"),
        )
    )
