"""Delivery performance metrics: failure rates, lead times and open orders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.functions.orders import (
    has_failed,
    holds,
    is_delivered,
    is_dispatched,
    is_early_dispatch,
    is_finished,
    is_pending,
    sum_or_zero,
    total,
    units,
)
from ordermill.functions.times import (
    build_date_spine,
    day_of,
    elapsed_seconds,
    month_label,
    month_of,
    is_on_or_before,
    time_bucket,
)
from ordermill.operators.ordered import nearest_non_null, build_ordered_groups
from ordermill.operators.skew import prefilter_by_hash

PERCENTILES = (50, 90, 99)


def failure_by_dispatch_hour(orders: DataFrame) -> DataFrame:
    """Compute the failure rate of finished deliveries per dispatch hour and early/regular band."""
    band = F.when(is_early_dispatch(), "early").otherwise("regular")
    hourly_counts = (
        orders.where(is_finished() & F.col("dispatch_date").isNotNull())
        .groupBy(F.hour("dispatch_date").alias("dispatch_hour"), band.alias("band"))
        .agg(F.count("*").alias("finished"), F.count_if(has_failed()).alias("failed"))
    )
    band_window = Window.partitionBy("band")
    return hourly_counts.withColumns(
        {
            "failure_rate": F.col("failed") / F.col("finished"),
            "band_failure_rate": F.sum("failed").over(band_window)
            / F.sum("finished").over(band_window),
        }
    )


def lead_times(orders: DataFrame) -> DataFrame:
    """Compute exact monthly percentiles of dispatch, delivery and overall lead time in seconds.

    Percentiles come from a histogram with one row per distinct duration, so the space needed for a
    month depends on its range of durations rather than its order volume.
    """
    stage_durations = {
        "dispatch": F.when(
            is_dispatched(), elapsed_seconds("order_date", "dispatch_date")
        ),
        "delivery": F.when(
            is_delivered(), elapsed_seconds("dispatch_date", "delivery_date")
        ),
        "overall": F.when(
            is_delivered(), elapsed_seconds("order_date", "delivery_date")
        ),
    }
    histogram = (
        orders.withColumns({"month": month_of("order_date"), **stage_durations})
        .unpivot("month", list(stage_durations), "stage", "seconds")
        .groupBy("month", "stage", "seconds")
        .agg(F.count("seconds").alias("orders"))
        .where(F.col("orders") > 0)
    )
    stage_window = Window.partitionBy("month", "stage")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("orders").over(stage_window.orderBy("seconds")),
            "total": F.sum("orders").over(stage_window),
        }
    )

    def percentile(p: int) -> Column:
        reaches_percentile = F.col("reached") * 100 >= F.col("total") * p
        return F.min(F.when(reaches_percentile, F.col("seconds"))).alias(f"p{p}_s")

    total_seconds = F.sum(F.col("seconds").cast("double") * F.col("orders"))
    summary = cumulative.groupBy("month", "stage").agg(
        F.sum("orders").alias("total"),
        (total_seconds / F.sum("orders")).alias("mean_s"),
        *map(percentile, PERCENTILES),
        F.max("seconds").alias("max_s"),
    )
    return summary.select(
        month_label("month").alias("order_month"), *summary.columns[1:]
    )


def backlog_ageing(orders: DataFrame, as_of: date) -> DataFrame:
    """Summarise pending and in-transit orders by age band.

    Order numbers with any finished row are excluded entirely.
    """
    stage = F.when(is_pending(), "pending").otherwise("in_transit")
    age_days = F.datediff(F.lit(as_of), day_of("order_date"))
    band = (
        F.when(age_days <= 3, "0-3")
        .when(age_days <= 7, "4-7")
        .when(age_days <= 30, "8-30")
        .otherwise("31+")
    )
    open_orders = (
        orders.where(is_pending() | (F.col("delivery_status") == domain.IN_TRANSIT))
        .groupBy("order_number", stage.alias("stage"), band.alias("wait_band"))
        .agg(total(), units(), F.min("order_date").alias("oldest_order"))
    )
    finished_keys = orders.where(is_finished()).select("order_number").distinct()
    return (
        open_orders.join(finished_keys, "order_number", "left_anti")
        .groupBy("stage", "wait_band")
        .agg(
            F.sum("total").alias("total"),
            F.count("*").alias("order_numbers"),
            F.sum("units").alias("units"),
            F.min("oldest_order").alias("oldest_order"),
        )
    )


def open_orders_by_day(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the orders waiting, in transit and finished at the end of each day.

    Each order is counted on the days it reaches a milestone, and the balance of each state is the
    difference of two running totals. The cost per order is independent of how long it stays open.
    """
    placed_day = F.greatest(day_of("order_date"), F.lit(start_date))

    def get_milestone_day(condition: Column, timestamp_col: str) -> Column:
        return F.when(
            condition & F.col(timestamp_col).isNotNull(),
            F.greatest(day_of(timestamp_col), placed_day),
        )

    finished_day = get_milestone_day(is_finished(), "delivery_date")
    milestones = {
        "placed": placed_day,
        "sent": F.least(
            get_milestone_day(is_dispatched(), "dispatch_date"), finished_day
        ),
        "finished": finished_day,
    }
    milestone_events = (
        orders.where(is_on_or_before("order_date", end_date))
        .withColumns({"orders": F.lit(1), **milestones})
        .unpivot("orders", list(milestones), "milestone", "report_day")
    )
    date_spine = build_date_spine(
        orders.sparkSession, start_date, end_date, "report_day"
    ).withColumn("milestone", F.explode(F.lit(list(milestones))))
    cumulative_window = Window.partitionBy("milestone").orderBy(
        F.asc_nulls_last("report_day")
    )
    running_totals = (
        milestone_events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("milestone", "report_day")
        .agg(F.sum(sum_or_zero("orders")).over(cumulative_window).alias("orders"))
        .where(F.col("report_day").between(start_date, end_date))
    )
    daily_totals = running_totals.groupBy("report_day").agg(
        *(
            F.max(F.when(F.col("milestone") == name, F.col("orders"))).alias(name)
            for name in milestones
        )
    )
    return daily_totals.select(
        "report_day",
        (F.col("placed") - F.col("sent")).alias("waiting"),
        (F.col("sent") - F.col("finished")).alias("under_way"),
        "finished",
    )


def reorder_after_failure(
    orders: DataFrame, max_gap: timedelta = timedelta(days=14)
) -> DataFrame:
    """For each failed delivery, find the next different order to its postcode within ``max_gap``.

    Failures and orders are unioned into one timeline per postcode to avoid a self-join. If the next
    order is the failed one itself, the next order with a different order number is used.
    """

    def to_events(df: DataFrame, timestamp_col: str, is_failure: bool) -> DataFrame:
        events = df.select(
            "delivery_postcode", "order_number", F.col(timestamp_col).alias("at")
        )
        return events.dropna().withColumn("is_failure", F.lit(is_failure))

    failures = to_events(orders.where(has_failed()), "delivery_date", True)
    # Only orders in the same time bucket as a failure, or the next one, can be within max_gap.
    bucket_hash, next_bucket_hash = (
        F.hash("delivery_postcode", time_bucket("at", max_gap) + n) for n in (0, 1)
    )
    candidate_hashes = failures.select(
        F.explode(F.array(bucket_hash, next_bucket_hash))
    )
    timeline = prefilter_by_hash(
        to_events(orders, "order_date", False), bucket_hash, candidate_hashes
    ).unionByName(failures)

    is_order = ~F.col("is_failure")
    next_differs = holds(F.col("next.order_number") != F.col("order_number"))
    # On timestamp ties orders sort before failures, so a failure only matches strictly later orders.
    scanned = (
        build_ordered_groups(
            timeline, "delivery_postcode", ["at", "is_failure", "order_number"], orders
        )
        .scan(
            after={
                "next": nearest_non_null(
                    F.when(is_order, F.struct("order_number", "at"))
                )
            }
        )
        .scan(
            after={
                "next_change": nearest_non_null(
                    F.when(is_order & next_differs, F.col("next"))
                )
            }
        )
    )
    next_order = F.when(next_differs, F.col("next")).otherwise(F.col("next_change"))
    reorder = F.when(next_order["at"] <= F.col("at") + max_gap, next_order)
    return scanned.rows.where("is_failure").select(
        "order_number",
        "delivery_postcode",
        F.col("at").alias("delivery_date"),
        reorder["order_number"].alias("next_order_number"),
        reorder["at"].alias("next_order_date"),
    )
