"""Geographic order metrics. Orders are aggregated by postcode id before joining to avoid skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.orders import bills_delivery_address, sum_or_zero, total, units
from ordermill.functions.postcodes import UNKNOWN, extract_postcode_area, parse_postcode
from ordermill.functions.times import month_label, month_of
from ordermill.operators.metrics import (
    TOP_POSTCODES,
    top_k_by_total,
    orders_by_postcode,
)
from ordermill.operators.ordered import counted, build_ordered_groups, running_sum
from ordermill.operators.selection import join_postcodes
from ordermill.sources.workspace import materialise


def with_area(
    rows: DataFrame,
    postcodes: DataFrame,
    join_key: str = "delivery_postcode",
    name: str = "area",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the postcode area for the id in ``join_key``, or ``unknown``. All rows are preserved."""
    areas = postcodes.select("id", extract_postcode_area(F.col("postcode")).alias(name))
    return join_postcodes(rows, areas, join_key, "left", sized_by).fillna(
        {name: UNKNOWN}
    )


def top_postcodes_by_month(
    orders: DataFrame, postcodes: DataFrame, k: int = TOP_POSTCODES
) -> DataFrame:
    """Return each month's top ``k`` delivery postcodes by order count, with their prior-month rank.

    The previous rank may be far outside the top ``k``. It is computed by counting the ids that
    ranked at least as high, which avoids a full sort of each month.
    """
    month = month_of("order_date").alias("month")
    counts = materialise(orders_by_postcode(orders, postcodes, month))
    previous_month = counts.select(
        F.add_months("month", 1).alias("month"),
        F.struct((-F.col("total")).alias("shortfall"), "id").alias("standing"),
    )
    # Everything broadcast here has at most k rows per month.
    top_k = top_k_by_total(counts, "month", k=k)
    previous_sort_keys = previous_month.select(
        "month", "standing.id", F.col("standing").alias("own")
    ).join(F.broadcast(top_k), ["month", "id"], "left_semi")
    previous_ranks = (
        previous_month.join(F.broadcast(previous_sort_keys), "month")
        .groupBy("month", "id")
        .agg(
            F.count_if(F.col("standing") <= F.col("own"))
            .cast("int")
            .alias("previous_place")
        )
    )
    return top_k.join(F.broadcast(previous_ranks), ["month", "id"], "left").select(
        month_label("month").alias("order_month"),
        "place",
        "id",
        "postcode",
        "total",
        "previous_place",
    )


def area_rollup(orders: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Count postcodes, postcodes with orders, orders and units per area, district and sector."""
    sales = orders.groupBy(F.col("delivery_postcode").alias("id")).agg(total(), units())
    zones = parse_postcode(F.col("postcode"))
    sector_totals = (
        postcodes.withColumns(zones)
        .join(sales, "id", "left")
        .groupBy(*zones)
        .agg(
            F.count("*").alias("postcode_count"),
            F.count("total").alias("ordering_postcodes"),
            sum_or_zero("total").alias("total"),
            sum_or_zero("units").alias("units"),
        )
    )
    measures = ["postcode_count", "ordering_postcodes", "total", "units"]
    return (
        sector_totals.unpivot(measures, list(zones), "tier", "zone_name")
        .groupBy("tier", "zone_name")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def billing_delivery_flows(orders: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Count orders per billing and delivery area pair, with its share of the delivery area's total."""
    postcode_pairs = (
        orders.groupBy("billing_postcode", "delivery_postcode")
        .agg(
            total(),
            units(),
            F.count_if(bills_delivery_address()).alias("same_postcode"),
        )
        .transform(
            with_area, postcodes, "billing_postcode", "billing_area", sized_by=orders
        )
        .transform(
            with_area, postcodes, "delivery_postcode", "delivery_area", sized_by=orders
        )
    )
    flows = postcode_pairs.groupBy("billing_area", "delivery_area").agg(
        *(F.sum(name).alias(name) for name in ("total", "units", "same_postcode"))
    )
    delivery_area_total = F.sum("total").over(Window.partitionBy("delivery_area"))
    return flows.withColumn(
        "share_of_delivery_area", F.col("total") / delivery_area_total
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of delivery postcodes, grouped by first order month."""
    active_months = (
        orders.where(F.col("delivery_postcode").isNotNull())
        .select("delivery_postcode", month_of("order_date").alias("month"))
        .distinct()
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("delivery_postcode"))
        )
    )
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    activity = active_months.groupBy("cohort", months_since).agg(
        F.count("*").alias("active")
    )
    # Every member is active in the cohort's first month, so that month's count is the largest.
    cohort_size = F.max("active").over(Window.partitionBy("cohort"))
    return activity.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active",
        (F.col("active") / cohort_size).alias("retention"),
    )


def sales_concentration(orders: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Rank all postcodes with orders by order count, and add their cumulative share of orders."""
    counts = orders_by_postcode(orders, postcodes).select(
        "id", "total", (-F.col("total")).alias("shortfall")
    )
    ranked = build_ordered_groups(counts, None, ["shortfall", "id"]).scan(
        before={"ids_above": counted(), "orders_above": running_sum(F.col("total"))},
        after={"orders_below": running_sum(F.col("total"))},
    )
    running_total = F.col("orders_above") + F.col("total")
    return ranked.rows.select(
        "id",
        "total",
        (F.col("ids_above") + 1).alias("place"),
        running_total.alias("running_total"),
        (running_total / (running_total + F.col("orders_below"))).alias(
            "running_share"
        ),
    )
