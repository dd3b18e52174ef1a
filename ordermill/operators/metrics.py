"""Individual sales metrics. Duplicate rows are counted, and groups with no orders are omitted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.orders import bills_delivery_address, total, units
from ordermill.functions.times import day_of, period_label
from ordermill.operators.selection import filter_by_product

TOP_POSTCODES = 5


def total_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(total())


def total_units(orders: DataFrame) -> DataFrame:
    return orders.agg(units())


def billing_match_count(orders: DataFrame) -> DataFrame:
    """Count orders whose billing and delivery postcodes match. Two null ids don't match."""
    return orders.agg(F.count_if(bills_delivery_address()).alias("matching_postcodes"))


def orders_by_product(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_type").agg(total())


def orders_by_delivery_status(orders: DataFrame) -> DataFrame:
    return orders.groupBy("delivery_status").agg(total())


def orders_by_dispatch_status(orders: DataFrame) -> DataFrame:
    return orders.groupBy("dispatch_status").agg(total())


def orders_by_age(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_age").agg(total()).orderBy("customer_age")


def orders_by_date(orders: DataFrame) -> DataFrame:
    """Count orders per date. Rollups build on this to format labels per date instead of per row."""
    return orders.groupBy(day_of("order_date").alias("order_day")).agg(total())


def orders_by_period(
    orders: DataFrame, grain: str, output_col: str = "period"
) -> DataFrame:
    """Count orders per two-digit ``day`` of the month, ``month`` or ``year``, sorted as strings."""
    by_period = orders_by_date(orders).groupBy(
        period_label("order_day", grain).alias(output_col)
    )
    return by_period.agg(F.sum("total").alias("total")).orderBy(output_col)


def orders_by_day(orders: DataFrame) -> DataFrame:
    return orders_by_period(orders, "day", "order_day")


def orders_by_month(orders: DataFrame) -> DataFrame:
    return orders_by_period(orders, "month", "order_month")


def orders_by_year(orders: DataFrame) -> DataFrame:
    return orders_by_period(orders, "year", "order_year")


def order_totals(
    orders: DataFrame, product: str | None = None, group: bool = False
) -> DataFrame:
    """Count orders, optionally filtered to one product and/or grouped by stored product name."""
    if not isinstance(group, bool):
        raise ValueError(f"group must be True or False, not {group!r}")
    filtered = filter_by_product(orders, product)
    return orders_by_product(filtered) if group else total_orders(filtered)


def orders_by_postcode(
    orders: DataFrame, postcodes: DataFrame, *group_by: Column
) -> DataFrame:
    """Count orders per delivery ``id`` found in the postcode dimension, and add the postcode text.

    Aggregating first gives the join one row per id and group, however skewed the orders are.
    """
    counts = orders.groupBy(*group_by, F.col("delivery_postcode").alias("id")).agg(
        total()
    )
    return counts.join(postcodes.select("id", "postcode"), "id")


def top_k_by_total(
    counts: DataFrame, *group_by: str, k: int = TOP_POSTCODES
) -> DataFrame:
    """Return the top ``k`` ids by ``total`` in each group, with their rank in ``place``.

    Ties are broken by lowest id. Spark also applies the limit before the shuffle, so each task emits
    at most ``k`` rows per group.
    """
    sort_order = (F.desc("total"), F.asc("id"))
    if not group_by:
        counts = counts.orderBy(*sort_order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*sort_order))
    return counts.withColumn("place", rank).where(F.col("place") <= k)


def top_postcodes(
    orders: DataFrame, postcodes: DataFrame, k: int = TOP_POSTCODES
) -> DataFrame:
    """Return the top ``k`` known delivery postcodes by order count.

    Ids with the same postcode text are ranked separately.
    """
    top_k = top_k_by_total(orders_by_postcode(orders, postcodes), k=k)
    return top_k.select("place", "id", "postcode", "total")
