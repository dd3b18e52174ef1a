"""Sales aggregates by product, date and customer age.

All windows and self-joins run on pre-aggregated orders, so their input size is bounded by the date
or age range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.functions.orders import (
    bills_delivery_address,
    product_label,
    total,
    units,
)
from ordermill.functions.times import (
    build_date_spine,
    day_of,
    month_label,
    month_of,
    is_on_or_before,
)

CUBE_DIMENSIONS = ("product_type", "order_month", "dispatch_status", "delivery_status")

_DAYS_PER_WEEK = 7


def sales_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units and billing matches for all 16 grouping sets of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping id bitmask, which distinguishes a rolled-up dimension from a stored
    null. Orders are pre-aggregated at the finest grain, so the cube's 16x expansion applies to the
    aggregates rather than the raw orders.
    """
    base_aggregates = (
        orders.withColumn("order_month", month_of("order_date"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(total(), units(), F.count_if(bills_delivery_address()).alias("bill_match"))
        .withColumn("order_month", month_label("order_month"))
    )
    measures = ("total", "units", "bill_match")
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, *measures)


def filter_known_products(orders: DataFrame) -> DataFrame:
    """Keep orders for known products and add a lower-case ``product`` column."""
    return orders.withColumn("product", product_label()).where(
        F.col("product").isNotNull()
    )


def daily_sales(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Aggregate orders and units per product and day through ``end_date``.

    Missing days are zero-filled from ``start_date`` onwards.
    """
    products = F.lit([name.lower() for name in domain.PRODUCTS])
    date_spine = build_date_spine(
        orders.sparkSession, start_date, end_date, "order_day"
    ).withColumn("product", F.explode(products))
    sales = filter_known_products(
        orders.where(is_on_or_before("order_date", end_date))
    ).select(
        "product",
        day_of("order_date").alias("order_day"),
        "order_date",
        "order_quantity",
    )
    return (
        sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("product", "order_day")
        .agg(F.count("order_date").alias("total"), units())
    )


def daily_sales_trend(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return daily sales with a seven-day moving average and cumulative units.

    Orders placed before ``start_date`` also contribute to both metrics.
    """
    daily_window = Window.partitionBy("product").orderBy(F.unix_date("order_day"))
    rolling_window = daily_window.rangeBetween(1 - _DAYS_PER_WEEK, Window.currentRow)
    trend = daily_sales(orders, start_date, end_date).withColumns(
        {
            "avg_7d": F.sum("total").over(rolling_window) / _DAYS_PER_WEEK,
            "running_units": F.sum("units").over(daily_window),
        }
    )
    return trend.where(F.col("order_day") >= start_date)


def monthly_sales_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year unit growth for each product.

    Growth is null when the comparison month has no units.
    """
    monthly_sales = (
        filter_known_products(orders)
        .groupBy("product", month_of("order_date").alias("month"))
        .agg(total(), units())
    )
    monthly_window = Window.partitionBy("product").orderBy(
        F.year("month") * 12 + F.month("month")
    )

    def compute_growth(months_ago: int) -> Column:
        prior_units = F.sum("units").over(
            monthly_window.rangeBetween(-months_ago, -months_ago)
        )
        return F.try_divide("units", prior_units) - 1

    return monthly_sales.select(
        "product",
        month_label("month").alias("order_month"),
        "total",
        "units",
        compute_growth(months_ago=1).alias("month_growth"),
        compute_growth(months_ago=12).alias("year_growth"),
    )


def product_age_profile(orders: DataFrame, band_years: int = 5) -> DataFrame:
    """Aggregate sales by product and age band, with each row's share of its product and its band.

    Out-of-range ages are grouped into a null band.
    """
    age = F.col("customer_age")
    age_band = F.when(
        age.between(*domain.AGE_RANGE),
        (F.floor(age / band_years) * band_years).cast("int"),
    )
    sales_by_band = (
        filter_known_products(orders)
        .groupBy("product", age_band.alias("age_band"))
        .agg(total(), units())
    )
    return sales_by_band.withColumns(
        {
            name: F.col("total")
            / F.sum("total").over(Window.partitionBy(partition_col))
            for name, partition_col in (
                ("share_of_product", "product"),
                ("share_of_band", "age_band"),
            )
        }
    )
