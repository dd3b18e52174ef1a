"""High-water marks for the next load, derived only from stored tables. Each result is one row."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.domain import FIRST_TRADING_DAY
from ordermill.functions.orders import is_pending, order_id
from ordermill.functions.times import day_of


def resume_date(orders: DataFrame, default: date = FIRST_TRADING_DAY) -> DataFrame:
    """Return the day after the latest order, or ``default`` if there are no orders."""
    return orders.agg(_resume_date(default))


def next_order_id(orders: DataFrame) -> DataFrame:
    """Return the numerically highest order number plus one, or 1 if there is none."""
    return orders.agg(_next_order_id())


def max_postcode_id(postcodes: DataFrame) -> DataFrame:
    return postcodes.agg(F.max("id").alias("max_postcode_id"))


def get_resume_state(
    orders: DataFrame, postcodes: DataFrame, default: date = FIRST_TRADING_DAY
) -> DataFrame:
    """Compute all three high-water marks and the backlog size in one pass over the orders."""
    order_stats = orders.agg(
        _resume_date(default),
        _next_order_id(),
        F.count_if(is_pending()).alias("pending"),
    )
    max_id = max_postcode_id(postcodes).scalar().alias("max_postcode_id")
    return order_stats.select("resume_date", "next_order_id", max_id, "pending")


def _resume_date(default: date) -> Column:
    next_day = F.date_add(day_of(F.max("order_date")), 1)
    return F.coalesce(next_day, F.lit(default)).alias("resume_date")


def _next_order_id() -> Column:
    return (F.coalesce(F.max(order_id()), F.lit(0)) + 1).alias("next_order_id")
