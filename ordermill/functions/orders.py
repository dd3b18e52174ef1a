"""Predicates, derived values and measures over the order columns."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.functions.times import start_of_day


def is_pending() -> Column:
    """Check whether an order is pending. In-transit orders have a delivery date, so are not."""
    return F.col("delivery_date").isNull()


def is_dispatched() -> Column:
    return F.col("dispatch_status") == domain.DISPATCHED


def is_delivered() -> Column:
    return F.col("delivery_status") == domain.DELIVERED


def has_failed() -> Column:
    return F.col("delivery_status") == domain.UNSUCCESSFUL


def is_finished() -> Column:
    return F.col("delivery_status").isin(domain.DELIVERED, domain.UNSUCCESSFUL)


def is_early_dispatch() -> Column:
    return F.hour("dispatch_date") <= domain.LAST_EARLY_HOUR


def is_aged(as_of: date, days: int = domain.AGE_LIMIT_DAYS) -> Column:
    """Check whether the order date is more than ``days`` days before ``as_of``."""
    return F.col("order_date") < start_of_day(as_of - timedelta(days=days))


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so the result and its negation cover every row."""
    return condition.isNotNull() & condition


def order_id() -> Column:
    """Parse the order number as a long, returning null unless it is a string of 1 to 18 digits."""
    number = F.col("order_number")
    return F.when(number.rlike(r"\A[0-9]{1,18}\z"), number.try_cast("long"))


def order_number(counter: Column) -> Column:
    """Zero-pad a counter to eight digits without truncating longer values."""
    digits = counter.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(8)), "0")


def product_label() -> Column:
    """Return the lower-case product name, matched case-insensitively, or null if unknown."""
    product_type = F.col("product_type")
    exact_matches = [
        F.when(product_type == name, name.lower()) for name in domain.PRODUCTS
    ]
    case_insensitive_matches = [
        F.when(product_type.rlike(rf"(?i)\A{re.escape(name)}\z"), name.lower())
        for name in domain.PRODUCTS
    ]
    return F.coalesce(*exact_matches, *case_insensitive_matches)


def is_model_4000() -> Column:
    return product_label().eqNullSafe(domain.MODEL_4000.lower())


def normalize_product_filter(product_filter: Column) -> Column:
    """Normalise a product filter to a lower-case name, or null if it selects all products."""
    return F.nullif(F.translate(F.lower(product_filter), "_", " "), F.lit("all"))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def total() -> Column:
    """Return the ``total`` measure: the row count."""
    return F.count("*").alias("total")


def units() -> Column:
    """Return the ``units`` measure: the sum of non-null quantities, or 0 if there are none."""
    return sum_or_zero("order_quantity").alias("units")


def bills_delivery_address() -> Column:
    return F.col("delivery_postcode") == F.col("billing_postcode")
