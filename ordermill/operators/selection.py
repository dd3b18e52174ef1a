"""Filter, update, union and enrich order rows."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.orders import is_pending, normalize_product_filter
from ordermill.operators.skew import lookup


def filter_by_product(orders: DataFrame, product: str | None = None) -> DataFrame:
    """Filter orders by product name, ignoring case and treating ``_`` in ``product`` as a space.

    Passing None or "all" keeps every order.
    """
    product_filter = normalize_product_filter(F.lit(product).cast("string"))
    return orders.where(
        product_filter.isNull() | (F.lower("product_type") == product_filter)
    )


def pending_orders(orders: DataFrame) -> DataFrame:
    """Return the backlog: orders without a delivery date, regardless of status."""
    return orders.where(is_pending())


def update_where(
    rows: DataFrame, column: str, rules: Sequence[tuple[Column, Any]]
) -> DataFrame:
    """Apply ``(condition, value)`` rules to one column.

    Conditions are evaluated against the original values, and the last matching rule takes
    precedence. Unmatched rows keep their value, or get null if the column is new.
    """
    updated = F.col(column) if column in rows.columns else F.lit(None)
    for condition, value in rules:
        updated = F.when(condition, value).otherwise(updated)
    return rows.withColumn(column, updated)


def union_backlog(new_orders: DataFrame, backlog: DataFrame | None = None) -> DataFrame:
    """Union new orders with the backlog by column name, filling missing columns with null."""
    if backlog is None:
        return new_orders
    return new_orders.unionByName(backlog, allowMissingColumns=True)


def join_postcodes(
    orders: DataFrame,
    postcodes: DataFrame,
    on: str = "delivery_postcode",
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join the postcode dimension using ``on`` as the join key. An inner join drops unknown ids."""
    return lookup(orders, postcodes.withColumnRenamed("id", on), on, how, sized_by)
