"""Build ad hoc order queries from string arguments.

Names are resolved against an allowlist and values are passed as literals, so arguments are never
interpolated into SQL.
"""

import operator
from calendar import monthrange
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.orders import bills_delivery_address, is_pending, total, units
from ordermill.functions.times import (
    day_of,
    elapsed_seconds,
    start_of_day,
    timestamp_literal,
    month_label,
)
from ordermill.operators.geography import with_area
from ordermill.operators.selection import filter_by_product, join_postcodes

T = TypeVar("T")


@dataclass(frozen=True)
class Question:
    """Specification of an aggregate query over orders, for example::

        Question(
            measures=["total", "avg:customer_age"],
            group_by=["area", "order_year"],
            where=["order_day:between:2023-01-01,2023-12-31", "delivery_status:eq:Delivered"],
            product="model_4000",
        )

    A measure is ``total``, ``units`` or ``aggregate:field``. Filters have the form
    ``field:operator:values`` and are combined with AND. ``top`` limits the result to the top N
    groups by the first measure.
    """

    measures: Sequence[str] = ("total",)
    group_by: Sequence[str] = ()
    where: Sequence[str] = ()
    product: str | None = None
    top: int | None = None


@dataclass(frozen=True)
class Field:
    """A queryable field, with a value parser and, for derived fields, a column expression.

    For order date periods, ``days`` maps a value to its first and last day. Filters on these fields
    are rewritten as ``order_date`` ranges so that they are pushed down to the Parquet scan.
    """

    read: Callable[[str], Any]
    derive: Callable[[], Column] | None = None
    days: Callable[[Any], tuple[date, date]] | None = None


def _parse_timestamp(text: str) -> Column:
    return timestamp_literal(datetime.fromisoformat(text))


def _month_bounds(label: str) -> tuple[date, date]:
    first_day = date.fromisoformat(f"{label}-01")
    return first_day, first_day.replace(
        day=monthrange(first_day.year, first_day.month)[1]
    )


def _year_bounds(year: int) -> tuple[date, date]:
    return date(year, 1, 1), date(year, 12, 31)


def _parse_bool(text: str) -> bool:
    return _get_option({"true": True, "false": False}, text, "truth value")


FIELDS = {
    "order_number": Field(str),
    "product_type": Field(str),
    "dispatch_status": Field(str),
    "delivery_status": Field(str),
    "customer_age": Field(int),
    "order_quantity": Field(int),
    "delivery_postcode": Field(int),
    "billing_postcode": Field(int),
    "order_date": Field(_parse_timestamp),
    "dispatch_date": Field(_parse_timestamp),
    "delivery_date": Field(_parse_timestamp),
    "postcode": Field(str),
    "area": Field(str),
    "order_day": Field(
        date.fromisoformat, lambda: day_of("order_date"), lambda day: (day, day)
    ),
    "order_month": Field(str, lambda: month_label("order_date"), _month_bounds),
    "order_year": Field(int, lambda: F.year("order_date"), _year_bounds),
    "order_weekday": Field(int, lambda: F.weekday("order_date") + 1),
    "dispatch_hour": Field(int, lambda: F.hour("dispatch_date")),
    "lead_hours": Field(
        float, lambda: elapsed_seconds("order_date", "delivery_date") / 3600
    ),
    "pending": Field(_parse_bool, is_pending),
    "same_postcode": Field(_parse_bool, bills_delivery_address),
}

# Maps each operator name to (function, expected value count); None means one or more values.
FILTER_OPERATORS: dict[str, tuple[Callable[..., Column], int | None]] = {
    "eq": (operator.eq, 1),
    "ne": (operator.ne, 1),
    "lt": (operator.lt, 1),
    "le": (operator.le, 1),
    "gt": (operator.gt, 1),
    "ge": (operator.ge, 1),
    "between": (lambda field, low, high: field.between(low, high), 2),
    "in": (lambda field, *values: field.isin(*values), None),
    "missing": (F.isnull, 0),
    "present": (F.isnotnull, 0),
}

AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "distinct": F.count_distinct,
}


def answer(orders: DataFrame, postcodes: DataFrame, query: Question) -> DataFrame:
    """Run the query, returning one row per group and one column per measure.

    Raises ``ValueError`` if an argument is invalid.
    """
    if not query.measures:
        raise ValueError("a question needs at least one measure")
    if query.top is not None and query.top < 1:
        raise ValueError("top must be at least 1")
    measures = [_parse_measure(text) for text in dict.fromkeys(query.measures)]
    group_cols = {name: _resolve_field(name).alias(name) for name in query.group_by}
    required_fields = {
        *group_cols,
        *(text.partition(":")[2] for text in query.measures),
    }
    filters = [(text.partition(":")[0], _parse_filter(text)) for text in query.where]

    filtered = _filter_orders(
        filter_by_product(orders, query.product), postcodes, filters, required_fields
    )
    result = filtered.groupBy(*group_cols.values()).agg(*measures)
    if query.top is None:
        return result
    return result.orderBy(F.desc(result.columns[len(group_cols)]), *group_cols).limit(
        query.top
    )


def _filter_orders(
    orders: DataFrame,
    postcodes: DataFrame,
    filters: list[tuple[str, Column]],
    required_fields: set[str],
) -> DataFrame:
    """Filter orders, joining the postcode dimension only if needed and as late as possible."""
    joins = {
        "postcode": lambda df: join_postcodes(df, postcodes, how="left"),
        "area": lambda df: with_area(df, postcodes),
    }
    required_joins = [(name, F.lit(True)) for name in joins if name in required_fields]
    for name, condition in sorted(
        filters + required_joins, key=lambda pair: pair[0] in joins
    ):
        if name in joins and name not in orders.columns:
            orders = joins[name](orders)
        orders = orders.where(condition)
    return orders


def _resolve_field(name: str) -> Column:
    field = _get_option(FIELDS, name, "field")
    return field.derive() if field.derive else F.col(name)


def _parse_filter(text: str) -> Column:
    field_name, _, rest = text.partition(":")
    op_name, has_values, raw_values = rest.partition(":")
    column = _resolve_field(field_name)
    op_func, expected_count = _get_option(FILTER_OPERATORS, op_name, "test")
    values = (
        ([raw_values] if expected_count == 1 else raw_values.split(","))
        if has_values
        else []
    )
    if len(values) != expected_count and not (expected_count is None and values):
        raise ValueError(f"{text!r} gives {op_name!r} the wrong number of values")
    field = FIELDS[field_name]
    if field.days and values:
        return _order_date_predicate(
            op_name, [field.days(field.read(value)) for value in values]
        )
    return op_func(column, *(F.lit(field.read(value)) for value in values))


def _order_date_predicate(op_name: str, periods: list[tuple[date, date]]) -> Column:
    """Rewrite a day, month or year filter as a range predicate on ``order_date``."""
    order_date = F.col("order_date")
    on_or_after_start = [
        order_date >= start_of_day(first_day) for first_day, _ in periods
    ]
    after_end = [
        order_date > timestamp_literal(datetime.combine(last_day, datetime.max.time()))
        for _, last_day in periods
    ]
    in_period = reduce(
        operator.or_,
        (started & ~ended for started, ended in zip(on_or_after_start, after_end)),
    )
    one_sided = {
        "lt": ~on_or_after_start[0],
        "le": ~after_end[0],
        "gt": after_end[0],
        "ge": on_or_after_start[0],
    }
    two_sided = {
        "eq": in_period,
        "in": in_period,
        "ne": ~in_period,
        "between": on_or_after_start[0] & ~after_end[-1],
    }
    return (one_sided | two_sided)[op_name]


def _parse_measure(text: str) -> Column:
    agg_name, has_field, field_name = text.partition(":")
    if not has_field:
        return _get_option({"total": total, "units": units}, agg_name, "measure")()
    agg_func = _get_option(AGGREGATES, agg_name, "aggregate")
    column = _resolve_field(field_name)
    if agg_name in ("sum", "avg") and FIELDS[field_name].read not in (int, float):
        raise ValueError(f"{agg_name!r} needs a numeric field, not {field_name!r}")
    return agg_func(column).alias(f"{agg_name}_{field_name}")


def _get_option(options: Mapping[str, T], name: str, option_type: str) -> T:
    if name not in options:
        raise ValueError(
            f"unknown {option_type} {name!r}; choose from {', '.join(options)}"
        )
    return options[name]
