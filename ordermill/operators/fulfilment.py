"""Dispatch and delivery status transitions for orders.

The rules are deterministic. Stage durations and the draw ``u`` that selects an outcome are input
columns, joined from a table by ``with_timings`` or generated by ``synthetic.draw_timings``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.functions.orders import (
    is_aged,
    is_dispatched,
    is_early_dispatch,
    is_pending,
)
from ordermill.functions.times import start_of_day, add_hours
from ordermill.operators.selection import update_where
from ordermill.operators.skew import lookup


def with_timings(orders: DataFrame, timings: DataFrame) -> DataFrame:
    """Join each order to its stage durations and ``u``, which are null for unmatched orders."""
    return lookup(orders, timings, "order_number", "left")


def dispatch_aged(
    orders: DataFrame, as_of: date, days: int = domain.AGE_LIMIT_DAYS
) -> DataFrame:
    """Mark every order more than ``days`` days old as dispatched."""
    return update_where(
        orders, "dispatch_status", [(is_aged(as_of, days), domain.DISPATCHED)]
    )


def dispatch_timestamp(orders_with_timings: DataFrame) -> DataFrame:
    """Set ``dispatch_date`` to the order time plus all stage durations up to the current status.

    Rows with an unknown status or missing durations keep their existing timestamp.
    """
    status = F.col("dispatch_status")
    hours_to_received = F.col("received_h")
    hours_to_confirmed = hours_to_received + F.col("confirmed_h")
    hours = (
        F.when(status == domain.RECEIVED, hours_to_received)
        .when(status == domain.CONFIRMED, hours_to_confirmed)
        .when(status == domain.DISPATCHED, hours_to_confirmed + F.col("dispatched_h"))
    )
    status_time = add_hours("order_date", hours)
    return update_where(
        orders_with_timings, "dispatch_date", [(hours.isNotNull(), status_time)]
    )


def delivery_outcome(
    orders_with_timings: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Set the delivery status of dispatched orders, and clear it on all others.

    Early dispatches fail more often, and orders aged at ``as_of`` are no longer in transit. Without
    ``as_of`` every order counts as recent.
    """
    return orders_with_timings.withColumn("delivery_status", _delivery_outcome(as_of))


def delivery_timestamp(orders_with_timings: DataFrame) -> DataFrame:
    """Set ``delivery_date`` to the time the delivery status was reached, or null if unknown."""
    return orders_with_timings.withColumn("delivery_date", _delivery_time())


def advance(orders_with_timings: DataFrame) -> DataFrame:
    """Dispatch pending orders and assign a delivery outcome. Orders without timings are unchanged."""
    has_timings = F.col("u").isNotNull()
    return (
        orders_with_timings.transform(
            update_where, "dispatch_status", [(has_timings, domain.DISPATCHED)]
        )
        .transform(dispatch_timestamp)
        .transform(
            update_where,
            "delivery_status",
            [(has_timings, _delivery_outcome(as_of=None))],
        )
        .transform(delivery_timestamp)
    )


def advance_backlog(backlog: DataFrame, timings: DataFrame) -> DataFrame:
    """Look up the timings of pending orders, and ``advance`` them."""
    return advance(with_timings(backlog, timings)).select(*backlog.columns)


def is_due(as_of: date) -> Column:
    """Return a predicate for pending orders placed before ``as_of``."""
    return is_pending() & (F.col("order_date") < start_of_day(as_of))


def is_stuck_in_transit(as_of: date) -> Column:
    """Return a predicate for in-transit orders placed before ``as_of``, which the backlog excludes."""
    is_in_transit = (F.col("delivery_status") == domain.IN_TRANSIT) & F.col(
        "dispatch_date"
    ).isNotNull()
    return is_in_transit & (F.col("order_date") < start_of_day(as_of))


def settle(orders_with_timings: DataFrame) -> DataFrame:
    """Mark in-transit orders as delivered or unsuccessful, using the aged-order probabilities."""
    (_, p_early), (_, p_regular) = (
        domain.AGED_EARLY_PROBABILITIES,
        domain.AGED_REGULAR_PROBABILITIES,
    )
    is_successful = F.col("u") < F.when(is_early_dispatch(), p_early).otherwise(
        p_regular
    )
    outcome = F.when(is_successful, domain.DELIVERED).otherwise(domain.UNSUCCESSFUL)
    has_timings = F.col("u").isNotNull()
    with_outcome = update_where(
        orders_with_timings, "delivery_status", [(has_timings, outcome)]
    )
    return update_where(
        with_outcome, "delivery_date", [(has_timings, _delivery_time())]
    )


def _delivery_time() -> Column:
    status = F.col("delivery_status")
    transit_hours = F.col("transit_h")
    hours = (
        F.when(status == domain.IN_TRANSIT, transit_hours)
        .when(status == domain.DELIVERED, transit_hours + F.col("delivered_h"))
        .when(status == domain.UNSUCCESSFUL, transit_hours + F.col("failed_h"))
    )
    return add_hours("dispatch_date", hours)


def _delivery_outcome(as_of: date | None) -> Column:
    def select_outcome(p_in_transit: float, p_not_failed: float) -> Column:
        return (
            F.when(F.col("u") >= p_not_failed, domain.UNSUCCESSFUL)
            .when(
                (F.col("u") < p_in_transit) & F.lit(p_in_transit > 0), domain.IN_TRANSIT
            )
            .otherwise(domain.DELIVERED)
        )

    aged = F.lit(False) if as_of is None else is_aged(as_of)
    early = is_early_dispatch()
    outcome = (
        F.when(aged & early, select_outcome(*domain.AGED_EARLY_PROBABILITIES))
        .when(aged, select_outcome(*domain.AGED_REGULAR_PROBABILITIES))
        .when(early, select_outcome(*domain.RECENT_EARLY_PROBABILITIES))
        .otherwise(select_outcome(*domain.RECENT_REGULAR_PROBABILITIES))
    )
    is_eligible = (
        is_dispatched() & F.col("dispatch_date").isNotNull() & F.col("u").isNotNull()
    )
    return F.when(is_eligible, outcome)
