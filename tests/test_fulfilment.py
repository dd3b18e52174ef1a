from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.operators import fulfilment, selection
from tests import golden
from tests.support import at, to_multiset, collect_column, create_df, order, make_timing

AS_OF = date(2022, 2, 5)


def test_advance_backlog_updates_dispatch_and_delivery_in_one_pass(spark, orders):
    timings = create_df(
        spark,
        schemas.TIMINGS_SCHEMA,
        [make_timing(number, u=0.65) for number in range(1, 10)],
    )
    advanced_df = fulfilment.advance_backlog(selection.pending_orders(orders), timings)
    assert set(collect_column(advanced_df, "dispatch_status")) == {"Dispatched"}
    status_df = advanced_df.select(
        "order_number", "dispatch_date", "delivery_status", "delivery_date"
    )
    assert sorted(status_df.collect()) == [
        ("00000004", at("2022-02-02 07:05:59"), "Delivered", at("2022-02-03 10:05:59")),
        ("00000005", at("2022-02-02 07:06:00"), "Delivered", at("2022-02-03 10:06:00")),
        (
            "00000007",
            at("2022-02-05 01:06:00"),
            "Unsuccessful",
            at("2022-02-06 04:06:00"),
        ),
    ]


def test_orders_without_timings_stay_pending(spark, orders):
    backlog_df = selection.pending_orders(orders)
    empty_timings_df = create_df(spark, schemas.TIMINGS_SCHEMA, [])
    assert to_multiset(
        fulfilment.advance_backlog(backlog_df, empty_timings_df)
    ) == to_multiset(backlog_df)


def test_only_orders_past_age_limit_are_dispatched(orders):
    result_df = fulfilment.dispatch_aged(orders, AS_OF)
    assert [row[0] for row in to_multiset(result_df) - to_multiset(golden.ORDERS)] == [
        "00000004"
    ]
    assert to_multiset(fulfilment.dispatch_aged(result_df, AS_OF)) == to_multiset(
        result_df
    )


def test_delivery_outcome_at_threshold_boundaries(spark):
    cases = [
        ("2022-02-02", "04:59:59.999999", 0.399, "In Transit"),
        ("2022-02-02", "04:59:59.999999", 0.4, "Delivered"),
        ("2022-02-02", "04:59:59.999999", 0.6, "Unsuccessful"),
        ("2022-02-02", "05:00:00", 0.299, "In Transit"),
        ("2022-02-02", "05:00:00", 0.3, "Delivered"),
        ("2022-02-02", "05:00:00", 0.99, "Unsuccessful"),
        ("2022-02-01", "00:00:00", 0.0, "Delivered"),
        ("2022-02-01", "00:00:00", 0.8, "Unsuccessful"),
        ("2022-02-01", "23:00:00", 0.989, "Delivered"),
        ("2022-02-01", "23:00:00", 0.99, "Unsuccessful"),
    ]
    orders = [
        order(number, day, dispatch_status="Dispatched", dispatch_date=f"{day} {time}")
        for number, (day, time, _, _) in enumerate(cases)
    ]
    timings = [make_timing(number, u) for number, (_, _, u, _) in enumerate(cases)]
    joined_df = fulfilment.with_timings(
        create_df(spark, schemas.ORDER_SCHEMA, orders),
        create_df(spark, schemas.TIMINGS_SCHEMA, timings),
    )
    outcomes_df = fulfilment.delivery_outcome(joined_df, AS_OF).orderBy("order_number")
    assert collect_column(outcomes_df, "delivery_status") == [
        case[-1] for case in cases
    ]


@pytest.mark.parametrize(
    ("hours", "seconds"), [(1 / 32, 113), (-1 / 32, -113), (27.1, 97_560)]
)
def test_durations_round_to_nearest_second_and_ignore_dst(spark, hours, seconds):
    order_date = "2024-03-31 01:00:00"
    joined_df = fulfilment.with_timings(
        create_df(spark, schemas.ORDER_SCHEMA, [order(1, order_date)]),
        create_df(spark, schemas.TIMINGS_SCHEMA, [make_timing(1, received_h=hours)]),
    )
    dispatch_dates = collect_column(
        fulfilment.dispatch_timestamp(joined_df), "dispatch_date"
    )
    assert dispatch_dates == [at(order_date) + timedelta(seconds=seconds)]


def test_update_where_uses_original_values_and_applies_last_matching_rule(spark):
    df = create_df(spark, "n int", [(1,), (2,), (3,), (None,)])
    rules = [(F.col("n") <= 2, 3), (F.col("n") == 2, None), (F.col("n") == 3, 30)]
    assert collect_column(selection.update_where(df, "n", rules), "n") == [
        3,
        None,
        30,
        None,
    ]
    assert collect_column(selection.update_where(df, "new", rules[:1]), "new") == [
        3,
        3,
        None,
        None,
    ]


def test_union_without_backlog_returns_orders_unchanged(orders):
    assert to_multiset(selection.union_backlog(orders)) == to_multiset(golden.ORDERS)
