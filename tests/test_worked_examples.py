"""Test query edge cases on small inputs against hand-calculated results."""

import json
from datetime import date

import pytest

from ordermill.queries import (
    delivery,
    geography,
    loading,
    metrics,
    quality,
    reports,
    sales,
)
from tests import golden
from tests.support import (
    at,
    to_multiset,
    finished,
    make_feed_message,
    order,
    write_input_tables,
)

OLD, NEW = "model 2000", "model 4000"
RECEIVED = "Order Received"
CONFIRMED = "Order Confirmed"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_fn, orders=(), postcodes=None, **tables):
        postcode_rows = [
            {"id": id_, "postcode": postcode}
            for id_, postcode in (postcodes or {}).items()
        ]
        return query_fn(
            spark,
            write_input_tables(
                tmp_path, sales_orders=orders, postcodes=postcode_rows, **tables
            ),
        )

    return run_query


def failed(order_number: int, placed_at: str = "2024-01-10 12:00", **overrides) -> dict:
    return finished(order_number, placed_at, **overrides) | {
        "delivery_status": "Unsuccessful"
    }


def make_orders_for_postcode(
    postcode_id: int | None, count: int = 1, placed_at: str = "2024-01-10", **overrides
) -> list:
    return count * [order(1, placed_at, delivery_postcode=postcode_id, **overrides)]


def make_snapshot(
    snapshot_id: int, body: dict | str | None, object_key: str = "a", day: int = 1
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    saved_at = at(f"2021-01-{day:02d}")
    return {
        "snapshot_id": snapshot_id,
        "object_key": object_key,
        "saved_at": saved_at,
        "body": body_text,
    }


def requests(route: str, *request_args: tuple) -> list[dict]:
    fields = ("request_id", "requested_at", "route", "type_arg", "group_arg")
    rows = (
        (request_id, at("2024-07-01"), route, *args)
        for request_id, args in enumerate(request_args)
    )
    return [dict(zip(fields, row)) for row in rows]


def test_cube_distinguishes_null_values_from_rolled_up_dimensions(run):
    orders = [
        order(1, product_type=None, order_quantity=None),
        order(2, billing_postcode=None),
    ]
    cube_df = run(sales.sales_cube, orders)
    assert cube_df.count() == 8 * 2 + 8
    assert to_multiset(cube_df.where("rolled_up IN (7, 15)")) == to_multiset(
        [
            (7, None, None, None, None, 1, 0, 1),
            (7, "Model 2000", None, None, None, 1, 1, 0),
            (15, None, None, None, None, 2, 1, 1),
        ]
    )


def test_trend_includes_earlier_orders_in_rolling_average_and_running_total(run):
    orders = [order(1, "2021-12-25", order_quantity=4), order(2, "2021-12-26 23:59")]
    orders += [
        order(3, "2022-01-02", product_type=product)
        for product in ("MODEL 2000", "Model 2000 ")
    ]
    trend_df = run(sales.daily_sales_trend, orders)
    assert trend_df.count() == 2 * 912
    assert to_multiset(
        trend_df.where(f"product = '{OLD}' AND order_day <= '2022-01-02'")
    ) == to_multiset(
        [
            (OLD, date(2022, 1, 1), 0, 0, 1 / 7, 5),
            (OLD, date(2022, 1, 2), 1, 1, 1 / 7, 6),
        ]
    )


def test_growth_is_null_after_missing_or_zero_sales_month(run):
    units_by_month = {
        "2023-01": 2,
        "2023-02": 3,
        "2023-04": 0,
        "2023-05": 5,
        "2024-01": 8,
    }
    orders = [
        order(1, f"{month}-15", order_quantity=units)
        for month, units in units_by_month.items()
    ]
    assert to_multiset(run(sales.monthly_sales_growth, orders)) == to_multiset(
        [
            (OLD, "2023-01", 1, 2, None, None),
            (OLD, "2023-02", 1, 3, 0.5, None),
            (OLD, "2023-04", 1, 0, None, None),
            (OLD, "2023-05", 1, 5, None, None),
            (OLD, "2024-01", 1, 8, None, 3.0),
        ]
    )


def test_age_bands_cover_ages_9_to_74_inclusive(run):
    orders = [order(1, customer_age=age) for age in (8, 9, 74, 75)]
    orders.append(order(2, product_type="Model 4000", customer_age=None))
    assert to_multiset(run(sales.product_age_profile, orders)) == to_multiset(
        [
            (OLD, 5, 1, 1, 0.25, 1.0),
            (OLD, 70, 1, 1, 0.25, 1.0),
            (OLD, None, 2, 2, 0.5, 2 / 3),
            (NEW, None, 1, 1, 1.0, 1 / 3),
        ]
    )


def test_band_failure_rate_is_weighted_by_row_count(run):
    orders = [failed(1, "2024-01-10 04:59:59"), *3 * [finished(2, "2024-01-10 00:00")]]
    orders += [finished(3, "2024-01-10 05:00"), order(4), failed(5, dispatch_date=None)]
    assert to_multiset(run(delivery.failure_by_dispatch_hour, orders)) == to_multiset(
        [
            (0, "early", 3, 0, 0.0, 0.25),
            (4, "early", 1, 1, 1.0, 0.25),
            (5, "regular", 1, 0, 0.0, 0.0),
        ]
    )


def test_percentiles_use_nearest_rank(run):
    dispatch_times = [f"2024-01-10 12:00:{second:02d}.9" for second in range(1, 12)] + [
        "2024-01-10 11:59"
    ]
    orders = [
        order(1, dispatch_status="Dispatched", dispatch_date=time)
        for time in dispatch_times
    ]
    expected = ("2024-01", "dispatch", 11, 6.0, 6, 10, 11, 11)
    assert to_multiset(run(delivery.fulfilment_lead_times, orders)) == to_multiset(
        [expected]
    )


def test_backlog_ageing_buckets_by_age_and_excludes_completed_orders(run):
    days = ["07-05", "06-27", "06-26", "06-23", "06-22", "05-31", "05-30"]
    orders = [order(index // 2, f"2024-{day}") for index, day in enumerate(days, 1)]
    orders += [
        order(8, "2024-06-30", delivery_status="In Transit", delivery_date="2024-06-30")
    ]
    assert to_multiset(
        run(delivery.backlog_ageing, [*orders, order(9), finished(9)])
    ) == to_multiset(
        [
            ("pending", "0-3", 2, 2, 2, at("2024-06-27")),
            ("pending", "4-7", 2, 2, 2, at("2024-06-23")),
            ("pending", "8-30", 2, 2, 2, at("2024-05-31")),
            ("pending", "31+", 1, 1, 1, at("2024-05-30")),
            ("in_transit", "0-3", 1, 1, 1, at("2024-06-30")),
        ]
    )


def test_daily_counts_track_pending_in_transit_and_completed_orders(run):
    timestamps = {
        "dispatch_date": at("2022-01-02 23:59"),
        "delivery_date": at("2022-01-03"),
    }
    orders = [finished(1, "2022-01-01") | timestamps, order(2, "1999-01-01")]
    orders.append(finished(3, "2022-01-04") | timestamps)
    daily_counts_df = (
        run(delivery.open_orders_by_day, orders)
        .orderBy("report_day")
        .drop("report_day")
    )
    assert daily_counts_df.collect() == [
        (2, 0, 0),
        (1, 1, 0),
        (1, 0, 1),
        *909 * [(1, 0, 2)],
    ]


def test_reorder_is_strictly_after_failure_and_within_336_hours(run):
    candidates = [(1, 7, "01-24 12:00"), (1, 6, "01-24 12:00"), (1, 1, "01-11 12:00")]
    candidates += [(2, 8, "01-24 12:00:01"), (2, 9, "01-10 12:00")]
    orders = [
        order(number, f"2024-{time}", delivery_postcode=id_)
        for id_, number, time in candidates
    ]
    orders += [failed(id_, delivery_postcode=id_) for id_ in (1, 2)]
    assert to_multiset(run(delivery.reorder_after_failure, orders)) == to_multiset(
        [
            ("00000001", 1, at("2024-01-10 12:00"), "00000006", at("2024-01-24 12:00")),
            ("00000002", 2, at("2024-01-10 12:00"), None, None),
        ]
    )


def test_previous_rank_can_exceed_five_and_uses_only_prior_month(run):
    orders = [
        row for id_ in range(1, 8) for row in make_orders_for_postcode(id_)
    ] + make_orders_for_postcode(99, 5)
    orders += make_orders_for_postcode(7, 2, "2024-02-01") + make_orders_for_postcode(
        7, 1, "2024-04-01"
    )
    expected_january = [("2024-01", id_, id_, "X", 1, None) for id_ in range(1, 6)]
    assert to_multiset(
        run(geography.top_postcodes_by_month, orders, dict.fromkeys(range(8), "X"))
    ) == to_multiset(
        [
            *expected_january,
            ("2024-02", 1, 7, "X", 2, 7),
            ("2024-04", 1, 7, "X", 1, None),
        ]
    )


def test_postcode_rollup_normalises_only_case_and_whitespace(run):
    postcodes = {1: "QD12 4WY", 2: " qd125wy", 3: "QD1 WY", 4: None}
    rollup_df = run(
        geography.postcode_area_rollup,
        make_orders_for_postcode(1, 2)
        + make_orders_for_postcode(3)
        + make_orders_for_postcode(9),
        postcodes,
    )
    assert to_multiset(rollup_df) == to_multiset(
        [
            ("area", "QD", 2, 1, 2, 2),
            ("district", "QD12", 2, 1, 2, 2),
            ("sector", "QD12 4", 1, 1, 2, 2),
            ("sector", "QD12 5", 1, 0, 0, 0),
            *((tier, "unknown", 2, 1, 1, 1) for tier in ("area", "district", "sector")),
        ]
    )


def test_equal_unknown_postcode_ids_match_but_nulls_do_not(run):
    id_pairs = [(1, 1), (1, 9), (9, 9), (None, None)]
    orders = [
        order(1, billing_postcode=billing_id, delivery_postcode=delivery_id)
        for billing_id, delivery_id in id_pairs
    ]
    assert to_multiset(
        run(geography.billing_delivery_flows, orders, {1: " ab1"})
    ) == to_multiset(
        [
            ("AB", "AB", 1, 1, 1, 1.0),
            ("AB", "unknown", 1, 1, 0, 1 / 3),
            ("unknown", "unknown", 2, 2, 1, 2 / 3),
        ]
    )


def test_cohort_retention_uses_calendar_months(run):
    orders = (
        make_orders_for_postcode(1, 1, "2023-12-31")
        + make_orders_for_postcode(1, 3, "2024-01-01")
        + make_orders_for_postcode(2, 1, "2023-12-01")
    )
    assert to_multiset(
        run(
            geography.postcode_cohort_retention, orders + make_orders_for_postcode(None)
        )
    ) == to_multiset([("2023-12", 0, 2, 2, 1.0), ("2023-12", 1, 2, 1, 0.5)])


def test_concentration_breaks_ties_by_id_and_ignores_unknown_ids(run):
    orders = (
        make_orders_for_postcode(3, 2)
        + make_orders_for_postcode(2)
        + make_orders_for_postcode(1)
        + make_orders_for_postcode(9, 5)
    )
    assert to_multiset(
        run(geography.postcode_sales_concentration, orders, dict.fromkeys(range(5)))
    ) == to_multiset([(3, 2, 1, 2, 0.5), (1, 1, 2, 3, 0.75), (2, 1, 3, 4, 1.0)])


def test_gap_detection_ignores_non_numeric_order_numbers(run):
    order_numbers = ["1", "002", "2", "4", " 5", "T-6", "9000000000", "9" * 19]
    assert to_multiset(
        run(quality.order_number_gaps, map(order, order_numbers))
    ) == to_multiset([(3, 3, 1), (5, 8_999_999_999, 8_999_999_995)])


def test_reference_audit_checks_billing_and_delivery_postcodes(run):
    orders = make_orders_for_postcode(
        None, 1, "2024-01-01", billing_postcode=2
    ) + make_orders_for_postcode(9, 1, "2024-01-02")
    orders += make_orders_for_postcode(9, 1, "2024-01-03", billing_postcode=2)
    assert to_multiset(
        run(quality.postcode_reference_audit, orders, {1: "AA1 1AA", 2: ""})
    ) == to_multiset(
        [
            ("delivery", None, "missing", 1, at("2024-01-01"), at("2024-01-01")),
            ("delivery", 9, "unknown", 2, at("2024-01-02"), at("2024-01-03")),
            ("billing", 2, "unnamed", 2, at("2024-01-01"), at("2024-01-03")),
        ]
    )


def test_reverting_to_earlier_status_creates_new_version(run):
    statuses = enumerate([RECEIVED, RECEIVED, CONFIRMED, RECEIVED], 1)
    feed = [
        make_feed_message(n, order("7", dispatch_status=status), f"2024-07-0{n}")
        for n, status in statuses
    ]
    assert to_multiset(
        run(quality.order_status_history, order_feed=feed + feed[:1])
    ) == to_multiset(
        [
            ("7", 1, RECEIVED, None, 2, at("2024-07-01"), at("2024-07-03")),
            ("7", 2, CONFIRMED, None, 1, at("2024-07-03"), at("2024-07-04")),
            ("7", 3, RECEIVED, None, 1, at("2024-07-04"), None),
        ]
    )


def test_feed_audit_flags_late_after_three_days_and_stale_if_strictly_older(run):
    states = [
        order(1, "2024-06-28"),
        order(1, "2024-06-28"),
        order(1, "2024-06-27 23:59"),
    ]
    feed = [
        make_feed_message(n, state)
        for n, state in enumerate([*states, order(None, None)])
    ]
    audit_df = run(quality.feed_arrival_audit, order_feed=feed + feed[2:3])
    assert audit_df.collect() == [(date(2024, 7, 1), 5, 4, 1, 1, 1)]


def test_change_log_lists_changed_columns_and_treats_duplicates_as_updates(run):
    existing_orders = [
        order("1"),
        order("2"),
        order("2"),
        order("3", product_type="model 2000"),
    ]
    states = [
        order("1", customer_age=9),
        *map(order, "124"),
        order("3", customer_age=None),
    ]
    feed = [make_feed_message(n, state) for n, state in enumerate(states)]
    assert to_multiset(
        run(loading.upsert_change_log, existing_orders, order_feed=feed)
    ) == to_multiset(
        [
            ("1", 1, 1, "unchanged", ""),
            ("2", 2, 2, "update", ""),
            ("4", 3, 0, "insert", ""),
            ("3", 4, 1, "update", "product_type,customer_age"),
        ]
    )


def test_deduplication_prefers_stage_then_delivery_then_dispatch_then_values(run):
    duplicate_pairs = [
        (order(1, "2024-01-01", dispatch_status=CONFIRMED), order(1, "2024-02-01")),
        (finished(2, "2024-01-02", dispatch_date=None), finished(2, "2024-01-01")),
        (
            order(3, "2024-01-02", product_type="A"),
            order(3, "2024-01-01", product_type="B"),
        ),
        (
            order(4, product_type="a", customer_age=9),
            order(4, product_type="B", customer_age=70),
        ),
        (order(5, customer_age=-1), order(5, customer_age=None)),
    ]
    deduplicated_df = run(
        loading.orders_deduplicate, [row for pair in duplicate_pairs for row in pair]
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        expected | {"copies": 2} for expected, _ in duplicate_pairs
    )


def test_report_fetch_does_not_fall_back_when_latest_snapshot_is_malformed(run):
    latest_body = '{"full_total": "7", "bill_match_deliv": 2, "ages": {"\\u00e9": 3}, "other": [1]}'
    snapshots = [
        make_snapshot(9, {"full_total": 1}),
        make_snapshot(1, "{}", day=2),
        make_snapshot(2, latest_body, day=2),
    ]
    snapshots += [
        make_snapshot(3, {"full_total": 1}, "b"),
        make_snapshot(4, '{"full_total": 1} x', "b"),
    ]
    assert to_multiset(
        run(reports.report_fetch, report_snapshots=snapshots)
    ) == to_multiset(
        [
            ("a", 2, "bill_match_deliv", "", 2),
            ("a", 2, "ages", "é", 3),
            ("b", 4, "unreadable", "", None),
        ]
    )


def test_snapshot_changes_skip_invalid_snapshots(run):
    snapshots = [
        make_snapshot(
            5, {"full_total": 10, "total_sold_units": 20, "top_postcodes": {"A": 1}}
        ),
        make_snapshot(1, {"total_sold_units": 99}, day=2),
        make_snapshot(
            2,
            {
                "full_total": 8,
                "total_sold_units": 25,
                "top_postcodes": {"a": 1, "A": 1},
            },
            day=2,
        ),
        make_snapshot(3, {"full_total": 9, "top_postcodes": 4}, day=2),
    ]
    assert to_multiset(
        run(reports.report_snapshot_changes, report_snapshots=snapshots)
    ) == to_multiset(
        [
            (5, "a", None, None, None, None),
            (2, "a", 5, -2, 5, 1),
            (3, "a", 2, 1, None, 0),
        ]
    )


def test_snapshot_audit_returns_first_matching_status(run):
    inconsistent_totals = {"ages": {}, "type_total": {"x": 8}, "top_postcodes": {}}
    bodies = [golden.EXPECTED_REPORT, golden.EXPECTED_REPORT | inconsistent_totals]
    bodies += [golden.EXPECTED_REPORT | {"ages": {"9": 1.5}}, "[]", None]
    snapshots = [
        make_snapshot(snapshot_id, body) for snapshot_id, body in enumerate(bodies)
    ]
    expected = [
        ("ok", 0),
        ("inconsistent", 2),
        ("incomplete", None),
        *2 * [("unreadable", None)],
    ]
    audit_df = run(reports.report_snapshot_audit, report_snapshots=snapshots)
    assert to_multiset(audit_df) == to_multiset(
        (snapshot_id, *result) for snapshot_id, result in enumerate(expected)
    )


def test_order_totals_requests(run):
    orders = [
        order(1, product_type=product) for product in ("Model 2000", "MODEL 2000", None)
    ]
    request_args = [
        ("ALL", None),
        ("model_2000", "true"),
        ("", "false"),
        ("", "true"),
        (None, "True"),
    ]
    assert to_multiset(
        run(
            metrics.order_totals,
            orders,
            report_requests=requests("total", *request_args),
        )
    ) == to_multiset(
        [
            (0, 200, "total", 3),
            (1, 200, "Model 2000", 1),
            (1, 200, "MODEL 2000", 1),
            (2, 200, "total", 0),
            (4, 422, None, None),
        ]
    )


def test_orders_by_period_requests(run):
    orders = [order(1, day) for day in ("1999-12-31", "2000-01-31", "2022-01-01")]
    request_rows = requests("sort", ("year", "ignored"), ("day", None), ("Day", None))
    assert to_multiset(
        run(metrics.orders_by_period, orders, report_requests=request_rows)
    ) == to_multiset(
        [
            *(
                (0, 200, year, position, 1)
                for position, year in enumerate(["00", "22", "99"], 1)
            ),
            (1, 200, "01", 1, 1),
            (1, 200, "31", 2, 2),
            (2, 422, None, None, None),
        ]
    )
