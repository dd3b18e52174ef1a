from datetime import date

import pytest

from ordermill import schemas
from ordermill.operators import skew
from ordermill.operators.merging import InvalidKeyError
from ordermill.operators.resume import next_order_id, get_resume_state
from ordermill.plans import loading
from ordermill.plans.screening import ValidatedFeed
from ordermill.queries.loading import load_resume_state
from ordermill.sources.order_table import open_order_table
from ordermill.sources.versioned import VersionedTable
from tests import golden
from tests.support import (
    at,
    to_multiset,
    collect_column,
    with_failing_column,
    finished,
    create_df,
    make_feed_message,
    order,
    make_timing,
    write_input_tables,
)

# Synthetic data: duplicate rows, null and malformed order numbers, and rows without a date or timings.
EDGE_CASE_ORDERS = [
    *2
    * [order(1, "2022-01-03"), finished(10, "2021-12-01"), finished(2, "2022-01-04")],
    *(
        finished(1, "2022-02-01"),
        order(11, None),
        order(3, None),
        order(500, "2022-01-05"),
    ),
    *(order(None, "2022-01-06"), finished(None, "2022-01-07"), order("", "2022-02-04")),
]


@pytest.fixture
def table(spark, orders, tmp_path):
    return open_order_table(spark, tmp_path / "orders").replace(orders)


@pytest.fixture
def timings(spark):
    return create_df(
        spark, schemas.TIMINGS_SCHEMA, [make_timing(number) for number in range(1, 20)]
    )


@pytest.fixture
def feed(spark):
    """Return a feed with orders 10, 11 and 12, placed on 5, 6 and 7 February."""
    rows = [
        make_feed_message(day, order(5 + day, f"2022-02-0{day} 10:00"))
        for day in (5, 6, 7)
    ]
    return create_df(spark, schemas.MESSAGE_SCHEMA, rows)


def february(day: int) -> date:
    return date(2022, 2, day)


def get_rewritten_months(old_version, new_version) -> set[str]:
    return {
        month for _, month in old_version.folders.items() ^ new_version.folders.items()
    }


def test_resume_state(orders, postcodes):
    assert get_resume_state(orders, postcodes).collect() == [(february(5), 10, 6, 3)]


def test_resume_state_treats_missing_order_table_as_empty(spark, postcodes, tmp_path):
    postcodes.write.parquet(str(tmp_path / "postcodes.parquet"))
    assert load_resume_state(spark, tmp_path).collect() == [(date(2022, 1, 1), 1, 6, 0)]


def test_next_order_id_compares_order_numbers_numerically(spark):
    order_numbers = ["99999999", "100000000", "T-900000000", "900000000 ", "9" * 19]
    orders_df = create_df(spark, schemas.ORDER_SCHEMA, map(order, order_numbers))
    assert next_order_id(orders_df).first()[0] == 100_000_001


def test_only_last_day_orders_remain_in_backlog(table, feed, timings):
    loading.incremental_load(table, feed, timings, february(6))
    assert table.read().count() == 11
    assert collect_column(loading.read_backlog(table), "order_number") == ["00000011"]


def test_single_catch_up_load_matches_daily_loads(
    spark, orders, table, feed, timings, tmp_path
):
    for day in (5, 6, 7):
        loading.incremental_load(table, feed, timings, february(day))
    catch_up_table = open_order_table(spark, tmp_path / "at_once").replace(orders)
    loading.incremental_load(catch_up_table, feed, timings, february(7))
    assert to_multiset(catch_up_table.read()) == to_multiset(table.read())


def test_load_is_noop_when_table_is_up_to_date(table, feed, timings):
    initial_version = table.version
    assert (
        loading.incremental_load(table, feed, timings, february(4)).version
        == initial_version
    )


def test_rerun_does_not_apply_superseded_message(spark, table, timings):
    messages = [
        make_feed_message(1, order(10, "2022-02-07 10:00")),
        make_feed_message(2, order(10, "2022-02-05 10:00")),
    ]
    feed = create_df(spark, schemas.MESSAGE_SCHEMA, messages)
    first_run_version = loading.incremental_load(
        table, feed, timings, february(9)
    ).version
    assert (
        loading.incremental_load(table, feed, timings, february(9)).version
        == first_run_version
    )


def test_empty_table_loads_from_start_date(orders, table, feed, timings):
    table.replace(orders.limit(0))
    loading.incremental_load(table, feed, timings, february(7), start=february(6))
    assert sorted(collect_column(table.read(), "order_number")) == [
        "00000011",
        "00000012",
    ]


def test_truncated_or_restored_table_is_reloaded(orders, table, feed, timings):
    expected = to_multiset(
        loading.incremental_load(table, feed, timings, february(7)).read()
    )
    table.replace(orders.limit(0))
    assert (
        loading.incremental_load(table, feed, timings, february(7)).read().count() == 3
    )
    table.replace(orders)
    assert (
        to_multiset(loading.incremental_load(table, feed, timings, february(7)).read())
        == expected
    )


def test_mistyped_future_date_does_not_block_later_loads(table, feed, timings):
    loading.incremental_load(
        table, feed.where("feed_id = 5"), timings, date(2202, 2, 5)
    )
    assert (
        loading.incremental_load(table, feed, timings, february(7)).read().count() == 12
    )


def test_load_writes_same_change_log_on_rerun(spark, timings, tmp_path):
    existing_rows = [
        order(1, "2022-02-01"),
        order(1, "2022-02-02"),
        order(2, "2022-02-03"),
    ]
    existing_rows += [finished(3, "2022-02-03"), order(500, "2022-02-03")]
    table = open_order_table(spark, tmp_path / "orders").replace(
        create_df(spark, schemas.ORDER_SCHEMA, existing_rows)
    )
    messages = [
        make_feed_message(1, order(2, "2022-02-05")),
        make_feed_message(2, order(4, "2022-02-04")),
    ]
    feed = create_df(spark, schemas.MESSAGE_SCHEMA, messages)
    changes_path = tmp_path / "changes"
    for _ in range(2):
        loading.incremental_load(
            table, feed, timings, february(5), changes_path=changes_path
        )
        changes_df = VersionedTable(spark, changes_path).read()
        assert to_multiset(
            changes_df.select("order_number", "change_type", "delivery_status")
        ) == to_multiset(
            2 * [("00000001", "advanced", "Delivered")]
            + [("00000002", "replaced", None), ("00000004", "added", "Delivered")]
        )
        loading.merge_staged(
            table, create_df(spark, schemas.ORDER_SCHEMA, [order(9, "2022-01-01")])
        )
    assert loading.changed_orders(table, february(4)).isEmpty()


def test_settle_in_transit_is_idempotent(spark, tmp_path):
    def make_in_transit_order(number: int, order_date: str, **overrides) -> dict:
        return order(number, order_date, delivery_status="In Transit", **overrides)

    early_order = make_in_transit_order(1, "2022-02-01 04:59")
    regular_order = make_in_transit_order(1, "2022-02-01 05:00")
    unchanged_rows = [
        make_in_transit_order(1, "2022-02-05"),
        make_in_transit_order(1, "2022-02-01", dispatch_date=None),
    ]
    unchanged_rows += [make_in_transit_order(2, "2022-02-01"), order(1, "2022-01-01")]
    table = open_order_table(spark, tmp_path)
    table.replace(
        create_df(
            spark, schemas.ORDER_SCHEMA, [early_order, regular_order, *unchanged_rows]
        )
    )
    updated_rows = [
        early_order
        | {"delivery_status": "Unsuccessful", "delivery_date": at("2022-02-01 07:59")},
        regular_order
        | {"delivery_status": "Delivered", "delivery_date": at("2022-02-02 08:00")},
    ]
    for _ in range(2):
        timings = create_df(
            spark, schemas.TIMINGS_SCHEMA, [make_timing(1, u=0.8, failed_h=2.0)]
        )
        loading.settle_in_transit(table, timings, february(5))
        assert to_multiset(table.read()) == to_multiset(updated_rows + unchanged_rows)


def test_load_rewrites_only_changed_partitions(spark, table, feed, timings):
    without_timings_df = create_df(
        spark, schemas.ORDER_SCHEMA, [order(500, "2021-06-01 10:00")]
    )
    initial_version = table.append(without_timings_df).version
    loading.incremental_load(table, feed, timings, february(7))
    assert get_rewritten_months(initial_version, table.version) == {"2022-02-01"}


@pytest.mark.parametrize("stored", [EDGE_CASE_ORDERS, [order(1, "2022-02-01")], []])
def test_adopted_and_partitioned_tables_load_identically(
    spark, as_if_large, feed, timings, tmp_path, stored
):
    source_path = f"{write_input_tables(tmp_path / 'shop', sales_orders=stored)}/sales_orders.parquet"
    adopted_table = open_order_table(spark, tmp_path / "adopted").adopt(source_path)
    partitioned_table = open_order_table(spark, tmp_path / "laid_out").replace(
        adopted_table.read()
    )
    for table in (adopted_table, partitioned_table):
        loading.incremental_load(table, feed, timings, february(7))
    assert to_multiset(adopted_table.read()) == to_multiset(partitioned_table.read())
    assert set(adopted_table.version.folders.values()) == set(
        partitioned_table.version.folders.values()
    )
    assert adopted_table.unused_folders() == []


@pytest.mark.parametrize("stored", [EDGE_CASE_ORDERS, [finished(1, "2022-02-01")]])
def test_adopted_and_partitioned_tables_log_same_changes(
    spark, feed, timings, tmp_path, stored
):
    source_path = f"{write_input_tables(tmp_path / 'shop', sales_orders=stored)}/sales_orders.parquet"
    adopted_table = open_order_table(spark, tmp_path / "adopted").adopt(source_path)
    partitioned_table = open_order_table(spark, tmp_path / "laid_out").replace(
        adopted_table.read()
    )
    for table in (adopted_table, partitioned_table):
        table.commit(
            loading.stage_catch_up(table, feed, timings, february(7), always_log=True)
        )
    assert to_multiset(loading.read_latest_changes(adopted_table)) == to_multiset(
        loading.read_latest_changes(partitioned_table)
    )
    assert to_multiset(adopted_table.read()) == to_multiset(partitioned_table.read())


def test_skew_detection_scans_only_existing_rows(
    spark, as_if_large, feed, timings, tmp_path, monkeypatch
):
    existing_df = create_df(
        spark, schemas.ORDER_SCHEMA, EDGE_CASE_ORDERS + 20 * [order(4, "2022-02-01")]
    )
    table = open_order_table(spark, tmp_path / "orders").replace(existing_df)
    calls = []

    def spy_large_groups(df, key, original=skew.large_groups):
        calls.append((collect_column(df, key), collect_column(original(df, key), key)))
        return original(df, key)

    monkeypatch.setattr(skew, "large_groups", spy_large_groups)
    loading.incremental_load(table, feed.where("feed_id = 5"), timings, february(7))
    (pending_keys, skewed_pending_keys), (outgoing_keys, skewed_outgoing_keys) = calls
    assert "00000010" not in pending_keys and outgoing_keys.count("00000004") == 20
    assert skewed_pending_keys == skewed_outgoing_keys == ["00000004"]
    backlog_keys = collect_column(loading.read_backlog(table), "order_number")
    assert set(backlog_keys) == {None, "", "00000003", "00000011", "00000500"}
    assert table.read().count() == existing_df.count() - 1


def test_failed_initial_load_preserves_adopted_orders(spark, feed, timings, tmp_path):
    source_path = f"{write_input_tables(tmp_path / 'shop', sales_orders=EDGE_CASE_ORDERS)}/sales_orders.parquet"
    table = open_order_table(spark, tmp_path / "orders").adopt(source_path)
    with pytest.raises(Exception, match="crash made up"):
        loading.incremental_load(
            table, feed, with_failing_column(timings, "u"), february(7)
        )
    assert to_multiset(
        open_order_table(spark, tmp_path / "orders").read()
    ) == to_multiset(EDGE_CASE_ORDERS)


def test_partition_granularity_is_fixed_at_table_creation(
    spark, orders, table, feed, tmp_path
):
    initial_version = (
        open_order_table(spark, tmp_path / "daily", by_day=True).replace(orders).version
    )
    reopened_table = open_order_table(spark, tmp_path / "daily")
    timings = create_df(spark, schemas.TIMINGS_SCHEMA, [make_timing(5)])
    loading.incremental_load(reopened_table, feed, timings, february(5))
    assert get_rewritten_months(initial_version, reopened_table.version) == {
        "2022-02-02",
        "2022-02-05",
    }
    with pytest.raises(ValueError, match="already kept by month"):
        open_order_table(spark, tmp_path / "orders", by_day=True)


def test_null_order_dates_do_not_affect_resume_date(spark, table, feed, timings):
    initial_version = table.append(
        create_df(spark, schemas.ORDER_SCHEMA, [order(500, None)])
    ).version
    assert (
        loading.incremental_load(table, feed, timings, february(4)).version
        == initial_version
    )


def test_load_can_be_retried_after_write_failure(spark, table, feed, timings, tmp_path):
    with pytest.raises(Exception, match="crash made up"):
        loading.incremental_load(
            table, feed, with_failing_column(timings, "u"), february(7)
        )
    reopened_table = open_order_table(spark, tmp_path / "orders")
    assert to_multiset(reopened_table.read()) == to_multiset(golden.ORDERS)
    loading.incremental_load(reopened_table, feed, timings, february(7))
    assert sorted(collect_column(reopened_table.read(), "order_number")) == [
        f"{n:08d}" for n in range(1, 13)
    ]


def test_staged_load_is_not_visible_until_committed(
    spark, table, feed, timings, tmp_path
):
    staged = loading.stage_catch_up(table, feed, timings, february(7))
    assert open_order_table(spark, tmp_path / "orders").read().count() == 9
    table.commit(staged)
    assert open_order_table(spark, tmp_path / "orders").read().count() == 12


def test_upsert_matches_columns_by_name_and_writes_nulls(spark, table):
    batch_df = create_df(spark, schemas.ORDER_SCHEMA, [order(6)]).select(
        *reversed(schemas.ORDER_COLUMNS)
    )
    loading.merge_staged(table, batch_df)
    assert to_multiset(table.read()) == to_multiset(
        [*golden.ORDERS[:5], order(6), *golden.ORDERS[6:]]
    )


@pytest.mark.parametrize("numbers", [(10, 10), (10, None)])
def test_upsert_rejects_duplicate_or_null_keys_before_writing(spark, table, numbers):
    with pytest.raises(InvalidKeyError):
        loading.merge_staged(
            table, create_df(spark, schemas.ORDER_SCHEMA, map(order, numbers))
        )
    assert table.version.number == 1
    assert table.unused_folders() == []


def test_merge_feed_is_idempotent_and_quarantines_null_keys(spark, table, tmp_path):
    feed = create_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [make_feed_message(1, order(10, None)), make_feed_message(2, order(None))],
    )
    for _ in range(2):
        loading.merge_feed(table, feed, tmp_path / "staging", tmp_path / "rejects")
        assert to_multiset(table.read()) == to_multiset(
            [*golden.ORDERS, order(10, None)]
        )
        assert collect_column(
            VersionedTable(spark, tmp_path / "rejects").read(), "feed_id"
        ) == [2]


def test_date_correction_moves_order_between_partitions(spark, table):
    initial_version = table.version
    correction_df = create_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [make_feed_message(1, finished(1, "2022-01-15 10:00"))],
    )
    changes_df = loading.backfill_late_orders(table, correction_df)
    assert get_rewritten_months(initial_version, table.version) == {
        "1999-12-01",
        "2022-01-01",
    }
    assert sorted(changes_df.collect()) == [
        ("1999-12", 1, 1, 0, 0, 0),
        ("2022-01", 2, 0, 1, 3, 4),
        ("2022-02", 6, 0, 0, 6, 33),
    ]


def test_each_message_is_either_accepted_or_quarantined(spark, postcodes, tmp_path):
    valid_message = make_feed_message(1, order(10))
    invalid_message = make_feed_message(
        2, order("10", customer_age=8, billing_postcode=99)
    )
    validated_feed = ValidatedFeed(spark, tmp_path)
    validated_feed.screen(
        create_df(
            spark,
            schemas.MESSAGE_SCHEMA,
            [valid_message, valid_message, invalid_message],
        ),
        postcodes,
    )
    assert to_multiset(validated_feed.accepted()) == to_multiset([valid_message])
    assert to_multiset(validated_feed.quarantined()) == to_multiset(
        [invalid_message | {"problems": "number,age,postcode"}]
    )
