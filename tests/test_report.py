import json
from datetime import date

import pytest

from ordermill import schemas
from ordermill.operators import metrics
from ordermill.operators.snapshots import audit_snapshots
from ordermill.plans import reporting
from ordermill.plans.loading import incremental_load, merge_staged
from ordermill.sources.documents import (
    open_report_document,
    snapshot_read,
    snapshot_write,
)
from ordermill.sources.order_table import open_order_table
from ordermill.sources.versioned import VersionedTable
from tests import golden
from tests.support import (
    to_multiset,
    collect_column,
    with_failing_column,
    finished,
    create_df,
    make_feed_message,
    order,
    make_timing,
)

NEXT_DAY = date(2022, 2, 5)


@pytest.fixture
def feed(spark):
    rows = [
        make_feed_message(1, order(10, "2022-02-05 09:00")),
        make_feed_message(2, finished(4, "2022-02-01 23:59")),
    ]
    return create_df(spark, schemas.MESSAGE_SCHEMA, rows)


@pytest.fixture
def timings(spark):
    return create_df(spark, schemas.TIMINGS_SCHEMA, [make_timing(5)])


def test_publish_overwrites_previous_report(spark, orders, postcodes, tmp_path):
    reporting.publish_report(orders, postcodes, tmp_path)
    reporting.publish_report(orders.where("customer_age = 40"), postcodes, tmp_path)
    assert collect_column(snapshot_read(spark, tmp_path), "full_total") == [2]


def test_report_json_contains_latest_successful_report(orders, postcodes, tmp_path):
    reporting.publish_report(orders.limit(1), postcodes, tmp_path)
    reporting.publish_report(orders, postcodes, tmp_path)
    with pytest.raises(Exception, match="crash made up"):
        reporting.publish_report(
            with_failing_column(orders, "customer_age"), postcodes, tmp_path
        )
    assert json.loads((tmp_path / "report.json").read_text()) == golden.EXPECTED_REPORT


def test_reads_external_multiline_json_report(spark, tmp_path):
    (tmp_path / "report.json").write_text(json.dumps(golden.EXPECTED_REPORT, indent=2))
    open_report_document(spark, tmp_path / "saved").adopt(tmp_path / "report.json")
    assert (
        snapshot_read(spark, tmp_path / "saved").first().asDict()
        == golden.EXPECTED_REPORT
    )


def test_audit_accepts_oversized_unknown_fields_if_json_is_valid(spark):
    expected_verdicts = {
        "9" * 1_200: "ok",
        "-1." + "0" * 20_000: "ok",
        "[" * 1_100 + '"]"' + "]" * 1_100: "ok",
        '{"a":' * 50_000 + "1" + "}" * 50_000: "ok",
        "0" * 1_200: "unreadable",
        "[" * 1_100 + "NaN" + "]" * 1_100: "unreadable",
        "[" * 1_100 + "]" * 1_099: "unreadable",
    }
    bodies = (
        f'{{"extra": {value}, {json.dumps(golden.EXPECTED_REPORT)[1:]}'
        for value in expected_verdicts
    )
    snapshots_df = create_df(spark, "snapshot_id long, body string", enumerate(bodies))
    audit_df = audit_snapshots(snapshots_df).orderBy("snapshot_id")
    assert collect_column(audit_df, "verdict") == [*expected_verdicts.values()]


def test_reading_unpublished_report_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        snapshot_read(spark, tmp_path)


def test_periods_sort_lexicographically_and_ages_numerically(orders):
    assert collect_column(metrics.orders_by_day(orders), "order_day") == [
        "01",
        "02",
        "04",
        "31",
    ]
    assert collect_column(metrics.orders_by_month(orders), "order_month") == [
        "01",
        "02",
        "12",
    ]
    assert collect_column(metrics.orders_by_year(orders), "order_year") == ["22", "99"]
    assert collect_column(metrics.orders_by_age(orders), "customer_age") == [
        9,
        10,
        11,
        25,
        40,
        74,
    ]


def test_top_postcodes_break_ties_by_id(orders, postcodes):
    assert collect_column(metrics.top_postcodes(orders, postcodes), "id") == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    ("product", "groups"),
    [
        (None, {"Model 2000": 6, "Model 4000": 3}),
        ("ALL", {"Model 2000": 6, "Model 4000": 3}),
        ("MODEL_4000", {"Model 4000": 3}),
        ("", {}),
        ("x' OR '1'='1", {}),
    ],
)
def test_order_totals(orders, product, groups):
    assert collect_column(metrics.order_totals(orders, product), "total") == [
        sum(groups.values())
    ]
    assert dict(metrics.order_totals(orders, product, group=True).collect()) == groups


@pytest.mark.parametrize("grain", ["week", "Day", None])
def test_unknown_grain_is_rejected(orders, grain):
    with pytest.raises(ValueError, match="grain"):
        metrics.orders_by_period(orders, grain)


def test_group_must_be_a_boolean(orders):
    with pytest.raises(ValueError, match="group"):
        metrics.order_totals(orders, group="false")


def test_failed_refresh_preserves_table_and_report(
    spark, orders, postcodes, feed, timings, tmp_path
):
    table_path = tmp_path / "orders"
    report_path = tmp_path / "report"
    open_order_table(spark, table_path).replace(orders)
    reporting.publish_report(orders, postcodes, report_path)
    with pytest.raises(Exception, match="crash made up"):
        failing_timings_df = with_failing_column(timings, "u")
        reporting.daily_refresh(
            feed, failing_timings_df, postcodes, NEXT_DAY, table_path, report_path
        )
    assert to_multiset(open_order_table(spark, table_path).read()) == to_multiset(
        golden.ORDERS
    )
    assert snapshot_read(spark, report_path).first().asDict() == golden.EXPECTED_REPORT


def test_refresh_publishes_report_when_load_is_already_committed(
    spark, orders, postcodes, feed, timings, tmp_path
):
    table_path = tmp_path / "orders"
    report_path = tmp_path / "report"
    table = open_order_table(spark, table_path).replace(orders)
    incremental_load(table, feed, timings, NEXT_DAY)
    report_df = reporting.daily_refresh(
        feed, timings, postcodes, NEXT_DAY, table_path, report_path
    )
    assert collect_column(report_df, "full_total") == [10]
    assert open_order_table(spark, table_path).version == table.version


@pytest.mark.parametrize("archived", [False, True])
def test_merge_and_count_is_idempotent(spark, orders, feed, tmp_path, archived):
    table = open_order_table(spark, tmp_path / "orders").replace(
        orders.limit(0) if archived else orders
    )
    counts_table = VersionedTable(spark, tmp_path / "counts")
    archive_df = orders if archived else None
    first_run_df = reporting.merge_and_count(table, counts_table, feed, archive_df)
    assert to_multiset(first_run_df.where("metric = 'full_total'")) == to_multiset(
        [("full_total", "", 9, 10)]
    )
    second_run_df = reporting.merge_and_count(table, counts_table, feed, archive_df)
    assert second_run_df.where("total_before <> total_after").isEmpty()


def test_stale_counts_are_recomputed(spark, orders, feed, tmp_path):
    table = open_order_table(spark, tmp_path / "orders").replace(orders)
    counts_table = VersionedTable(spark, tmp_path / "counts")
    reporting.merge_and_count(table, counts_table, feed.limit(0))
    merge_staged(table, create_df(spark, schemas.ORDER_SCHEMA, [order(11)]))
    updated_df = reporting.merge_and_count(table, counts_table, feed)
    assert to_multiset(updated_df.where("metric = 'full_total'")) == to_multiset(
        [("full_total", "", 10, 11)]
    )


def test_read_historical_report_prunes_to_one_month_partition(
    spark, orders, postcodes, tmp_path
):
    reporting.backfill_history(
        orders, postcodes, date(2022, 1, 1), date(2022, 3, 31), tmp_path
    )
    report_df = reporting.read_historical_report(spark, tmp_path, date(2022, 2, 3))
    assert collect_column(report_df.where("metric = 'full_total'"), "total") == [5]
    assert all("=2022-02-01/" in file for file in report_df.inputFiles())
