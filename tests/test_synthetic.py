import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from ordermill import domain, schemas
from ordermill.functions.draws import SeededSampler
from ordermill.operators import synthetic
from ordermill.plans import generation
from ordermill.queries import synthetic as queries
from ordermill.sources.order_table import open_order_table
from ordermill.sources.versioned import VersionedTable
from tests import golden
from tests.support import to_multiset, collect_column, create_df, read_rows

FIRST, LAST = date(2024, 1, 1), date(2024, 7, 18)
MAX_ID = 210


@pytest.fixture(scope="module")
def plan(spark):
    return synthetic.build_daily_plan(spark, FIRST, LAST, seed=1)


@pytest.fixture(scope="module")
def made(plan) -> list:
    return synthetic.generate_orders(plan, 99_999_990, MAX_ID, LAST, seed=1).collect()


def assert_uniform(values: list, categories) -> None:
    counts = Counter(values)
    expected = len(values) / len(categories)
    assert set(counts) <= set(categories)
    assert all(
        abs(counts[category] - expected) <= 5 * math.sqrt(expected) + 5
        for category in categories
    )


def test_daily_plan_covers_each_day_once(spark, plan):
    assert collect_column(plan, "order_day") == [
        FIRST + timedelta(days) for days in range(200)
    ]
    assert_uniform(collect_column(plan, "order_count"), range(50, 150))
    assert synthetic.build_daily_plan(spark, LAST, FIRST, seed=1).isEmpty()


def test_order_numbers_stay_sequential_by_day_past_eight_digits(made):
    sorted_rows = sorted(made, key=lambda row: int(row.order_number))
    order_numbers = [row.order_number for row in sorted_rows]
    assert order_numbers == [str(99_999_990 + index) for index in range(len(made))]
    order_dates = [row.order_date.date() for row in sorted_rows]
    assert order_dates == sorted(order_dates)


def test_generated_orders_depend_on_seed_not_partitioning(plan, made, as_if_large):
    repartitioned_df = plan.repartition(7)
    assert to_multiset(
        synthetic.generate_orders(repartitioned_df, 99_999_990, MAX_ID, LAST, seed=1)
    ) == to_multiset(made)
    assert not to_multiset(
        synthetic.generate_orders(plan, 99_999_990, MAX_ID, LAST, seed=2)
    ) & to_multiset(made)


def test_attributes_are_uniformly_distributed(spark, medium_shop):
    rows = queries.order_attributes(spark, medium_shop).collect()
    assert_uniform([row.product_type for row in rows], domain.PRODUCTS)
    assert_uniform([row.order_date.hour for row in rows], range(24))
    assert_uniform([row.order_quantity for row in rows], range(1, 10))
    for product, ages in (("Model 2000", range(11, 75)), ("Model 4000", range(9, 26))):
        assert_uniform(
            [row.customer_age for row in rows if row.product_type == product], ages
        )


def test_postcode_ids_are_uniformly_distributed(made):
    assert_uniform([row.delivery_postcode for row in made], range(1, MAX_ID + 1))
    assert_uniform([row.billing_postcode for row in made], range(1, MAX_ID + 1))


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_postcodes_are_sampled_without_replacement(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    max_id = max(row["id"] for row in read_rows(data_dir, "postcodes"))
    batches = defaultdict(list)
    for row in sorted(queries.sample_postcodes(spark, data_dir).collect()):
        batches[row.plan_id].append(row)

    assert {plan_id: len(rows) for plan_id, rows in batches.items()} == {
        batch["plan_id"]: batch["order_count"]
        for batch in read_rows(data_dir, "order_plan")
        if batch["order_day"] and 1 <= (batch["order_count"] or 0) <= max_id
    }
    for rows in batches.values():
        (num_overrides,) = {row.overrides for row in rows}
        assert (
            num_overrides == 0
            if len(rows) < 4
            else 1 <= num_overrides <= len(rows) // 2 - 1
        )
        assert len({row.delivery_postcode for row in rows}) == len(rows)
        assert (
            len({row.billing_postcode for row in rows[:num_overrides]}) == num_overrides
        )
        assert all(
            row.billing_postcode == row.delivery_postcode
            for row in rows[num_overrides:]
        )
        assert all(1 <= id_ <= max_id for row in rows for id_ in row[-2:])


def test_batch_with_more_orders_than_postcodes_is_rejected_and_reported(
    spark, postcodes, tmp_path, caplog
):
    plan_df = create_df(
        spark, schemas.PLANNED_BATCH_SCHEMA, [(1, FIRST, 6), (2, FIRST, 7)]
    )
    orders_df = generation.assign_postcodes(plan_df, postcodes, 1, tmp_path)
    assert sorted(collect_column(orders_df, "delivery_postcode")) == [1, 2, 3, 4, 5, 6]
    assert collect_column(VersionedTable(spark, tmp_path).read(), "plan_id") == [2]
    assert str(tmp_path) in caplog.text


def test_write_test_orders_keeps_and_reports_oversized_batch(
    spark, orders, postcodes, tmp_path, caplog
):
    plan_df = create_df(
        spark, schemas.PLANNED_BATCH_SCHEMA, [(1, FIRST, 6), (2, LAST, 18)]
    )
    table = open_order_table(spark, tmp_path)
    generation.write_test_orders(table, plan_df, orders, postcodes, LAST, seed=1)
    assert Counter(collect_column(table.read(), "delivery_postcode")) == dict.fromkeys(
        range(1, 7), 4
    )
    report_path = table.companion(generation.OVERSIZED_BATCHES)
    assert collect_column(VersionedTable(spark, report_path).read(), "plan_id") == [2]
    assert report_path in caplog.text


def test_write_test_orders_limits_file_count_without_shuffle(
    spark, plan, orders, tmp_path
):
    postcodes_df = create_df(spark, schemas.POSTCODE_SCHEMA, [(MAX_ID, "AA1 1AA")])
    table = open_order_table(spark, tmp_path)
    generation.write_test_orders(table, plan, orders, postcodes_df, LAST, seed=1)
    num_tasks = max(spark.sparkContext.defaultParallelism, 4)
    num_months = len(table.version.folders)
    assert num_months < len(table.files()) < num_months + num_tasks


def test_generation_requires_postcodes_unless_plan_is_empty(spark, plan, empty_shop):
    with pytest.raises(ValueError, match="no postcode ids"):
        synthetic.generate_orders(plan, 1, 0, LAST, seed=1)
    assert queries.synthetic_orders(spark, empty_shop).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 99, 2**63 - 1])
def test_permutation_values_are_unique_and_in_range(spark, size):
    positions_df = spark.range(min(size, 500))
    values = collect_column(
        positions_df.withColumn(
            "to", SeededSampler(1).permuted("test", positions_df.id, size)
        ),
        "to",
    )
    assert len(set(values)) == len(values)
    assert 0 <= min(values) <= max(values) < size


def test_fulfilment_statuses_and_dates_are_consistent(made):
    for row in made:
        assert (
            row.order_date
            <= row.dispatch_date
            <= (row.delivery_date or row.dispatch_date)
        )
        is_dispatched = row.dispatch_status == "Dispatched"
        assert (
            (row.delivery_status is not None)
            == (row.delivery_date is not None)
            == is_dispatched
        )
        if (LAST - row.order_date.date()).days > 3:
            assert row.delivery_status in ("Delivered", "Unsuccessful")
    assert {row.dispatch_status for row in made} == set(domain.DISPATCH_STATUSES)


def test_early_dispatches_fail_more_often(made):
    def get_failure_rate(early: bool) -> float:
        rows = [row for row in made if (row.dispatch_date.hour <= 4) == early]
        return statistics.mean(row.delivery_status == "Unsuccessful" for row in rows)

    assert get_failure_rate(early=True) == pytest.approx(0.2, abs=0.03)
    assert get_failure_rate(early=False) == pytest.approx(0.01, abs=0.005)


def test_delivery_durations_have_expected_mean_and_stddev(made):
    delivered_orders = [row for row in made if row.delivery_status == "Delivered"]
    transit_hours = [
        (row.delivery_date - row.dispatch_date) / timedelta(hours=1)
        for row in delivered_orders
    ]
    assert statistics.mean(transit_hours) == pytest.approx(27, abs=0.15)
    assert statistics.stdev(transit_hours) == pytest.approx(
        math.hypot(0.2, 4), abs=0.15
    )


def test_load_test_orders_resumes_from_existing_orders(
    spark, orders, postcodes, tmp_path
):
    as_of = date(2022, 2, 7)
    plan_df = synthetic.build_daily_plan(
        spark, date(2022, 1, 1), date(2022, 3, 1), seed=1
    )
    table = open_order_table(spark, tmp_path).replace(orders)
    version = generation.load_test_orders(
        table, plan_df, postcodes, as_of, seed=1
    ).version
    rows = sorted(table.read().collect())

    assert [int(row.order_number) for row in rows] == list(range(1, len(rows) + 1))
    assert {row.order_date.day for row in rows[len(golden.ORDERS) :]} == {5, 6, 7}
    assert {row.order_date.date() for row in rows if row.delivery_date is None} == {
        as_of
    }
    assert (
        generation.load_test_orders(table, plan_df, postcodes, as_of, seed=1).version
        == version
    )


def test_output_tables_contain_all_planned_orders(spark, small_shop):
    planned_keys = collect_column(
        queries.order_spine(spark, small_shop), "order_number"
    )
    existing_keys = [
        row["order_number"] for row in read_rows(small_shop, "sales_orders")
    ]
    written_keys = collect_column(
        queries.synthetic_orders(spark, small_shop), "order_number"
    )
    loaded_keys = collect_column(
        queries.incremental_load(spark, small_shop), "order_number"
    )
    assert sorted(written_keys) == sorted(planned_keys)
    assert sorted(loaded_keys) == sorted(existing_keys + planned_keys)
