"""Tests that compare sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.operators.estimates import postcode_heavy_hitters, postcode_reach
from ordermill.operators.sampling import stratified_sample
from ordermill.queries import estimates
from ordermill.sources.shop import InputTables
from tests.support import to_multiset, collect_column, read_rows, run_sql


@pytest.fixture(params=["medium_shop", "awkward_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def make_high_cardinality_orders(spark, num_rows: int, postcode_expr: str):
    """Build orders spanning three days, with more distinct postcode IDs than a sketch can retain."""
    date_expr = "timestamp_ntz '2024-01-30' + make_dt_interval(cast(id % 3 AS int))"
    return spark.range(num_rows).selectExpr(
        f"{postcode_expr} AS delivery_postcode", f"{date_expr} AS order_date"
    )


def test_reach_is_exact_at_low_cardinality(spark, shop):
    exact_sql = """
    SELECT grain, period, count(*), count(DISTINCT delivery_postcode) FROM (
        SELECT delivery_postcode, unnest(['day', 'month', 'year', 'all']) AS grain,
            left(order_date::VARCHAR, unnest([10, 7, 4, 0])) AS period
        FROM sales_orders WHERE delivery_postcode IS NOT NULL
    ) GROUP BY ALL
    """
    assert to_multiset(estimates.approx_postcode_reach(spark, shop)) == to_multiset(
        run_sql(shop, exact_sql)[1]
    )


def test_reach_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(spark):
    orders = make_high_cardinality_orders(spark, 300_000, "id")
    baseline = postcode_reach(orders)
    assert all(
        row.reach == pytest.approx(row.total, rel=0.05) for row in baseline.collect()
    )
    reach_with_duplicates = postcode_reach(orders.union(orders).repartition(5))
    assert to_multiset(reach_with_duplicates.drop("total")) == to_multiset(
        baseline.drop("total")
    )


def test_lead_time_quantile_rank_error_is_within_half_a_percent(spark, shop):
    exact_sql = """
    SELECT coalesce(nullif(upper(regexp_extract(postcode, '^ *([A-Za-z]+)', 1)), ''), 'unknown'),
        list_sort(list((epoch_us(delivery_date) - epoch_us(order_date)) // 1000000))
    FROM sales_orders LEFT JOIN postcodes ON delivery_postcode = id
    WHERE delivery_status = 'Delivered' AND delivery_date >= order_date GROUP BY 1
    """
    lead_times_by_area = dict(run_sql(shop, exact_sql)[1])
    actual = estimates.approx_lead_time_quantiles(spark, shop).collect()
    assert {row.area: row.total for row in actual} == {
        area: len(times) for area, times in lead_times_by_area.items()
    }
    for area, total, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(lead_times_by_area[area], estimate)
                <= (q + 0.005) * total + 1
            )
            assert (
                bisect_right(lead_times_by_area[area], estimate)
                >= (q - 0.005) * total - 1
            )


def assert_heavy_hitters_found(orders) -> None:
    valid_orders = orders.dropna(subset="delivery_postcode")
    exact_counts = (
        valid_orders.groupBy(F.year("order_date"), "delivery_postcode")
        .count()
        .collect()
    )
    yearly_totals = dict(valid_orders.groupBy(F.year("order_date")).count().collect())
    heavy_hitters = {row[:2]: row for row in postcode_heavy_hitters(orders).collect()}
    for year, postcode, count in exact_counts:
        if row := heavy_hitters.pop((year, postcode), None):
            assert row.year_total == yearly_totals[year]
            assert count >= 0.004 * yearly_totals[year]
            assert abs(row.estimate - count) <= 0.001 * yearly_totals[year]
        else:
            assert count < 0.005 * yearly_totals[year]
    assert not heavy_hitters


def test_finds_heavy_hitters_in_shop_orders(spark, shop):
    assert_heavy_hitters_found(InputTables(spark, shop).orders)


def test_finds_heavy_hitters_at_high_cardinality(spark):
    near_threshold_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 1 THEN -2 ELSE id END"
    )
    assert_heavy_hitters_found(
        make_high_cardinality_orders(spark, 100_000, near_threshold_expr)
    )


def test_sample_has_exact_stratum_sizes_and_preserves_date_distribution(spark, shop):
    def get_stratum(row) -> tuple:
        return row["product_type"], row["delivery_status"]

    orders = read_rows(shop, "sales_orders")
    sample = estimates.stratified_order_sample(spark, shop).collect()
    assert not to_multiset(row[:-1] for row in sample) - to_multiset(orders)
    for stratum, size in Counter(map(get_stratum, orders)).items():
        sampled_rows = [row for row in sample if get_stratum(row) == stratum]
        assert len(sampled_rows) == math.ceil(size / 10)
        assert {row.weight for row in sampled_rows} == {size / len(sampled_rows)}
        all_dates = sorted(
            row["order_date"] for row in orders if get_stratum(row) == stratum
        )
        sampled_dates = sorted(row.order_date for row in sampled_rows)
        for day in all_dates:
            cdf_diff = (
                bisect_right(sampled_dates, day) / len(sampled_rows)
                - bisect_right(all_dates, day) / size
            )
            assert abs(cdf_diff) <= 3 / math.sqrt(len(sampled_rows))


def test_duplicate_rows_are_sampled_independently_and_deterministically(spark):
    df = spark.range(90_000).selectExpr(
        "if(id < 30000, -1, id) AS id", "'all' AS stratum"
    )
    sample_counts = Counter(
        collect_column(stratified_sample(df, ["stratum"], 10, seed=1), "id")
    )
    assert sample_counts.total() == 9_000
    assert sample_counts[-1] == pytest.approx(3_000, abs=250)
    for seed, should_match in ((1, True), (2, False)):
        resampled = stratified_sample(df.repartition(3), ["stratum"], 10, seed)
        assert (
            Counter(collect_column(resampled, "id")) == sample_counts
        ) == should_match
