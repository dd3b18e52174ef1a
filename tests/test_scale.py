"""Query plan properties that determine scalability on large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.changes import get_affected_rows, key_range_filter
from ordermill.operators.merging import get_matched_rows
from ordermill.operators.skew import lookup
from ordermill.queries import all_queries, fulfilment, geography, metrics, reports
from ordermill.sources.shop import InputTables
from tests.support import to_multiset, collect_column, create_df

# Queries that return their main computation as a lazy plan rather than a scan of materialised output.
LAZY_QUERIES = (
    *(
        "order_totals",
        "orders_by_period",
        "custom_query",
        "sales_report",
        "report_fetch",
    ),
    *(
        "report_snapshot_changes",
        "advance_backlog",
        "load_resume_state",
        "upsert_change_log",
    ),
    *("order_spine", "sample_postcodes", "order_number_gaps", "order_status_history"),
    *(
        "daily_sales_trend",
        "open_orders_by_day",
        "reorder_after_failure",
        "delivery_time_model",
    ),
    *(
        "top_postcodes_by_month",
        "postcode_sales_concentration",
        "stratified_order_sample",
    ),
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_skewed_df(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows duplicate one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END"
    return spark.range(0, 6_000, numPartitions=16).selectExpr(
        "'left' AS side", f"{key_expr} AS key"
    )


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_shop, name):
    plan = get_executed_plan(all_queries()[name](spark, small_shop))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(3_000).selectExpr("-id AS value", "id AS key")
    joined_df = lookup(skewed_df, lookup_df, "key", how)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert joined_df.columns[:2] == skewed_df.columns
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_salted_lookup_spreads_hot_keys_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": 16})
    joined_df = lookup(
        create_skewed_df(spark), spark.range(3_000).toDF("key"), "key", "left"
    )
    assert (
        max(collect_column(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 1_200
    )


def test_small_table_is_broadcast(spark, small_shop):
    plan = get_executed_plan(fulfilment.join_postcodes(spark, small_shop))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_filtering_target_by_batch_keys_keeps_all_matches(spark, as_if_large):
    batch_keys = ["", "7", "00099999", "00100000", "T-123456789", " 123456789", "é" * 9]
    other_keys = [f"{number:08d}" for number in range(0, 10**7, 9_973)]
    batch_df = create_df(spark, "order_number string", zip(batch_keys))
    target_df = create_df(spark, "order_number string", zip(batch_keys + other_keys))
    assert to_multiset(get_matched_rows(target_df, batch_df)) == to_multiset(batch_df)


def test_key_range_filter_covers_batch_and_is_pushed_down(spark, small_shop):
    batch_keys = [
        "",
        "7",
        "T-1",
        " 5",
        "é",
        *(f"{n**3:08d}" for n in range(50, 900, 7)),
    ]
    batch_df = create_df(spark, "order_number string", zip(batch_keys))
    assert to_multiset(batch_df.where(key_range_filter(batch_df))) == to_multiset(
        batch_df
    )
    latest_batch_df = create_df(
        spark, "order_number string", [("00000100",), ("00000105",)]
    )
    plan = get_executed_plan(
        get_affected_rows(InputTables(spark, small_shop).orders, latest_batch_df, None)
    )
    assert "GreaterThanOrEqual(order_number,00000100)" in plan


@pytest.mark.parametrize(
    "numbers",
    [
        ["", " 00000100", "T-00000100", "00000100", "00000100", None],
        [str(number) for number in range(97_000_000, 103_000_000, 50_000)],
        [None],
        [],
    ],
    ids=["malformed", "gaining a digit", "null", "empty"],
)
def test_key_range_filter_excludes_out_of_range_keys(spark, numbers):
    out_of_range_keys = ["00000005", "05000000", "20000000", "50000000"]
    batch_df = create_df(spark, "order_number string", zip(numbers))
    target_df = create_df(
        spark, "order_number string", zip(numbers + out_of_range_keys)
    )
    assert to_multiset(target_df.where(key_range_filter(batch_df))) == to_multiset(
        batch_df.dropna()
    )


def test_top_postcodes_prunes_columns_and_avoids_full_sort(spark, small_shop):
    plan = get_executed_plan(metrics.top_postcodes(spark, small_shop))
    assert "ReadSchema: struct<delivery_postcode:bigint>" in plan
    assert "TakeOrderedAndProject" in plan


def test_backlog_filter_is_pushed_down(spark, small_shop):
    plan = get_executed_plan(fulfilment.advance_backlog(spark, small_shop))
    assert "PushedFilters: [IsNull(delivery_date)]" in plan


def test_report_metrics_share_single_orders_scan(spark, small_shop):
    scans = re.findall(
        "FileScan parquet .*",
        get_executed_plan(reports.sales_report(spark, small_shop)),
    )
    assert sum("order_date" in scan for scan in scans) == 1
    assert len(scans) == 3


def test_top_postcodes_by_month_reuses_counts_and_limits_before_shuffle(
    spark, small_shop
):
    plan = get_executed_plan(geography.top_postcodes_by_month(spark, small_shop))
    assert "order_date" not in plan
    assert re.search("WindowGroupLimit .* Partial", plan)
