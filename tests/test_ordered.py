from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.operators.ordered import (
    counted,
    running_max,
    nearest_non_null,
    with_row_number,
    build_ordered_groups,
    running_sum,
)
from ordermill.operators.repeat import repeat_rows
from tests.support import to_multiset, collect_column, create_df


def generate_skewed_rows() -> list[tuple]:
    """Generate rows with one hot key, many small groups, a null key and long runs of null values."""
    rng = Random(3)
    keys = 150 * ["hot"] + 30 * [None] + [f"k{rng.randrange(30)}" for _ in range(120)]
    rng.shuffle(keys)
    values = [rng.randrange(-9, 9) if rng.random() < 0.2 else None for _ in keys]
    values[100:200] = 100 * [None]
    return list(zip(keys, range(len(keys)), values))


def compute_expected_aggregates(rows: list[tuple]) -> tuple:
    """Return the count, sum, max and nearest non-null value of rows ordered farthest to nearest."""
    values = [value for _, _, value in rows if value is not None]
    return (
        len(rows),
        sum(values),
        max(values, default=None),
        values[-1] if values else None,
    )


@pytest.mark.parametrize("key", ["key", None])
@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates_match_brute_force(spark, request, key, sliced):
    if sliced:
        request.getfixturevalue("as_if_large")
    rows = generate_skewed_rows()
    value_col = F.col("value")
    aggregates = {
        "n": counted(),
        "sum": running_sum(value_col),
        "max": running_max(value_col),
        "near": nearest_non_null(value_col),
    }
    groups = build_ordered_groups(
        create_df(spark, "key string, at int, value int", rows), key, ["at"]
    )
    result = groups.scan(
        before=aggregates,
        after={f"{name}_after": agg for name, agg in aggregates.items()},
    )

    expected = []
    for row in rows:
        group = [other for other in rows if not key or other[0] == row[0]]
        index = group.index(row)
        expected.append(
            (
                *row,
                *compute_expected_aggregates(group[:index]),
                *compute_expected_aggregates(group[:index:-1]),
            )
        )
    assert to_multiset(result.rows) == to_multiset(expected)


def test_skewed_group_is_split_across_partitions(spark, as_if_large):
    df = spark.range(2_000).withColumn("key", F.col("id") >= 0)
    result_df = (
        build_ordered_groups(df, "key", ["id"]).scan(before={"n": counted()}).rows
    )
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("n") == F.col("id"))
    )
    correct_row_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(correct_row_counts) == 2_000
    assert len(correct_row_counts) > 1


def test_duplicate_rows_get_consecutive_row_numbers(spark, as_if_large):
    df = create_df(spark, "text string", [("b",), *(200 * [("same",)]), ("a",), ("z",)])
    result_df = with_row_number(df, ["text"], "id", first=5).orderBy("id")
    assert collect_column(result_df, "id") == list(range(5, 208))
    assert collect_column(result_df, "text") == ["a", "b", *(200 * ["same"]), "z"]


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts_df = create_df(
        spark, "n int", [(None,), (-1,), (0,), (1,), (4_096,), (100_001,)]
    )
    repeated_df = repeat_rows(counts_df, "n", "seq")
    stats_df = repeated_df.groupBy("n").agg(
        F.count("*"), F.count_distinct("seq"), F.max("seq")
    )
    assert to_multiset(stats_df) == to_multiset(4 * (n,) for n in (1, 4_096, 100_001))
    assert (
        max(
            collect_column(repeated_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        < 60_000
    )
