"""Control totals for reconciling a load against its source."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.orders import is_pending, sum_or_zero, total, units
from ordermill.functions.times import day_of, month_label, month_of


def daily_control_totals(orders: DataFrame) -> DataFrame:
    """Count rows, distinct order numbers, units and pending rows per order day."""
    return orders.groupBy(day_of("order_date").alias("order_day")).agg(
        total(),
        F.count_distinct("order_number").alias("order_numbers"),
        units(),
        F.count_if(is_pending()).alias("pending"),
    )


def monthly_changes(
    before: DataFrame, removed: DataFrame, added: DataFrame, after: DataFrame
) -> DataFrame:
    """Count a merge's before, removed, added and after rows independently, per order month."""
    dfs_by_side = {"before": before, "removed": removed, "added": added, "after": after}
    tagged_dfs = (
        df.select("order_date", "order_quantity", F.lit(name).alias("side"))
        for name, df in dfs_by_side.items()
    )
    side = F.col("side")
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(
            *(F.count_if(side == name).alias(f"rows_{name}") for name in dfs_by_side),
            sum_or_zero(F.when(side == "after", F.col("order_quantity"))).alias(
                "units_after"
            ),
        )
        .withColumn("order_month", month_label("order_month"))
    )
