"""Reconstruct the running totals and top postcodes of historical daily reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import day_of, is_on_or_before
from ordermill.operators.metrics import top_k_by_total, orders_by_postcode
from ordermill.operators.report import (
    entry_of,
    report_entry,
    scalar_measures,
    zero_scalars,
)
from ordermill.schemas import REPORT_SCALAR_FIELDS


def build_report_history(
    orders: DataFrame, postcodes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build report entries for every ``report_day`` from ``start_date`` through ``end_date``.

    Status metrics are excluded because past statuses are overwritten. Top postcodes are identified
    by id. Orders placed before ``start_date`` are included from the first day onwards.
    """
    report_day = F.greatest(day_of("order_date"), F.lit(start_date))
    dated_orders = orders.where(is_on_or_before("order_date", end_date)).withColumn(
        "report_day", report_day
    )
    history = _running_totals(dated_orders, start_date, end_date).unionByName(
        _daily_top_postcodes(dated_orders, postcodes, end_date)
    )
    return history.select("report_day", "metric", "entry", "total")


def _running_totals(
    dated_orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    entries = [report_entry(name, F.lit(""), name) for name in REPORT_SCALAR_FIELDS]
    entries.append(
        report_entry("type_total", entry_of(F.col("product_type")), "full_total")
    )
    daily_totals = (
        dated_orders.groupBy("report_day", "product_type")
        .agg(*scalar_measures(F.lit(1)))
        .select("report_day", F.inline(F.array(*entries)))
        .unionByName(
            zero_scalars(dated_orders.sparkSession).withColumn(
                "report_day", F.lit(start_date)
            )
        )
        .groupBy("metric", "entry", "report_day")
        .agg(F.sum("total").alias("total"))
    )
    return _forward_fill(
        _cumulative_sum(daily_totals, "metric", "entry"), end_date, "metric", "entry"
    )


def _daily_top_postcodes(
    dated_orders: DataFrame, postcodes: DataFrame, end_date: date
) -> DataFrame:
    """Rank postcode ids for each day without cross-joining ids and days.

    Running totals never decrease, so an id in a day's top k was also in the top k on its most recent
    order day, among the ids with orders that day. That leaves at most five candidates per day to
    forward-fill.
    """
    daily_totals = orders_by_postcode(
        dated_orders, postcodes, F.col("report_day")
    ).drop("postcode")
    candidates = top_k_by_total(_cumulative_sum(daily_totals, "id"), "report_day").drop(
        "place"
    )
    return top_k_by_total(
        _forward_fill(candidates, end_date, "id"), "report_day"
    ).select(
        "report_day",
        F.lit("top_postcodes").alias("metric"),
        entry_of(F.col("id")).alias("entry"),
        "total",
    )


def _cumulative_sum(daily_totals: DataFrame, *keys: str) -> DataFrame:
    """Convert daily totals to running totals. Expects at most one row per key and day."""
    window = Window.partitionBy(*keys).orderBy("report_day")
    return daily_totals.withColumn("total", F.sum("total").over(window))


def _forward_fill(totals: DataFrame, end_date: date, *keys: str) -> DataFrame:
    """Forward-fill each row daily until the next row for its key, or through ``end_date``."""
    window = Window.partitionBy(*keys).orderBy("report_day")
    next_report_day = F.coalesce(
        F.lead("report_day").over(window), F.lit(end_date + timedelta(days=1))
    )
    intervals = totals.withColumn("last_day", F.date_sub(next_report_day, 1))
    days = F.explode(F.sequence("report_day", "last_day"))
    return intervals.select(*keys, "total", days.alias("report_day"))
