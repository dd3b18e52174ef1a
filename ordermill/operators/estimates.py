"""Estimates from fixed-size, mergeable sketches, each built in one pass over the orders."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.orders import is_delivered, total
from ordermill.functions.times import day_of, elapsed_seconds
from ordermill.operators.delivery import PERCENTILES
from ordermill.operators.geography import with_area

_PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def postcode_reach(orders: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate the number of distinct delivery postcodes per day, month, year and overall.

    Daily theta sketches are merged into the coarser periods. A sketch depends only on the set of
    ids, is exact up to ``2 ** lg_nom_entries`` ids, and by default has a standard error of 0.8%.
    """
    daily_sketches = (
        orders.where(F.col("delivery_postcode").isNotNull())
        .groupBy(day_of("order_date").alias("day"))
        .agg(
            total(),
            F.theta_sketch_agg("delivery_postcode", lg_nom_entries).alias("sketch"),
        )
    )
    labels = [F.date_format("day", pattern) for pattern in _PERIOD_FORMATS.values()]
    periods = F.map_from_arrays(
        F.lit([*_PERIOD_FORMATS, "all"]), F.array(*labels, F.lit(""))
    )
    distinct_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", lg_nom_entries)
    )
    return (
        daily_sketches.select(
            F.explode(periods).alias("grain", "period"), "total", "sketch"
        )
        .groupBy("grain", "period")
        .agg(F.sum("total").alias("total"), distinct_estimate.alias("reach"))
    )


def lead_time_quantiles(
    orders: DataFrame, postcodes: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of order-to-delivery time in seconds, per postcode area."""
    delivered = orders.where(
        is_delivered() & (F.col("delivery_date") >= F.col("order_date"))
    )
    seconds = elapsed_seconds("order_date", "delivery_date")
    quantiles = F.percentile_approx(
        seconds, [p / 100 for p in PERCENTILES], math.ceil(1 / rank_error)
    )
    area_quantiles = (
        with_area(delivered, postcodes)
        .groupBy("area")
        .agg(total(), quantiles.alias("at"))
    )
    estimates = (
        F.col("at")[index].alias(f"p{p}_s") for index, p in enumerate(PERCENTILES)
    )
    return area_quantiles.select("area", "total", *estimates)


def postcode_heavy_hitters(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find delivery postcodes with at least ``min_share`` of a year's orders, with estimated counts.

    The estimation error is under a tenth of ``min_share``, and the threshold is lowered by the same
    amount. No heavy hitter is missed, and no postcode below 80% of ``min_share`` is reported.
    """
    max_error = min_share / 10
    threshold = min_share - max_error
    # A frequent-items sketch's error is at most 3.5 / max_tracked, as a fraction of the total count.
    max_tracked = math.ceil(3.5 / max_error)
    max_heavy_hitters = math.ceil(1 / (threshold - max_error))
    sketch = F.call_function(
        "approx_top_k",
        F.col("delivery_postcode"),
        F.lit(max_heavy_hitters),
        F.lit(max_tracked),
    )
    yearly_top_k = (
        orders.where(F.col("delivery_postcode").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(F.count("*").alias("year_total"), sketch.alias("leaders"))
    )
    candidates = yearly_top_k.select(
        "*", F.inline("leaders").alias("delivery_postcode", "estimate")
    )
    heavy_hitters = candidates.where(
        F.col("estimate") >= F.col("year_total") * threshold
    )
    return heavy_hitters.select(
        "order_year", "delivery_postcode", "year_total", "estimate"
    )
