"""Process a table of order count requests as a single batch.

Orders are aggregated once regardless of the number of requests, and each request is joined to its
result. Arguments are only ever compared as values, and an invalid one fails only its own request.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.orders import holds, normalize_product_filter
from ordermill.functions.times import PERIOD_PATTERNS, period_label
from ordermill.operators.metrics import orders_by_date, orders_by_product
from ordermill.operators.skew import lookup
from ordermill.sources.workspace import materialise


def answer_total_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order counts for ``total`` requests, optionally filtered or grouped by product.

    An ungrouped request returns one row with the entry ``total``. A grouped request returns one row
    per matching ``product_type`` value as stored, or no rows if nothing matches.
    """
    group_arg = F.coalesce("group_arg", F.lit("false"))
    is_valid = group_arg.isin("true", "false")
    is_grouped = group_arg == "true"
    join_key = F.when(
        is_valid,
        _request_join_key(normalize_product_filter(F.col("type_arg")), is_grouped),
    )
    total_requests = requests.where(F.col("route") == "total").withColumn(
        "arguments", join_key
    )
    return (
        lookup(
            total_requests, materialise(_precompute_totals(orders)), "arguments", "left"
        )
        .where(~is_grouped | F.col("total").isNotNull())
        .select(
            "request_id",
            _request_status(is_valid),
            F.when(is_grouped, F.col("spelling"))
            .when(is_valid, "total")
            .alias("entry"),
            F.when(is_valid, F.zeroifnull("total")).alias("total"),
        )
    )


def answer_period_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order counts per day of month, month or year for ``sort`` requests.

    Periods are ranked lexicographically by label.
    """
    grains = list(PERIOD_PATTERNS)
    periods = F.map_from_arrays(
        F.lit(grains), F.array(*(period_label("order_day", grain) for grain in grains))
    )
    period_totals = (
        orders_by_date(orders)
        .select(F.explode(periods).alias("type_arg", "period"), "total")
        .groupBy("type_arg", "period")
        .agg(F.sum("total").alias("total"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("type_arg").orderBy("period")),
        )
    )
    is_valid = holds(F.col("type_arg").isin(grains))
    # Safe to broadcast: there are at most 31 days, 12 months and 100 two-digit years.
    return (
        requests.where(F.col("route") == "sort")
        .join(F.broadcast(period_totals), "type_arg", "left")
        .where(~is_valid | F.col("total").isNotNull())
        .select("request_id", _request_status(is_valid), "period", "place", "total")
    )


def _precompute_totals(orders: DataFrame) -> DataFrame:
    """Compute totals for every (product, grouped) argument pair that matches at least one order."""
    product_filters = F.array_distinct(F.array(F.lower("product_type"), F.lit(None)))
    join_key = _request_join_key(F.col("product"), F.col("grouped"))
    raw_product_type = F.when(F.col("grouped"), F.col("product_type"))
    return (
        orders_by_product(orders)
        .withColumn("product", F.explode(product_filters))
        .withColumn("grouped", F.explode(F.lit([True, False])))
        .groupBy(join_key.alias("arguments"), raw_product_type.alias("spelling"))
        .agg(F.sum("total").alias("total"))
    )


def _request_join_key(product: Column, is_grouped: Column) -> Column:
    """Build a null-safe join key, where a null product means all products."""
    return F.struct(product.alias("product"), is_grouped.alias("grouped"))


def _request_status(is_valid: Column) -> Column:
    status = F.when(is_valid, HTTPStatus.OK.value).otherwise(
        HTTPStatus.UNPROCESSABLE_ENTITY.value
    )
    return status.alias("status")
