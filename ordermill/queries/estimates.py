"""Sketch, sampling and model queries, checked against error bounds instead of reference SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import forecast, predictions, segments
from ordermill.operators import estimates
from ordermill.operators.sampling import stratified_sample
from ordermill.queries.synthetic import SEED
from ordermill.sources.shop import InputTables

# Models train on the orders before this date and score the rest.
SCORED_FROM = date(2024, 1, 1)

# The forecast starts after this date, four weeks before the end of the stored orders.
FORECAST_ORIGIN = date(2024, 6, 2)


def approx_postcode_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of delivery postcodes per day, month, year and overall."""
    return estimates.postcode_reach(InputTables(spark, data_dir).orders)


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order-to-delivery time per postcode area."""
    tables = InputTables(spark, data_dir)
    return estimates.lead_time_quantiles(tables.orders, tables.postcodes)


def approx_heavy_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: delivery postcodes with at least 0.5% of a year's orders."""
    return estimates.postcode_heavy_hitters(InputTables(spark, data_dir).orders)


def stratified_order_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return a weighted 10% stratified sample covering every product and delivery status."""
    orders = InputTables(spark, data_dir).orders
    return stratified_sample(
        orders, ["product_type", "delivery_status"], one_in=10, seed=seed
    )


def delivery_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = SCORED_FROM
) -> DataFrame:
    """Return the predicted delivery failure probability and actual outcome for holdout orders."""
    return predictions.predict_delivery_failure(
        InputTables(spark, data_dir).orders, cutoff
    )


def product_choice_model(
    spark: SparkSession, data_dir: str, cutoff: date = SCORED_FROM
) -> DataFrame:
    """Return the predicted Model 4000 purchase probability and actual choice for holdout orders."""
    return predictions.predict_product_choice(
        InputTables(spark, data_dir).orders, cutoff
    )


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = SCORED_FROM
) -> DataFrame:
    """Return the predicted and actual hours from dispatch to delivery for holdout orders."""
    tables = InputTables(spark, data_dir)
    return predictions.predict_delivery_time(tables.orders, tables.postcodes, cutoff)


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, forecast_origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Return a four-week forecast of daily orders per product, alongside the actuals."""
    return forecast.forecast_demand(
        InputTables(spark, data_dir).orders, forecast_origin
    )


def postcode_segments(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Cluster delivery postcodes into four segments by order frequency, volume and product mix."""
    return segments.segment_postcodes(InputTables(spark, data_dir).orders, seed=seed)
