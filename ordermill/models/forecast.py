"""Daily order forecasting per product."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import day_of
from ordermill.operators.sales import daily_sales
from ordermill.sources.workspace import materialise

_HALF_LIFE_DAYS = 21
_TREND_DAMPING = 0.5
_NEIGHBOURING_WEEKS = 4
_YEAR_DAYS = 365
_SEASON_RADIUS_DAYS = 10
_MAX_GAP_DAYS = 14

# Pseudo-count added to observed and expected orders to shrink the yearly seasonal index towards 1.
_SEASON_SHRINKAGE = 200


def forecast_demand(
    orders: DataFrame, last_observed_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` orders per product after ``last_observed_date``.

    The model multiplies weekly seasonality, yearly seasonality and a level with a damped trend.
    It is fitted on the full order history, with recent days weighted most for the level. Orders
    are aggregated by day first, so the fit runs on one row per product and day.
    """
    (start_date,) = orders.agg(
        F.least(day_of(F.min("order_date")), F.lit(last_observed_date))
    ).first()
    days = materialise(
        daily_sales(
            orders, start_date, last_observed_date + timedelta(days=horizon_days)
        )
        .withColumn("ahead", F.datediff("order_day", F.lit(last_observed_date)))
        .withColumn("known", F.when(F.col("ahead") <= 0, F.col("total")))
        .transform(_replace_outliers)
    )
    fitted = (
        days.transform(_with_yearly_seasonality)
        .transform(_with_seasonal_factor)
        .transform(_extrapolate)
    )
    return fitted.where(F.col("ahead") > 0).select(
        "product", "order_day", F.col("total").alias("actual"), "forecast"
    )


def _replace_outliers(days: DataFrame) -> DataFrame:
    """Replace one-off spikes and outages with the rolling median for the same product and weekday."""
    weekday_window = Window.partitionBy("product", F.weekday("order_day")).orderBy(
        "ahead"
    )
    rolling_window = weekday_window.rowsBetween(
        -_NEIGHBOURING_WEEKS, _NEIGHBOURING_WEEKS
    )
    median, observed = F.col("usual"), F.col("known")
    threshold = 3 * F.sqrt(median + 1) + 0.15 * median
    cleaned = F.when(F.abs(observed - median) > threshold, median).otherwise(observed)
    with_median = days.withColumn(
        "usual", F.percentile(observed, 0.5).over(rolling_window)
    )
    return with_median.withColumn("known", cleaned)


def _with_yearly_seasonality(days: DataFrame) -> DataFrame:
    """Add ``season``, the seasonal index for each product and day of the year.

    The index compares orders in the surrounding weeks with the centred one-year moving average.
    A day contributes only if the product was on sale throughout its one-year window.
    """
    product_window = Window.partitionBy("product").orderBy("ahead")
    year_window = product_window.rowsBetween(-(_YEAR_DAYS // 2), _YEAR_DAYS // 2)
    recent_orders = F.sum("known").over(product_window.rowsBetween(-_MAX_GAP_DAYS, 0))
    days = days.withColumn("day_of_year", F.dayofyear("order_day"))
    day_offset = F.explode(
        F.sequence(F.lit(-_SEASON_RADIUS_DAYS), F.lit(_SEASON_RADIUS_DAYS))
    )
    expected = F.sum("in_year") / _YEAR_DAYS + _SEASON_SHRINKAGE
    seasonal_indices = (
        days.withColumn("on_sale", F.col("known").isNotNull() & (recent_orders > 0))
        .withColumn("in_year", F.sum("known").over(year_window))
        .withColumn("days", F.count_if("on_sale").over(year_window))
        .where(F.col("days") == _YEAR_DAYS)
        .withColumn("shift", day_offset)
        .groupBy(
            "product",
            F.dayofyear(F.date_add("order_day", "shift")).alias("day_of_year"),
        )
        .agg(((F.sum("known") + _SEASON_SHRINKAGE) / expected).alias("season"))
    )
    return days.join(seasonal_indices, ["product", "day_of_year"], "left").fillna(
        {"season": 1.0}
    )


def _with_seasonal_factor(days: DataFrame) -> DataFrame:
    weekday_mean = _over_product_window(F.avg("known"), F.weekday("order_day"))
    weekday_index = F.try_divide(weekday_mean, _over_product_window(F.avg("known")))
    return days.repartition("product").withColumn(
        "factor", weekday_index * F.col("season")
    )


def _extrapolate(days: DataFrame) -> DataFrame:
    """Fit a weighted linear trend to the deseasonalised counts and extrapolate it with damping."""
    days_ahead = F.col("ahead")
    seasonal_factor = F.col("factor")
    weight = F.when(
        days_ahead <= 0,
        seasonal_factor * F.pow(F.lit(2.0), days_ahead / _HALF_LIFE_DAYS),
    )
    level = F.try_divide("known", seasonal_factor)
    terms = {
        "t": days_ahead,
        "y": level,
        "tt": days_ahead * days_ahead,
        "ty": days_ahead * level,
    }
    weighted_means = days.withColumns(
        {
            name: F.try_divide(
                _over_product_window(F.sum(weight * term)),
                _over_product_window(F.sum(weight)),
            )
            for name, term in terms.items()
        }
    )
    mean_t, mean_y, mean_tt, mean_ty = map(F.col, terms)
    slope = (mean_ty - mean_t * mean_y) / (mean_tt - mean_t * mean_t)
    forecast = seasonal_factor * (
        mean_y + _TREND_DAMPING * slope * (days_ahead - mean_t)
    )
    return weighted_means.withColumn("forecast", F.greatest(forecast, F.lit(0.0)))


def _over_product_window(aggregate: Column, *extra_partition_cols: Column) -> Column:
    """Evaluate an aggregate over all of a product's days, in a fixed order for deterministic results."""
    window = Window.partitionBy("product", *extra_partition_cols).orderBy("ahead")
    return aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
