"""Per-order predictions. Each model trains on orders before a cutoff date and scores the rest."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.orders import (
    has_failed,
    is_delivered,
    is_early_dispatch,
    is_finished,
    is_model_4000,
)
from ordermill.functions.times import elapsed_seconds, start_of_day
from ordermill.models.effects import EffectsModel
from ordermill.operators.geography import with_area
from ordermill.operators.ordered import with_row_number
from ordermill.operators.sales import filter_known_products
from ordermill.operators.skew import lookup
from ordermill.sources.workspace import materialise

_MIN_PROBABILITY = 1e-6
_MAX_AGE = 125


def predict_delivery_failure(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that a finished delivery failed, from dispatch hour and weekday."""
    finished = orders.where(is_finished() & F.col("dispatch_date").isNotNull())
    features = {
        "band": is_early_dispatch(),
        "hour": F.hour("dispatch_date"),
        "weekday": F.weekday("dispatch_date"),
    }
    labelled = finished.withColumn("failed", has_failed())
    scored = _predict_probabilities(
        labelled, cutoff, features, "failed", "p_failed", shrinkage=20
    )
    return scored.select("order_number", "dispatch_date", "failed", "p_failed")


def predict_product_choice(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of a Model 4000 order from customer age, quantity and order date.

    Product shares drift over time, so a recency feature counts the quarters before the cutoff,
    capped at a year. Orders from the cutoff onwards are scored as part of the latest quarter.
    """
    age = _clip(F.col("customer_age"), -1, _MAX_AGE) + 1
    quarters_ago = F.floor(F.datediff(F.lit(cutoff), "order_date") / 91)
    features = {
        "age": age,
        "age_group": F.floor(age / 10),
        "quantity": _clip(F.col("order_quantity"), 0, 10),
        "quarters_ago": _clip(quarters_ago, 0, 4),
    }
    labelled = filter_known_products(orders).withColumn("is_4000", is_model_4000())
    scored = _predict_probabilities(
        labelled, cutoff, features, "is_4000", "p_4000", shrinkage=2
    )
    return scored.select("order_number", "customer_age", "is_4000", "p_4000")


def predict_delivery_time(
    orders: DataFrame, postcodes: DataFrame, cutoff: date
) -> DataFrame:
    """Predict dispatch-to-delivery hours from postcode area, dispatch weekday and time band."""
    delivered = orders.where(
        is_delivered() & (F.col("delivery_date") >= F.col("dispatch_date"))
    )
    train_df, test_df = _train_test_split(delivered, cutoff)
    train_postcodes = with_area(
        train_df.select("delivery_postcode").distinct(), postcodes
    )
    areas = materialise(train_postcodes.select("area").distinct())
    area_codes = materialise(with_row_number(areas, ["area"], "area_code", first=0))
    train_df, test_df = (
        lookup(with_area(df, postcodes), area_codes, "area", "left")
        for df in (train_df, test_df)
    )
    features = {
        "area": F.col("area_code"),
        "weekday": F.weekday("dispatch_date"),
        "band": is_early_dispatch(),
    }
    seconds = elapsed_seconds("dispatch_date", "delivery_date")
    model = EffectsModel.fit(train_df, features, seconds, "gaussian", shrinkage=1)
    exact_seconds = (F.col("delivery_date") - F.col("dispatch_date")).cast(
        "decimal(24, 6)"
    )
    return test_df.select(
        "order_number",
        "dispatch_date",
        (exact_seconds.cast("double") / 3600).alias("actual_h"),
        F.greatest(model.prediction() / 3600, F.lit(0.0)).alias("predicted_h"),
    )


def _predict_probabilities(
    df: DataFrame,
    cutoff: date,
    features: Mapping[str, Column],
    label_col: str,
    output_col: str,
    shrinkage: float,
) -> DataFrame:
    train_df, test_df = _train_test_split(df, cutoff)
    model = EffectsModel.fit(
        train_df, features, F.col(label_col), "binomial", shrinkage
    )
    return test_df.withColumn(
        output_col, _clip(model.prediction(), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    )


def _train_test_split(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("order_date") < start_of_day(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def _clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
