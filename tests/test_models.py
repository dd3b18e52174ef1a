"""Evaluate models against simple baselines on held-out orders."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.models import predictions
from ordermill.models.forecast import forecast_demand
from ordermill.models.segments import segment_postcodes
from ordermill.operators.selection import update_where
from ordermill.queries import estimates
from ordermill.queries.estimates import FORECAST_ORIGIN, SCORED_FROM
from ordermill.sources.shop import InputTables
from tests.support import to_multiset, collect_column, finished, create_df, order


@pytest.fixture(scope="module")
def history(medium_shop) -> pd.DataFrame:
    orders_pdf = pd.read_parquet(f"{medium_shop}/sales_orders.parquet")
    return orders_pdf.assign(product=orders_pdf.product_type.str.lower())


def split(pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    train_mask = pdf.order_date < pd.Timestamp(SCORED_FROM)
    return pdf[train_mask], pdf[~train_mask]


def log_loss(y_true, y_prob) -> float:
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def baseline_log_loss(labelled_pdf: pd.DataFrame) -> float:
    """Return the test log loss of predicting each ``group``'s smoothed training rate of ``label``."""
    train_pdf, test_pdf = split(labelled_pdf)
    labels_by_group = train_pdf.groupby("group").label
    rates = (labels_by_group.sum() + 1) / (labels_by_group.size() + 2)
    return log_loss(test_pdf.label, test_pdf.group.map(rates).fillna(0.5))


def test_delivery_failure_model_is_no_worse_than_dispatch_hour_baseline(
    spark, medium_shop, history
):
    completed_pdf = history[history.delivery_status.isin(["Delivered", "Unsuccessful"])]
    completed_pdf = completed_pdf.dropna(subset="dispatch_date")
    labelled_pdf = completed_pdf.assign(
        group=completed_pdf.dispatch_date.dt.hour <= 4,
        label=completed_pdf.delivery_status == "Unsuccessful",
    )
    scored_pdf = estimates.delivery_failure_model(spark, medium_shop).toPandas()
    assert sorted(scored_pdf.order_number) == sorted(
        split(labelled_pdf)[1].order_number
    )
    assert log_loss(scored_pdf.failed, scored_pdf.p_failed) <= 1.02 * baseline_log_loss(
        labelled_pdf
    )


def test_product_choice_model_is_no_worse_than_age_baseline(
    spark, medium_shop, history
):
    known_products_pdf = history[history["product"].isin(["model 2000", "model 4000"])]
    is_4000 = known_products_pdf["product"] == "model 4000"
    labelled_pdf = known_products_pdf.assign(
        group=known_products_pdf.customer_age.fillna(-99), label=is_4000
    )
    scored_pdf = estimates.product_choice_model(spark, medium_shop).toPandas()
    assert sorted(scored_pdf.order_number) == sorted(
        split(labelled_pdf)[1].order_number
    )
    assert log_loss(scored_pdf.is_4000, scored_pdf.p_4000) <= 1.02 * baseline_log_loss(
        labelled_pdf
    )


def test_delivery_time_model_outperforms_weekday_mean_baseline(
    spark, medium_shop, history
):
    hours = (history.delivery_date - history.dispatch_date) / pd.Timedelta(hours=1)
    labelled_pdf = history.assign(hours=hours, weekday=history.dispatch_date.dt.weekday)
    train_pdf, test_pdf = split(
        labelled_pdf[(labelled_pdf.delivery_status == "Delivered") & (hours >= 0)]
    )
    baseline = test_pdf.weekday.map(train_pdf.groupby("weekday").hours.mean())
    scored_pdf = estimates.delivery_time_model(spark, medium_shop).toPandas()
    assert sorted(scored_pdf.actual_h) == pytest.approx(sorted(test_pdf.hours))
    assert math.dist(scored_pdf.actual_h, scored_pdf.predicted_h) < math.dist(
        test_pdf.hours, baseline
    )


@pytest.mark.parametrize(
    ("predict", "outcome", "changed"),
    [
        (
            lambda orders, _: predictions.predict_delivery_failure(orders, SCORED_FROM),
            "delivery_status",
            "replace(delivery_status, 'Delivered', 'Unsuccessful')",
        ),
        (
            lambda orders, _: predictions.predict_product_choice(orders, SCORED_FROM),
            "product_type",
            "replace(product_type, '2000', '4000')",
        ),
        (
            lambda orders, postcodes: predictions.predict_delivery_time(
                orders, postcodes, SCORED_FROM
            ),
            "delivery_date",
            "delivery_date + (delivery_date - dispatch_date)",
        ),
    ],
    ids=["failure", "product", "time"],
)
def test_predictions_are_deterministic_and_have_no_target_leakage(
    spark, awkward_shop, predict, outcome, changed
):
    tables = InputTables(spark, awkward_shop)
    is_holdout = F.to_date("order_date") >= SCORED_FROM
    perturbed_df = update_where(tables.orders, outcome, [(is_holdout, F.expr(changed))])
    original_scores, perturbed_scores = (
        sorted(
            (row[0], row[-1]) for row in predict(orders_df, tables.postcodes).collect()
        )
        for orders_df in (tables.orders, perturbed_df.repartition(5))
    )
    assert original_scores and original_scores == perturbed_scores
    assert all(0 <= prediction < math.inf for _, prediction in original_scores)


@pytest.mark.parametrize("training_rows", [0, 3])
def test_failure_probability_is_smoothed_when_training_data_has_no_failures(
    spark, training_rows
):
    rows = training_rows * [finished(1, "2023-01-01 12:00")] + [
        finished(2, "2024-03-01 02:00")
    ]
    scored_df = predictions.predict_delivery_failure(
        create_df(spark, schemas.ORDER_SCHEMA, rows), SCORED_FROM
    )
    (probability,) = collect_column(scored_df, "p_failed")
    assert 0 < probability <= 0.5


def test_forecast_is_no_worse_than_recent_weekday_mean_baseline(
    spark, medium_shop, history
):
    forecast_pdf = estimates.daily_demand_forecast(spark, medium_shop).toPandas()
    daily_counts = history.groupby(["product", history.order_date.dt.date]).size()
    lookback_days = [FORECAST_ORIGIN - timedelta(offset) for offset in range(56)]
    product_days = list(zip(forecast_pdf["product"], forecast_pdf.order_day))
    baseline = [
        np.mean(
            [
                daily_counts.get((product, past_day), 0)
                for past_day in lookback_days
                if (day - past_day).days % 7 == 0
            ]
        )
        for product, day in product_days
    ]
    assert len(set(product_days)) == 56
    assert list(forecast_pdf.actual) == [
        daily_counts.get(key, 0) for key in product_days
    ]
    assert (
        abs(forecast_pdf.forecast - forecast_pdf.actual).mean()
        <= 1.1 * abs(baseline - forecast_pdf.actual).mean()
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    origin = date(2024, 6, 2)
    days = [origin - timedelta(offset) for offset in range(200)]
    daily_counts = {day: 40 if day.weekday() == 6 else 20 for day in days}
    daily_counts |= {origin - timedelta(3): 900, origin + timedelta(1): 900}
    rows = [
        order(1, str(day)) for day, count in daily_counts.items() for _ in range(count)
    ]
    for row in forecast_demand(
        create_df(spark, schemas.ORDER_SCHEMA, rows), origin
    ).collect():
        expected = 40 if row.order_day.weekday() == 6 else 20
        assert row.forecast == pytest.approx(
            expected if row.product == "model 2000" else 0, rel=0.06
        )


def test_forecast_learns_yearly_seasonality_from_historical_orders(spark):
    origin = date(2024, 6, 2)
    days = [origin - timedelta(offset) for offset in range(4 * 365)]
    daily_counts = {
        day: 20 + max(0, 30 - abs(day.timetuple().tm_yday - 185)) for day in days
    }
    rows = [
        order(1, str(day)) for day, count in daily_counts.items() for _ in range(count)
    ]
    orders_df = create_df(spark, schemas.ORDER_SCHEMA, rows)
    is_last_day = F.col("order_day") == "2024-06-30"
    full_history_forecast, short_history_forecast = (
        max(
            collect_column(
                forecast_demand(train_df, origin).where(is_last_day), "forecast"
            )
        )
        for train_df in (orders_df, orders_df.where("order_date >= '2023-12-01'"))
    )
    assert full_history_forecast == pytest.approx(47, rel=0.2)
    assert short_history_forecast == pytest.approx(20)


def test_delivery_time_model_distinguishes_postcode_areas_of_any_length(spark):
    def make_delivered_order(postcode_id: int, year: int, hours: int) -> dict:
        row = finished(
            postcode_id, f"{year}-03-01 12:00", delivery_postcode=postcode_id
        )
        return row | {"delivery_date": row["dispatch_date"] + timedelta(hours=hours)}

    hours_by_postcode = {1: 10, 2: 50, 3: 90}
    rows = [
        make_delivered_order(id_, year, hours_by_postcode[id_])
        for id_ in hours_by_postcode
        for year in [2023] * 500 + [2024]
    ]
    postcodes_df = create_df(
        spark, schemas.POSTCODE_SCHEMA, [(1, "ABC1 1AA"), (2, "ABD1 1AA")]
    )
    orders_df = create_df(spark, schemas.ORDER_SCHEMA, rows)
    scored_rows = predictions.predict_delivery_time(
        orders_df, postcodes_df, SCORED_FROM
    ).collect()
    assert all(
        row.predicted_h == pytest.approx(row.actual_h, abs=1) for row in scored_rows
    )


def test_segmentation_raises_if_not_converged(spark, small_shop, monkeypatch):
    monkeypatch.setattr("ordermill.models.segments._MOST_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        segment_postcodes(InputTables(spark, small_shop).orders)


@pytest.mark.parametrize("shop", ["small_shop", "medium_shop", "awkward_shop"])
def test_segments_are_compact_converged_and_deterministic(spark, request, shop):
    orders_df = InputTables(spark, request.getfixturevalue(shop)).orders
    segments_df = segment_postcodes(orders_df)
    segments_pdf = segments_df.toPandas()
    features = np.c_[
        np.log(segments_pdf.total), segments_pdf.mean_quantity, segments_pdf.share_4000
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == {0, 1, 2, 3}

    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segments_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 0.6 * (features**2).sum()
    assert to_multiset(segment_postcodes(orders_df.repartition(3))) == to_multiset(
        segments_df
    )


def test_near_identical_postcodes_leave_no_segment_empty(spark):
    order_counts = {1: 1, 2: 300, 3: 301, 4: 302}
    rows = [
        order(1, delivery_postcode=id_)
        for id_, count in order_counts.items()
        for _ in range(count)
    ]
    segments = collect_column(
        segment_postcodes(create_df(spark, schemas.ORDER_SCHEMA, rows)), "segment"
    )
    assert sorted(segments) == [0, 1, 2, 3]


@pytest.mark.parametrize("postcodes", [0, 1, 5])
def test_postcodes_with_identical_features_share_one_segment(spark, postcodes):
    rows = [order(1, delivery_postcode=id_) for id_ in range(postcodes)]
    segments = collect_column(
        segment_postcodes(create_df(spark, schemas.ORDER_SCHEMA, rows)), "segment"
    )
    assert segments == postcodes * [0]
