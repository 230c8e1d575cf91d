"""Tests for the ML models: holdout accuracy, data leakage, and robustness to edge-case input."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, LISTINGS
from staylake.learning import cancellations
from staylake.learning.demand import forecast_demand
from staylake.learning.nightly_prices import estimate_prices
from staylake.learning.segments import segment_listings
from staylake.market import MarketplaceViews
from staylake.queries import predictions
from staylake.queries.replay import load_marketplace_views
from staylake.queries.sql_views import MODEL_VIEWS
from tests.helpers import (
    assert_same_rows,
    booking,
    deliveries,
    listing,
    raw_tables,
    collect_sorted_rows,
    run_sql,
)

SCORED_SQL = f"""WITH {MODEL_VIEWS}
    SELECT booking_id, status = 'cancelled' FROM current_bookings
    WHERE status IN ('confirmed', 'cancelled') AND booking_date >= '2026-07-01'"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {MODEL_VIEWS}
    SELECT listing_id, if(price_per_night > 0, if(listing_id % 5 = 0, 'test', 'train'), 'unpriced'), price_per_night
    FROM current_listings"""

POINTS_SQL = f"""WITH {MODEL_VIEWS}
    SELECT listing_id, accommodates, bedrooms, bathrooms, ln(price_per_night) FROM current_listings
    WHERE accommodates + bedrooms + bathrooms IS NOT NULL AND price_per_night > 0 ORDER BY listing_id"""

DEMAND_SQL = f"""WITH {MODEL_VIEWS},
    dated AS (
        SELECT country, list(booking_date::DATE) AS days FROM current_bookings JOIN current_listings USING (listing_id)
        WHERE country IS NOT NULL GROUP BY country HAVING min(booking_date) < '2026-08-01')
    SELECT country, day, len([d FOR d IN days IF d = day]),
           len([d FOR d IN days IF d BETWEEN '2026-07-04' AND '2026-07-31']) / 28
    FROM (SELECT *, DATE '2026-08-01' + unnest(range(28))::INT AS day FROM dated)"""


@pytest.fixture(scope="module")
def exported_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["dirty_dir", "empty_dir"])
def awkward_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_cancellation_scores_meet_holdout_auc_and_calibration_thresholds(
    spark, exported_dir
):
    scored = predictions.cancellation_model(spark, exported_dir).toPandas()
    num_cancelled = scored.cancelled.sum()
    num_confirmed = (~scored.cancelled).sum()
    auc = (
        scored.probability.rank()[scored.cancelled].mean() - (num_cancelled + 1) / 2
    ) / num_confirmed
    assert auc >= 0.68
    assert scored.probability.mean() == pytest.approx(scored.cancelled.mean(), abs=0.04)


def test_every_holdout_booking_gets_a_probability(spark_at_scale, awkward_dir):
    scored = predictions.cancellation_model(spark_at_scale, awkward_dir).collect()
    assert_same_rows(
        (row[:2] for row in scored), run_sql(awkward_dir, SCORED_SQL).fetchall()
    )
    assert all(0 <= row.probability <= 1 for row in scored)


def test_saved_model_scores_without_label_leakage(spark, tmp_path):
    def build_labelled_df(*bookings: dict):
        return cancellations.get_labelled_bookings(
            MarketplaceViews(raw_tables(spark, *bookings))
        )

    model_path = str(tmp_path / "model")
    cancellations.train(build_labelled_df(booking("only one", "03-01")), model_path)
    same_features_df = build_labelled_df(
        booking("a", "04-01"), booking("b", "05-01", booking_status="cancelled")
    )
    (_, _, confirmed_score), (_, _, cancelled_score) = collect_sorted_rows(
        cancellations.score(same_features_df, model_path)
    )
    assert confirmed_score == cancelled_score < 0.5


def test_estimated_prices_beat_median_baseline_on_holdout_listings(spark, exported_dir):
    estimates = predictions.nightly_price_model(spark, exported_dir).toPandas()
    holdout = estimates[estimates.role == "test"]
    median = estimates[estimates.role == "train"].price_per_night.median()
    error = np.abs(np.log(holdout.predicted_price / holdout.price_per_night)).mean()
    assert error <= 0.65 * np.abs(np.log(median / holdout.price_per_night)).mean()


def test_every_listing_gets_a_positive_price(spark_at_scale, awkward_dir):
    estimates = predictions.nightly_price_model(spark_at_scale, awkward_dir).collect()
    assert_same_rows(
        (row[:3] for row in estimates),
        run_sql(awkward_dir, TRAIN_TEST_SPLIT_SQL).fetchall(),
    )
    assert all(0 < row.predicted_price < np.inf for row in estimates)


def test_price_model_is_fitted_on_training_listings_only(spark):
    non_training_rows = [
        listing(5, "03-01", price_per_night=9000),
        listing(6, "03-01", price_per_night=None, city="Unseen"),
    ]
    assert (
        collect_sorted_rows(
            estimate_prices(deliveries(spark, LISTINGS, *non_training_rows)),
            "predicted_price",
        )
        == [(None,)] * 2
    )
    estimates_df = estimate_prices(
        deliveries(spark, LISTINGS, listing(1, "03-01"), *non_training_rows)
    )
    assert [row.predicted_price for row in estimates_df.collect()] == pytest.approx(
        [150] * 3
    )


def test_price_model_fits_minority_category_despite_zero_iqr_and_placeholder_prices(
    spark,
):
    samples = [("Flat", 100)] * 164 + [("Villa", 400)] * 30 + [("Flat", 99999)] * 6
    rows = [
        listing(key, "03-01", property_type=property_type, price_per_night=price)
        for key, (property_type, price) in enumerate(samples)
    ]
    estimates = dict(
        collect_sorted_rows(
            estimate_prices(deliveries(spark, LISTINGS, *rows)),
            "listing_id",
            "predicted_price",
        )
    )
    assert (estimates[0], estimates[170]) == pytest.approx((100, 400), rel=0.15)


@pytest.mark.parametrize("tables", ["exported_dir", "dirty_dir"])
def test_segments_are_compact_and_distances_are_measured_from_centroids(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    ids, *features = zip(*run_sql(data_dir, POINTS_SQL).fetchall(), strict=True)
    points = np.column_stack(
        [
            (np.array(feature) - np.mean(feature)) / np.std(feature)
            for feature in features
        ]
    )
    actual_ids, segments, distances = zip(
        *collect_sorted_rows(predictions.listing_segments(spark, data_dir)), strict=True
    )

    assert (actual_ids, set(segments)) == (ids, set(range(6)))
    centroids = np.array(
        [points[np.array(segments) == segment].mean(axis=0) for segment in range(6)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), segments], abs=1e-6
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.95
    if tables == "exported_dir":
        assert np.square(distances).sum() <= 0.4 * np.square(points).sum()


@pytest.mark.parametrize("count", [0, 1, 30])
def test_identical_listings_form_one_segment(spark, count):
    sizes = {"accommodates": 2, "bedrooms": 1, "bathrooms": 1}
    listings_df = deliveries(
        spark, LISTINGS, *(listing(key, "03-01", **sizes) for key in range(count))
    )
    assert (
        collect_sorted_rows(segment_listings(listings_df), "segment", "distance")
        == [(0, 0.0)] * count
    )


@pytest.mark.parametrize("count", [2, 5])
def test_each_listing_gets_own_segment_when_fewer_listings_than_segments(spark, count):
    sizes = {"accommodates": 2, "bathrooms": 1}
    listings_df = deliveries(
        spark,
        LISTINGS,
        *(listing(key, "03-01", bedrooms=key, **sizes) for key in range(count)),
    )
    assert collect_sorted_rows(
        segment_listings(listings_df), "segment", "distance"
    ) == [(segment, 0.0) for segment in range(count)]


def test_forecast_beats_trailing_four_week_mean_baseline(spark, data_root):
    forecasts = predictions.demand_forecast(spark, str(data_root / "sf0.1")).toPandas()
    assert (forecasts.forecast - forecasts.actual).abs().sum() <= 0.8 * (
        forecasts.baseline - forecasts.actual
    ).abs().sum()


def test_every_country_gets_a_forecast_with_actual_counts(spark_at_scale, awkward_dir):
    forecasts = predictions.demand_forecast(spark_at_scale, awkward_dir).collect()
    assert_same_rows(
        (row[:4] for row in forecasts), run_sql(awkward_dir, DEMAND_SQL).fetchall()
    )
    assert all(0 <= row.forecast < np.inf for row in forecasts)


def test_forecast_has_no_leakage_from_forecast_period(spark, dirty_dir):
    market = load_marketplace_views(spark, dirty_dir)
    start = date(2026, 8, 1)
    past_bookings_df = market.current(BOOKINGS).where(
        F.col("booking_date").cast("date") < start
    )
    expected_df = forecast_demand(
        MarketplaceViews({**market.deliveries, BOOKINGS: past_bookings_df}), start
    )
    columns = ("country", "day", "forecast")
    assert collect_sorted_rows(
        forecast_demand(market, start), *columns
    ) == collect_sorted_rows(expected_df, *columns)
