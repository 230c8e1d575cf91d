"""Queries that train and apply ML models on the exported raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from staylake.feeds import LISTINGS
from staylake.learning import cancellations
from staylake.learning.demand import forecast_demand
from staylake.learning.nightly_prices import estimate_prices
from staylake.learning.segments import segment_listings
from staylake.operators.sizing import materialize
from staylake.queries.replay import load_marketplace_views, create_scratch_warehouse

SCORED_FROM = datetime(2026, 7, 1)
FORECAST_FROM = date(2026, 8, 1)


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cancellation model on bookings dated before `SCORED_FROM` and score the remaining bookings."""
    labelled_df = materialize(
        cancellations.get_labelled_bookings(load_marketplace_views(spark, data_dir))
    )
    model_path = create_scratch_warehouse(spark).path("cancellation", "models")
    train_df, test_df = cancellations.split(labelled_df, SCORED_FROM)
    cancellations.train(train_df, model_path)
    return cancellations.score(test_df, model_path)


def nightly_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nightly price of every current listing, including those with a missing price."""
    return estimate_prices(load_marketplace_views(spark, data_dir).current(LISTINGS))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current listings into six market segments by size and price."""
    return segment_listings(load_marketplace_views(spark, data_dir).current(LISTINGS))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily bookings per country from `FORECAST_FROM`, alongside the actuals."""
    return forecast_demand(load_marketplace_views(spark, data_dir), FORECAST_FROM)
