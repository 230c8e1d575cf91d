"""Predict booking cancellation probability with logistic regression on stay, listing and host features."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, LISTINGS
from staylake.functions.clock import timestamp_literal
from staylake.functions.rentals import CANCELLED, CONFIRMED, has_status
from staylake.learning.features import (
    clip,
    log_scale,
    model_inputs,
    floor_to_step,
    hash_features,
)
from staylake.market import MarketplaceViews
from staylake.operators.sizing import materialize

NUM_FEATURES = 2**12
INPUT_COLUMNS = (
    "nights_booked",
    "booking_amount",
    "price_per_night",
    "room_type",
    "response_rate",
    "is_superhost",
)


def get_labelled_bookings(market: MarketplaceViews) -> DataFrame:
    """Return confirmed or cancelled bookings that have a date, with the `cancelled` label and `INPUT_COLUMNS`."""
    bookings = market.current(BOOKINGS).where(
        has_status(CONFIRMED) | has_status(CANCELLED)
    )
    listings = market.with_host(
        market.current(LISTINGS, "host_id", "room_type", "price_per_night")
    ).select(
        "listing_id",
        "price_per_night",
        "room_type",
        "host.response_rate",
        "host.is_superhost",
    )
    joined = market.with_listing(bookings.dropna(subset=["booking_date"]), listings)
    return joined.select(
        "booking_id",
        "booking_date",
        has_status(CANCELLED).alias("cancelled"),
        *INPUT_COLUMNS,
    )


def split(examples: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the examples by booking date into a training set (before `cutoff`) and a test set (on or after it)."""
    is_before_cutoff = F.col("booking_date") < timestamp_literal(cutoff)
    return examples.where(is_before_cutoff), examples.where(~is_before_cutoff)


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model on rows from `get_labelled_bookings` and save it to `model_path`, which must not exist yet.

    Features are discretized, so one scan aggregates the bookings into counts per label and feature combination.
    The solver then iterates over these weighted rows, whose number is bounded regardless of the booking volume.
    """
    # Laplace smoothing: one example per class with null inputs keeps the fit defined for any data, even an empty set.
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        (F.col("id") == 1).alias("cancelled")
    )
    features = _features()
    train_df = examples.unionByName(prior, allowMissingColumns=True).withColumns(
        features
    )
    counts_df = materialize(
        train_df.groupBy(
            F.col("cancelled").cast("double").alias("label"), *features
        ).count()
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
    )
    regression.fit(hash_features(counts_df, NUM_FEATURES)).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each example's cancellation `probability` from the saved model, along with its true label."""
    features_df = hash_features(examples.withColumns(_features()), NUM_FEATURES)
    scored = LogisticRegressionModel.load(model_path).transform(features_df)
    return scored.select(
        "booking_id",
        "cancelled",
        vector_to_array("probability")[1].alias("probability"),
    )


def _features() -> dict[str, Column]:
    numeric = {
        "nights": floor_to_step(log_scale("nights_booked", 365), 0.1),
        "amount": floor_to_step(log_scale("booking_amount", 100_000), 0.5),
        "price": floor_to_step(log_scale("price_per_night", 5_000), 0.25),
        "response_rate": floor_to_step(clip("response_rate", 0, 100) / 100, 0.05),
    }
    return model_inputs(
        numeric,
        {"room_type": "room_type", "superhost": F.col("is_superhost").cast("string")},
    )
