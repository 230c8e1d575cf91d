"""Forecast daily bookings per country by scaling its recent level by market-wide weekly seasonality and trend.

Most countries have too few bookings to estimate their own seasonality or trend, so both are pooled across countries.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS
from staylake.functions.clock import day_of
from staylake.market import MarketplaceViews
from staylake.operators.sizing import materialize

BASELINE_DAYS = 28
LEVEL_DAYS = 84
PATTERN_DAYS = 364
# Pseudo-count added to each weekday and each half of the trend window, to shrink sparse data towards no effect.
PRIOR_BOOKINGS = 20
# Fraction of the recent growth rate that is expected to continue.
DAMPING = 0.5


def forecast_demand(market: MarketplaceViews, start: date, days: int = 28) -> DataFrame:
    """Return a daily `forecast` per country from `start` onwards, fitted on the bookings dated before it.

    Also returns the `actual` count and a `baseline` for comparison: the mean of the last four weeks.
    """
    bookings = market.current(BOOKINGS, "listing_id", "booking_date").select(
        "listing_id", F.datediff(day_of("booking_date"), F.lit(start)).alias("offset")
    )
    daily_counts = materialize(
        market.with_country(bookings).dropna().groupBy("country", "offset").count()
    )
    history = daily_counts.where(F.col("offset") < 0)

    pooled_counts = dict(
        history.where(F.col("offset") >= -PATTERN_DAYS)
        .groupBy("offset")
        .sum("count")
        .collect()
    )
    factors = _demand_factors(
        np.array([pooled_counts.get(offset, 0) for offset in range(-PATTERN_DAYS, 0)]),
        days,
    )
    levels = history.groupBy("country").agg(
        _recent_mean(BASELINE_DAYS).alias("baseline"),
        _recent_mean(LEVEL_DAYS).alias("level"),
    )
    horizon_df = levels.select(
        "*", F.posexplode(F.lit(factors.tolist())).alias("offset", "factor")
    )
    return horizon_df.join(daily_counts, ["country", "offset"], "left").select(
        "country",
        F.date_add(F.lit(start), "offset").alias("day"),
        F.zeroifnull("count").alias("actual"),
        "baseline",
        (F.col("level") * F.col("factor")).alias("forecast"),
    )


def _recent_mean(days: int) -> Column:
    return F.sum(F.when(F.col("offset") >= -days, F.col("count")).otherwise(0)) / days


def _demand_factors(history: np.ndarray, days: int) -> np.ndarray:
    """Return each forecast day's expected bookings as a multiple of the mean over the last `LEVEL_DAYS` days."""
    seasonal = history.reshape(-1, 7).sum(axis=0) + PRIOR_BOOKINGS
    first_half, second_half = (
        history[-LEVEL_DAYS:].reshape(2, -1).sum(axis=1) + PRIOR_BOOKINGS
    )
    growth_rate = np.log(second_half / first_half) / (LEVEL_DAYS / 2)
    start_factor = 1 / np.exp(growth_rate * np.arange(-LEVEL_DAYS, 0)).mean()
    return (
        start_factor
        * np.exp(DAMPING * growth_rate * np.arange(days))
        * np.resize(seasonal / seasonal.mean(), days)
    )
