"""Nightly price distributions and trends."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from staylake.feeds import LOAD_TIMESTAMP
from staylake.functions.clock import truncate_to_month
from staylake.operators.joins import lookup
from staylake.operators.running import total, with_running_aggregates
from staylake.operators.sizing import materialize
from staylake.session import create_local_df

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
IQR_MULTIPLIER = 1.5

INDEX_COLUMNS = {"month": "date", "observations": "bigint", "price_index": "double"}


def price_quartiles(listings: DataFrame) -> DataFrame:
    """Compute exact, interpolated price quartiles per city and room type, and count outliers by Tukey's fences.

    Spark's `percentile` holds all of a group's distinct values in one buffer. Instead, this builds a histogram
    and uses a running count to find the positions that each price occupies in the sorted group.
    """
    priced_listings = listings.dropna(subset=["price_per_night"])
    group_key = F.struct("country", "city", "room_type").alias("group")
    price = F.col("price_per_night")
    histogram = materialize(priced_listings.groupBy(group_key, price).count())
    group_sizes = histogram.groupBy("group").agg(F.sum("count").alias("listings"))
    running_counts = with_running_aggregates(
        histogram,
        ["group"],
        "price_per_night",
        F.shiftright(price, 16),
        cheaper=total("count"),
    )
    quartiles = (
        lookup(running_counts, group_sizes, "group", "inner", keys_like=histogram)
        .groupBy("group", "listings")
        .agg(
            *(
                _quantile(price, fraction).alias(name)
                for name, fraction in QUARTILES.items()
            )
        )
    )

    fence_margin = IQR_MULTIPLIER * (F.col("p75") - F.col("p25"))
    is_outlier = (price < F.col("p25") - fence_margin) | (
        price > F.col("p75") + fence_margin
    )
    grouped = lookup(histogram, quartiles, "group", "inner").groupBy(*quartiles.columns)
    outlier_count = F.sum(F.when(is_outlier, F.col("count")).otherwise(0)).alias(
        "outliers"
    )
    return grouped.agg(outlier_count).select(
        "group.*", "listings", *QUARTILES, "outliers"
    )


def _quantile(value: Column, fraction: float) -> Column:
    position = (F.col("listings") - 1) * fraction
    lower = F.max(F.when(F.col("cheaper") <= F.floor(position), value)).cast("double")
    upper = F.max(F.when(F.col("cheaper") <= F.ceil(position), value)).cast("double")
    return lower + (upper - lower) * (position - F.floor(position))


def like_for_like_index(versions: DataFrame) -> DataFrame:
    """Compute a monthly price index from the least-squares fit of ln(price) = listing effect + month effect.

    Each observation is a listing's last positive price in a month. Demeaning by listing removes the listing
    fixed effects exactly, leaving one equation per month. Spark aggregates the equations over all listings
    and NumPy solves them. The index is null for months not connected to the first by a chain of shared listings.
    """
    positive_prices = versions.where(F.col("price_per_night") > 0)
    observations = positive_prices.groupBy(
        "listing_id", truncate_to_month(LOAD_TIMESTAMP).alias("month")
    ).agg(F.ln(F.max_by("price_per_night", LOAD_TIMESTAMP)).alias("log_price"))
    by_listing = Window.partitionBy("listing_id")
    demeaned = observations.select(
        "month",
        F.array_sort(F.collect_list("month").over(by_listing)).alias("months"),
        (F.col("log_price") - F.avg("log_price").over(by_listing)).alias("deviation"),
    )
    # Listings observed in the same months contribute the same coefficients, so aggregate them together.
    patterns = materialize(
        demeaned.groupBy("month", "months").agg(
            F.count("*").alias("listings"), F.sum("deviation").alias("deviation")
        )
    )
    months = sorted(month for (month,) in patterns.select("month").distinct().collect())
    weight = F.col("listings") / F.size("months")
    overlaps = (
        F.sum(F.when(F.array_contains("months", month), weight).otherwise(0))
        for month in months
    )
    equations = patterns.groupBy("month").agg(
        F.sum("listings").alias("observations"),
        F.sum("deviation").alias("deviation"),
        F.array(*overlaps).alias("shared"),
    )
    rows = sorted(equations.collect())
    price_index = {
        i: 100 * float(np.exp(effect))
        for i, effect in _solve_month_effects(rows).items()
    }
    report_rows = [
        (row.month, row.observations, price_index.get(i)) for i, row in enumerate(rows)
    ]
    return create_local_df(versions.sparkSession, report_rows, INDEX_COLUMNS)


def _solve_month_effects(equations: Sequence[Row]) -> dict[int, float]:
    """Solve the normal equations for the months connected to the first month, whose effect is fixed at 0."""
    if not equations:
        return {}
    overlaps = np.array([row.shared for row in equations])
    is_connected = np.arange(len(equations)) == 0
    for _ in equations:
        is_connected = overlaps @ is_connected > 0
    free_indices = np.flatnonzero(is_connected)[1:]
    normal_matrix = np.diag([row.observations for row in equations]) - overlaps
    deviations = np.array([row.deviation for row in equations])
    effects = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], deviations[free_indices]
    )
    return {0: 0.0, **dict(zip(free_indices.tolist(), effects.tolist(), strict=True))}
