"""Revenue and cancellation reports over current bookings. Revenue is the sum of confirmed booking totals.

Where possible, bookings are pre-aggregated per listing before being joined to listings. Even the busiest
listing then has a single row (or one per month), so those joins need no salting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, LISTINGS
from staylake.functions.clock import day_of, truncate_to_month
from staylake.functions.rentals import (
    CANCELLED,
    CONFIRMED,
    booking_total,
    has_status,
    price_band,
    response_band,
    sum_or_zero,
)
from staylake.market import MarketplaceViews
from staylake.operators.sizing import materialize_if_large
from staylake.session import create_local_df

# The KLL rank error at this size is below 0.0005, well within the report's documented 0.002 tolerance.
QUANTILE_SKETCH_SIZE = 8192


def listing_metrics(market: MarketplaceViews) -> DataFrame:
    """Return total, confirmed and cancelled booking counts, revenue and cancelled amount per `listing_id`."""
    is_confirmed = has_status(CONFIRMED)
    is_cancelled = has_status(CANCELLED)
    return (
        market.current(BOOKINGS)
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(is_confirmed).alias("confirmed"),
            F.count_if(is_cancelled).alias("cancelled"),
            sum_or_zero(F.when(is_confirmed, booking_total())).alias("revenue"),
            sum_or_zero(F.when(is_cancelled, booking_total())).alias(
                "cancelled_amount"
            ),
        )
    )


def rollup(market: MarketplaceViews) -> DataFrame:
    """Roll up confirmed bookings by country, city and month. The grand total row is always present."""
    total = booking_total()
    monthly = (
        market.confirmed_bookings()
        .groupBy("listing_id", truncate_to_month("booking_date").alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            F.sum(total).alias("revenue"),
            F.count(total).alias("priced"),
        )
    )
    locations = market.current(LISTINGS, "country", "city").withColumn(
        "matched", F.col("listing_id")
    )
    # A rollup of empty input has no grand total, so add a zero-booking placeholder and filter out its subtotals.
    placeholder = create_local_df(monthly.sparkSession, [(0,)], {"bookings": "bigint"})
    rollup_input = monthly.join(locations, "listing_id", "left").unionByName(
        placeholder, allowMissingColumns=True
    )
    level = F.lit(["month", "city", "country", "all"])[F.bit_count(F.grouping_id())]
    groups = rollup_input.rollup("country", "city", "month").agg(
        level.alias("level"),
        F.sum("bookings").alias("bookings"),
        F.count_distinct("matched").alias("listings"),
        sum_or_zero("revenue").alias("revenue"),
        F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_total"),
    )
    return groups.where("bookings > 0 OR level = 'all'").select(
        "level",
        "country",
        "city",
        "month",
        "bookings",
        "listings",
        "revenue",
        "avg_total",
    )


def cancellation_cube(market: MarketplaceViews) -> DataFrame:
    """Build a cancellation cube by price band, response band and superhost status. `ALL` marks subtotals."""
    dimensions = {
        "price_tag": price_band(),
        "response_quality": F.when(
            F.isnotnull("host"), response_band("host.response_rate")
        ),
        "superhost": F.col("host.is_superhost").cast("string"),
    }
    listings = market.with_host(
        market.current(LISTINGS, "host_id", "price_per_night")
    ).withColumns(dimensions)
    metrics = (
        listing_metrics(market)
        .join(listings, "listing_id", "left")
        .fillna("unknown", list(dimensions))
    )
    cube = metrics.cube(*dimensions).agg(
        F.sum("bookings").alias("bookings"),
        F.sum("cancelled").alias("cancelled"),
        (F.sum("cancelled") / F.sum("bookings")).alias("cancel_rate"),
        F.sum("cancelled_amount").alias("cancelled_amount"),
    )
    return cube.fillna("ALL", list(dimensions))


def top_listings(market: MarketplaceViews, per_city: int = 5) -> DataFrame:
    """Return each city's top listings by revenue, with their share of the city's revenue.

    Spark also applies the row number limit before the shuffle, so each task shuffles only its top few listings
    even for a large city. City totals use an aggregate rather than a window, also to keep the shuffle small.
    """
    city_key = F.struct("country", "city").alias("place")
    locations = market.current(LISTINGS, "country", "city").select(
        "listing_id", city_key
    )
    listing_revenue = materialize_if_large(
        listing_metrics(market)
        .where(F.col("confirmed") > 0)
        .select("listing_id", F.col("confirmed").alias("bookings"), "revenue")
        .join(locations, "listing_id")
    )
    position = F.row_number().over(
        Window.partitionBy("place").orderBy(F.desc("revenue"), "listing_id")
    )
    top_n = listing_revenue.withColumn("position", position).where(
        F.col("position") <= per_city
    )
    city_totals = listing_revenue.groupBy("place").agg(
        F.sum("revenue").alias("city_revenue")
    )
    share = F.try_divide("revenue", "city_revenue").alias("city_share")
    return top_n.join(city_totals, "place").select(
        "place.*", "position", "listing_id", "bookings", "revenue", share
    )


def rolling(market: MarketplaceViews) -> DataFrame:
    """Return daily revenue per country with trailing sums, year to date and the same weekday a year earlier."""
    bookings = (
        market.confirmed_bookings()
        .dropna(subset=["booking_date"])
        .select(
            "listing_id",
            day_of("booking_date").alias("day"),
            booking_total().alias("total"),
        )
    )
    daily = (
        market.with_country(bookings)
        .groupBy("country", "day")
        .agg(F.count("*").alias("bookings"), sum_or_zero("total").alias("revenue"))
    )
    by_day = Window.partitionBy("country").orderBy(F.unix_date("day"))
    revenue = F.sum("revenue")
    return daily.withColumns(
        {
            "revenue_7d": revenue.over(by_day.rangeBetween(-6, 0)),
            "revenue_28d": revenue.over(by_day.rangeBetween(-27, 0)),
            "revenue_ytd": revenue.over(
                Window.partitionBy("country", F.year("day")).orderBy("day")
            ),
            "revenue_year_ago": F.zeroifnull(
                revenue.over(by_day.rangeBetween(-364, -364))
            ),
        }
    )


def total_quantiles(market: MarketplaceViews) -> DataFrame:
    """Estimate the p50, p90 and p99 booking totals per country, with a rank error of at most 0.002.

    The sketch stores 64-bit integers exactly, so each quantile is a total that occurs in the data.
    """
    totals = (
        market.current(BOOKINGS)
        .select("listing_id", booking_total().alias("total"))
        .dropna(subset=["total"])
    )
    sketches = (
        market.with_country(totals)
        .groupBy("country")
        .agg(
            F.count("*").alias("bookings"),
            F.kll_sketch_agg_bigint("total", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        f"p{p}": F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100))
        for p in (50, 90, 99)
    }
    return sketches.withColumns(quantiles).drop("sketch")
