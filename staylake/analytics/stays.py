"""Occupancy and double-booking reports, computed without exploding stays by night or comparing them pairwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.clock import day_of, truncate_to_month
from staylake.market import MarketplaceViews
from staylake.operators.joins import lookup
from staylake.operators.sizing import materialize_if_large

MAX_NIGHTS = 365
STAY_RANGE_COLUMNS = ["listing_id", "first_night", "last_night"]


def stays(market: MarketplaceViews) -> DataFrame:
    """Return the first and last night of each confirmed booking that has a listing, a date and a valid length."""
    valid_bookings = market.confirmed_bookings().where(
        F.col("nights_booked").between(1, MAX_NIGHTS)
    )
    first_night = day_of("booking_date")
    return valid_bookings.dropna(subset=["listing_id", "booking_date"]).select(
        "booking_id",
        "listing_id",
        first_night.alias("first_night"),
        F.date_add(first_night, F.col("nights_booked").try_cast("int") - 1).alias(
            "last_night"
        ),
    )


def occupancy(market: MarketplaceViews) -> DataFrame:
    """Return the stay count, booked nights, distinct occupied nights and occupancy rate per listing and month.

    Each stay's days in a month are encoded as a bitmask, so a bitwise OR gives the occupied nights.
    """
    months = F.sequence(
        truncate_to_month("first_night"),
        truncate_to_month("last_night"),
        F.expr("INTERVAL 1 MONTH"),
    )
    stay_months = (
        stays(market)
        .withColumn("month", F.explode(months))
        .selectExpr(
            "listing_id",
            "month",
            "day(greatest(first_night, month)) AS first_day",
            "day(least(last_night, last_day(month))) AS last_day",
        )
    )
    day_mask = F.expr("shiftleft(1L, last_day + 1) - shiftleft(1L, first_day)")
    monthly = stay_months.groupBy("listing_id", "month").agg(
        F.count("*").alias("stays"),
        F.sum(F.bit_count(day_mask)).alias("booked_nights"),
        F.bit_count(F.bit_or(day_mask)).cast("bigint").alias("occupied_nights"),
    )
    return monthly.withColumn(
        "occupancy", F.col("occupied_nights") / F.day(F.last_day("month"))
    )


def double_bookings(market: MarketplaceViews) -> DataFrame:
    """Return the stays that overlap other stays of the same listing, with their overlap counts.

    Uses a sweep line: a stay's overlap count is the stays started by its last night, minus those that ended
    before its first night, minus itself. Both are running counts over the listing's distinct date ranges, of
    which at most `MAX_NIGHTS` start per calendar day, regardless of how many bookings the listing has.
    """
    all_stays = materialize_if_large(stays(market))
    endpoints = F.array(
        F.struct(F.col("first_night").alias("night"), F.lit(False).alias("is_last")),
        F.struct(F.col("last_night").alias("night"), F.lit(True).alias("is_last")),
    )
    events = (
        all_stays.groupBy(*STAY_RANGE_COLUMNS).count().select("*", F.inline(endpoints))
    )
    running_window = Window.partitionBy("listing_id").orderBy("night", "is_last")
    is_last = F.col("is_last")
    started_count = F.sum(F.when(is_last, 0).otherwise(F.col("count"))).over(
        running_window
    )
    ended_count = F.sum(F.when(is_last, F.col("count")).otherwise(0)).over(
        running_window
    )
    signed_counts = events.withColumn(
        "term", F.when(is_last, started_count).otherwise(-ended_count)
    )
    overlap_counts = signed_counts.groupBy(*STAY_RANGE_COLUMNS).agg(
        (F.sum("term") - 1).alias("overlap_count")
    )
    overlapping = lookup(
        all_stays,
        overlap_counts.where(F.col("overlap_count") > 0),
        STAY_RANGE_COLUMNS,
        "inner",
    )
    return overlapping.select("booking_id", *STAY_RANGE_COLUMNS, "overlap_count")
