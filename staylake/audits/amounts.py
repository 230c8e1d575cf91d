"""Audit whether `booking_amount` is a per-night or a per-stay amount.

The booking total multiplies it by the number of nights, so the total is overstated when a source sends the price
of the whole stay. Bookings do not record which basis applies, so it is inferred from the listing's nightly price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, LISTINGS, LOAD_TIMESTAMP
from staylake.functions.clock import truncate_to_month
from staylake.functions.rentals import booking_total, is_total_missing, sum_or_zero
from staylake.market import MarketplaceViews

PER_NIGHT = "per_night"
PER_STAY = "per_stay"
UNDECIDED = "undecided"


def overstated_totals(market: MarketplaceViews) -> DataFrame:
    """Return the booking count and the reported, overstated and corrected amounts per `month` and `basis`.

    Covers current bookings of any status. Bookings without a total are counted but excluded from the amounts.
    """
    prices = market.current(LISTINGS, "price_per_night").drop(LOAD_TIMESTAMP)
    bookings = market.with_listing(market.current(BOOKINGS), prices).withColumn(
        "basis", amount_basis()
    )
    has_total = ~is_total_missing()
    overstatement = (F.col("nights_booked") - 1) * F.col("booking_amount")
    totals = bookings.groupBy(
        truncate_to_month("booking_date").alias("month"), "basis"
    ).agg(
        F.count("*").alias("bookings"),
        sum_or_zero(F.when(has_total, booking_total())).alias("reported_amount"),
        sum_or_zero(
            F.when(has_total & (F.col("basis") == PER_STAY), overstatement)
        ).alias("overstated_amount"),
    )
    return totals.withColumn(
        "corrected_amount", F.col("reported_amount") - F.col("overstated_amount")
    )


def amount_basis() -> Column:
    """Classify the amount as per-stay or per-night, whichever price it is closer to. Ties resolve to per-night.

    The basis is undecided for single-night stays, where both prices are equal, and when the amount or price is
    null or not positive.
    """
    # Cast to decimal so that multiplying two 64-bit integers cannot overflow.
    nights, amount, price = (
        F.col(name).cast("decimal(19,0)")
        for name in ("nights_booked", "booking_amount", "price_per_night")
    )
    closest_basis = F.when(2 * amount > (nights + 1) * price, PER_STAY).otherwise(
        PER_NIGHT
    )
    return F.when((nights > 1) & (amount > 0) & (price > 0), closest_basis).otherwise(
        UNDECIDED
    )
