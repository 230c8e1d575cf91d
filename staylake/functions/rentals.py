"""Business rules for booking totals and statuses, price and response bands, and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.clock import as_column
from staylake.functions.parsing import full_match

CONFIRMED = "confirmed"
CANCELLED = "cancelled"


def booking_total(
    nights: Column | str = "nights_booked",
    amount: Column | str = "booking_amount",
    service_fee: Column | str = "service_fee",
    cleaning_fee: Column | str = "cleaning_fee",
) -> Column:
    """Return `nights * amount` plus both fees, in whole currency units, or null if any input is null."""
    return (
        as_column(nights) * as_column(amount)
        + as_column(service_fee)
        + as_column(cleaning_fee)
    )


def is_total_missing() -> Column:
    """Return whether any input to the booking total is null. Avoids arithmetic, so extreme values cannot overflow."""
    return (
        F.isnull("nights_booked")
        | F.isnull("booking_amount")
        | F.isnull("service_fee")
        | F.isnull("cleaning_fee")
    )


def price_band(price: Column | str = "price_per_night") -> Column:
    """Bucket the price: `low` below 100, `medium` below 200, otherwise `high` (including null)."""
    price = as_column(price)
    return F.when(price < 100, "low").when(price < 200, "medium").otherwise("high")


def response_band(rate: Column | str = "response_rate") -> Column:
    """Bucket the rate: `Excellent` above 95, `Good` above 80, `Fair` above 60, otherwise `Poor` (including null)."""
    rate = as_column(rate)
    return (
        F.when(rate > 95, "Excellent")
        .when(rate > 80, "Good")
        .when(rate > 60, "Fair")
        .otherwise("Poor")
    )


def normalize_name(name: Column | str = "host_name") -> Column:
    """Replace spaces with underscores, trim surrounding tabs and line breaks, and convert to uppercase."""
    underscored = F.replace(as_column(name), F.lit(" "), F.lit("_"))
    return F.upper(F.btrim(underscored, F.lit("\t\r\n")))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a status or category, since the feeds format them inconsistently."""
    return F.lower(F.trim(text))


def has_status(status: str) -> Column:
    """Return whether the booking has this status, ignoring case and surrounding spaces. Null if its status is null."""
    return full_match(F.col("booking_status"), f"(?i) *{status} *")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))
