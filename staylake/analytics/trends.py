"""Day-end and month-end snapshots of supply, hosts and revenue, based on the data loaded at the time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.feeds import LOAD_TIMESTAMP
from staylake.functions.clock import truncate_to_month
from staylake.functions.rentals import CONFIRMED, booking_total, has_status, price_band
from staylake.operators.balances import (
    compute_period_balances,
    get_period_end_states,
    get_latest_period,
)


def listing_supply(deliveries: DataFrame) -> DataFrame:
    """Return the listing count and mean price per day, country and price band."""
    states = get_period_end_states(
        deliveries, "listing_id", LOAD_TIMESTAMP, "day"
    ).withColumn("price_per_night_tag", price_band())
    measures = {
        "listings": F.lit(1),
        "priced": F.isnotnull("price_per_night").cast("int"),
        "prices": F.col("price_per_night").cast("decimal(19,0)"),
    }
    group_columns = ["country", "price_per_night_tag"]
    supply = compute_period_balances(
        states,
        group_columns,
        measures,
        "day",
        get_latest_period(deliveries, "listing_id", LOAD_TIMESTAMP, "day"),
    )
    mean_price = F.try_divide(F.col("prices").cast("double"), "priced")
    return supply.where(F.col("listings") > 0).select(
        F.col("period").alias("day"),
        *group_columns,
        "listings",
        mean_price.alias("avg_price")
    )


def superhost_trend(deliveries: DataFrame) -> DataFrame:
    """Return month-end host and superhost counts, superhosts gained and lost, and the mean response rate."""
    is_superhost = F.coalesce("is_superhost", F.lit(False)).cast("int")
    by_month = Window.partitionBy("host_id").orderBy("period")
    states = get_period_end_states(
        deliveries, "host_id", LOAD_TIMESTAMP, "month"
    ).withColumn(
        "promoted",
        (is_superhost > F.lag(is_superhost, default=0).over(by_month)).cast("int"),
    )
    measures = {
        "hosts": F.lit(1),
        "superhosts": is_superhost,
        # Summed over hosts, this is the cumulative promotion count, so its monthly delta is the superhosts gained.
        "promotions": F.sum("promoted").over(by_month),
        "rated": F.isnotnull("response_rate").cast("int"),
        "rates": F.col("response_rate").cast("decimal(19,0)"),
    }
    monthly_balances = compute_period_balances(
        states,
        [],
        measures,
        "month",
        get_latest_period(deliveries, "host_id", LOAD_TIMESTAMP, "month"),
    )
    return monthly_balances.selectExpr(
        "period AS month",
        "hosts",
        "superhosts",
        "promotions_change AS gained",
        "promotions_change - superhosts_change AS lost",
        "try_divide(CAST(rates AS double), rated) AS avg_response_rate",
    )


def revenue_restatement(deliveries: DataFrame) -> DataFrame:
    """Return confirmed revenue per booking month as of each month-end close, and the change from the prior close."""
    states = get_period_end_states(deliveries, "booking_id", LOAD_TIMESTAMP, "month")
    confirmed = states.where(has_status(CONFIRMED) & F.isnotnull("booking_date"))
    monthly_balances = compute_period_balances(
        confirmed.withColumn("booking_month", truncate_to_month("booking_date")),
        ["booking_month"],
        {"bookings": F.lit(1), "revenue": booking_total()},
        "month",
        get_latest_period(deliveries, "booking_id", LOAD_TIMESTAMP, "month"),
    )
    return monthly_balances.selectExpr(
        "period AS close_month",
        "booking_month",
        "bookings",
        "revenue",
        "revenue_change",
    )
