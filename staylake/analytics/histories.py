"""Reports over the full version history of hosts, listings and bookings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, HOSTS, LISTINGS, LOAD_TIMESTAMP
from staylake.functions.clock import seconds_between, timestamp_literal
from staylake.functions.rentals import normalize_label, price_band
from staylake.market import HOST_STATUS_COLUMNS, MarketplaceViews
from staylake.operators.joins import lookup
from staylake.operators.running import highest, running_min, total
from staylake.operators.sizing import materialize_if_large
from staylake.operators.timeline import Timeline
from staylake.plans.fact_upkeep import with_listing_and_host_as_of


def bookings_as_booked(market: MarketplaceViews) -> DataFrame:
    """Return each current booking with the listing price, host and host status as of its booking date."""
    bookings = market.current(BOOKINGS, "booking_date", "listing_id").drop(
        LOAD_TIMESTAMP
    )
    raw = market.deliveries
    enriched = with_listing_and_host_as_of(
        bookings, raw[LISTINGS], raw[HOSTS], "booking_date", keys_like=raw[BOOKINGS]
    )
    return enriched.select(
        *bookings.columns,
        F.col("listing")[LOAD_TIMESTAMP].alias("listing_valid_from"),
        "listing.price_per_night",
        "listing.host_id",
        F.col("host")[LOAD_TIMESTAMP].alias("host_valid_from"),
        "host.is_superhost",
        "host.response_rate",
    )


def listing_host_timeline(market: MarketplaceViews) -> DataFrame:
    """Return contiguous validity periods per listing, split at every version of the listing and of its host.

    A range join would compare every host version with every period of that host's listings. Instead, host
    periods are indexed, and each listing period is equi-joined to only the indices between its start and end.
    """
    host_timeline = market.timeline(HOSTS)
    raw_listings = market.deliveries[LISTINGS]
    host_periods = materialize_if_large(
        _host_validity_periods(host_timeline, market.versions(HOSTS))
    )
    indices = host_periods.select("host_id", LOAD_TIMESTAMP, "later")

    versions = market.versions(LISTINGS, "host_id", "price_per_night")
    periods = market.timeline(LISTINGS).with_valid_to(versions)
    periods = host_timeline.as_of(
        periods, indices, LOAD_TIMESTAMP, "first", keys_like=raw_listings
    )
    periods = host_timeline.as_of(
        periods,
        indices,
        "valid_to",
        "last",
        strictly_before=True,
        keys_like=raw_listings,
    )
    overlapping_indices = F.sequence(
        F.zeroifnull("first.later"), F.zeroifnull("last.later")
    )
    segments = lookup(
        materialize_if_large(
            periods.withColumn("later", F.explode(overlapping_indices)).drop(
                "first", "last"
            )
        ),
        host_periods.select(
            "host_id",
            "later",
            F.struct(LOAD_TIMESTAMP, "valid_to", "known", *HOST_STATUS_COLUMNS).alias(
                "host"
            ),
        ),
        ["host_id", "later"],
    )
    return segments.select(
        "listing_id",
        F.greatest(LOAD_TIMESTAMP, F.col("host")[LOAD_TIMESTAMP]).alias("valid_from"),
        F.least("valid_to", "host.valid_to").alias("valid_to"),
        "host_id",
        "price_per_night",
        F.isnotnull("host.known").alias("host_known"),
        *(f"host.{name}" for name in HOST_STATUS_COLUMNS),
    )


def _host_validity_periods(timeline: Timeline, versions: DataFrame) -> DataFrame:
    """Return one period per host version, plus a placeholder (null `known`) for the time before the first.

    `later` is the number of subsequent periods for the same host.
    """
    known_versions = versions.select(
        "host_id", LOAD_TIMESTAMP, *HOST_STATUS_COLUMNS, F.lit(True).alias("known")
    )
    placeholders = known_versions.groupBy("host_id").agg(
        F.min(LOAD_TIMESTAMP).alias("valid_to"), F.count("*").alias("later")
    )
    return timeline.looking_ahead(
        known_versions, valid_to=running_min(LOAD_TIMESTAMP), later=total(F.lit(1))
    ).unionByName(
        placeholders.withColumn(LOAD_TIMESTAMP, timestamp_literal(datetime.min)),
        allowMissingColumns=True,
    )


def host_standing_periods(market: MarketplaceViews) -> DataFrame:
    """Return each host's periods of unchanged superhost status and response rate, with their version counts."""
    timeline = market.timeline(HOSTS)
    versions = market.versions(HOSTS, *HOST_STATUS_COLUMNS)
    indexed_versions = timeline.looking_ahead(versions, later=total(F.lit(1)))
    period_starts = timeline.changes(indexed_versions, *HOST_STATUS_COLUMNS).withColumn(
        "remaining", F.col("later") + 1
    )
    periods = timeline.looking_ahead(
        period_starts,
        valid_to=running_min(LOAD_TIMESTAMP),
        remaining_after=highest("remaining"),
    )
    version_count = (F.col("remaining") - F.zeroifnull("remaining_after")).alias(
        "version_count"
    )
    return periods.select(
        "host_id",
        F.col(LOAD_TIMESTAMP).alias("valid_from"),
        "valid_to",
        *HOST_STATUS_COLUMNS,
        version_count,
    )


def price_changes(market: MarketplaceViews) -> DataFrame:
    """Return every listing price change, with the old and new price bands and the relative change.

    The relative change is null unless the old price is positive.
    """
    versions = market.versions(LISTINGS, "price_per_night")
    changes = (
        market.timeline(LISTINGS)
        .changes(versions, "price_per_night")
        .where(F.isnotnull("previous"))
    )
    old_price = F.col("previous.price_per_night")
    new_price = F.col("price_per_night")
    return changes.select(
        "listing_id",
        F.col(LOAD_TIMESTAMP).alias("changed_at"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        price_band(old_price).alias("old_tag"),
        price_band(new_price).alias("new_tag"),
        F.when(old_price > 0, (new_price - old_price) / old_price).alias(
            "change_ratio"
        ),
    )


def status_transitions(market: MarketplaceViews) -> DataFrame:
    """Count booking status transitions and summarize the time spent in the previous status."""
    timeline = market.timeline(BOOKINGS)
    status = F.coalesce(normalize_label("booking_status"), F.lit("unknown"))
    versions = market.versions(BOOKINGS).select(
        "booking_id", LOAD_TIMESTAMP, status.alias("status")
    )
    status_changes = timeline.changes(versions, "status").drop("previous")
    transitions = timeline.with_previous(status_changes, "status").where(
        F.isnotnull("previous")
    )
    wait_hours = (
        seconds_between(F.col("previous")[LOAD_TIMESTAMP], LOAD_TIMESTAMP).cast(
            "double"
        )
        / 3600
    )
    return transitions.groupBy(
        F.col("previous.status").alias("from_status"),
        F.col("status").alias("to_status"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("booking_id").alias("bookings"),
        F.avg(wait_hours).alias("avg_wait_hours"),
        F.max(wait_hours).alias("max_wait_hours"),
    )
