"""Fact table maintenance. Fact rows retain the listing and host values from the run that last wrote them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, HOSTS, LISTINGS, LOAD_TIMESTAMP
from staylake.functions.clock import hour_after
from staylake.functions.rentals import booking_total
from staylake.operators.merge import with_target_row
from staylake.operators.sizing import materialize_if_large
from staylake.operators.timeline import Timeline
from staylake.plans import models, steps
from staylake.plans.warehouse import Warehouse

# Fields that can drift, in priority order: (reason, fact column, report column suffix).
DRIFT_FIELDS = (
    ("listing", "listing_id", "listing_id"),
    ("host", "host_id", "host_id"),
    ("price", "price_per_night", "price"),
    ("rate", "response_rate", "rate"),
)


def with_listing_and_host_as_of(
    bookings: DataFrame,
    raw_listings: DataFrame,
    raw_hosts: DataFrame,
    timestamp_col: str,
    strictly_before: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add `listing` and `host` structs with the versions valid as of each booking's `timestamp_col`."""
    listings = models.versions(LISTINGS, raw_listings, "price_per_night", "host_id")
    hosts = models.versions(HOSTS, raw_hosts, "is_superhost", "response_rate")
    with_listing = Timeline.of(raw_listings, "listing_id", LOAD_TIMESTAMP).as_of(
        bookings, listings, timestamp_col, "listing", strictly_before, keys_like
    )
    with_host_id = materialize_if_large(
        with_listing.withColumn("host_id", F.col("listing.host_id"))
    )
    return Timeline.of(raw_hosts, "host_id", LOAD_TIMESTAMP).as_of(
        with_host_id, hosts, timestamp_col, "host", strictly_before
    )


def reconstruct_hourly_fact(
    raw_bookings: DataFrame, raw_listings: DataFrame, raw_hosts: DataFrame
) -> DataFrame:
    """Reconstruct the fact table that runs at the top of every hour would produce, without replaying them.

    Each booking was last merged by the first run after its latest raw record. That run saw all earlier loads.
    """
    bookings = models.current(BOOKINGS, raw_bookings).select(
        "booking_id",
        booking_total().alias("total_booking_amount"),
        LOAD_TIMESTAMP,
        "listing_id",
        hour_after(LOAD_TIMESTAMP).alias("merged_at"),
    )
    enriched = with_listing_and_host_as_of(
        bookings,
        raw_listings,
        raw_hosts,
        "merged_at",
        strictly_before=True,
        keys_like=raw_bookings,
    )
    return enriched.select(
        "booking_id",
        "total_booking_amount",
        LOAD_TIMESTAMP,
        "listing.listing_id",
        "listing.price_per_night",
        "host.host_id",
        "host.response_rate",
    )


def recover_fact(
    warehouse: Warehouse,
    raw_bookings: DataFrame,
    raw_listings: DataFrame,
    raw_hosts: DataFrame,
) -> None:
    """Restore a lost fact table from raw history. A rebuild would incorrectly apply current prices to old bookings."""
    warehouse.fact().replace(
        reconstruct_hourly_fact(raw_bookings, raw_listings, raw_hosts)
    )


def drift_report(warehouse: Warehouse) -> DataFrame:
    """Return bookings whose listing, host, price or rate would change on rebuild, with stored and rebuilt values."""
    bookings = warehouse.silver(BOOKINGS).read().dropna(subset=["booking_id"])
    joined = with_target_row(
        steps.fact_rows(warehouse, bookings), warehouse.fact().read(), ["booking_id"]
    )
    reasons, values = [], []
    for reason, column, suffix in DRIFT_FIELDS:
        stored = F.col(f"stored.{column}")
        rebuilt = F.col(column)
        reasons.append(F.when(~stored.eqNullSafe(rebuilt), reason))
        values += [stored.alias(f"stored_{suffix}"), rebuilt.alias(f"rebuilt_{suffix}")]
    report = joined.select("booking_id", F.coalesce(*reasons).alias("reason"), *values)
    return report.where(F.isnotnull("reason"))


def repair_orphans(warehouse: Warehouse) -> DataFrame:
    """Backfill late-arriving listings and hosts into orphaned fact rows and return the rows written.

    Previously matched values and load timestamps are preserved, so the high-water mark does not change.
    """
    fact = warehouse.fact()
    is_orphan = F.isnotnull("booking_id") & (
        F.isnull("listing_id") | F.isnull("host_id")
    )
    orphans = fact.read().where(is_orphan)
    bookings = materialize_if_large(
        warehouse.silver(BOOKINGS).read().join(orphans, "booking_id", "left_semi")
    )
    joined = with_target_row(
        steps.fact_rows(warehouse, bookings), orphans, ["booking_id"]
    )

    repaired = F.col("stored")
    is_repaired = F.lit(False)
    for key, measure in (
        ("listing_id", "price_per_night"),
        ("host_id", "response_rate"),
    ):
        is_new_match = F.isnull(f"stored.{key}") & F.isnotnull(key)
        is_repaired |= is_new_match
        for name in (key, measure):
            repaired = repaired.withField(
                name,
                F.when(is_new_match, F.col(name)).otherwise(F.col(f"stored.{name}")),
            )
    position = fact.position()
    fact.upsert(joined.where(is_repaired).select(repaired.alias("row")).select("row.*"))
    return fact.written_since(position)
