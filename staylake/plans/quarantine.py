"""Quarantine records that fail validation so that valid records can continue downstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, LOAD_TIMESTAMP, Feed
from staylake.functions.clock import timestamp_literal
from staylake.functions.rentals import is_total_missing
from staylake.operators.joins import join_foreign_key_chain, lookup
from staylake.operators.sizing import materialize_if_large, scratch_space
from staylake.plans.warehouse import Warehouse
from staylake.sources.tables import Table


def evict_keyless(warehouse: Warehouse, feed: Feed) -> int:
    """Move null-key rows from the raw table to `Warehouse.keyless` and return the number newly added there.

    A single null key fails the source checks and blocks every refresh. Rows are copied before they are deleted,
    so a crash cannot lose data. Their source files remain marked as loaded.
    """
    raw = warehouse.raw(feed)
    quarantine = warehouse.keyless(feed)
    is_key_null = F.isnull(feed.key)
    rows_added = quarantine.append(
        raw.read().where(is_key_null).exceptAll(quarantine.read())
    )
    if not raw.read().where(is_key_null).isEmpty():
        raw.replace(raw.read().where(~is_key_null))
    return rows_added


def passed_bookings(warehouse: Warehouse) -> Table:
    """Return the table of validated bookings that are ready to merge."""
    return Table(
        warehouse.spark, warehouse.path("passed_bookings", "bronze"), BOOKINGS.columns
    )


def quarantined_bookings(warehouse: Warehouse) -> Table:
    """Return the table of quarantined bookings and their failure `reasons`."""
    columns = {**BOOKINGS.columns, "reasons": "string"}
    return Table(
        warehouse.spark, warehouse.path("quarantined_bookings", "bronze"), columns
    )


def with_host_match(
    bookings: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add `has_host`: whether the booking's current listing references a known host, or null if no listing matches."""
    listing_hosts = join_foreign_key_chain(
        listings.select("listing_id", "host_id"), [(hosts.select("host_id"), "host_id")]
    )
    matches = listing_hosts.select(
        "listing_id", F.isnotnull("host_id").alias("has_host")
    )
    return lookup(bookings, matches, "listing_id", keys_like=keys_like)


def with_quarantine_reasons(
    bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Add `reasons`: a comma-separated list of validation failures, or an empty string for a valid booking."""
    failure_conditions = {
        "null_id": F.isnull("booking_id"),
        "null_total": is_total_missing(),
        "no_listing": F.isnull("has_host"),
        "no_host": ~F.col("has_host"),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in failure_conditions.items())
    )
    return with_host_match(bookings, listings, hosts).select(
        *bookings.columns, reasons.alias("reasons")
    )


def validate_and_route_bookings(
    warehouse: Warehouse,
    bookings: Table | DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
) -> None:
    """Append each new booking record to either the passed or the quarantine table, never both.

    The quarantine table is written first. If the job crashes between the writes, the next run accepts the rows
    that were not quarantined, without revalidating them against listings that may have changed.
    """
    passed = passed_bookings(warehouse)
    quarantined = quarantined_bookings(warehouse)
    new_rows = passed.pending(bookings).select(*BOOKINGS.columns)
    with scratch_space(warehouse.spark):
        checked_rows = materialize_if_large(
            with_quarantine_reasons(quarantined.pending(new_rows), listings, hosts)
        )
        valid_rows = checked_rows.where(F.col("reasons") == "").drop("reasons")
        if quarantined.is_ahead_of(passed):
            previously_checked = new_rows.where(
                F.col(LOAD_TIMESTAMP) <= timestamp_literal(quarantined.high_water())
            )
            valid_rows = valid_rows.unionByName(
                previously_checked.exceptAll(
                    passed.pending(quarantined).drop("reasons")
                )
            )
        quarantined.append(checked_rows.where(F.col("reasons") != ""))
        passed.append(valid_rows)
