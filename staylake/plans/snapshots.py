"""Validation and point-in-time queries for the stored SCD Type 2 snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame

from staylake.feeds import BOOKINGS, FEEDS, HOSTS, LISTINGS
from staylake.operators.checks import CheckSuite, combine_suites
from staylake.operators.history import get_records_as_of
from staylake.plans import gates, models
from staylake.plans.warehouse import Warehouse


def build_stored_history_checks(warehouse: Warehouse) -> CheckSuite:
    """Build the history checks against the three stored snapshots."""
    return combine_suites(
        *(
            gates.build_history_checks(
                feed, warehouse.snapshot(feed).read(), warehouse.silver(feed).read()
            )
            for feed in FEEDS
        )
    )


def mart_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Build the mart from the versions valid at `as_of`, to reproduce a historical report."""
    bookings, listings, hosts = (
        get_records_as_of(warehouse.snapshot(feed).read(), as_of)
        for feed in (BOOKINGS, LISTINGS, HOSTS)
    )
    return models.build_mart_from_silver(
        bookings,
        listings,
        hosts,
        keys_like=warehouse.snapshot(BOOKINGS).read_unmerged(),
    )
