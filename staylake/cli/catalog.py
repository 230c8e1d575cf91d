"""Registry of the streaming jobs and tables available to the CLI."""

from staylake.analytics.activity import DailyActivity
from staylake.feeds import BOOKINGS, LISTINGS
from staylake.plans.backfill import progress
from staylake.plans.change_feed import BookingChangeFeed
from staylake.plans.date_dimension import date_dimension
from staylake.plans.late_merge import MergedBookings
from staylake.plans.quarantine import passed_bookings, quarantined_bookings
from staylake.plans.warehouse import Warehouse
from staylake.sources.exports import PIPED_COLUMNS
from staylake.sources.tables import Table
from staylake.streaming.bookings import DeliveryDeduplicator, LiveBookings, LiveFact
from staylake.streaming.figures import DailyRevenue, PipeQualityMetrics
from staylake.streaming.late_listings import LateListingMatcher
from staylake.streaming.listing_history import ListingHistory

# Maps each streaming job's name to its class and input schemas, one per inbox.
STREAM_JOBS = {
    LiveBookings.name: (LiveBookings, [BOOKINGS.columns]),
    LiveFact.name: (LiveFact, [BOOKINGS.columns]),
    DeliveryDeduplicator.name: (
        DeliveryDeduplicator,
        [BOOKINGS.columns, BOOKINGS.columns],
    ),
    DailyRevenue.name: (DailyRevenue, [BOOKINGS.columns]),
    PipeQualityMetrics.name: (PipeQualityMetrics, [PIPED_COLUMNS]),
    ListingHistory.name: (ListingHistory, [LISTINGS.columns]),
    LateListingMatcher.name: (LateListingMatcher, [BOOKINGS.columns, LISTINGS.columns]),
}


def all_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables written by the load and refresh jobs, plus those maintained by the other jobs."""
    job_classes = [
        BookingChangeFeed,
        MergedBookings,
        DailyActivity,
        *(job_class for job_class, _ in STREAM_JOBS.values()),
    ]
    job_attributes = [
        attribute
        for job_class in job_classes
        for attribute in vars(job_class(warehouse)).values()
    ]
    return [
        *warehouse.tables(),
        *(
            get_table(warehouse)
            for get_table in (
                date_dimension,
                progress,
                passed_bookings,
                quarantined_bookings,
            )
        ),
        *(attribute for attribute in job_attributes if isinstance(attribute, Table)),
    ]
