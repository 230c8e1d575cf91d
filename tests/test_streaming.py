"""Check that streaming jobs produce the same result regardless of arrival order or interruptions."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from staylake.feeds import BOOKINGS, LISTINGS
from staylake.plans.refresh import update_silver_layer
from staylake.sources.exports import PIPED_COLUMNS
from staylake.streaming.bookings import LiveBookings
from staylake.streaming.late_listings import LateListingMatcher
from tests.helpers import at, booking, deliveries, listing, collect_sorted_rows

COLUMNS_BY_TABLE = {
    "raw_bookings": BOOKINGS.columns,
    "raw_listings": LISTINGS.columns,
    "piped_bookings": PIPED_COLUMNS,
}
NUM_BATCHES = 3


def write_random_batch(
    data_dir: str, table_name: str, landing_dir: Path, batch_index: int
) -> None:
    """Write one of `NUM_BATCHES` random splits of the table to the landing directory."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = Random(5).sample(range(len(arrow_table)), len(arrow_table))
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table.take(shuffled_indices[batch_index::NUM_BATCHES]),
        landing_dir / f"{batch_index}.parquet",
    )


def test_null_key_rows_are_quarantined(spark, warehouse):
    job = LiveBookings(warehouse)
    job.process(
        deliveries(
            spark,
            BOOKINGS,
            booking("a", "03-01"),
            booking(None, "03-01"),
            booking(None, "03-01"),
        ),
        "1",
    )
    assert (job.read().count(), job.keyless.count()) == (1, 2)


def test_held_booking_is_reevaluated_by_event_time_as_listings_arrive(spark, warehouse):
    job = LateListingMatcher(warehouse)

    def process_batch(
        label: str, bookings: list[dict], listings: list[dict]
    ) -> list[tuple]:
        job.process(
            job.combine(
                deliveries(spark, BOOKINGS, *bookings),
                deliveries(spark, LISTINGS, *listings),
            ),
            label,
        )
        return collect_sorted_rows(job.read(), "outcome", "released_at")

    assert process_batch("held", [booking("a", "03-01")] * 2, []) == [("waiting", None)]
    assert process_batch("overdue", [], [listing(2, "03-08 00:00:01")]) == [
        ("expired", None)
    ]
    assert process_batch("just in time", [], [listing(1, "03-08")]) == [
        ("released", at("03-08"))
    ]
    assert process_batch("there all along", [], [listing(1, "03-01")]) == []


def test_resolved_holds_for_unaffected_listings_are_not_reevaluated(spark, warehouse):
    evaluated_ids = []

    class SpyMatcher(LateListingMatcher):
        def _changed_holds(self, candidates_df):
            evaluated_ids.append(
                {
                    booking_id
                    for (booking_id,) in collect_sorted_rows(
                        candidates_df, "booking_id"
                    )
                }
            )
            return super()._changed_holds(candidates_df)

    job = SpyMatcher(warehouse)
    listing_id_by_booking = {"released": 1, "expired": 2, "revised": 3}
    bookings = [
        booking(booking_id, "03-01", listing_id=listing_id)
        for booking_id, listing_id in listing_id_by_booking.items()
    ]
    batches = [
        (
            [*bookings, booking("waiting", "04-01", listing_id=4)],
            [listing(1, "03-02"), listing(3, "04-01")],
        ),
        ([booking("new", "04-02")], [listing(1, "04-02"), listing(3, "03-03")]),
    ]
    for label, (new_bookings, new_listings) in zip("12", batches, strict=True):
        job.process(
            job.combine(
                deliveries(spark, BOOKINGS, *new_bookings),
                deliveries(spark, LISTINGS, *new_listings),
            ),
            label,
        )
    assert evaluated_ids[1] == {"new", "revised", "waiting"}
