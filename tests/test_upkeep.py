"""Tests for backfill, quarantine, change feed and fact repair under interruptions, reruns and out-of-order input."""

from datetime import date

import pytest

from staylake.feeds import BOOKINGS, HOSTS, LISTINGS
from staylake.plans import fact_upkeep, quarantine, refresh
from staylake.plans.backfill import backfill, backfill_months
from staylake.plans.change_feed import BookingChangeFeed
from staylake.plans.late_merge import PIPE, SCHEDULED, MergedBookings
from tests.helpers import (
    at,
    booking,
    crash_before_publishing,
    deliveries,
    host,
    listing,
    raw_tables,
    collect_sorted_rows,
)


def test_backfill_resumes_after_interruption_and_crash(spark, warehouse):
    raw = raw_tables(
        spark,
        host(1, "03-01"),
        booking("a", "03-31 23:59"),
        booking(None, "03-02"),
        listing(1, "04-01"),
        booking("a", "06-01", nights_booked=1),
        booking("b", "06-02"),
    )
    assert next(backfill_months(warehouse, raw)) == date(2026, 3, 1)
    assert next(backfill_months(warehouse, raw)) == date(2026, 4, 1)
    with crash_before_publishing("backfill_progress"):
        backfill(warehouse, raw)
    assert collect_sorted_rows(backfill(warehouse, raw)) == [
        (date(2026, 3, 1), 1, 0, 1, 1, 1, 230, 0),
        (date(2026, 4, 1), 0, 0, 1, 1, 1, 230, 0),
        (date(2026, 6, 1), 1, 1, 2, 0, 0, 360, 300),
    ]
    assert list(backfill_months(warehouse, raw)) == []


@pytest.mark.parametrize("dying_write", ["fact", "backfill_progress"])
def test_backfill_loads_late_arriving_rows_for_completed_months(
    spark, warehouse, dying_write
):
    rows = [booking("a", "03-05")]
    backfill(warehouse, raw_tables(spark, *rows))
    rows += [booking("b", "03-20"), listing(1, "02-01"), booking("c", "04-02")]
    with crash_before_publishing(dying_write):
        backfill(warehouse, raw_tables(spark, *rows))
    monthly_progress = collect_sorted_rows(
        backfill(warehouse, raw_tables(spark, *rows)),
        "month",
        "inserted",
        "updated",
        "fact_rows",
    )
    assert monthly_progress == [
        (date(2026, 3, 1), 2, 0, 2),
        (date(2026, 4, 1), 1, 0, 3),
    ]
    assert collect_sorted_rows(warehouse.fact().read(), "booking_id", "listing_id") == [
        ("a", None),
        ("b", 1),
        ("c", 1),
    ]


def test_each_record_is_passed_or_quarantined_exactly_once_when_listings_change(
    spark, warehouse
):
    def run_validation(known_listing_id: int, *bookings: dict) -> None:
        raw = raw_tables(
            spark, host(1, "03-01"), listing(known_listing_id, "03-01"), *bookings
        )
        quarantine.validate_and_route_bookings(
            warehouse, raw[BOOKINGS], raw[LISTINGS], raw[HOSTS]
        )

    initial_bookings = [
        booking("sound", "03-01"),
        booking("sound", "03-01"),
        booking("too early", "03-02", listing_id=2),
    ]
    with crash_before_publishing("passed_bookings"):
        run_validation(1, *initial_bookings)
    for _ in range(2):
        run_validation(
            2,
            *initial_bookings,
            booking("in time", "03-03", listing_id=2),
            booking(None, "03-04", service_fee=None)
        )

    assert collect_sorted_rows(
        quarantine.passed_bookings(warehouse).read(), "booking_id"
    ) == [("in time",), ("sound",), ("sound",)]
    assert collect_sorted_rows(
        quarantine.quarantined_bookings(warehouse).read(), "booking_id", "reasons"
    ) == [
        (None, "null_id,null_total,no_listing"),
        ("too early", "no_listing"),
    ]


@pytest.mark.parametrize("dying_write", ["booking_changes", "tracked_bookings"])
def test_each_change_is_published_exactly_once(spark, warehouse, dying_write):
    booking_versions = [
        booking("a", "03-01"),
        booking("a", "03-02", nights_booked=1),
        booking("a", "03-03", nights_booked=1),
    ]

    def update_change_feed(run_no: int) -> None:
        BookingChangeFeed(warehouse).update(
            deliveries(spark, BOOKINGS, *booking_versions[:run_no]), run_no
        )

    update_change_feed(1)
    with crash_before_publishing(dying_write):
        update_change_feed(2)
    for run_no in (2, 3, 3):
        update_change_feed(run_no)
    assert collect_sorted_rows(
        BookingChangeFeed(warehouse).read(),
        "run_no",
        "operation",
        "old_total",
        "new_total",
    ) == [
        (1, "insert", None, 230),
        (2, "update", 230, 130),
        (3, "unchanged", 130, 130),
    ]


def test_late_batch_merge_is_order_independent_and_idempotent(spark, warehouse):
    scheduled_rows = [
        booking("both", "03-01"),
        booking("newer in pipe", "03-01"),
        booking("older in pipe", "03-02"),
    ]
    piped_rows = [
        booking("both", "03-01"),
        booking("newer in pipe", "03-02"),
        booking("older in pipe", "03-01"),
    ]
    merged_bookings = MergedBookings(warehouse)
    for rows, origin in (
        (piped_rows, PIPE),
        (scheduled_rows, SCHEDULED),
        (piped_rows, PIPE),
    ):
        merged_bookings.merge(deliveries(spark, BOOKINGS, *rows), origin)
    assert collect_sorted_rows(merged_bookings.read(), "booking_id", "origin") == [
        ("both", SCHEDULED),
        ("newer in pipe", PIPE),
        ("older in pipe", SCHEDULED),
    ]


def test_repair_orphans_fills_only_unmatched_dimensions_and_preserves_high_water_mark(
    spark, warehouse
):
    initial_rows = [
        listing(1, "03-01", price_per_night=None),
        booking("a", "03-01"),
        booking("b", "03-02", listing_id=2),
    ]
    late_rows = [host(1, "04-01"), listing(1, "04-01"), listing(2, "04-01")]
    for rows in (initial_rows, initial_rows + late_rows):
        refresh.update_silver_layer(warehouse, raw_tables(spark, *rows))
        refresh.update_gold_layer(warehouse, feeds=())

    assert fact_upkeep.repair_orphans(warehouse).count() == 2
    assert fact_upkeep.repair_orphans(warehouse).count() == 0
    columns = (
        "booking_id",
        "listing_id",
        "price_per_night",
        "host_id",
        "response_rate",
    )
    assert collect_sorted_rows(warehouse.fact().read(), *columns) == [
        ("a", 1, None, 1, 90),
        ("b", 2, 150, 1, 90),
    ]
    assert warehouse.fact().high_water() == at("03-02")
