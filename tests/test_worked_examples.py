"""Test reports and audits against hand-computed results, covering ties, null groups and boundary timestamps."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylake.feeds import FEEDS, to_ddl
from staylake.queries import histories, quality, reports, upkeep
from staylake.sources.exports import PIPED_COLUMNS
from tests.helpers import assert_same_rows, at, booking, host, listing

MARCH, APRIL, MAY, JUNE = (date(2026, month, 1) for month in (3, 4, 5, 6))
END_OF_MARCH = "03-31 23:59:59.999999"


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that writes rows to Parquet by source table and asserts a query's result.

    Rows with a `committed_at` field are written to `piped_bookings`.
    """

    def get_table_name(row: dict) -> str:
        feed = next(feed for feed in reversed(FEEDS) if feed.key in row)
        return "piped_bookings" if "committed_at" in row else feed.raw_name

    def assert_query_result(
        query, rows: list[dict], expected: list[tuple], where: str = "true"
    ) -> None:
        for table_name, columns in {
            **{f.raw_name: f.columns for f in FEEDS},
            "piped_bookings": PIPED_COLUMNS,
        }.items():
            schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
            arrow_table = pa.Table.from_pylist(
                [row for row in rows if get_table_name(row) == table_name], schema
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        assert_same_rows(query(spark, str(tmp_path)).where(where).collect(), expected)

    return assert_query_result


def make_booking_with_total(
    booking_id: str, total: int | None, stamp: str = "03-01", **overrides
) -> dict:
    pricing_fields = {
        "nights_booked": 1,
        "booking_amount": total,
        "cleaning_fee": 0,
        "service_fee": 0,
    }
    return booking(booking_id, stamp, **pricing_fields, **overrides)


def make_booking_with_stay(
    booking_id: str, check_in: str, nights: int, **overrides
) -> dict:
    return booking(
        booking_id,
        "03-01",
        booking_date=at(check_in),
        nights_booked=nights,
        **overrides,
    )


def test_revenue_restatement(check):
    rows = [
        make_booking_with_total("a", 100, END_OF_MARCH),
        make_booking_with_total("a", 70, "05-01", booking_date=at("06-02")),
        make_booking_with_total("b", None, "04-01"),
    ]
    expected = [
        (MARCH, MAY, 1, 100, 100),
        (APRIL, MAY, 2, 100, 0),
        (MAY, MAY, 1, 0, -100),
        (MAY, JUNE, 1, 70, 70),
    ]
    check(histories.revenue_restatement, rows, expected)


def test_booking_amount_audit(check):
    # For two nights at 150, an amount of 225 is halfway between the per-night and per-stay prices.
    rows = [
        listing(1, "02-01", price_per_night=1),
        listing(1, "03-01"),
        booking("half-way", "03-01", booking_amount=225),
        booking("beyond", "03-01", booking_amount=1),
        booking("beyond", "03-02", booking_amount=226, booking_status="cancelled"),
        booking("no total", "03-01", booking_amount=2**62, service_fee=None),
        booking("one night", "03-01", nights_booked=1),
        booking("no listing", "03-01", listing_id=9, booking_date=None),
    ]
    expected = [
        (MAY, "per_night", 1, 480, 0, 480),
        (MAY, "per_stay", 2, 482, 226, 256),
        (MAY, "undecided", 1, 130, 0, 130),
        (None, "undecided", 1, 230, 0, 230),
    ]
    check(reports.booking_amount_audit, rows, expected)


def test_listing_host_timeline(check):
    hosts = [
        host(1, "02-01"),
        host(1, "03-01", response_rate=80),
        host(1, "03-05", response_rate=70),
        host(1, "05-01"),
    ]
    expected = [
        (1, at("03-01"), at("03-05"), 1, 150, True, None, 80),
        (1, at("03-05"), at("04-01"), 1, 150, True, None, 70),
        (1, at("04-01"), None, 2, 150, False, None, None),
    ]
    check(
        histories.listing_host_timeline,
        [*hosts, listing(1, "03-01"), listing(1, "04-01", host_id=2)],
        expected,
    )


def test_superhost_monthly_trend(check):
    rows = [
        host(1, END_OF_MARCH, is_superhost=True),
        host(1, "05-01", response_rate=None),
    ]
    rows += [
        host(2, "03-02", is_superhost=True),
        host(2, "03-03", is_superhost=False, response_rate=50),
    ]
    expected = [
        (MARCH, 2, 1, 1, 0, 70.0),
        (APRIL, 2, 1, 0, 0, 70.0),
        (MAY, 2, 0, 0, 1, 50.0),
    ]
    check(histories.superhost_monthly_trend, rows, expected)


def test_bookings_point_in_time(check):
    rows = [
        listing(1, "05-10"),
        listing(1, "05-10 00:00:00.000001", price_per_night=9),
        host(1, "05-11"),
    ]
    rows += [
        booking("on the stamp", "03-01"),
        booking("before", "03-01", booking_date=at("05-09")),
    ]
    expected = [
        ("on the stamp", at("05-10"), 1, at("05-10"), 150, 1, None, None, None),
        ("before", at("05-09"), 1, *[None] * 6),
    ]
    check(histories.bookings_point_in_time, rows, expected)


def test_host_change_history(check):
    rows = [
        host(1, f"03-0{day}", response_rate=rate)
        for day, rate in enumerate([None, None, 90, None], 1)
    ]
    expected = [
        (1, at("03-01"), at("03-03"), None, None, 2),
        (1, at("03-03"), at("03-04"), None, 90, 1),
        (1, at("03-04"), None, None, None, 1),
    ]
    check(
        histories.host_change_history,
        [*rows, host(1, "03-03", response_rate=10)],
        expected,
    )


def test_listing_price_changes(check):
    rows = [
        listing(1, f"03-0{day}", price_per_night=price)
        for day, price in enumerate([0, 100, 100, 200, None], 1)
    ]
    expected = [
        (1, at("03-02"), 0, 100, "low", "medium", None),
        (1, at("03-04"), 100, 200, "medium", "high", 1.0),
        (1, at("03-05"), 200, None, "high", "high", None),
    ]
    check(histories.listing_price_changes, rows, expected)


def test_booking_status_transitions(check):
    statuses = {"03-01": "pending", "03-02": " Pending ", "03-02 00:30": None}
    rows = [
        booking("a", timestamp, booking_status=status)
        for timestamp, status in statuses.items()
    ]
    check(
        histories.booking_status_transitions,
        rows,
        [("pending", "unknown", 1, 1, 24.5, 24.5)],
    )


def test_daily_listing_supply(check):
    rows = [
        listing(1, END_OF_MARCH),
        listing(1, "04-02", price_per_night=None, country="Norland"),
    ]
    expected = [(day, None, "medium", 1, 150.0) for day in (date(2026, 3, 31), APRIL)]
    check(
        histories.daily_listing_supply,
        rows,
        [*expected, (date(2026, 4, 2), "Norland", "high", 1, None)],
    )


def test_host_scorecard(check):
    rows = [host(key, "03-01") for key in (1, 2, 3, 4)] + [
        listing(key, "03-01", host_id=key) for key in (1, 2, 3, 9)
    ]
    rows += [
        make_booking_with_total(f"{key}", total, listing_id=key)
        for key, total in {1: 40, 2: 40, 3: 20, 9: 500}.items()
    ]
    rows += [make_booking_with_total("off", 70, booking_status="CANCELLED ")]
    expected = [
        (1, 1, 2, 1, 40, 1, 0.8),
        (2, 1, 1, 0, 40, 1, 0.8),
        (3, 1, 1, 0, 20, 3, 1.0),
        (4, 0, 0, 0, 0, 4, 1.0),
    ]
    check(reports.host_scorecard, rows, expected)


def test_rolling_revenue(check):
    day = datetime(2026, 1, 7)
    rows = [
        make_booking_with_total(f"{n}", 10**n, booking_date=day - timedelta(days_ago))
        for n, days_ago in enumerate([0, 6, 7, 27, 28, 364])
    ]
    check(
        reports.rolling_revenue,
        rows,
        [(None, day.date(), 1, 1, 11, 1111, 11, 100_000)],
        "day = '2026-01-07'",
    )


def test_overlapping_stays(check):
    rows = [
        make_booking_with_stay("long", "05-01 23:00", 5),
        make_booking_with_stay("first", "05-01", 1),
        make_booking_with_stay("last", "05-05", 1),
    ]
    rows += [
        make_booking_with_stay("next", "05-06", 2),
        make_booking_with_stay("elsewhere", "05-01", 1, listing_id=2),
        make_booking_with_stay("too long", "05-01", 366),
    ]
    may_fifth = date(2026, 5, 5)
    expected = [
        ("long", 1, MAY, may_fifth, 2),
        ("first", 1, MAY, MAY, 1),
        ("last", 1, may_fifth, may_fifth, 1),
    ]
    check(reports.overlapping_stays, rows, expected)


def test_listing_occupancy(check):
    rows = [
        make_booking_with_stay("across", "05-31", 3),
        make_booking_with_stay("inside", "06-02", 2),
        make_booking_with_stay("no night", "06-20", 0),
    ]
    check(
        reports.listing_occupancy,
        rows,
        [(1, MAY, 1, 1, 1, 1 / 31), (1, JUNE, 2, 4, 3, 0.1)],
    )


def test_city_price_percentiles(check):
    prices = [-26, 10, 20, 30, 40, 75, None]
    rows = [
        listing(key, "03-01", price_per_night=price) for key, price in enumerate(prices)
    ]
    rows += [listing(9, "03-01", city="Ash")]
    expected = [
        (None, None, None, 6, 12.5, 25.0, 37.5, 1),
        (None, "Ash", None, 1, 150.0, 150.0, 150.0, 0),
    ]
    check(reports.city_price_percentiles, rows, expected)


def test_top_listings_per_city(check):
    totals = {1: 10, 2: 10, 3: 10, 4: 10, 5: 10, 6: 50}
    rows = [listing(key, "03-01") for key in totals] + [
        make_booking_with_total(f"{key}", totals[key], listing_id=key) for key in totals
    ]
    ranked_listings = enumerate([6, 1, 2, 3, 4], 1)
    expected = [
        (None, None, rank, key, 1, totals[key], totals[key] / 100)
        for rank, key in ranked_listings
    ]
    check(reports.top_listings_per_city, rows, expected)


def test_revenue_rollup(check):
    rows = [
        listing(1, "03-01"),
        make_booking_with_total("a", 30),
        make_booking_with_total("b", None, listing_id=9, booking_date=None),
    ]
    expected = [
        ("month", None, None, MAY, 1, 1, 30, 30.0),
        ("month", None, None, None, 1, 0, 0, None),
    ]
    expected += [
        (level, None, None, None, 2, 1, 30, 30.0)
        for level in ("city", "country", "all")
    ]
    check(reports.revenue_rollup, rows, expected)


def test_cancellation_cube(check):
    rows = [
        host(1, "03-01", response_rate=95),
        listing(1, "03-01", price_per_night=200),
    ]
    rows += [
        make_booking_with_total("a", 30, booking_status="Cancelled"),
        make_booking_with_total("b", 50, listing_id=9),
    ]
    expected = [
        ("ALL", "Good", "unknown", 1, 1, 1.0, 30),
        ("ALL", "unknown", "unknown", 1, 0, 0.0, 0),
    ]
    expected += [("ALL", "ALL", "unknown", 2, 1, 0.5, 30)]
    check(
        reports.cancellation_cube,
        rows,
        expected,
        "price_tag = 'ALL' AND superhost != 'ALL'",
    )


def test_host_cohort_retention(check):
    rows = [
        row
        for key in (1, 2)
        for row in (host(key, "03-01"), listing(key, "03-01", host_id=key))
    ]
    rows += [
        make_booking_with_stay("a", END_OF_MARCH, 1),
        make_booking_with_stay("b", "05-01", 1),
        make_booking_with_stay("c", "05-02", 1),
    ]
    rows += [make_booking_with_stay("d", "03-01", 1, listing_id=2)]
    check(
        reports.host_cohort_retention,
        rows,
        [(MARCH, 0, 2, 2, 1.0), (MARCH, 2, 1, 2, 0.5)],
    )


def test_host_transfer_groups(check):
    listing_host_pairs = [(1, 3), (1, 2), (2, 2), (2, 1), (3, 4), (None, 4), (None, 3)]
    rows = [
        listing(listing_id, "03-01", host_id=host_id)
        for listing_id, host_id in listing_host_pairs
    ]
    check(
        reports.host_transfer_groups,
        rows,
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1)],
    )


def test_duplicate_keys(check):
    rows = [
        host(1, "03-01"),
        host(1, "03-01"),
        host(1, "03-02"),
        host(None, "03-01"),
        host(None, "03-01"),
    ]
    check(
        quality.duplicate_keys,
        [*rows, booking("a", "03-01"), booking("A", "03-01")],
        [("raw_hosts", "1", 3, 2, 1)],
    )


def test_merge_conflicts(check):
    rows = [
        host(1, "03-01"),
        host(1, "03-01"),
        host(1, "03-02"),
        host(1, "03-02", host_name="ann", response_rate=None),
    ]
    check(
        quality.merge_conflicts,
        rows,
        [("raw_hosts", "1", at("03-02"), 2, "host_name,response_rate", True)],
    )


def test_orphan_references(check):
    rows = [
        listing(1, "03-02"),
        booking(None, "03-01"),
        booking("a", "03-02"),
        booking("b", "03-01", listing_id=None),
    ]
    expected = [
        ("booking_listing", 1, 1, at("03-01"), at("03-02")),
        ("listing_host", 1, 1, at("03-02"), None),
    ]
    check(quality.orphan_references, rows, expected)


def test_double_load_audit(check):
    piped_fields = {"committed_at": at("04-01")}
    rows = [
        make_booking_with_total("a", None),
        make_booking_with_total("a", None, "03-02"),
        make_booking_with_total("a", None, "03-03", **piped_fields),
        make_booking_with_total("a", 5, **piped_fields),
    ]
    expected = [
        (
            "a",
            1,
            at("05-10"),
            1,
            None,
            0,
            0,
            "confirmed",
            2,
            1,
            at("03-01"),
            at("03-03"),
        )
    ]
    check(quality.double_load_audit, rows, expected)


def test_feed_freshness_gaps(check):
    rows = [
        host(1, "03-08"),
        host(1, "03-08 02:00"),
        *[host(None, "03-08 04:00:00.000001")] * 2,
    ]
    check(
        quality.feed_freshness_gaps,
        rows,
        [("raw_hosts", at("03-08 02:00"), at("03-08 04:00:00.000001"), 7200, 2)],
    )


def test_load_volume_anomalies(check):
    volumes = [2] * 14 + [4, 5, 0, 1]
    rows = [
        host(1, f"03-{day:02}")
        for day, volume in enumerate(volumes, 1)
        for _ in range(volume)
    ]
    flags = {
        14: (None, None),
        15: (2.0, "normal"),
        16: (2.0, "high"),
        17: (2.0, "low"),
        18: (2.0, "normal"),
    }
    expected = [
        ("raw_hosts", date(2026, 3, day), volumes[day - 1], *flag)
        for day, flag in flags.items()
    ]
    check(quality.load_volume_anomalies, rows, expected, "load_day >= '2026-03-14'")


def test_high_water_increments(check):
    rows = [host(1, "08-31"), host(1, "09-01"), host(None, "09-01")]
    expected = [
        ("raw_hosts", "filled", has_floor, at("08-31"), 2, 1)
        for has_floor in (True, False)
    ]
    expected += [
        ("raw_hosts", "empty", True, datetime(1900, 1, 1), 3, 1),
        ("raw_hosts", "empty", False, None, 0, 0),
    ]
    check(quality.high_water_increments, rows, expected, "table_name = 'raw_hosts'")


def test_high_water_missed_rows(check):
    times_by_booking = {
        "mark": ("00:30", "01:00"),
        "same run": ("00:10", "00:59"),
        "equal": ("00:30", "01:00:01"),
    }
    rows = [
        booking(key, f"03-01 {record_time}", committed_at=at(f"03-01 {commit_time}"))
        for key, (record_time, commit_time) in times_by_booking.items()
    ]
    expected = [
        (
            "equal",
            *(at(f"03-01 {time}") for time in ("00:30", "01:00:01", "02:00", "00:30")),
        )
    ]
    check(quality.high_water_missed_rows, rows, expected)


def test_snapshot_missed_versions(check):
    rows = [
        host(1, timestamp)
        for timestamp in ("03-01", "04-01", "04-01", "06-30", "07-01")
    ]
    missed_versions = {"03-01": "04-01", "04-01": "06-30"}
    expected = [
        ("raw_hosts", "1", at(timestamp), at(overwritten_at), at("06-30"))
        for timestamp, overwritten_at in missed_versions.items()
    ]
    check(quality.snapshot_missed_versions, rows, expected)


def test_layer_reconciliation(check):
    rows = [
        host(1, "03-01"),
        listing(1, "03-01"),
        listing(2, "03-01", host_id=9),
        make_booking_with_total("a", 1, END_OF_MARCH),
    ]
    rows += [
        make_booking_with_total(key, 10**n, "04-01", listing_id=n)
        for n, key in enumerate([None, "a", "b", "c"])
    ]
    expected = [
        (date(2026, 3, 31), 1, 0, 1, 0, 0, 0, 0, 0, 0),
        (APRIL, 4, 1, 0, 3, 1, 1, 1, 1110, 10),
    ]
    check(quality.layer_reconciliation, rows, expected)


def test_raw_column_profile(check):
    rows = [
        host(1, "03-01", host_name="😀 "),
        host(1, "03-01", host_name="😀"),
        host(None, "03-01", host_name=None),
    ]
    expected = [
        ("raw_hosts", "host_id", 3, 1, 1, 1, 1, None, None, None),
        ("raw_hosts", "host_name", 3, 1, 2, None, None, None, None, 2),
        ("raw_listings", "host_id", 0, 0, 0, *[None] * 5),
    ]
    check(
        quality.raw_column_profile,
        rows,
        expected,
        "column_name IN ('host_id', 'host_name')",
    )


def test_fact_drift_report(check):
    rows = [
        host(1, "03-01"),
        listing(1, "03-01"),
        listing(1, "09-01", price_per_night=None),
    ]
    rows += [booking("frozen", "08-31"), booking("fresh", "09-01")]
    check(
        upkeep.fact_drift_report,
        rows,
        [("frozen", "price", 1, 1, 1, 1, 150, None, 90, 90)],
    )
