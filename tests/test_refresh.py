"""Tests for the warehouse refresh: data quality checks, point-in-time values and crash recovery."""

import re
import shutil
from datetime import date
from unittest import mock

import pytest

from staylake.feeds import BOOKINGS, HOSTS, LISTINGS
from staylake.folders import Folder
from staylake.plans import snapshots, steps
from staylake.plans.refresh import (
    RunOutcome,
    RunOptions,
    Stage,
    load_and_refresh,
    rebuild,
    refresh,
    build_stored_fact_checks,
    update_all,
)
from staylake.plans.warehouse import Warehouse
from staylake.queries.loading import LOAD_HISTORY_SQL
from staylake.queries.quality import history_checks
from staylake.sources.layout import TableLayout
from tests.helpers import (
    at,
    booking,
    crash_before_publishing,
    host,
    land_csv,
    listing,
    get_physical_plan,
    raw_tables,
    collect_sorted_rows,
)

FIRST_LOAD = (
    host(1, "03-01"),
    listing(1, "03-01", price_per_night=90),
    booking("kept", "03-01"),
    booking("amended", "03-01", booking_date=at("06-30")),
)
SECOND_LOAD = (
    host(2, "04-01", response_rate=50),
    listing(1, "04-01", price_per_night=250, host_id=2),
    booking("amended", "04-01", nights_booked=3, booking_date=at("07-01")),
)


def contents(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        table.name: collect_sorted_rows(table.read())
        for table in warehouse.refreshed_tables()
    }


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Warehouse:
    """Return a shared warehouse after two successful refreshes. Tests must not modify it."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    for rows in (FIRST_LOAD, FIRST_LOAD + SECOND_LOAD):
        assert (
            refresh(warehouse, raw_tables(spark, *rows)).outcome is RunOutcome.SUCCEEDED
        )
    return warehouse


def test_fact_retains_price_and_host_from_last_merge(refreshed):
    columns = (
        "booking_id",
        "total_booking_amount",
        "price_per_night",
        "price_per_night_tag",
        "host_id",
    )
    assert collect_sorted_rows(refreshed.read_mart(), *columns) == [
        ("amended", 330, 250, "high", 2),
        ("kept", 230, 90, "high", 1),
    ]


def test_repeated_refresh_writes_nothing(spark, refreshed):
    versions = [table.version() for table in refreshed.refreshed_tables()]
    report = refresh(refreshed, raw_tables(spark, *FIRST_LOAD, *SECOND_LOAD))
    assert set(report.rows_written.values()) == {0}
    assert [table.version() for table in refreshed.refreshed_tables()] == versions


def test_noop_refresh_lists_each_table_once_and_does_not_scan_fact(spark, refreshed):
    reopened = Warehouse(spark, refreshed.root, catalog_prefix=None)
    with (
        mock.patch.object(
            Folder, "names", autospec=True, side_effect=Folder.names
        ) as list_spy,
        mock.patch.object(
            TableLayout, "scan", autospec=True, side_effect=TableLayout.scan
        ) as scan_spy,
    ):
        assert (
            refresh(reopened, raw_tables(spark, *FIRST_LOAD, *SECOND_LOAD)).outcome
            is RunOutcome.SUCCEEDED
        )
    assert list_spy.call_count == len(reopened.refreshed_tables()) + 1
    assert [call.args[0].path for call in scan_spy.call_args_list] == [
        reopened.fact_check_results().path
    ]


def test_large_tables_are_merged_joined_and_checked_within_buckets(
    spark_at_scale, tmp_path
):
    warehouse = Warehouse(spark_at_scale, str(tmp_path), catalog_prefix="large_")
    for rows in (FIRST_LOAD, FIRST_LOAD + SECOND_LOAD):
        refresh(warehouse, raw_tables(spark_at_scale, *rows))

    joined_df = (
        warehouse.fact()
        .read()
        .join(warehouse.dimension(BOOKINGS).read(), "booking_id", "left")
    )
    catalog_df = spark_at_scale.sql(
        "SELECT * FROM large_gold.fact LEFT JOIN large_gold.dim_bookings USING (booking_id)"
    )
    assert "Exchange" not in get_physical_plan(joined_df) + get_physical_plan(
        catalog_df
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(catalog_df)
    assert collect_sorted_rows(joined_df, "booking_id", "total_booking_amount") == [
        ("amended", 330),
        ("kept", 230),
    ]

    checks_plan = get_physical_plan(build_stored_fact_checks(warehouse).report())
    assert (
        len(re.findall(r"^\(\d+\) Scan .*staylake_fact_", checks_plan, re.MULTILINE))
        == 2
    )
    assert "hashpartitioning(booking_id" not in checks_plan


def test_other_sessions_read_published_tables_from_catalog(spark, warehouse):
    other_session = spark.newSession()
    for rows in (FIRST_LOAD, FIRST_LOAD + SECOND_LOAD):
        refresh(warehouse, raw_tables(spark, *rows))
        warehouse.mart().stage(warehouse.mart().read())
        assert collect_sorted_rows(
            other_session.table("marts.obt")
        ) == collect_sorted_rows(warehouse.mart().read())
    catalog_contents = {
        table.name: collect_sorted_rows(
            other_session.table(f"{table.layer}.{table.name}")
        )
        for table in warehouse.refreshed_tables()
    }
    assert catalog_contents == contents(warehouse)


def test_date_range_prunes_mart_month_partitions(refreshed):
    filtered_df = refreshed.read_mart(date(2026, 6, 15), date(2026, 7, 1))
    assert collect_sorted_rows(filtered_df, "booking_id") == [("amended",)]
    assert "PartitionFilters: [isnotnull(booking_month" in get_physical_plan(
        filtered_df
    )
    assert (
        collect_sorted_rows(refreshed.read_mart(date(2026, 5, 11), date(2026, 6, 30)))
        == []
    )


def test_mart_as_of_returns_point_in_time_state(refreshed):
    def collect_mart_as_of(timestamp: str) -> list[tuple]:
        mart_df = snapshots.mart_as_of(refreshed, at(timestamp))
        return collect_sorted_rows(
            mart_df, "total_booking_amount", "price_per_night", "host_id"
        )

    assert collect_mart_as_of("02-28") == []
    assert collect_mart_as_of("03-31") == [(230, 90, 1), (230, 90, 1)]
    assert collect_mart_as_of("04-01") == [(230, 250, 2), (330, 250, 2)]


@pytest.mark.parametrize(
    "dying_write", ["bronze_listings", "silver_listings", "fact", "dim_hosts", "obt"]
)
def test_next_run_recovers_from_crash(spark, warehouse, refreshed, dying_write):
    update_all(warehouse, raw_tables(spark, *FIRST_LOAD))
    table = next(table for table in warehouse.tables() if table.name == dying_write)
    original_rows = collect_sorted_rows(table.read())
    raw_dfs = raw_tables(spark, *FIRST_LOAD, *SECOND_LOAD)
    with crash_before_publishing(dying_write):
        update_all(warehouse, raw_dfs)
    assert collect_sorted_rows(table.read()) == original_rows

    update_all(Warehouse(spark, warehouse.root), raw_dfs)
    assert contents(warehouse) == contents(refreshed)


@pytest.mark.parametrize(
    ("rows", "strict", "failures"),
    [
        (
            (*FIRST_LOAD, host(None, "03-01"), host(None, "03-01")),
            False,
            {"raw_hosts_id_not_null": 2},
        ),
        (FIRST_LOAD[:1], False, {"raw_tables_not_empty": 2}),
        ((*FIRST_LOAD, listing(1, "03-02")), True, {"raw_listings_new_ids_unique": 1}),
    ],
)
def test_failed_source_check_stops_run_before_any_write(
    spark, warehouse, rows, strict, failures
):
    report = refresh(warehouse, raw_tables(spark, *rows), RunOptions(strict=strict))
    assert (report.outcome, report.failed_stage, report.failures) == (
        RunOutcome.STOPPED,
        Stage.SOURCE_CHECKS,
        failures,
    )
    assert not any(table.version() for table in warehouse.tables())


def test_failed_fact_checks_are_reported_without_rollback(spark, warehouse):
    invalid_bookings = [
        booking("orphan", "03-01", listing_id=9),
        booking("unpriced", "03-01", service_fee=None),
    ]
    report = refresh(warehouse, raw_tables(spark, *FIRST_LOAD, *invalid_bookings))
    assert report.outcome is RunOutcome.CHECKS_FAILED
    assert report.failures == {
        "total_booking_amount_not_null": 1,
        "listing_id_not_null": 1,
        "host_id_not_null": 1,
    }
    assert collect_sorted_rows(
        build_stored_fact_checks(warehouse).violations("listing_id_not_null"),
        "booking_id",
    ) == [("orphan",)]
    assert warehouse.mart().count() == 4


def test_load_prefers_latest_file_is_idempotent_and_stops_on_malformed_file(
    landing, warehouse
):
    # Synthetic names: the one that sorts last is in the earlier file, so file order must break the tie.
    land_csv(landing, "hosts/hosts_1.csv", "1,Zoe")
    land_csv(landing, "hosts/hosts_2.csv", "1,Ann")
    land_csv(landing, "listings/listings.csv", "1,1")
    land_csv(landing, "bookings/bookings.csv", "a,1,2026-05-10,2,100,20,10")
    assert (
        load_and_refresh(landing, warehouse, at("03-01")).outcome
        is RunOutcome.SUCCEEDED
    )
    assert collect_sorted_rows(warehouse.read_mart(), "host_name") == [("Ann",)]

    versions = [table.version() for table in warehouse.tables()]
    load_and_refresh(landing, warehouse, at("03-01"))
    assert [table.version() for table in warehouse.tables()] == versions

    land_csv(landing, "hosts/hosts_3.csv", "1,Eve")
    land_csv(landing, "listings/listings_2.csv", "not a number")
    assert load_and_refresh(landing, warehouse, at("03-02")).failed_stage is Stage.LOAD
    assert (warehouse.raw(HOSTS).count(), warehouse.bronze(HOSTS).count()) == (3, 2)


def test_rebuild_recomputes_fact_and_defers_snapshots_to_next_run(spark, warehouse):
    update_all(warehouse, raw_tables(spark, *FIRST_LOAD))
    original_history = collect_sorted_rows(warehouse.snapshot(BOOKINGS).read())
    raw_dfs = raw_tables(
        spark, *FIRST_LOAD, *SECOND_LOAD, booking("below the mark", "02-01")
    )

    rebuild(warehouse, raw_dfs)
    assert collect_sorted_rows(warehouse.read_mart(), "price_per_night") == [(250,)] * 3
    assert collect_sorted_rows(warehouse.snapshot(BOOKINGS).read()) == original_history
    assert snapshots.build_stored_history_checks(warehouse).failures() == {
        "hosts_snapshot_current": 1,
        "listings_snapshot_current": 1,
        "bookings_snapshot_current": 2,
    }
    update_all(warehouse, raw_dfs)
    assert snapshots.build_stored_history_checks(warehouse).passes()


def test_missing_tables_other_than_fact_and_snapshots_are_recreated(
    spark, warehouse, refreshed
):
    ignore_tables = shutil.ignore_patterns(
        "bronze_hosts", "silver_bookings", "dim_listings", "obt"
    )
    shutil.copytree(refreshed.root, warehouse.root, ignore=ignore_tables)
    refresh(warehouse, raw_tables(spark, *FIRST_LOAD, *SECOND_LOAD))
    assert contents(warehouse) == contents(refreshed)


def test_snapshot_resumes_from_recreated_silver_table(spark, warehouse, refreshed):
    shutil.copytree(refreshed.snapshot(HOSTS).path, warehouse.snapshot(HOSTS).path)
    steps.update_silver(warehouse, HOSTS, raw_tables(spark, host(1, "05-01"))[HOSTS])
    steps.update_snapshot(warehouse, HOSTS)
    versions_df = warehouse.snapshot(HOSTS).read().where("host_id = 1")
    assert collect_sorted_rows(versions_df, "valid_from") == [
        (at("03-01"),),
        (at("05-01"),),
    ]


def test_snapshot_detects_recreated_silver_table_with_same_version_number(
    spark, warehouse, tmp_path
):
    update_all(warehouse, raw_tables(spark, *FIRST_LOAD))
    damaged_warehouse = Warehouse(spark, str(tmp_path / "damaged"))
    shutil.copytree(
        warehouse.root,
        damaged_warehouse.root,
        ignore=shutil.ignore_patterns("silver_listings"),
    )
    update_all(damaged_warehouse, raw_tables(spark, *FIRST_LOAD, *SECOND_LOAD))
    assert collect_sorted_rows(
        damaged_warehouse.snapshot(LISTINGS).read(), "price_per_night"
    ) == [(90,), (250,)]


def test_initially_empty_fact_is_populated_by_later_load(spark, warehouse):
    for rows in (FIRST_LOAD[:2], FIRST_LOAD):
        for feed in (LISTINGS, BOOKINGS):
            steps.update_silver(warehouse, feed, raw_tables(spark, *rows)[feed])
        steps.update_fact(warehouse)
    assert warehouse.fact().count() == 2


def test_snapshots_of_dirty_tables_pass_history_checks(spark_at_scale, dirty_dir):
    assert (
        collect_sorted_rows(
            history_checks(spark_at_scale, dirty_dir), "failures", "passed"
        )
        == [(0, True)] * 6
    )
