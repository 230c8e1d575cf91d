"""Tests for scheduled loads and ingestion pipes. All names and malformed values are synthetic."""

from dataclasses import replace

import pytest

from staylake.feeds import FEEDS, HOSTS, SOURCE_FILE, LOAD_TIMESTAMP
from staylake.plans.load import (
    Load,
    LoadStatus,
    bootstrap,
    load_all_feeds,
    load_new_files,
)
from staylake.plans.quarantine import evict_keyless
from staylake.plans.refresh import refresh
from tests.helpers import (
    at,
    crash_before_publishing,
    land_csv,
    land_text,
    get_physical_plan,
    collect_sorted_rows,
)


def test_each_file_is_loaded_once_with_its_load_timestamp(landing, warehouse):
    land_csv(landing, "hosts/hosts.csv", "1,Ann,2020-01-01,true,90,1999-01-01 00:00:00")
    land_text(landing, "hosts/hosts_empty.csv", "")
    assert load_new_files(landing, warehouse, HOSTS, at("03-01")) == Load(
        "hosts", files_taken=2, records_read=1
    )
    assert (
        load_new_files(landing, warehouse, HOSTS, at("03-01")).status
        is LoadStatus.NO_FILES
    )

    land_csv(landing, "hosts/hosts_again.csv", "1,Ann,2020-01-01,true,90,not a time")
    assert load_new_files(landing, warehouse, HOSTS, at("03-02")).files_taken == 1
    assert collect_sorted_rows(
        warehouse.raw(HOSTS).read(), LOAD_TIMESTAMP, SOURCE_FILE
    ) == [
        (at("03-01"), "hosts/hosts.csv"),
        (at("03-02"), "hosts/hosts_again.csv"),
    ]
    assert landing.files().count() == 3


def test_bad_value_fails_only_its_feed_until_file_is_fixed(landing, warehouse):
    land_csv(landing, "hosts/hosts_1.csv", "1")
    land_csv(landing, "hosts/hosts_2.csv", "2", "three")
    land_csv(landing, "listings/listings.csv", "1,1")
    hosts, listings, bookings = load_all_feeds(landing, warehouse, at("03-01"))
    assert (hosts.status, hosts.bad_files, hosts.rows_added) == (
        LoadStatus.FAILED,
        ("hosts/hosts_2.csv",),
        0,
    )
    assert (listings.status, bookings.status) == (
        LoadStatus.LOADED,
        LoadStatus.NO_FILES,
    )
    assert (warehouse.raw(HOSTS).count(), warehouse.loaded_files(HOSTS).count()) == (
        0,
        0,
    )

    land_csv(landing, "hosts/hosts_2.csv", "2", "3")
    assert [
        load.rows_added for load in load_all_feeds(landing, warehouse, at("03-02"))
    ] == [3, 0, 0]


@pytest.mark.parametrize("dying_write", ["raw_hosts", "loaded_hosts_files"])
def test_files_are_loaded_exactly_once_after_crash(landing, warehouse, dying_write):
    land_csv(landing, "hosts/hosts_1.csv", "1")
    with crash_before_publishing(dying_write):
        load_new_files(landing, warehouse, HOSTS, at("03-01"))
    land_csv(landing, "hosts/hosts_2.csv", "2")
    load_new_files(landing, warehouse, HOSTS, at("03-02"))
    assert collect_sorted_rows(warehouse.raw(HOSTS).read(), "host_id") == [(1,), (2,)]
    assert warehouse.loaded_files(HOSTS).count() == 2


def test_load_with_timestamp_before_previous_load_is_rejected(landing, warehouse):
    land_csv(landing, "hosts/hosts_1.csv", "1")
    load_new_files(landing, warehouse, HOSTS, at("03-02"))
    land_csv(landing, "hosts/hosts_2.csv", "2")
    with pytest.raises(ValueError, match="no refresh would pick these up"):
        load_new_files(landing, warehouse, HOSTS, at("03-01 23:59:59.999999"))


def test_crashed_load_can_be_retried_with_same_timestamp(landing, warehouse):
    land_csv(landing, "hosts/hosts_1.csv", "1")
    land_csv(landing, "hosts/hosts_without_records.csv")
    with crash_before_publishing("loaded_hosts_files"):
        load_new_files(landing, warehouse, HOSTS, at("03-01"))
    land_csv(landing, "hosts/hosts_meanwhile.csv", "2")

    assert (
        load_new_files(landing, warehouse, HOSTS, at("03-01")).status
        is LoadStatus.NO_FILES
    )
    load_new_files(landing, warehouse, HOSTS, at("03-02"))
    assert collect_sorted_rows(
        warehouse.raw(HOSTS).read(), "host_id", LOAD_TIMESTAMP
    ) == [(1, at("03-01")), (2, at("03-02"))]
    assert warehouse.loaded_files(HOSTS).count() == 3


def test_null_key_rows_are_quarantined_once_and_files_are_not_reloaded(
    landing, warehouse
):
    land_csv(landing, "hosts/hosts_1.csv", "1,Ann", ",Bob", ",Bob")
    load_new_files(landing, warehouse, HOSTS, at("03-01"))
    with crash_before_publishing("raw_hosts"):
        evict_keyless(warehouse, HOSTS)
    evict_keyless(warehouse, HOSTS)
    assert (
        load_new_files(landing, warehouse, HOSTS, at("03-02")).status
        is LoadStatus.NO_FILES
    )
    assert collect_sorted_rows(warehouse.raw(HOSTS).read(), "host_name") == [("Ann",)]
    assert (
        collect_sorted_rows(warehouse.keyless(HOSTS).read(), "host_name", SOURCE_FILE)
        == [("Bob", "hosts/hosts_1.csv")] * 2
    )


def test_bootstrap_resets_tables_and_loads_initial_extracts(landing, warehouse):
    land_csv(landing, "hosts/hosts.csv", "1")
    land_csv(landing, "hosts/hosts_2.csv", "2")
    land_csv(landing, "listings/listings_2.csv", "2")
    load_all_feeds(landing, warehouse, at("03-05"))
    land_csv(landing, "listings/listings.csv", "one")

    for _ in range(2):
        statuses = [load.status for load in bootstrap(landing, warehouse, at("03-01"))]
        assert statuses == [LoadStatus.LOADED, LoadStatus.FAILED, LoadStatus.NO_FILES]
        assert [warehouse.raw(feed).count() for feed in FEEDS] == [1, 0, 0]
    load_new_files(landing, warehouse, HOSTS, at("03-02"))
    assert collect_sorted_rows(warehouse.raw(HOSTS).read(), "host_id") == [(1,), (2,)]


def test_bootstrap_from_missing_directory_does_not_truncate_tables(landing, warehouse):
    land_csv(landing, "hosts/hosts.csv", "1")
    load_new_files(landing, warehouse, HOSTS, at("03-01"))
    with pytest.raises(FileNotFoundError):
        bootstrap(
            replace(landing, root=f"{landing.root}/mistyped"), warehouse, at("03-02")
        )
    assert warehouse.raw(HOSTS).count() == 1


def test_only_new_file_names_are_collected_to_driver(landing, warehouse, monkeypatch):
    for number in range(40):
        land_csv(landing, f"hosts/hosts_{number}.csv", "1")
    load_new_files(landing, warehouse, HOSTS, at("03-01"))
    land_csv(landing, "hosts/_late_hosts.csv", "2")

    df_class, row_counts = type(landing.files()), []
    original_collect = df_class.collect

    def collect_spy(df):
        rows = original_collect(df)
        row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(df_class, "collect", collect_spy)
    assert load_new_files(landing, warehouse, HOSTS, at("03-02")) == Load(
        "hosts", files_taken=1, records_read=1
    )
    assert max(row_counts) == 1
    assert "LocalTableScan" not in get_physical_plan(landing.files())
