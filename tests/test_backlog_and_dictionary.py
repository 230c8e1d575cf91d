"""Tests for the landing backlog and the data dictionary. The files and their malformed values are synthetic."""

import os
from datetime import UTC
from pathlib import Path

from staylake.audits.dictionary import data_dictionary, documented_tables
from staylake.audits.files import backlog
from staylake.feeds import HOSTS
from staylake.plans.load import (
    load_all_feeds,
    load_extract,
    load_new_files,
    loaded_files,
)
from staylake.plans.refresh import load_and_refresh
from staylake.plans.warehouse import Warehouse
from tests.helpers import (
    at,
    crash_before_publishing,
    land_csv,
    land_text,
    collect_sorted_rows,
)


def test_backlog_classifies_loaded_waiting_and_unscheduled_files(landing, warehouse):
    files = {
        "bookings/_bookings.csv": ("", "03-01"),
        "hosts/hosts_bad.csv": ("id\nx", "03-02 23:59:58.999"),
        "hosts/hosts_sound.csv": ("id\n1", "03-04"),
        "notes 100%.txt": ("é", "03-01"),
    }
    for path, (text, modified_at) in files.items():
        land_text(landing, path, text)
        os.utime(
            Path(landing.root, path),
            (0, at(modified_at).replace(tzinfo=UTC).timestamp()),
        )
    load_all_feeds(landing, warehouse, at("03-02"))
    assert collect_sorted_rows(
        backlog(landing, loaded_files(warehouse), at("03-03"))
    ) == [
        (
            "bookings/_bookings.csv",
            0,
            at("03-01"),
            "bookings",
            "loaded",
            at("03-02"),
            None,
        ),
        ("hosts/hosts_bad.csv", 4, at("03-02 23:59:58"), "hosts", "waiting", None, 2),
        ("hosts/hosts_sound.csv", 4, at("03-04"), "hosts", "waiting", None, 0),
        ("notes 100%.txt", 2, at("03-01"), None, "unscheduled", None, None),
    ]


def test_file_counts_as_loaded_when_load_crashes_before_ledger_commit(
    landing, warehouse
):
    land_csv(landing, "hosts/hosts.csv", "1", "2")
    with crash_before_publishing("loaded_hosts_files"):
        load_new_files(landing, warehouse, HOSTS, at("03-01"))
    assert collect_sorted_rows(loaded_files(warehouse)) == [
        ("hosts", "hosts/hosts.csv", at("03-01"))
    ]
    assert warehouse.loaded_files(HOSTS).version() == 0


def test_load_extract_is_idempotent_and_accepts_any_file_name(landing, warehouse):
    land_csv(landing, "export/part-0.txt", "1", "2")
    assert [
        load_extract(landing, warehouse, HOSTS, at(day)).rows_added
        for day in ("03-01", "03-02")
    ] == [2, 0]


def test_data_dictionary_in_another_session_reflects_each_refresh(
    spark, landing, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "lake"), "documented_")
    reader_session = spark.newSession()

    def get_host_name_entries() -> list[tuple]:
        entries = data_dictionary(
            reader_session, documented_tables(warehouse), "documented_"
        ).collect()
        assert len(entries) == 164
        return sorted(
            (row.table_name, *row[3:])
            for row in entries
            if row.column_name == "host_name"
        )

    land_csv(landing, "hosts/hosts.csv", "1")
    land_csv(landing, "listings/listings.csv", "1,1")
    land_csv(landing, "bookings/bookings.csv", "a,1")
    load_and_refresh(landing, warehouse, at("03-01"))
    assert {row[3:] for row in get_host_name_entries()} == {(1, 1)}
    land_csv(landing, "hosts/hosts_2.csv", "1,Ann")
    load_and_refresh(landing, warehouse, at("03-02"))
    assert get_host_name_entries() == [
        ("bronze_hosts", 2, "string", 2, 1),
        ("dim_hosts", 2, "string", 1, 0),
        ("hosts_snapshot", 2, "string", 2, 1),
        ("obt", 19, "string", 1, 0),
        ("raw_hosts", 2, "string", 2, 1),
        ("silver_hosts", 2, "string", 1, 0),
    ]
