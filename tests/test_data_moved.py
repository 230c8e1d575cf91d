"""Tests for shuffle counts and storage size in the large-data query plans. All rows are synthetic."""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from staylake.feeds import BOOKINGS
from staylake.plans import refresh, steps
from staylake.plans.snapshots import build_stored_history_checks
from staylake.plans.warehouse import Warehouse
from staylake.sources import tables
from staylake.sources.layout import TableLayout
from tests.helpers import (
    at,
    booking,
    host,
    listing,
    get_physical_plan,
    raw_tables,
    collect_sorted_rows,
)

FIRST_LOAD = [
    host(1, "03-01", host_name="Ann"),
    host(2, "03-01", host_name="Bo"),
    listing(1, "03-01", host_id=1, city="Oslo"),
    listing(2, "03-01", host_id=2, city="Rome"),
    listing(3, "03-01", host_id=9, city="Bern"),
    *(
        booking(name, "03-01", listing_id=number)
        for number, name in enumerate("abcd", 1)
    ),
]


def exchanges(df) -> int:
    return get_physical_plan(df).count(") Exchange")


@pytest.fixture
def large(spark_at_scale, tmp_path) -> Warehouse:
    return Warehouse(spark_at_scale, str(tmp_path / "warehouse"), catalog_prefix=None)


@pytest.fixture
def shuffles() -> Iterator[Counter]:
    """Count the shuffles that include booking_id in the most recent write to each table."""
    counts = Counter()
    original_write = TableLayout.write
    plan_lock = Lock()

    def write_spy(layout, df, part):
        with plan_lock:
            nodes = get_physical_plan(df).split("\n\n")
        counts[layout.path.split("/")[-1]] = sum(
            ") Exchange" in node and "booking_id" in node for node in nodes
        )
        original_write(layout, df, part)

    with patch.object(TableLayout, "write", write_spy):
        yield counts


def test_bookings_are_shuffled_once_from_raw_to_dimension(large, shuffles):
    refresh.update_silver_layer(large, raw_tables(large.spark, *FIRST_LOAD))
    refresh.update_gold_layer(large)
    assert (shuffles["silver_bookings"], shuffles["dim_bookings"]) == (1, 0)
    assert collect_sorted_rows(large.dimension(BOOKINGS).read(), "booking_id") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_repartitions_when_partition_count_differs_from_bucket_count(spark):
    layout = TableLayout(spark, "unused", {"id": "bigint"}, bucket_by=["id"], buckets=3)
    assert [
        exchanges(layout.arranged(spark.range(9), num_partitions))
        for num_partitions in (0, 3, 8)
    ] == [1, 0, 1]


def take_snapshot(warehouse: Warehouse, *rows: dict) -> None:
    steps.update_silver(
        warehouse, BOOKINGS, raw_tables(warehouse.spark, *rows)[BOOKINGS]
    )
    steps.update_snapshot(warehouse, BOOKINGS)


def test_snapshot_is_updated_and_read_without_shuffle(large, shuffles):
    take_snapshot(large, booking("a", "03-01"), booking("b", "03-01"))
    take_snapshot(large, booking("a", "04-01"))
    snapshot_df = large.snapshot(BOOKINGS).read()
    assert (
        shuffles["bookings_snapshot"],
        exchanges(snapshot_df.groupBy("booking_id").count()),
    ) == (0, 0)
    assert collect_sorted_rows(snapshot_df, "booking_id", "valid_from") == [
        ("a", at("03-01")),
        ("a", at("04-01")),
        ("b", at("03-01")),
    ]


def test_snapshot_bucketed_by_full_key_keeps_existing_bucketing(large):
    full_key_table = replace(large.snapshot(BOOKINGS), bucket_by=())
    with patch.object(Warehouse, "snapshot", return_value=full_key_table):
        take_snapshot(large, *(booking(booking_id, "03-01") for booking_id in "abcdef"))
    metadata = full_key_table.contents()
    metadata_path = Path(full_key_table.path, "_published", "2", "note")
    metadata_path.parent.mkdir()
    metadata_path.write_text(
        json.dumps(
            [2, metadata.version, metadata.label, metadata.buckets, metadata.parts],
            default=str,
        )
    )
    take_snapshot(large, *(booking(booking_id, "04-01") for booking_id in "abcdef"))
    version_counts_df = large.snapshot(BOOKINGS).read().groupBy("booking_id").count()
    assert collect_sorted_rows(version_counts_df) == [
        (booking_id, 2) for booking_id in "abcdef"
    ]


def test_plain_bucketed_and_partitioned_tables_use_zstd_compression(large):
    refresh.update_all(large, raw_tables(large.spark, *FIRST_LOAD))
    for table in (large.bronze(BOOKINGS), large.fact(), large.mart()):
        footers = [
            pq.read_metadata(file) for file in Path(table.path).rglob("*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


@pytest.mark.parametrize(("hashed_keys", "sorts"), [(tables.HASHED_KEYS, 0), (0, 2)])
def test_superseded_rows_are_dropped_without_sort_within_hash_join_limit(
    large, monkeypatch, hashed_keys, sorts
):
    monkeypatch.setattr(tables, "HASHED_KEYS", hashed_keys)
    take_snapshot(large, booking("a", "03-01"), booking("b", "03-01"))
    take_snapshot(large, booking("a", "04-01"))
    for table, expected_count in (
        (large.silver(BOOKINGS), 2),
        (large.snapshot(BOOKINGS), 3),
    ):
        df = table.read()
        assert (
            get_physical_plan(df).count(") Sort\n"),
            exchanges(df),
            table.count(),
        ) == (sorts, 0, expected_count)


@pytest.mark.parametrize("buckets", [0, 1])
def test_random_ids_compress_to_near_their_binary_size(spark, tmp_path, buckets):
    layout = TableLayout(
        spark, str(tmp_path), {"id": "string"}, bucket_by=["id"], buckets=buckets
    )
    layout.write(
        spark.range(100_000, numPartitions=1).selectExpr("md5(string(id)) AS id"),
        "only",
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 17.5 * 100_000
    )


def test_mart_shuffles_bookings_once(large, shuffles):
    refresh.update_all(large, raw_tables(large.spark, *FIRST_LOAD))
    changes = [
        listing(1, "04-01", host_id=2, city="Bergen"),
        booking("e", "04-01", listing_id=1),
    ]
    refresh.update_all(large, raw_tables(large.spark, *changes))
    assert shuffles["obt"] == 1
    assert collect_sorted_rows(
        large.read_mart(), "booking_id", "city", "host_name"
    ) == [
        ("a", "Bergen", "Ann"),
        ("b", "Rome", "Bo"),
        ("c", "Bern", None),
        ("d", None, None),
        ("e", "Bergen", "Bo"),
    ]


def test_large_mart_patch_shuffles_once_and_writes_only_changed_rows(large, shuffles):
    patch_options = refresh.RunOptions(patch_mart=True)
    refresh.update_all(large, raw_tables(large.spark, *FIRST_LOAD), patch_options)
    changes = [
        host(2, "04-01", host_name="Bob"),
        listing(3, "04-01", city="Biel"),
        booking("e", "04-01", listing_id=1),
    ]
    rows_written = refresh.update_all(
        large, raw_tables(large.spark, *changes), patch_options
    )
    assert (rows_written["obt"], shuffles["obt"]) == (3, 1)
    assert collect_sorted_rows(
        large.read_mart(), "booking_id", "city", "host_name"
    ) == [
        ("a", "Oslo", "Ann"),
        ("b", "Rome", "Bob"),
        ("c", "Biel", None),
        ("d", None, None),
        ("e", "Oslo", "Ann"),
    ]


def test_rebuild_shuffles_no_more_than_refresh(large, shuffles):
    refresh.rebuild(large, raw_tables(large.spark, *FIRST_LOAD))
    assert [shuffles[name] for name in ("silver_bookings", "dim_bookings", "obt")] == [
        1,
        0,
        1,
    ]
    assert large.mart().count() == 4


def test_snapshot_is_compared_with_silver_without_shuffle(large):
    take_snapshot(large, booking("a", "03-01"), booking("b", "03-01"))
    steps.update_silver(
        large, BOOKINGS, raw_tables(large.spark, booking("a", "04-01"))[BOOKINGS]
    )
    stale_df = build_stored_history_checks(large).violations(
        "bookings_snapshot_current"
    )
    assert (exchanges(stale_df), collect_sorted_rows(stale_df, "booking_id")) == (
        0,
        [("a",)],
    )
