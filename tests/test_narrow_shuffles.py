"""Shuffle payloads and partition counts for the fact table and the mart. All test data is synthetic."""

from collections.abc import Iterator
from unittest.mock import patch

import pytest

from staylake.operators import skew
from staylake.operators.joins import denormalize
from staylake.operators.sizing import input_bytes, materialize
from staylake.operators.uuids import with_packed_uuids
from staylake.plans import refresh
from staylake.plans.warehouse import Warehouse
from staylake.session import create_local_df
from staylake.sources.layout import TableLayout
from tests.helpers import (
    booking,
    host,
    listing,
    get_physical_plan,
    raw_tables,
    collect_sorted_rows,
)

UUID = "00f42de1-9074-4275-9507-8ae2205911f3"
LOAD = [
    host(1, "03-01", host_name="Ann"),
    listing(1, "03-01", host_id=1, city="Oslo"),
    booking(UUID, "03-01"),
]


def find_shuffles_with_column(df, column: str) -> list[str]:
    return [
        node
        for node in get_physical_plan(df).split("\n\n")
        if ") Exchange" in node and column in node
    ]


@pytest.fixture
def written() -> Iterator[dict]:
    """Capture the last DataFrame written to each table, keyed by table name."""
    dfs_by_table = {}
    original_write = TableLayout.write

    def write_spy(layout, df, part):
        dfs_by_table[layout.path.split("/")[-1]] = df
        original_write(layout, df, part)

    with patch.object(TableLayout, "write", write_spy):
        yield dfs_by_table


def test_uuids_are_packed_into_16_bytes_and_all_ids_round_trip(spark):
    other_ids = [
        None,
        "",
        "\0",
        "sixteen bytes ok",
        "é" * 18,
        UUID.upper(),
        f"{UUID}\n",
        UUID.replace("-", ""),
    ]
    ids_df = create_local_df(spark, zip([UUID, *other_ids]), {"id": "string"})
    shuffled_df = with_packed_uuids(
        ids_df,
        ["id"],
        lambda df: df.repartition(2).selectExpr("*", "length(id) AS size"),
    )
    assert collect_sorted_rows(shuffled_df, "id") == collect_sorted_rows(ids_df)
    assert collect_sorted_rows(shuffled_df.where("size = 16"), "id") == [(UUID,)]


def test_bookings_are_repartitioned_by_month_before_joining_small_dimensions(
    warehouse, written
):
    refresh.update_all(warehouse, raw_tables(warehouse.spark, *LOAD))
    (shuffle,) = find_shuffles_with_column(written["obt"], "booking_id")
    assert "city" not in shuffle and "host_name" not in shuffle
    assert collect_sorted_rows(
        warehouse.read_mart(), "booking_id", "city", "host_name"
    ) == [(UUID, "Oslo", "Ann")]


def test_small_dimension_is_joined_after_large_dimension_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    fact_df = session.range(3).selectExpr("id AS measure", "id AS few", "id AS many")
    small_dim_df = session.range(2).selectExpr("id AS few", "id + 10 AS label")
    large_dim_df = session.range(1, 1000).selectExpr("id AS many", "id + 20 AS size")
    denormalized_df = denormalize(
        fact_df, [(small_dim_df, "few"), (large_dim_df, "many")]
    )
    (shuffle,) = find_shuffles_with_column(denormalized_df, "measure")
    assert "label" not in shuffle
    assert collect_sorted_rows(denormalized_df, "measure", "label", "size") == [
        (0, 10, None),
        (1, 11, 21),
        (2, None, 22),
    ]


def test_large_initial_load_scales_buckets_and_partitions_in_every_layer(
    spark_at_scale, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark_at_scale, str(tmp_path), catalog_prefix=None)
    raw_dfs = {
        feed: materialize(df) for feed, df in raw_tables(spark_at_scale, *LOAD).items()
    }
    monkeypatch.setattr(
        skew, "BYTES_PER_TASK", max(map(input_bytes, raw_dfs.values())) // 12
    )
    partitioning = {}
    original_write = TableLayout.write

    def write_spy(layout, df, part):
        partitioning[layout.path.split("/")[-1]] = (
            layout.buckets,
            skew.get_shuffle_partitions(spark_at_scale),
        )
        original_write(layout, df, part)

    monkeypatch.setattr(TableLayout, "write", write_spy)
    refresh.rebuild(warehouse, raw_dfs)
    assert [
        partitioning[name] for name in ("silver_bookings", "dim_bookings", "fact")
    ] == [(16, 16)] * 3
    assert (partitioning["obt"], skew.get_shuffle_partitions(spark_at_scale)) == (
        (0, 16),
        8,
    )
    assert collect_sorted_rows(warehouse.read_mart(), "booking_id", "city") == [
        (UUID, "Oslo")
    ]
    assert warehouse.fact().read().where(f"booking_id = '{UUID}'").count() == 1
