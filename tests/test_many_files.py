"""Tests for loading many small files. All records are synthetic."""

from staylake.feeds import HOSTS
from staylake.plans.load import load_new_files
from tests.helpers import at, land_csv, collect_sorted_rows


def land_hosts(landing, num_files: int) -> None:
    for host_id in range(num_files):
        land_csv(landing, f"hosts/hosts_{host_id}.csv", f"{host_id},Ann")


def test_small_files_are_compacted_on_load(spark, landing, warehouse):
    parallelism = spark.sparkContext.defaultParallelism
    land_hosts(landing, 64 * parallelism)
    load_new_files(landing, warehouse, HOSTS, at("03-01"))
    raw_df = warehouse.raw(HOSTS).read()
    assert len(raw_df.inputFiles()) <= parallelism
    assert collect_sorted_rows(raw_df, "host_id") == [
        (host_id,) for host_id in range(64 * parallelism)
    ]


def test_loading_small_files_does_not_collect_file_names_to_driver(
    spark, landing, warehouse, monkeypatch
):
    land_hosts(landing, 40)
    df_class, collected = type(spark.range(0)), []
    original_collect = df_class.collect

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(df_class, "collect", collect_spy)
    load = load_new_files(landing, warehouse, HOSTS, at("03-01"))
    assert ".csv" not in str(collected)
    assert (
        load.files_taken,
        load.rows_added,
        warehouse.loaded_files(HOSTS).count(),
    ) == (40, 40, 40)
