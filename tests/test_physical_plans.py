"""Physical plan tests that catch performance regressions on large inputs, which would not affect query results."""

import re

import pytest

from staylake.audits.increments import missed_by_snapshots
from staylake.feeds import BOOKINGS
from staylake.operators.skew import repartition_unless_skewed
from staylake.queries import building_blocks, files, histories, quality, reports
from staylake.queries.replay import load_marketplace_views
from tests.helpers import get_physical_plan

REPORTS = [
    building_blocks.current_mart,
    files.load_error_report,
    files.stage_manifest,
    histories.bookings_point_in_time,
    histories.daily_listing_supply,
    histories.listing_host_timeline,
    quality.layer_reconciliation,
    quality.orphan_references,
    reports.cancellation_cube,
    reports.host_cohort_retention,
    reports.overlapping_stays,
    reports.revenue_rollup,
    reports.rolling_revenue,
    reports.top_listings_per_city,
]


@pytest.mark.parametrize("report", REPORTS)
def test_large_inputs_avoid_broadcasts_cartesian_products_and_python_udfs(
    spark_at_scale, dirty_dir, report
):
    plan = get_physical_plan(report(spark_at_scale, dirty_dir))
    assert not re.findall(
        r"Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan
    )


def test_columns_not_needed_for_tie_breaking_are_pruned(spark, dirty_dir):
    plan = get_physical_plan(
        load_marketplace_views(spark, dirty_dir).current(BOOKINGS, "listing_id")
    )
    assert (
        "ReadSchema: struct<booking_id:string,listing_id:bigint,created_at:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.listing_occupancy,
        reports.cancellation_cube,
        building_blocks.current_fact,
    ],
)
def test_hot_key_is_deduplicated_per_partition_before_shuffle(spark, dirty_dir, report):
    plan = get_physical_plan(report(spark, dirty_dir))
    assert plan.count("row_number(), 1, Partial") == plan.count("AS _rank") > 0


def test_source_checks_push_down_null_filters(spark, dirty_dir):
    plan = get_physical_plan(quality.source_checks(spark, dirty_dir))
    assert (
        "PushedFilters: [IsNull(booking_id)]\nReadSchema: struct<booking_id:string>"
        in plan
    )


def test_file_routing_does_not_read_file_contents(spark, dirty_dir):
    assert "csv_text" not in get_physical_plan(files.file_routing(spark, dirty_dir))


def test_top_listings_per_city_applies_partial_limit_before_ranking(
    spark_at_scale, dirty_dir
):
    assert "row_number(), 5, Partial" in get_physical_plan(
        reports.top_listings_per_city(spark_at_scale, dirty_dir)
    )


@pytest.mark.parametrize(
    ("every_third_key", "shuffles"), [("-id", 1), ("NULL", 1), ("0", 2)]
)
def test_operations_on_same_key_share_shuffle_unless_skewed(
    spark_at_scale, every_third_key, shuffles
):
    df = spark_at_scale.range(10_000).selectExpr(
        f"if(id % 3 = 0, {every_third_key}, id) AS key", "id % 5 AS load"
    )
    plan = get_physical_plan(
        repartition_unless_skewed(df, "key").distinct().groupBy("key").count()
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    ("key", "hash_tables", "missed"),
    [("id div 4", 0, 1000), ("least(id div 4, 499)", 2, 500)],
)
def test_missed_versions_audit_sorts_once_and_hash_aggregates_only_if_skewed(
    spark_at_scale, key, hash_tables, missed
):
    timestamp_expr = (
        "make_timestamp_ntz(2026, 3, int(1 + id % 2), 0, 0, 0) AS created_at"
    )
    missed_df = missed_by_snapshots(
        BOOKINGS,
        spark_at_scale.range(4000).selectExpr(f"{key} AS booking_id", timestamp_expr),
        [],
    )
    plan = get_physical_plan(missed_df)
    assert (
        plan.count(") Sort\n"),
        plan.count(") HashAggregate"),
        missed_df.count(),
    ) == (1, hash_tables, missed)
