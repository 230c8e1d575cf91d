"""Tests for the generic operators, compared against brute-force Python reference implementations."""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylake.operators import checks, history
from staylake.operators.components import find_connected_components
from staylake.operators.high_water import filter_above_high_water_mark
from staylake.operators.history import OPEN_VALID_TO
from staylake.operators.joins import join_foreign_key_chain, lookup
from staylake.operators.merge import deduplicate, upsert
from staylake.operators.running import highest, total, with_running_aggregates
from staylake.operators.skew import Salting
from staylake.operators.timeline import Timeline
from staylake.session import create_local_df
from tests.helpers import at, sort_rows, get_physical_plan, collect_sorted_rows

VERSION_COLUMNS = {"id": "bigint", "time": "timestamp_ntz", "value": "bigint"}
MARCH = at("03-01")
APRIL = at("04-01")
MAY = at("05-01")

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
small_numbers = st.none() | st.integers(-1, 3)


@few_examples
@given(
    st.lists(
        st.tuples(small_numbers, st.sampled_from([MARCH, APRIL, MAY]), small_numbers),
        min_size=12,
    )
)
def test_incremental_upsert_matches_full_deduplication(spark, records):
    df = create_local_df(spark, records, VERSION_COLUMNS)
    is_early = F.month("time") < 5
    early_df, late_df = (
        deduplicate(df.where(condition), "id", ["time"])
        for condition in (is_early, ~is_early)
    )

    latest_by_id = {row[0]: row for row in sort_rows(records) if row[0] is not None}
    expected = sort_rows(
        [*latest_by_id.values(), *(row for row in records if row[0] is None)]
    )
    assert collect_sorted_rows(deduplicate(df, "id", ["time"])) == expected
    assert collect_sorted_rows(upsert(early_df, late_df, ["id"])) == expected


def test_high_water_filter_on_empty_target_returns_rows_only_with_floor(spark):
    source_df = create_local_df(
        spark,
        [(1, datetime(1900, 1, 1), 0), (2, MARCH, 0), (3, APRIL, 0)],
        VERSION_COLUMNS,
    )
    assert collect_sorted_rows(
        filter_above_high_water_mark(source_df, source_df.where("id = 2"), "time"), "id"
    ) == [(3,)]
    assert collect_sorted_rows(
        filter_above_high_water_mark(source_df, source_df.where("false"), "time"), "id"
    ) == [(2,), (3,)]
    assert (
        collect_sorted_rows(
            filter_above_high_water_mark(
                source_df, source_df.where("false"), "time", floor=None
            ),
            "id",
        )
        == []
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(either_spark, how):
    keys = [0] * 100 + [None] * 100 + list(range(100))
    df = create_local_df(
        either_spark,
        [(key, i % 7) for i, key in enumerate(keys)],
        {"id": "bigint", "n": "int"},
    )
    lookup_df = create_local_df(
        either_spark,
        [(key, 1) for key in (None, *range(0, 200, 2))],
        {"id": "bigint", "v": "int"},
    )
    assert collect_sorted_rows(lookup(df, lookup_df, "id", how)) == collect_sorted_rows(
        df.join(lookup_df, "id", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_spreads_hot_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    df = session.range(60_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id AS payload"
    )
    joined_df = lookup(df, session.range(60_000).toDF("key"), "key")

    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("payload"))
        .collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 2 * 60_000 / 20


@pytest.mark.parametrize(
    ("row_type", "table_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_int_and_bigint_join_keys_match_despite_different_hashes(
    spark, row_type, table_type
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "700")
    df = session.range(300).selectExpr(f"{row_type}(if(id < 100, id, 7)) AS key", "id")
    lookup_df = session.range(100).selectExpr(f"{table_type}(id) AS key")
    assert lookup(df, lookup_df, "key", "inner").count() == 300


def test_uniformly_distributed_keys_are_not_salted(spark_at_scale):
    assert Salting.measure(spark_at_scale.range(10_000), ["id"]).pieces == {}
    assert Salting.measure(spark_at_scale.range(0), ["id"]).pieces == {}


def test_single_pass_skew_measurement_matches_per_key_measurement(spark_at_scale):
    df = spark_at_scale.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS a", "id AS b", "id % 2 AS c"
    )
    saltings = Salting.measure_each(df, [["a"], ["b"], ["c"]])
    assert saltings == [Salting.measure(df, [key]) for key in "abc"]
    assert [len(salting.pieces) for salting in saltings] == [1, 0, 2]


def test_unmatched_foreign_key_nulls_rest_of_join_chain(either_spark):
    def create_int_df(columns: str, *rows: tuple):
        return create_local_df(
            either_spark, rows, dict.fromkeys(columns.split(), "int")
        )

    child_df = create_int_df("child parent", (1, 10), (2, 20), (3, 30), (4, None))
    parent_df = create_int_df("parent root", (10, 100), (20, 200), (None, 100))
    root_df = create_int_df("root size", (100, 5))
    chain = [(parent_df, "parent"), (root_df, "root")]
    assert collect_sorted_rows(
        join_foreign_key_chain(child_df, chain), "child", "parent", "root", "size"
    ) == [
        (1, 10, 100, 5),
        (2, 20, None, None),
        (3, None, None, None),
        (4, None, None, None),
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_blockwise_running_aggregates_match_single_window(spark, descending):
    rng = Random(2)
    rows = [
        (key, n, rng.choice([None, -3, 1, 8]))
        for key in (1, 2)
        for n in rng.sample(range(-40, 40), 30)
    ]
    df = create_local_df(spark, rows, dict.fromkeys(("key", "n", "value"), "bigint"))

    def get_preceding_values(key: int, n: int) -> list[int]:
        return [
            v
            for k, m, v in rows
            if k == key and v is not None and (m > n if descending else m < n)
        ]

    expected = sort_rows(
        (
            *row,
            sum(get_preceding_values(*row[:2])),
            max(get_preceding_values(*row[:2]), default=None),
        )
        for row in rows
    )
    for block in (None, F.shiftright("n", 3)):
        result_df = with_running_aggregates(
            df,
            ["key"],
            "n",
            block,
            descending,
            sum=total("value"),
            max=highest("value"),
        )
        assert collect_sorted_rows(result_df) == expected


@pytest.fixture(scope="module")
def versions() -> list[tuple]:
    """Return versions at least 20 seconds apart per key, so some minutes have several and others have none."""
    rng = Random(3)
    steps = [
        (key, step) for key in (1, 2, 3) for step in sorted(rng.sample(range(30), 12))
    ]
    return [
        (key, MARCH + timedelta(seconds=20 * step), rng.choice([None, 1, 1, 2]))
        for key, step in steps
    ]


@pytest.mark.parametrize("by_minute", [False, True])
@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_returns_effective_version(
    spark_at_scale, versions, by_minute, strictly_before
):
    timestamps = [
        None,
        *(MARCH + timedelta(seconds=10 * step) for step in range(-2, 62)),
    ]
    probes = [
        (key, timestamp) for key in (1, 1, 1, 2, 4, None) for timestamp in timestamps
    ]

    def get_effective_version(key: int | None, timestamp: datetime | None) -> tuple:
        cutoff = timestamp and timestamp - timedelta(microseconds=strictly_before)
        return max(
            ((t, v) for k, t, v in versions if k == key and cutoff and t <= cutoff),
            default=(None, None),
        )

    probes_df = create_local_df(
        spark_at_scale, probes, {"id": "bigint", "moment": "timestamp_ntz"}
    )
    result_df = Timeline("id", "time", by_minute).as_of(
        probes_df,
        create_local_df(spark_at_scale, versions, VERSION_COLUMNS),
        "moment",
        "version",
        strictly_before,
    )
    expected = sort_rows((*probe, *get_effective_version(*probe)) for probe in probes)
    assert (
        collect_sorted_rows(result_df, "id", "moment", "version.time", "version.value")
        == expected
    )


@pytest.mark.parametrize("by_minute", [False, True])
def test_timeline_detects_changes_and_computes_valid_to(spark, versions, by_minute):
    timeline = Timeline("id", "time", by_minute)
    df = create_local_df(spark, versions, VERSION_COLUMNS)
    expected_changes = [
        versions[0],
        *(b for a, b in pairwise(versions) if (a[0], a[2]) != (b[0], b[2])),
    ]
    expected_intervals = [
        *((*a, b[1] if a[0] == b[0] else None) for a, b in pairwise(versions)),
        (*versions[-1], None),
    ]
    assert (
        collect_sorted_rows(timeline.changes(df, "value"), *VERSION_COLUMNS)
        == expected_changes
    )
    assert (
        collect_sorted_rows(timeline.with_valid_to(df), *VERSION_COLUMNS, "valid_to")
        == expected_intervals
    )


def test_timeline_partitions_by_minute_when_key_may_have_many_versions(spark_at_scale):
    def build_timeline(num_timestamps: int) -> Timeline:
        return Timeline.of(
            spark_at_scale.range(300_000).selectExpr(
                "1 AS key", f"id % {num_timestamps} AS time"
            ),
            "key",
            "time",
        )

    assert not build_timeline(5_000).by_minute
    assert build_timeline(300_000).by_minute


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(4).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(20, 40)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    roots_df = find_connected_components(
        create_local_df(spark, edges, {"a": "bigint", "b": "bigint"}), "a", "b"
    )
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys([*range(21, 40), 50], 20)
        | {2: 1}
    )
    assert collect_sorted_rows(roots_df) == sort_rows(expected.items())


def test_snapshot_creates_version_only_for_strictly_newer_row(spark):
    initial_df = create_local_df(
        spark, [(key, APRIL, 0) for key in (1, 2, 3, 4, None)], VERSION_COLUMNS
    )
    updates_df = create_local_df(
        spark,
        [(1, MAY, 0), (2, APRIL, 9), (3, MARCH, 9), (5, MARCH, 9)],
        VERSION_COLUMNS,
    )
    history_df = history.snapshot(
        history.snapshot(None, initial_df, "id", "time"), updates_df, "id", "time"
    )
    assert collect_sorted_rows(history_df, "id", "valid_from", "valid_to", "value") == [
        (1, APRIL, MAY, 0),
        (1, MAY, OPEN_VALID_TO, 0),
        *((key, APRIL, OPEN_VALID_TO, 0) for key in (2, 3, 4)),
        (5, MARCH, OPEN_VALID_TO, 9),
    ]
    assert collect_sorted_rows(history.get_records_as_of(history_df, MARCH)) == [
        (5, MARCH, 9)
    ]
    assert collect_sorted_rows(
        history.get_records_as_of(history_df, MAY).where("id = 1")
    ) == [(1, MAY, 0)]


def test_detects_each_type_of_invalid_history(spark):
    intervals_by_case = {
        "sound": [(MARCH, APRIL), (APRIL, MAY), (MAY, OPEN_VALID_TO)],
        "gap": [(MARCH, APRIL), (MAY, OPEN_VALID_TO)],
        "overlap": [(MARCH, MAY), (APRIL, OPEN_VALID_TO)],
        "open twice": [(MARCH, OPEN_VALID_TO), (APRIL, OPEN_VALID_TO)],
        "doubled": [(MARCH, APRIL), (MARCH, APRIL), (APRIL, OPEN_VALID_TO)],
        "all closed": [(MARCH, APRIL)],
        "backwards": [(MARCH, MAY), (MAY, APRIL), (APRIL, OPEN_VALID_TO)],
        "null end": [(MARCH, None)],
    }
    rows = [
        (name, *interval)
        for name, intervals in intervals_by_case.items()
        for interval in intervals
    ]
    history_df = create_local_df(
        spark,
        rows,
        {"name": "string", "valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"},
    )
    assert collect_sorted_rows(
        history.find_invalid_histories(history_df, "name")
    ) == sort_rows((name,) for name in intervals_by_case if name != "sound")


def test_check_failure_counts_match_violation_rows(either_spark):
    rows = [(1, 10), (1, 10), (1, 99), (2, 99), (None, 98), (None, None)]
    child_df = create_local_df(either_spark, rows, {"id": "bigint", "parent": "bigint"})
    parent_df = create_local_df(
        either_spark, [(10,), (10,), (None,)], {"parent": "bigint"}
    )
    suite = checks.combine_suites(
        checks.build_no_rows_check("unique", checks.duplicates(child_df, "id")),
        checks.not_null(child_df, {"has_id": "id", "has_parent": "parent"}),
        checks.build_relationship_checks(child_df, {"parent": parent_df}),
        checks.build_no_rows_check(
            "filled",
            checks.find_empty_tables(
                {"child": child_df, "nothing": child_df.where("id = 3")}
            ),
        ),
    )
    expected_failures = {
        "unique": 1,
        "has_id": 2,
        "has_parent": 1,
        "parent_relationship": 3,
        "filled": 1,
    }
    assert not suite.passes()
    assert suite.failures() == expected_failures
    assert {
        name: suite.violations(name).count() for name in expected_failures
    } == expected_failures
    assert collect_sorted_rows(suite.violations("filled")) == [("nothing", 0)]
