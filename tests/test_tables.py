"""Tests for stored tables: atomic writes, high-water marks, upserts and compaction."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random
from threading import Barrier

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staylake.feeds import LOAD_TIMESTAMP
from staylake.functions.clock import timestamp_literal
from staylake.session import create_local_df
from staylake.sources.tables import KeyedTable, LatestRecordTable, Table
from tests.helpers import at, sort_rows, collect_sorted_rows

COLUMNS = {"id": "bigint", "value": "string", LOAD_TIMESTAMP: "timestamp_ntz"}
MARCH = at("03-08 02:30:00.000001")
APRIL = at("04-01")
MAY = at("05-01")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, COLUMNS)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "log"), COLUMNS)


@pytest.fixture
def keyed(either_spark, tmp_path) -> KeyedTable:
    """Return a keyed table, unbucketed or bucketed depending on the session, at a path that needs escaping."""
    return KeyedTable(
        either_spark,
        str(tmp_path / "Ann's 100% é" / "state"),
        COLUMNS,
        ["id"],
        max_parts=3,
    )


@pytest.fixture
def delta(keyed):
    return lambda *values: create_local_df(keyed.spark, values, COLUMNS)


def test_table_is_empty_before_first_write(table):
    assert dict(table.read().dtypes) == COLUMNS
    assert (
        table.read().collect(),
        table.count(),
        table.version(),
        table.high_water(),
    ) == ([], 0, 0, None)


def test_only_rows_strictly_above_high_water_mark_are_pending(table, rows):
    source_df = rows((1, "old", MARCH), (2, "equal", APRIL), (3, "new", MAY))
    assert table.pending(source_df).count() == 3
    table.append(rows((9, "stored", APRIL)))
    assert collect_sorted_rows(table.pending(source_df), "value") == [("new",)]


def test_incremental_read_skips_old_files(table, rows):
    table.append(rows((1, "a", MARCH)))
    old_files = set(table.read().inputFiles())
    assert table.high_water() == MARCH
    table.append(rows((2, "b", APRIL)))
    assert collect_sorted_rows(table.read_after(MARCH)) == [(2, "b", APRIL)]
    assert old_files.isdisjoint(table.read_after(MARCH).inputFiles())


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_partial_write_failure_preserves_existing_data(table, rows, write):
    table.append(rows((1, "old", MARCH)))
    failing_col = (
        F.when(F.col("id") < 99, "new")
        .otherwise(F.raise_error("task lost"))
        .alias("value")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="task lost"):
        write(
            table,
            table.spark.range(100).select(
                "id", failing_col, timestamp_literal(APRIL).alias(LOAD_TIMESTAMP)
            ),
        )
    assert (collect_sorted_rows(table.read()), table.high_water()) == (
        [(1, "old", MARCH)],
        MARCH,
    )


def test_overwriting_table_from_itself_does_not_affect_existing_readers(table, rows):
    table.append(rows((1, "a", MARCH), (2, "b", APRIL)))
    original_df = table.read()
    table.replace(original_df.where("id = 1"))
    assert (original_df.count(), table.count(), table.high_water()) == (2, 1, MARCH)


def test_labelled_write_is_idempotent(table, rows):
    labels = ("batch_1/x", "batch_1/x", "", "batch_1/x", "batch_2")
    assert [table.append(rows((1, "a", MARCH)), label) for label in labels] == [
        1,
        0,
        1,
        0,
        1,
    ]


def test_noop_writes_leave_no_new_versions_or_orphan_files(table, rows):
    table.append(rows((1, "a", MARCH)))
    table.append(rows())
    assert table.append_if(rows((2, "refused", APRIL)), lambda: False) == 1
    assert (table.version(), table.count(), table.unused()) == (1, 1, [])


def test_publish_detects_write_conflict(table, rows):
    stale_write = table.stage(rows((1, "slower", MARCH)))
    table.append(rows((2, "faster", MARCH)))
    with pytest.raises(RuntimeError, match="Another job"):
        table.publish(stale_write)
    assert collect_sorted_rows(table.read(), "value") == [("faster",)]
    assert table.unused() == [f"{table.path}/part={stale_write.parts[-1].name}"]


def test_exactly_one_concurrent_publish_succeeds(table, rows):
    barrier = Barrier(4)
    staged = table.stage(rows((1, "a", MARCH)))

    def try_publish(commit_number: int, writer: str) -> str | None:
        barrier.wait()
        try:
            Table(table.spark, table.path, COLUMNS).publish(
                staged._replace(number=commit_number, label=writer)
            )
        except RuntimeError:
            return None
        return writer

    with ThreadPoolExecutor(4) as pool:
        for commit_number in range(1, 16):
            assert list(
                filter(None, pool.map(try_publish, [commit_number] * 4, "abcd"))
            ) == [table.last_label()]


def test_appends_are_compacted_to_stay_within_max_parts(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), COLUMNS, max_parts=3)
    for key in range(5):
        table.append(rows((key, "a", MARCH + timedelta(hours=key))))
    assert (
        len(table.parts()) <= 3,
        table.count(),
        table.read_after(MARCH).count(),
    ) == (True, 5, 4)


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(TypeError, match="id bigint"):
        table.append(rows((1, "a", MARCH)).withColumn("id", F.col("id").cast("int")))


def test_upserts_and_compactions_match_reference_dict(keyed, delta):
    rng = Random(1)
    expected_by_id = {}
    null_key_rows = []
    for batch_index, size in enumerate([30, 2, 3, 1, 25, 2, 2, 4]):
        timestamp = MARCH + timedelta(hours=batch_index)
        changes = [
            (key, rng.choice([None, "a", "b"]), timestamp)
            for key in rng.sample(range(40), size)
        ]
        keyed.upsert(delta(*changes, (None, "keyless", timestamp)))
        expected_by_id |= {row[0]: row for row in changes}
        null_key_rows.append((None, "keyless", timestamp))

        assert collect_sorted_rows(keyed.read()) == sort_rows(
            [*expected_by_id.values(), *null_key_rows]
        )
        assert collect_sorted_rows(
            keyed.read_after(timestamp - timedelta(hours=1))
        ) == sort_rows([*changes, null_key_rows[-1]])
        assert keyed.version() == batch_index + 1
        assert len(keyed.parts()) <= keyed.max_parts
    assert keyed.count() == len(expected_by_id) + len(null_key_rows)


def test_compaction_skips_base_part_and_lists_only_unreferenced_parts_as_unused(
    keyed, delta
):
    keyed.upsert(delta(*((key, "bulk", MARCH) for key in range(100))))
    base_part = keyed.parts()[0]
    for value in "abc":
        keyed.upsert(delta((1, value, APRIL)))
    assert keyed.parts()[0] == base_part
    active_dirs = {Path(uri).parent.name for uri in keyed.read().inputFiles()}
    assert keyed.unused()
    assert active_dirs.isdisjoint(Path(path).name for path in keyed.unused())


def test_table_is_bucketed_after_exceeding_broadcast_threshold(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    session.conf.set("spark.staylake.buckets", "3")
    keyed = KeyedTable(session, str(tmp_path), {"id": "bigint"}, ["id"], stamp=None)
    for size, expected_buckets in ((10, 0), (20, 0), (5000, 3), (10, 3)):
        keyed.upsert(session.range(size, numPartitions=1))
        assert keyed.contents().buckets == expected_buckets
    assert (keyed.count(), keyed.version()) == (5000, 4)


def test_null_key_rows_are_spread_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    keyed = KeyedTable(session, str(tmp_path), {"id": "bigint"}, ["id"], stamp=None)
    for _ in range(2):
        keyed.upsert(
            session.range(0, 6000, numPartitions=8).selectExpr(
                "if(id % 2 = 0, id, NULL) AS id"
            )
        )
    partition_sizes = [
        count
        for _, count in keyed.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 6000


def test_read_for_returns_only_batch_keys_from_large_table(
    spark_at_scale, tmp_path, rows
):
    keyed = KeyedTable(spark_at_scale, str(tmp_path), COLUMNS, ["id"])
    keyed.upsert(rows(*((key, "old", MARCH) for key in range(1000))))
    keyed.upsert(rows((1, "new", APRIL)))
    batch_df = rows(
        (1, "x", MAY), (2, "x", MAY), (2, "y", MAY), (None, "x", MAY), (-1, "x", MAY)
    )
    assert collect_sorted_rows(keyed.read_for(batch_df)) == [
        (1, "new", APRIL),
        (2, "old", MARCH),
    ]


def test_keeps_latest_record_regardless_of_write_order(spark, tmp_path, rows):
    latest_table = LatestRecordTable(spark, str(tmp_path), COLUMNS, ["id"], max_parts=2)
    latest_table.upsert(rows((1, None, MAY), (2, "a", APRIL), (None, "keyless", MAY)))
    latest_table.upsert(rows((1, "older", MARCH), (2, "b", APRIL), (2, None, APRIL)))
    latest_table.upsert(rows((2, "a", APRIL)))
    assert collect_sorted_rows(latest_table.read()) == [(1, None, MAY), (2, "b", APRIL)]
