"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from staylake.feeds import FEEDS, Columns, Feed
from staylake.session import create_local_df
from staylake.sources.landing import LandingArea
from staylake.sources.tables import TableManifest, Table

TABLES = (
    "raw_hosts",
    "raw_listings",
    "raw_bookings",
    "piped_bookings",
    "landing_files",
)
SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def at(text: str) -> datetime:
    """Parse `MM-DD` and an optional time into a datetime in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def create_df(spark: SparkSession, columns: Columns, *rows: dict) -> DataFrame:
    """Create a DataFrame with the given columns. Fields missing from a row are null."""
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in rows], columns
    )


def deliveries(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    return create_df(spark, feed.columns, *rows)


def host(host_id: int | None, stamp: str, **overrides) -> dict:
    """Build a host row, by default with a placeholder name and a response rate of 90."""
    return {
        "host_id": host_id,
        "host_name": "Ann Lee",
        "response_rate": 90,
        "created_at": at(stamp),
        **overrides,
    }


def listing(listing_id: int | None, stamp: str, **overrides) -> dict:
    """Build a listing row, by default for host 1 at 150 per night."""
    return {
        "listing_id": listing_id,
        "host_id": 1,
        "price_per_night": 150,
        "created_at": at(stamp),
        **overrides,
    }


def booking(booking_id: str | None, stamp: str, **overrides) -> dict:
    """Build a booking row, by default confirmed for listing 1 with a total of 230."""
    stay = {
        "listing_id": 1,
        "booking_date": at("05-10"),
        "nights_booked": 2,
        "booking_status": "confirmed",
    }
    amounts = {"booking_amount": 100, "cleaning_fee": 20, "service_fee": 10}
    return {
        "booking_id": booking_id,
        **stay,
        **amounts,
        "created_at": at(stamp),
        **overrides,
    }


def raw_tables(spark: SparkSession, *rows: dict) -> dict[Feed, DataFrame]:
    """Build the three raw tables from a mix of `host`, `listing` and `booking` rows."""

    def infer_feed(row: dict) -> Feed:
        return next(feed for feed in reversed(FEEDS) if feed.key in row)

    return {
        feed: deliveries(spark, feed, *(row for row in rows if infer_feed(row) is feed))
        for feed in FEEDS
    }


def land_csv(landing: LandingArea, path: str, *records: str) -> None:
    """Write a CSV file with a header and the given records to the landing area."""
    land_text(landing, path, "".join(f"{line}\n" for line in ("header", *records)))


def land_text(landing: LandingArea, path: str, text: str) -> None:
    """Write a file to the landing area atomically, so that a running pipe never reads a partial file."""
    target_path = Path(landing.root, path)
    temp_path = Path(landing.root, ".upload")
    target_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(text.encode())
    temp_path.rename(target_path)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_before_publishing(table_name: str) -> Iterator[None]:
    """Inject a crash just before a write to the table is committed, and assert that the block raises it."""
    original_publish = Table.publish

    def publish_or_crash(table: Table, staged: TableManifest) -> None:
        if table.name == table_name:
            raise SimulatedCrash(f"died writing {table_name}")
        original_publish(table, staged)

    with (
        mock.patch.object(Table, "publish", publish_or_crash),
        pytest.raises((SimulatedCrash, StreamingQueryException), match="died writing"),
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last because they may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, and sort the result with `sort_rows`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL over the exported tables and return the connection, ready to fetch from."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    cursor = run_sql(data_dir, sql)
    expected_dtypes = [
        (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df.collect(), cursor.fetchall())
