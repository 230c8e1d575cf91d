"""Table locations and schemas of the warehouse. All state is persisted in storage."""

from dataclasses import dataclass, field
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import FEEDS, SOURCE_FILE, LOAD_TIMESTAMP, Columns, Feed
from staylake.functions.clock import day_of
from staylake.operators.history import HISTORY_COLUMNS
from staylake.plans import models
from staylake.session import run_concurrently
from staylake.sources.tables import TableManifest, KeyedTable, Table

T = TypeVar("T", bound=Table)

DEFAULT_LAYER = "staging"
MART_PARTITION = "booking_month"

FILE_LIST_COLUMNS = {SOURCE_FILE: "string", LOAD_TIMESTAMP: "timestamp_ntz"}
CHECK_COLUMNS = {"check_name": "string", "failures": "bigint", "passed": "boolean"}
RUN_LOG_COLUMNS = {
    "run_time": "timestamp_ntz",
    "outcome": "string",
    "failed_stage": "string",
    "stage": "string",
    "name": "string",
    "rows_written": "bigint",
    "failures": "bigint",
}


def get_raw_columns(feed: Feed) -> Columns:
    """Return the raw and bronze schema: the feed's columns plus the source file."""
    return {**feed.columns, SOURCE_FILE: "string"}


class MartTable(KeyedTable):
    """A keyed table where every write includes all null-key rows, since they cannot be upserted individually."""

    def _read(self, manifest: TableManifest) -> DataFrame:
        df = super()._read(manifest)
        if not any(part.keyless for part in manifest.parts[:-1]):
            return df
        latest_part_df = super()._read(manifest._replace(parts=manifest.parts[-1:]))
        return df.where(~self._is_keyless()).unionByName(
            latest_part_df.where(self._is_keyless())
        )


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`, one directory per layer: staging, bronze, silver, gold, marts and snapshots.

    A refresh also registers them in the Spark catalog, in one database per layer prefixed with `catalog_prefix`.
    Use a distinct prefix for each warehouse that shares a catalog, or None to skip registration.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = ""
    _opened: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str, layer: str | None = None) -> str:
        """Return a table's directory in the given layer, falling back to the default layer."""
        return f"{self.root}/{(layer or DEFAULT_LAYER).strip()}/{name}"

    def raw(self, feed: Feed) -> Table:
        """Return the raw table: every loaded record with its load timestamp and source file."""
        return self._open(Table, self.path(feed.raw_name), get_raw_columns(feed))

    def raw_tables(self) -> dict[Feed, DataFrame]:
        """Read all records loaded so far, keyed by feed."""
        return {feed: self.raw(feed).read() for feed in FEEDS}

    def loaded_files(self, feed: Feed) -> Table:
        """Return the timestamped log of files ingested by the scheduled load."""
        return self._open(
            Table, self.path(f"loaded_{feed.name}_files"), FILE_LIST_COLUMNS
        )

    def skipped_files(self, feed: Feed) -> Table:
        """Return the timestamped log of files the pipe skipped because of invalid values."""
        return self._open(
            Table, self.path(f"skipped_{feed.name}_files"), FILE_LIST_COLUMNS
        )

    def keyless(self, feed: Feed) -> Table:
        """Return the quarantine table for null-key records removed from the raw table."""
        return self._open(
            Table, self.path(f"keyless_{feed.raw_name}"), get_raw_columns(feed)
        )

    def run_log(self) -> Table:
        """Return the log of scheduled run outcomes, with one row per load, updated table and failed check."""
        return self._open(
            Table, self.path("run_log"), RUN_LOG_COLUMNS, stamp="run_time"
        )

    def bronze(self, feed: Feed) -> Table:
        """Return the bronze table: unmodified raw records ingested by a refresh."""
        return self._open(
            Table, self.path(f"bronze_{feed.name}", "bronze"), get_raw_columns(feed)
        )

    def silver(self, feed: Feed) -> KeyedTable:
        """Return the silver table: the latest record per key, with its derived column."""
        path = self.path(f"silver_{feed.name}", "silver")
        return self._open(KeyedTable, path, models.SILVER_COLUMNS[feed], [feed.key])

    def dimension(self, feed: Feed) -> KeyedTable:
        """Return the star schema dimension table: the descriptive attributes for each key."""
        path = self.path(f"dim_{feed.name}", "gold")
        timestamp_col = models.DIMENSION_TIMESTAMP_COLUMNS[feed]
        return self._open(
            KeyedTable,
            path,
            models.DIMENSION_COLUMNS[feed],
            [feed.key],
            stamp=timestamp_col,
        )

    def fact(self) -> KeyedTable:
        """Return the fact table: each booking's measures as of its last merge."""
        return self._open(
            KeyedTable, self.path("fact", "gold"), models.FACT_COLUMNS, ["booking_id"]
        )

    def fact_check_results(self) -> Table:
        """Return the table of the latest data quality check results for the fact and dimension tables."""
        return self._open(
            Table, self.path("fact_check_results", "gold"), CHECK_COLUMNS, stamp=None
        )

    def mart(self) -> MartTable:
        """Return the "one big table" (OBT): the fact table joined to its dimensions.

        Parquet statistics are not used for `timestamp_ntz` columns, so the table is partitioned by month to allow
        partition pruning on booking date ranges.
        """
        return self._open(
            MartTable,
            self.path("obt", "marts"),
            {**models.MART_COLUMNS, MART_PARTITION: "date"},
            ["booking_id"],
            stamp="booking_created_at",
            partition_by=[MART_PARTITION],
            sort_by=["booking_date"],
        )

    def snapshot(self, feed: Feed) -> KeyedTable:
        """Return the SCD Type 2 history of silver. Each key has at most one version per run, all in one bucket."""
        path = self.path(f"{feed.name}_snapshot", "snapshots")
        columns = {**models.SILVER_COLUMNS[feed], **HISTORY_COLUMNS}
        return self._open(
            KeyedTable, path, columns, [feed.key, "valid_from"], bucket_by=[feed.key]
        )

    def feed_tables(self, feed: Feed) -> list[Table]:
        """Return the four tables that a refresh derives from this feed alone."""
        return [
            self.bronze(feed),
            self.silver(feed),
            self.dimension(feed),
            self.snapshot(feed),
        ]

    def refreshed_tables(self) -> list[Table]:
        """Return the fourteen tables that a refresh writes."""
        return [
            *(table for feed in FEEDS for table in self.feed_tables(feed)),
            self.fact(),
            self.mart(),
        ]

    def sizes(self) -> dict[str, int]:
        """Return the row count of each refreshed table, or 0 if it has not been built."""
        tables = self.refreshed_tables()
        counts = run_concurrently(self.spark, [table.count for table in tables])
        return {table.name: count for table, count in zip(tables, counts, strict=True)}

    def tables(self) -> list[Table]:
        """Return all staging, log and refreshed tables."""
        staging_getters = (
            self.raw,
            self.loaded_files,
            self.skipped_files,
            self.keyless,
        )
        logs = [self.run_log(), self.fact_check_results()]
        return [
            *(getter(feed) for getter in staging_getters for feed in FEEDS),
            *logs,
            *self.refreshed_tables(),
        ]

    def read_mart(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the mart, optionally filtered to an inclusive booking date range with partition pruning."""
        df = self.mart().read()
        month = F.col(MART_PARTITION)
        day = day_of("booking_date")
        if first_day:
            df = df.where((month >= first_day.replace(day=1)) & (day >= first_day))
        if last_day:
            df = df.where((month <= last_day) & (day <= last_day))
        return df.drop(MART_PARTITION)

    def _open(self, table_cls: type[T], path: str, *args, **kwargs) -> T:
        """Return one cached instance per table, so its directory is listed once rather than at every step."""
        return self._opened.setdefault(
            path, table_cls(self.spark, path, *args, **kwargs)
        )
