"""Atomic batch loads from the landing area into the raw tables. Each file is ingested exactly once."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from staylake.feeds import FEEDS, SOURCE_FILE, LOAD_TIMESTAMP, Feed
from staylake.functions.clock import timestamp_literal
from staylake.operators.merge import union_with_label
from staylake.operators.sizing import materialize, scratch_space
from staylake.plans.warehouse import Warehouse
from staylake.session import run_concurrently, create_empty_df, tuned
from staylake.sources.csv import BAD_VALUE
from staylake.sources.landing import LandingArea, is_first_extract
from staylake.sources.tables import Table

logger = logging.getLogger(__name__)


class LoadStatus(StrEnum):
    """The final status of a load. Files with no records count as loaded."""

    LOADED = auto()
    FAILED = auto()
    NO_FILES = auto()


@dataclass(frozen=True)
class Load:
    """The result of loading one feed. `bad_files` lists files with a value that does not match its column type."""

    feed: str
    files_taken: int = 0
    records_read: int = 0
    bad_files: tuple[str, ...] = ()

    @property
    def status(self) -> LoadStatus:
        """The load status. A single invalid file fails the entire load."""
        if not self.files_taken:
            return LoadStatus.NO_FILES
        return LoadStatus.FAILED if self.bad_files else LoadStatus.LOADED

    @property
    def rows_added(self) -> int:
        """The number of rows appended: all records read, or zero if the load failed."""
        return 0 if self.bad_files else self.records_read


def with_load_timestamp(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp to every row. Any `created_at` value in the source files is ignored."""
    return df.withColumn(LOAD_TIMESTAMP, timestamp_literal(loaded_at))


def collect_invalid_files() -> Column:
    """Return an aggregate over parsed records that collects the sorted names of files with type errors."""
    return F.sort_array(
        F.collect_set(F.when(F.col(BAD_VALUE), F.col(SOURCE_FILE)))
    ).alias("bad_files")


def load_new_files(
    landing: LandingArea, warehouse: Warehouse, feed: Feed, loaded_at: datetime
) -> Load:
    """Append the feed's unprocessed files to its raw table.

    One invalid value fails the load: nothing is appended, and the next load retries the same files. Retrying a
    committed load, e.g. after a crash later in the run, is a no-op and leaves newer files for the next load.
    """
    return _load_new_files(
        landing, warehouse, feed, partial(landing.scheduled_files, feed), loaded_at
    )


def load_extract(
    extract: LandingArea, warehouse: Warehouse, feed: Feed, loaded_at: datetime
) -> Load:
    """Load files like `load_new_files`, but treat every file in the folder as part of the feed, regardless of name.

    This ingests an external system's export as is, using the CSV dialect configured on `extract`.
    """
    return _load_new_files(extract, warehouse, feed, extract.files, loaded_at)


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the `feed`, `source_file` and load timestamp of every loaded file, without writing anything."""

    def get_feed_files(feed: Feed) -> DataFrame:
        raw = warehouse.raw(feed)
        ledger = warehouse.loaded_files(feed)
        return (
            ledger.read().union(_find_unrecorded_files(raw, ledger))
            if raw.is_ahead_of(ledger)
            else ledger.read()
        )

    return union_with_label("feed", {feed.name: get_feed_files(feed) for feed in FEEDS})


def load_all_feeds(
    landing: LandingArea, warehouse: Warehouse, loaded_at: datetime
) -> list[Load]:
    """Load all three feeds concurrently. Each succeeds or fails independently."""
    loads = (
        partial(load_new_files, landing, warehouse, feed, loaded_at) for feed in FEEDS
    )
    with tuned(warehouse.spark):
        return run_concurrently(warehouse.spark, loads)


def bootstrap_feed(
    landing: LandingArea, warehouse: Warehouse, feed: Feed, loaded_at: datetime
) -> Load:
    """Truncate the feed's raw table and file ledger, then load its initial extract."""
    with scratch_space(warehouse.spark):
        # List files first so an incorrect landing path is detected before any table is truncated.
        extract_files = landing.files(feed.name).where(
            is_first_extract(F.col(SOURCE_FILE), feed)
        )
        for table in (warehouse.raw(feed), warehouse.loaded_files(feed)):
            table.replace(create_empty_df(warehouse.spark, table.columns))
        return _load_files(landing, warehouse, feed, extract_files, loaded_at)


def bootstrap(
    landing: LandingArea, warehouse: Warehouse, loaded_at: datetime
) -> list[Load]:
    """Initialize the three raw tables. Each feed succeeds or fails independently."""
    loads = (
        partial(bootstrap_feed, landing, warehouse, feed, loaded_at) for feed in FEEDS
    )
    return run_concurrently(warehouse.spark, loads)


def _load_new_files(
    landing: LandingArea,
    warehouse: Warehouse,
    feed: Feed,
    list_files: Callable[[], DataFrame],
    loaded_at: datetime,
) -> Load:
    ledger = _recover_ledger(warehouse, feed)
    last_loaded_at = ledger.high_water() or datetime.min
    if loaded_at == last_loaded_at:
        return Load(feed.name)
    with scratch_space(warehouse.spark):
        new_files = list_files().join(ledger.read(), SOURCE_FILE, "left_anti")
        if loaded_at < last_loaded_at and not new_files.isEmpty():
            raise ValueError(
                f"{feed.raw_name} was loaded at {last_loaded_at}, so no refresh would pick these up."
            )
        return _load_files(landing, warehouse, feed, new_files, loaded_at)


def _load_files(
    landing: LandingArea,
    warehouse: Warehouse,
    feed: Feed,
    files: DataFrame,
    loaded_at: datetime,
) -> Load:
    files = materialize(files)
    if not (file_count := files.count()):
        return Load(feed.name)
    raw = warehouse.raw(feed)
    ledger = warehouse.loaded_files(feed)

    observation = Observation()
    with scratch_space(warehouse.spark):
        records = with_load_timestamp(landing.read(feed, files), loaded_at).observe(
            observation, collect_invalid_files()
        )
        records_read = raw.append_if(records, lambda: not observation.get["bad_files"])
    load = Load(
        feed.name, file_count, records_read, tuple(observation.get["bad_files"])
    )
    if load.status is LoadStatus.LOADED:
        ledger.append(with_load_timestamp(files, loaded_at))
    else:
        logger.warning(
            "Nothing was loaded into %s; bad values in: %s",
            raw.name,
            ", ".join(load.bad_files),
        )
    return load


def _recover_ledger(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the file ledger, backfilling it from the raw table if a load crashed between the two writes."""
    raw = warehouse.raw(feed)
    ledger = warehouse.loaded_files(feed)
    if raw.is_ahead_of(ledger):
        ledger.append(_find_unrecorded_files(raw, ledger))
    return ledger


def _find_unrecorded_files(raw: Table, ledger: Table) -> DataFrame:
    return ledger.pending(raw).select(*ledger.columns).distinct()
