"""Helpers that replay an export as three runs, so incremental jobs process its rows in arrival order."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import FEEDS, LOAD_TIMESTAMP, Feed
from staylake.functions.clock import timestamp_literal
from staylake.market import MarketplaceViews
from staylake.plans.warehouse import Warehouse
from staylake.session import run_concurrently, working_folder
from staylake.sources.archive import restore
from staylake.sources.exports import ExportedTables
from staylake.sources.landing import LandingArea
from staylake.streaming.job import StreamJob, read_inbox

Job = TypeVar("Job", bound=StreamJob)

CUTOFFS = (datetime(2026, 7, 1), datetime(2026, 9, 1))


@dataclass(frozen=True)
class Run:
    """A run at `time` over rows that arrived before `until`. Rows that arrived at or after `since` are new."""

    number: int
    time: datetime
    since: datetime | None
    until: datetime | None

    def seen(self, df: DataFrame, arrived: str = LOAD_TIMESTAMP) -> DataFrame:
        """Return the rows available to this run, based on the timestamp column named by `arrived`."""
        return (
            df.where(F.col(arrived) < timestamp_literal(self.until))
            if self.until
            else df
        )

    def newly_seen(self, df: DataFrame, arrived: str = LOAD_TIMESTAMP) -> DataFrame:
        """Return the rows available to this run but not to any earlier run."""
        available_df = self.seen(df, arrived)
        return (
            available_df.where(F.col(arrived) >= timestamp_literal(self.since))
            if self.since
            else available_df
        )

    def seen_tables(
        self, raw_tables: Mapping[Feed, DataFrame]
    ) -> dict[Feed, DataFrame]:
        """Filter each raw table to the rows available to this run."""
        return {feed: self.seen(df) for feed, df in raw_tables.items()}


RUNS = (
    Run(1, CUTOFFS[0], None, CUTOFFS[0]),
    Run(2, CUTOFFS[1], CUTOFFS[0], CUTOFFS[1]),
    Run(3, datetime(2026, 9, 8), CUTOFFS[1], None),
)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared working folder without registering its tables in the catalog."""
    return Warehouse(spark, working_folder(spark, "warehouse"), catalog_prefix=None)


def load_marketplace_views(spark: SparkSession, data_dir: str) -> MarketplaceViews:
    """Build the marketplace views from the exported raw tables."""
    return MarketplaceViews(ExportedTables(spark, data_dir).raw_tables())


def get_archived_files(
    spark: SparkSession,
    data_dir: str,
    path_filter: Callable[[Column, Feed], Column],
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Return archived files matching a loader's `path_filter` for any of `feeds`; the loader reads no others."""
    matches_any_feed = reduce(
        or_, (path_filter(F.col("file_path"), feed) for feed in feeds)
    )
    return ExportedTables(spark, data_dir).landing_files().where(matches_any_feed)


def restore_all_files(files_df: DataFrame) -> LandingArea:
    """Restore all the given archived files to a new landing area."""
    return restore(files_df, working_folder(files_df.sparkSession, "landing"))


def restore_files_by_run(
    files_df: DataFrame, keep_times: bool = False
) -> Iterator[tuple[Run, LandingArea]]:
    """Create a landing area and yield it with each run after restoring that run's newly arrived files."""
    landing_dir = working_folder(files_df.sparkSession, "landing")
    for run in RUNS:
        yield run, restore(
            run.newly_seen(files_df, "landed_at"), landing_dir, keep_times
        )


def stream_by_run(
    job: Job, *source_dfs: DataFrame, arrived: str = LOAD_TIMESTAMP
) -> Job:
    """For each run, append its new rows to the inbox folders and restart the streaming job to process them."""
    inboxes = {working_folder(job.spark, "inbox"): df for df in source_dfs}
    for run in RUNS:
        writers = {
            inbox: run.newly_seen(df, arrived).write for inbox, df in inboxes.items()
        }
        run_concurrently(
            job.spark,
            [partial(writers[inbox].parquet, inbox, "append") for inbox in inboxes],
        )
        streams = [
            read_inbox(job.spark, inbox, dict(df.dtypes))
            for inbox, df in inboxes.items()
        ]
        job.drain(*streams)
    return job
