"""The scheduled job: load files, validate the sources, update every layer and validate the fact table."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from enum import StrEnum, auto
from functools import partial

from pyspark.sql import DataFrame

from staylake.feeds import BOOKINGS, FEEDS, HOSTS, LISTINGS, Feed
from staylake.operators.checks import CheckSuite, combine_suites
from staylake.operators.sizing import scratch_space
from staylake.operators.skew import (
    INITIAL_PARTITIONS,
    get_shuffle_partitions,
    estimate_partition_count,
)
from staylake.plans import gates, models, steps
from staylake.plans.load import Load, LoadStatus, load_all_feeds
from staylake.plans.mart import patch_mart, replace_mart
from staylake.plans.names import publish_names
from staylake.plans.warehouse import Warehouse
from staylake.session import run_concurrently, create_local_df, tuned
from staylake.sources.landing import LandingArea
from staylake.sources.layout import BUCKETS_CONFIG_KEY
from staylake.sources.tables import Table, get_combined_version

logger = logging.getLogger(__name__)

Sources = Mapping[Feed, Table | DataFrame]


class RunOutcome(StrEnum):
    """The outcome of a run. `STOPPED` means no models changed; `CHECKS_FAILED` means all were updated."""

    SUCCEEDED = auto()
    CHECKS_FAILED = auto()
    STOPPED = auto()


class Stage(StrEnum):
    """The stages of a run, in execution order."""

    LOAD = auto()
    SOURCE_CHECKS = auto()
    TABLES = auto()
    FACT_CHECKS = auto()


@dataclass(frozen=True)
class RunOptions:
    """Options for duplicate key handling and mart updates.

    A `strict` run stops if the new rows contain duplicate keys; otherwise the latest row per key is kept.
    `patch_mart` writes only changed rows instead of overwriting the mart; see `plans.mart`.
    """

    strict: bool = False
    patch_mart: bool = False


DEFAULT_RUN_OPTIONS = RunOptions()


@dataclass(frozen=True)
class RunReport:
    """The result of a run. `failures` maps each failed check to its violation count."""

    failed_stage: Stage | None = None
    failures: Mapping[str, int] = field(default_factory=dict)
    rows_written: Mapping[str, int] = field(default_factory=dict)
    loads: Sequence[Load] = ()

    @property
    def outcome(self) -> RunOutcome:
        """The run outcome, derived from the failed stage, if any."""
        if self.failed_stage is None:
            return RunOutcome.SUCCEEDED
        return (
            RunOutcome.CHECKS_FAILED
            if self.failed_stage is Stage.FACT_CHECKS
            else RunOutcome.STOPPED
        )

    def lines(self) -> list[tuple[str, str, int, int]]:
        """Return (stage, name, rows written, failures) for each load, updated table and failed check."""
        return [
            *(
                (Stage.LOAD.value, load.feed, load.rows_added, len(load.bad_files))
                for load in self.loads
            ),
            *(
                (Stage.TABLES.value, name, row_count, 0)
                for name, row_count in self.rows_written.items()
            ),
            *(
                (self.failed_stage.value, name, 0, count)
                for name, count in self.failures.items()
            ),
        ]


def load_and_refresh(
    landing: LandingArea,
    warehouse: Warehouse,
    run_time: datetime,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> RunReport:
    """Load the new files into the warehouse, `refresh` it unless a load fails, and log the run."""
    loads = load_all_feeds(landing, warehouse, run_time)
    has_failed = any(load.status is LoadStatus.FAILED for load in loads)
    report = replace(
        RunReport(Stage.LOAD) if has_failed else _refresh(warehouse, None, options),
        loads=loads,
    )
    _log_run(warehouse, run_time, report)
    publish_names(warehouse)
    return report


def refresh(
    warehouse: Warehouse,
    raw: Mapping[Feed, DataFrame] | None = None,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> RunReport:
    """Run one refresh with data quality checks. `raw` defaults to the warehouse's raw tables.

    A failed source check stops the run before any write. Failed fact checks are reported without a rollback.
    """
    report = _refresh(warehouse, raw, options)
    publish_names(warehouse)
    return report


def _refresh(
    warehouse: Warehouse, raw: Mapping[Feed, DataFrame] | None, options: RunOptions
) -> RunReport:
    sources = raw or {feed: warehouse.raw(feed) for feed in FEEDS}
    # Pin the set of new rows first, so rows appended concurrently by an ingestion pipe cannot bypass the checks.
    new_rows = {
        feed: warehouse.bronze(feed).pending(source)
        for feed, source in sources.items()
        if not warehouse.bronze(feed).has_caught_up(source)
    }
    source_checks = gates.build_source_checks(raw or warehouse.raw_tables())
    if options.strict:
        source_checks = combine_suites(
            source_checks, gates.build_new_id_uniqueness_checks(new_rows)
        )
    if failures := source_checks.failures():
        return RunReport(Stage.SOURCE_CHECKS, failures)
    rows_written = {
        table.name: 0 for table in warehouse.refreshed_tables()
    } | update_all(warehouse, new_rows, options)
    failures = _get_fact_check_failures(warehouse)
    return RunReport(Stage.FACT_CHECKS if failures else None, failures, rows_written)


def build_stored_fact_checks(warehouse: Warehouse) -> CheckSuite:
    """Build the fact checks against the stored fact and dimension tables."""
    listings = warehouse.dimension(LISTINGS)
    hosts = warehouse.dimension(HOSTS)
    return gates.build_fact_checks(
        warehouse.fact().read(), listings.read(), hosts.read()
    )


def update_all(
    warehouse: Warehouse, raw: Sources, options: RunOptions = DEFAULT_RUN_OPTIONS
) -> dict[str, int]:
    """Update all fourteen tables without running checks and return the number of rows written to each."""
    return {
        **update_bronze_layer(warehouse, raw),
        **update_silver_layer(warehouse),
        **update_gold_layer(warehouse),
        **update_mart_and_snapshots(warehouse, options),
    }


def update_bronze_layer(warehouse: Warehouse, raw: Sources) -> dict[str, int]:
    """Update the bronze tables for the feeds in `raw`."""
    jobs = {
        warehouse.bronze(feed): partial(steps.update_bronze, warehouse, feed, raw[feed])
        for feed in raw
    }
    return _write_concurrently(warehouse, jobs)


def update_silver_layer(
    warehouse: Warehouse, sources: Sources | None = None
) -> dict[str, int]:
    """Update the silver tables for the feeds in `sources`, which defaults to all three bronze tables."""
    sources = sources or {feed: warehouse.bronze(feed) for feed in FEEDS}
    jobs = {
        warehouse.silver(feed): partial(steps.update_silver, warehouse, feed, source)
        for feed, source in sources.items()
    }
    full_load_inputs = [
        source
        for feed, source in sources.items()
        if not warehouse.silver(feed).version()
    ]
    return _write_concurrently(warehouse, jobs, full_load_inputs)


def update_gold_layer(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> dict[str, int]:
    """Update the fact table and the dimensions for the given feeds."""
    jobs = {
        warehouse.dimension(feed): partial(steps.update_dimension, warehouse, feed)
        for feed in feeds
    }
    return _write_concurrently(
        warehouse, {warehouse.fact(): partial(steps.update_fact, warehouse), **jobs}
    )


def update_mart_and_snapshots(
    warehouse: Warehouse, options: RunOptions = DEFAULT_RUN_OPTIONS
) -> dict[str, int]:
    """Update the mart and snapshots, which have no downstream tables."""
    jobs = {
        warehouse.snapshot(feed): partial(steps.update_snapshot, warehouse, feed)
        for feed in FEEDS
    }
    update_mart = patch_mart if options.patch_mart else replace_mart
    return _write_concurrently(
        warehouse, {warehouse.mart(): partial(update_mart, warehouse), **jobs}
    )


def rebuild(warehouse: Warehouse, raw: Mapping[Feed, DataFrame] | None = None) -> None:
    """Fully rebuild every model from the raw data. Snapshots cannot be rebuilt and are left unchanged.

    This sets the fact table's prices and rates to current values and includes rows skipped by high-water marks.
    """

    def rebuild_silver(feed: Feed) -> int:
        bronze = warehouse.bronze(feed)
        bronze.replace(
            warehouse.raw(feed).read() if raw is None else steps.to_bronze(raw[feed])
        )
        rows = models.silver(feed, bronze.read())
        return warehouse.silver(feed).replace(
            rows, dealt=get_shuffle_partitions(warehouse.spark)
        )

    def rebuild_dimension(feed: Feed) -> int:
        silver = warehouse.silver(feed)
        return warehouse.dimension(feed).replace(
            models.dimension(feed, silver.read()), dealt=silver.contents().buckets
        )

    def rebuild_fact() -> int:
        return warehouse.fact().replace(
            steps.fact_rows(warehouse, warehouse.silver(BOOKINGS).read())
        )

    silver_jobs = {
        warehouse.silver(feed): partial(rebuild_silver, feed) for feed in FEEDS
    }
    _write_concurrently(
        warehouse,
        silver_jobs,
        map(warehouse.raw, FEEDS) if raw is None else raw.values(),
    )
    dimension_jobs = {
        warehouse.dimension(feed): partial(rebuild_dimension, feed) for feed in FEEDS
    }
    _write_concurrently(warehouse, {warehouse.fact(): rebuild_fact, **dimension_jobs})
    _write_concurrently(warehouse, {warehouse.mart(): partial(replace_mart, warehouse)})
    publish_names(warehouse)


def _get_fact_check_failures(warehouse: Warehouse) -> dict[str, int]:
    """Return violation counts for failed fact checks, reusing stored results if no input table has changed."""
    results = warehouse.fact_check_results()
    input_version = get_combined_version(
        [warehouse.fact(), warehouse.dimension(LISTINGS), warehouse.dimension(HOSTS)]
    )
    if results.last_label() != input_version:
        results.replace(build_stored_fact_checks(warehouse).report(), input_version)
    return {
        row.check_name: row.failures
        for row in results.read().collect()
        if not row.passed
    }


def _log_run(warehouse: Warehouse, run_time: datetime, report: RunReport) -> None:
    """Append the report to the run log, unless it is a retry of the last run with the same result."""
    outcome = report.outcome.value
    failed_stage = report.failed_stage and report.failed_stage.value
    level = logging.WARNING if failed_stage else logging.INFO
    logger.log(
        level, "Run of %s: %s, failed stage: %s", run_time, outcome, failed_stage
    )
    log = warehouse.run_log()
    rows = [(run_time, outcome, failed_stage, *line) for line in report.lines()]
    log.append(
        create_local_df(warehouse.spark, rows, log.columns).coalesce(1),
        f"{run_time.isoformat()}-{failed_stage}",
    )


def _get_partition_settings(
    warehouse: Warehouse, full_load_inputs: Iterable[Table | DataFrame]
) -> dict[str, str]:
    """Return higher bucket and shuffle partition counts if the session's settings would cause sorts to spill.

    The count is estimated from the inputs to full silver loads. Downstream steps inherit it from silver.
    """
    estimates = [
        estimate_partition_count(source.read() if isinstance(source, Table) else source)
        for source in full_load_inputs
    ]
    partitions = max(
        *estimates, *(warehouse.silver(feed).contents().buckets for feed in FEEDS)
    )
    config_keys = (INITIAL_PARTITIONS, BUCKETS_CONFIG_KEY)
    is_configured = any(warehouse.spark.conf.get(key, None) for key in config_keys)
    return (
        {}
        if is_configured or partitions <= get_shuffle_partitions(warehouse.spark)
        else dict.fromkeys(config_keys, str(partitions))
    )


def _write_concurrently(
    warehouse: Warehouse,
    jobs: Mapping[Table, Callable[[], int]],
    full_load_inputs: Iterable[Table | DataFrame] = (),
) -> dict[str, int]:
    with tuned(
        warehouse.spark, _get_partition_settings(warehouse, full_load_inputs)
    ), scratch_space(warehouse.spark):
        row_counts = run_concurrently(warehouse.spark, jobs.values())
    return {
        table.name: row_count for table, row_count in zip(jobs, row_counts, strict=True)
    }
