"""CLI command handlers. A command prints its report as one line of JSON and returns the exit status."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame

from staylake.analytics.activity import DailyActivity
from staylake.audits import files as file_audits
from staylake.cli.catalog import STREAM_JOBS, all_tables
from staylake.cli.reports import FILE_AUDITS, REPORTS
from staylake.feeds import BOOKINGS, FEEDS, HOSTS, LISTINGS, to_ddl
from staylake.functions.clock import utc_now
from staylake.learning import cancellations
from staylake.market import MarketplaceViews
from staylake.operators.checks import combine_suites
from staylake.operators.sizing import scratch_space
from staylake.plans import backfill as backfills
from staylake.plans import fact_upkeep, gates, quarantine, snapshots
from staylake.plans import load as loads
from staylake.plans import refresh as refreshes
from staylake.plans.change_feed import BookingChangeFeed
from staylake.plans.date_dimension import update_date_dimension
from staylake.plans.late_merge import MergedBookings
from staylake.plans.mart import patch_mart, replace_mart
from staylake.plans.names import publish_names
from staylake.plans.refresh import RunOutcome, RunOptions, RunReport
from staylake.plans.warehouse import Warehouse
from staylake.sources.landing import LandingArea
from staylake.sources.tables import Table
from staylake.streaming.job import await_all, read_inbox
from staylake.streaming.pipes import running_pipes

DONE, STOPPED, CHECKS_FAILED = 0, 1, 3
EXIT_STATUS = {
    RunOutcome.SUCCEEDED: DONE,
    RunOutcome.STOPPED: STOPPED,
    RunOutcome.CHECKS_FAILED: CHECKS_FAILED,
}

MAX_DISPLAY_ROWS = 50
FEED_BY_NAME = {feed.name: feed for feed in FEEDS}


def bootstrap(warehouse: Warehouse, landing: LandingArea, at: datetime | None) -> int:
    """Reset the raw tables and load each feed's initial extract."""
    return _report_loads(loads.bootstrap(landing, warehouse, at or utc_now()))


def run(
    warehouse: Warehouse, landing: LandingArea, at: datetime | None, **options: bool
) -> int:
    """Run the hourly job: load new files, validate them and update every table."""
    return _report_run(
        refreshes.load_and_refresh(
            landing, warehouse, at or utc_now(), RunOptions(**options)
        )
    )


def load(warehouse: Warehouse, landing: LandingArea, at: datetime | None) -> int:
    """Load new files into the raw tables without refreshing downstream tables."""
    return _report_loads(loads.load_all_feeds(landing, warehouse, at or utc_now()))


def load_extract(
    warehouse: Warehouse, feed: str, landing: LandingArea, at: datetime | None
) -> int:
    """Load all new files in a folder into one feed's raw table, regardless of file name."""
    return _report_loads(
        [loads.load_extract(landing, warehouse, FEED_BY_NAME[feed], at or utc_now())]
    )


def backlog(
    warehouse: Warehouse, landing: LandingArea, at: datetime | None, output: str | None
) -> int:
    """List the landing files as loaded, waiting or unscheduled, without reading their contents."""
    with scratch_space(warehouse.spark):
        return _output_rows(
            file_audits.backlog(
                landing, loads.loaded_files(warehouse), at or utc_now()
            ),
            output,
        )


def pipes(warehouse: Warehouse, landing: LandingArea, every: str | None) -> int:
    """Ingest files as they arrive, skipping invalid ones. Use this with `refresh` instead of `run`."""
    with running_pipes(landing, warehouse, every) as queries:
        await_all(queries)
    return DONE


def refresh(warehouse: Warehouse, **options: bool) -> int:
    """Validate the raw tables and update all downstream tables."""
    return _report_run(refreshes.refresh(warehouse, options=RunOptions(**options)))


def rebuild(warehouse: Warehouse) -> int:
    """Rebuild bronze, silver, the star schema and the mart from all raw rows. History is preserved."""
    refreshes.rebuild(warehouse)
    return _print_result({"table_rows": warehouse.sizes()})


def backfill(warehouse: Warehouse) -> int:
    """Run a resumable backfill of silver and the fact table from raw rows, one month at a time."""
    months = backfills.backfill(warehouse, warehouse.raw_tables()).orderBy("month")
    return _print_result({"months": [month.asDict() for month in months.collect()]})


def recover_fact(warehouse: Warehouse) -> int:
    """Rebuild the fact table as hourly runs over the raw rows would have produced it, and update the mart."""
    raw_tables = warehouse.raw_tables()
    with scratch_space(warehouse.spark):
        fact_upkeep.recover_fact(
            warehouse, raw_tables[BOOKINGS], raw_tables[LISTINGS], raw_tables[HOSTS]
        )
    replace_mart(warehouse)
    publish_names(warehouse)
    return _print_result({"fact_rows": warehouse.fact().count()})


def repair_orphans(warehouse: Warehouse) -> int:
    """Fill in late-arriving listings and hosts on orphaned bookings, and update the mart."""
    with scratch_space(warehouse.spark):
        repaired_count = fact_upkeep.repair_orphans(warehouse).count()
    patch_mart(warehouse)
    publish_names(warehouse)
    return _print_result({"repaired_rows": repaired_count})


def evict_keyless(warehouse: Warehouse) -> int:
    """Quarantine raw rows with a null id so that they no longer fail the source checks. Stop the pipes first."""
    return _print_result(
        {
            "evicted_rows": {
                feed.raw_name: quarantine.evict_keyless(warehouse, feed)
                for feed in FEEDS
            }
        }
    )


def screen(warehouse: Warehouse) -> int:
    """Validate new bookings against silver listings and hosts, and route them to the passed or quarantine table."""
    listings, hosts = (warehouse.silver(feed).read() for feed in (LISTINGS, HOSTS))
    quarantine.validate_and_route_bookings(
        warehouse, warehouse.raw(BOOKINGS), listings, hosts
    )
    return _report_row_counts(
        quarantine.passed_bookings(warehouse),
        quarantine.quarantined_bookings(warehouse),
    )


def change_feed(warehouse: Warehouse) -> int:
    """Publish the changes from new booking records to `booking_changes`, with before and after values."""
    feed = BookingChangeFeed(warehouse)
    feed.update(warehouse.raw(BOOKINGS), run_no=feed.changes.version() + 1)
    return _report_row_counts(feed.changes)


def merge_late(warehouse: Warehouse, deliveries: str, origin: str) -> int:
    """Upsert Parquet booking records, however late, into `merged_bookings`, keeping the latest by load timestamp."""
    bookings = warehouse.spark.read.schema(to_ddl(BOOKINGS.columns)).parquet(deliveries)
    return _print_result(
        {"bookings_offered": MergedBookings(warehouse).merge(bookings, origin)}
    )


def calendar(warehouse: Warehouse) -> int:
    """Rebuild the date dimension to span all booking dates."""
    return _report_row_counts(
        update_date_dimension(warehouse, warehouse.silver(BOOKINGS).read())
    )


def compact(warehouse: Warehouse) -> int:
    """Compact each table's recent writes and list the paths that are then safe to delete.

    Run only while no other job is writing. Nothing is deleted, since a reader may still be using those paths.
    """
    tables = all_tables(warehouse)
    for table in tables:
        table.compact()
    publish_names(warehouse)
    return _print_result(
        {"unused": [path for table in tables for path in table.unused()]}
    )


def check(warehouse: Warehouse, violations: str | None, output: str | None) -> int:
    """Run the source, fact and history checks on the stored tables."""
    suite = combine_suites(
        gates.build_source_checks(warehouse.raw_tables()),
        refreshes.build_stored_fact_checks(warehouse),
        snapshots.build_stored_history_checks(warehouse),
    )
    if violations is None:
        failures = suite.failures()
        return _print_result(
            {"checks": list(suite.finders), "failures": failures},
            CHECKS_FAILED if failures else DONE,
        )
    if violations not in suite.finders:
        raise SystemExit(
            f"There is no check {violations}. Choose from: {', '.join(suite.finders)}"
        )
    return _output_rows(suite.violations(violations), output)


def stream(
    warehouse: Warehouse, job: str, inboxes: Sequence[str], every: str | None
) -> int:
    """Maintain a table from a stream of Parquet files. Pass booking inboxes before listing inboxes."""
    job_class, input_schemas = STREAM_JOBS[job]
    if len(inboxes) != len(input_schemas):
        raise SystemExit(f"The number of inboxes for {job} is {len(input_schemas)}.")
    streams = (
        read_inbox(warehouse.spark, inbox, schema)
        for inbox, schema in zip(inboxes, input_schemas, strict=True)
    )
    job_class(warehouse).start(*streams, every=every).awaitTermination()
    return DONE


def report(warehouse: Warehouse, name: str, output: str | None) -> int:
    """Run an audit, a business report or a fitted model over the warehouse."""
    with scratch_space(warehouse.spark):
        return _output_rows(REPORTS[name](warehouse), output)


def activity(warehouse: Warehouse, output: str | None) -> int:
    """Update the daily sketches with new records and report distinct listing and booking counts per period."""
    sketches = DailyActivity(warehouse)
    sketches.update(warehouse.raw(BOOKINGS))
    return _output_rows(sketches.report(), output)


def train_cancellations(warehouse: Warehouse, model: str, cutoff: datetime) -> int:
    """Train and save a cancellation model using the bookings dated before the cutoff."""
    with scratch_space(warehouse.spark):
        training_df, _ = cancellations.split(
            cancellations.get_labelled_bookings(
                MarketplaceViews(warehouse.raw_tables())
            ),
            cutoff,
        )
        cancellations.train(training_df, model)
    return DONE


def score_cancellations(
    warehouse: Warehouse, model: str, cutoff: datetime, output: str | None
) -> int:
    """Predict the cancellation probability of bookings dated on or after the cutoff, using a saved model."""
    _, scoring_df = cancellations.split(
        cancellations.get_labelled_bookings(MarketplaceViews(warehouse.raw_tables())),
        cutoff,
    )
    return _output_rows(cancellations.score(scoring_df, model), output)


def audit_files(
    warehouse: Warehouse, name: str, landing: LandingArea, output: str | None
) -> int:
    """Audit the landing files without loading them."""
    with scratch_space(warehouse.spark):
        return _output_rows(FILE_AUDITS[name](landing), output)


def mart_as_of(warehouse: Warehouse, moment: datetime, output: str | None) -> int:
    """Reconstruct the mart as of a past timestamp from the history tables."""
    return _output_rows(snapshots.mart_as_of(warehouse, moment), output)


def sql(warehouse: Warehouse, statement: str, output: str | None) -> int:
    """Run a Spark SQL statement. Table names can be qualified (`marts.obt`) or unqualified (`obt`)."""
    publish_names(warehouse)
    for table in all_tables(warehouse):
        table.read().createOrReplaceTempView(table.name)
    return _output_rows(warehouse.spark.sql(statement), output)


def _report_run(result: RunReport) -> int:
    payload = {
        "outcome": result.outcome,
        **asdict(result),
        "loads": _serialize_results(result.loads),
    }
    return _print_result(payload, EXIT_STATUS[result.outcome])


def _report_loads(results: Sequence[loads.Load]) -> int:
    return _print_result(
        {"loads": _serialize_results(results)},
        STOPPED if any(result.bad_files for result in results) else DONE,
    )


def _report_row_counts(*tables: Table) -> int:
    return _print_result(
        {"table_rows": {table.name: table.count() for table in tables}}
    )


def _serialize_results(results: Sequence[loads.Load]) -> list[dict]:
    return [
        {**asdict(result), "status": result.status, "rows_added": result.rows_added}
        for result in results
    ]


def _print_result(payload: dict, status: int = DONE) -> int:
    print(json.dumps(payload, default=str))
    return status


def _output_rows(df: DataFrame, output: str | None) -> int:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)
    return DONE
