"""Queries that ingest the archived landing files through batch loads and streaming pipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.audits.files import backlog
from staylake.feeds import BOOKINGS, FEEDS, HOSTS, LISTINGS, SOURCE_FILE, Feed
from staylake.operators.merge import union_with_label
from staylake.operators.sizing import materialize_if_large
from staylake.plans import load
from staylake.plans.load import LoadStatus
from staylake.plans.warehouse import Warehouse
from staylake.queries.replay import (
    RUNS,
    get_archived_files,
    restore_all_files,
    restore_files_by_run,
    create_scratch_warehouse,
)
from staylake.queries.sql_views import FILE_VIEWS, per_feed
from staylake.session import create_local_df
from staylake.sources.exports import ExportedTables
from staylake.sources.landing import is_first_extract, is_piped, is_scheduled
from staylake.streaming.job import await_all
from staylake.streaming.pipes import Pipe, running_pipes

LOAD_COLUMNS = {
    "feed": "string",
    "status": "string",
    **dict.fromkeys(
        ("files_taken", "records_read", "bad_files", "rows_added", "table_rows"),
        "bigint",
    ),
}


def _replay_scheduled_loads(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    for run, landing in restore_files_by_run(
        get_archived_files(spark, data_dir, is_scheduled, [feed])
    ):
        load.load_new_files(landing, warehouse, feed, run.time)
    return warehouse.raw(feed).read()


def load_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw hosts and their source files after three scheduled loads."""
    return _replay_scheduled_loads(spark, data_dir, HOSTS)


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings and their source files after three scheduled loads."""
    return _replay_scheduled_loads(spark, data_dir, LISTINGS)


def load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bookings and their source files after three scheduled loads."""
    return _replay_scheduled_loads(spark, data_dir, BOOKINGS)


LOAD_HOSTS_SQL = f"WITH {FILE_VIEWS} FROM loaded_hosts"
LOAD_LISTINGS_SQL = f"WITH {FILE_VIEWS} FROM loaded_listings"
LOAD_BOOKINGS_SQL = f"WITH {FILE_VIEWS} FROM loaded_bookings"


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's state after three scheduled loads: loaded, waiting or unscheduled."""
    warehouse = create_scratch_warehouse(spark)
    for run, landing in restore_files_by_run(
        ExportedTables(spark, data_dir).landing_files(), keep_times=True
    ):
        load.load_all_feeds(landing, warehouse, run.time)
    return backlog(landing, load.loaded_files(warehouse), run.time)


_SCHEDULED_FILES = per_feed("""
    SELECT file_path, '<feed>' AS feed, if(run_no < (FROM first_failure_<feed>), run_time, NULL) AS loaded_at
    FROM files_<feed> JOIN runs USING (run_no) WHERE is_scheduled""")

LANDING_BACKLOG_SQL = f"""WITH {FILE_VIEWS}
    SELECT file_path, strlen(csv_text) AS size_bytes, date_trunc('second', landed_at) AS modified_at, feed,
           CASE WHEN feed IS NULL THEN 'unscheduled' WHEN loaded_at IS NULL THEN 'waiting' ELSE 'loaded' END AS state,
           loaded_at,
           if(state = 'waiting', greatest(date_diff('second', modified_at, TIMESTAMP '2026-09-08'), 0), NULL)
               AS waiting_seconds
    FROM landing_files LEFT JOIN ({_SCHEDULED_FILES}) USING (file_path)"""


def _summarize_loads(
    warehouse: Warehouse, load_results: list[load.Load]
) -> list[tuple]:
    """Convert the three feeds' load results to rows matching the `LOAD_COLUMNS` schema."""
    row_counts = [warehouse.raw(feed).count() for feed in FEEDS]
    return [
        (
            res.feed,
            res.status.value,
            res.files_taken,
            res.records_read,
            len(res.bad_files),
            res.rows_added,
            row_count,
        )
        for res, row_count in zip(load_results, row_counts, strict=True)
    ]


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, file counts and row counts per feed for each of three scheduled loads."""
    warehouse = create_scratch_warehouse(spark)
    rows = []
    for run, landing in restore_files_by_run(
        get_archived_files(spark, data_dir, is_scheduled)
    ):
        load_results = load.load_all_feeds(landing, warehouse, run.time)
        rows += [
            (run.number, *row) for row in _summarize_loads(warehouse, load_results)
        ]
    return create_local_df(spark, rows, {"load_no": "int", **LOAD_COLUMNS})


LOAD_HISTORY_SQL = f"WITH {FILE_VIEWS} " + per_feed("""
    SELECT *, if(status = 'loaded', records_read, 0) AS rows_added,
           (sum(if(status = 'loaded', records_read, 0)) OVER (ORDER BY load_no))::BIGINT AS table_rows
    FROM (SELECT r.run_no AS load_no, '<feed>' AS feed,
                 CASE WHEN count(f.file_path) = 0 THEN 'no_files'
                      WHEN bool_or(has_bad_value) THEN 'failed' ELSE 'loaded' END AS status,
                 count(DISTINCT f.file_path) AS files_taken, count(record_no) AS records_read,
                 count(DISTINCT f.file_path) FILTER (has_bad_value) AS bad_files
          FROM (SELECT run_no, least(run_no, (FROM first_failure_<feed>)) AS since FROM runs) r
          LEFT JOIN files_<feed> f ON f.is_scheduled AND f.run_no BETWEEN r.since AND r.run_no
          LEFT JOIN parsed_<feed> p ON p.file_path = f.file_path
          GROUP BY r.run_no)""")


def loaded_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file ingested by three scheduled loads, with its load timestamp."""
    warehouse = create_scratch_warehouse(spark)
    for run, landing in restore_files_by_run(
        get_archived_files(spark, data_dir, is_scheduled)
    ):
        load.load_all_feeds(landing, warehouse, run.time)
    return union_with_label(
        "feed", {feed.name: warehouse.loaded_files(feed).read() for feed in FEEDS}
    )


LOADED_FILE_LEDGER_SQL = f"WITH {FILE_VIEWS} " + per_feed(
    """
    SELECT '<feed>' AS feed, file_path AS source_file, run_time AS created_at
    FROM files_<feed> JOIN runs USING (run_no) WHERE is_scheduled AND run_no < (FROM first_failure_<feed>)"""
)


def all_or_nothing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all scheduled files in one batch. A single invalid value leaves that feed's table empty."""
    warehouse = create_scratch_warehouse(spark)
    landing = restore_all_files(get_archived_files(spark, data_dir, is_scheduled))
    load_results = load.load_all_feeds(landing, warehouse, RUNS[-1].time)
    return create_local_df(
        spark, _summarize_loads(warehouse, load_results), LOAD_COLUMNS
    )


ALL_OR_NOTHING_LOAD_SQL = f"WITH {FILE_VIEWS} " + per_feed(
    """
    SELECT '<feed>' AS feed,
           CASE WHEN count(*) = 0 THEN 'no_files' WHEN bool_or(has_bad_value) THEN 'failed' ELSE 'loaded' END
               AS status,
           count(DISTINCT file_path) AS files_taken, count(record_no) AS records_read,
           count(DISTINCT file_path) FILTER (has_bad_value) AS bad_files,
           if(bad_files = 0, records_read, 0) AS rows_added, rows_added AS table_rows
    FROM files_<feed> f LEFT JOIN parsed_<feed> USING (file_path) WHERE f.is_scheduled"""
)


def bootstrap_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw tables, load each feed's initial extract, and summarize the stored data."""
    warehouse = create_scratch_warehouse(spark)
    landing = restore_all_files(get_archived_files(spark, data_dir, is_first_extract))
    summaries = {}
    for feed, result in zip(
        FEEDS, load.bootstrap(landing, warehouse, RUNS[0].time), strict=True
    ):
        raw_df = warehouse.raw(feed).read()
        summaries[feed.name] = raw_df.agg(
            F.lit(
                "missing"
                if result.status is LoadStatus.NO_FILES
                else result.status.value
            ).alias("status"),
            F.count("*").alias("row_count"),
            F.count_distinct(feed.key).alias("id_count"),
            sum(F.count_if(F.isnull(column)) for column in feed.fields).alias(
                "null_values"
            ),
        )
    return union_with_label("feed", summaries)


BOOTSTRAP_LOAD_SQL = f"WITH {FILE_VIEWS} " + " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed,
           CASE WHEN count(*) = 0 THEN 'missing' WHEN bool_or(has_bad_value) THEN 'failed' ELSE 'loaded' END
               AS status,
           if(status = 'loaded', count(record_no), 0) AS row_count,
           if(status = 'loaded', count(DISTINCT {feed.key}), 0) AS id_count,
           if(status = 'loaded', {" + ".join(f"count(record_no) - count({column})" for column in feed.fields)}, 0)
               AS null_values
    FROM landing_files LEFT JOIN parsed_{feed.name} USING (file_path)
    WHERE file_path = '{feed.name}/{feed.name}.csv'""" for feed in FEEDS)


def first_booking_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bookings after loading only the initial extract, identified by its file name."""
    warehouse = create_scratch_warehouse(spark)
    landing = restore_all_files(
        get_archived_files(spark, data_dir, is_scheduled, [BOOKINGS])
    )
    load.bootstrap_feed(landing, warehouse, BOOKINGS, RUNS[0].time)
    return warehouse.raw(BOOKINGS).read()


FIRST_BOOKING_EXTRACT_SQL = f"""WITH {FILE_VIEWS}
    SELECT * REPLACE (TIMESTAMP '2026-07-01' AS created_at) FROM piped_bookings_rows
    WHERE source_file = 'bookings/bookings.csv'"""


def _replay_stream_ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    files_df = get_archived_files(spark, data_dir, is_piped, [feed])
    arrival_times_df = materialize_if_large(files_df.select("file_path", "landed_at"))
    for _, landing in restore_files_by_run(files_df):
        Pipe(landing, warehouse, feed, arrival_times_df).drain()
    return warehouse.raw(feed).read()


def stream_ingest_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hosts into the raw table with their file arrival times, restarting the pipe for each run."""
    return _replay_stream_ingest(spark, data_dir, HOSTS)


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listings into the raw table with their file arrival times, restarting the pipe for each run."""
    return _replay_stream_ingest(spark, data_dir, LISTINGS)


def stream_ingest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bookings into the raw table with their file arrival times, restarting the pipe for each run."""
    return _replay_stream_ingest(spark, data_dir, BOOKINGS)


STREAM_INGEST_HOSTS_SQL = f"WITH {FILE_VIEWS} FROM piped_hosts_rows"
STREAM_INGEST_LISTINGS_SQL = f"WITH {FILE_VIEWS} FROM piped_listings_rows"
STREAM_INGEST_BOOKINGS_SQL = f"WITH {FILE_VIEWS} FROM piped_bookings_rows"


def pipe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three pipes on one landing area and report which loaded or skipped each file that has records."""
    warehouse = create_scratch_warehouse(spark)
    landing = restore_all_files(ExportedTables(spark, data_dir).landing_files())
    with running_pipes(landing, warehouse, every=None) as pipes:
        await_all(pipes)

    def get_file_statuses(feed: Feed) -> DataFrame:
        loaded_df = (
            warehouse.raw(feed)
            .read()
            .groupBy(SOURCE_FILE)
            .agg(F.count("*").alias("rows_added"))
        )
        skipped_df = (
            warehouse.skipped_files(feed)
            .read()
            .select(SOURCE_FILE, F.lit(0).alias("rows_added"))
        )
        return union_with_label("status", {"loaded": loaded_df, "skipped": skipped_df})

    return union_with_label(
        "feed", {feed.name: get_file_statuses(feed) for feed in FEEDS}
    )


PIPE_LEDGER_SQL = f"WITH {FILE_VIEWS} " + per_feed("""
    SELECT '<feed>' AS feed, if(bool_or(has_bad_value), 'skipped', 'loaded') AS status,
           file_path AS source_file, if(status = 'loaded', count(*), 0) AS rows_added
    FROM parsed_<feed> WHERE is_piped GROUP BY file_path""")
