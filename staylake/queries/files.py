"""Read and audit the archived landing zone without loading it into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.audits import files
from staylake.feeds import BOOKINGS, FEEDS, HOSTS, LISTINGS, SOURCE_FILE, Feed
from staylake.operators.merge import union_with_label
from staylake.plans.load import with_load_timestamp
from staylake.queries.replay import RUNS, get_archived_files, restore_all_files
from staylake.queries.sql_views import FILE_VIEWS, per_feed
from staylake.sources.archive import Archive
from staylake.sources.csv import NULL_TOKENS, replace_null_tokens
from staylake.sources.exports import ExportedTables
from staylake.sources.landing import is_piped


def _load_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(ExportedTables(spark, data_dir).landing_files())


def stage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its size, its checksum and the earlier file it duplicates, if any."""
    return files.manifest(_load_archive(spark, data_dir))


STAGE_MANIFEST_SQL = """
    SELECT file_path, landed_at, strlen(csv_text) AS size_bytes, md5(csv_text) AS md5,
           CASE WHEN csv_text <> '' THEN nullif(first(file_path) OVER same_text, file_path) END AS copy_of
    FROM landing_files WINDOW same_text AS (PARTITION BY csv_text ORDER BY landed_at, file_path)"""


def file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are routed to the scheduled load, to the pipes, or to neither."""
    return files.routing(_load_archive(spark, data_dir))


FILE_ROUTING_SQL = f"""WITH {FILE_VIEWS}
    SELECT file_path, max(feed) FILTER (is_scheduled) AS scheduled_feed,
           string_agg(feed, ',' ORDER BY feed) FILTER (is_piped) AS pipe_feeds,
           CASE WHEN bool_or(is_scheduled) THEN 'both' WHEN bool_or(is_piped) THEN 'pipe_only' ELSE 'none' END
               AS route
    FROM ({per_feed("SELECT '<feed>' AS feed, * FROM files_<feed>")}) GROUP BY file_path"""


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every value that would fail a load, by file, record and column."""
    return files.bad_values(_load_archive(spark, data_dir))


LOAD_ERROR_REPORT_SQL = f"WITH {FILE_VIEWS} " + per_feed(
    """
    SELECT file_path, '<feed>' AS feed, record_no, bad[1] AS column_name, bad[2] AS raw_value
    FROM (SELECT file_path, record_no, unnest(bad_values) AS bad FROM parsed_<feed> WHERE is_piped)"""
)


def csv_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and count null tokens and records with missing or extra fields, per file and feed."""
    return files.shapes(_load_archive(spark, data_dir))


CSV_SHAPE_AUDIT_SQL = f"WITH {FILE_VIEWS} " + " UNION ALL ".join(
    f"""
    SELECT file_path, '{feed.name}' AS feed,
           count(*) FILTER (record_no = 0 AND fields = {list(feed.columns)}) > 0 AS header_ok,
           count(*) FILTER (record_no > 0) AS record_count,
           count(*) FILTER (record_no > 0 AND len(fields) < {len(feed.columns)}) AS short_records,
           count(*) FILTER (record_no > 0 AND len(fields) > {len(feed.columns)}) AS long_records,
           sum(if(record_no > 0, len([1 FOR text IN present[:{len(feed.fields)}] IF text IS NULL]), 0))::BIGINT
               AS null_tokens
    FROM files_{feed.name} LEFT JOIN records USING (file_path) WHERE is_piped GROUP BY file_path"""
    for feed in FEEDS
)


def _read_text_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing = restore_all_files(get_archived_files(spark, data_dir, is_piped, [feed]))
    return landing.read_text(feed, landing.files())


def _read_typed_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing = restore_all_files(get_archived_files(spark, data_dir, is_piped, [feed]))
    return landing.read(feed, landing.files())


def _text_records_sql(feed: Feed, array_col: str, which_files: str = "is_piped") -> str:
    columns = ", ".join(
        f"nullif({array_col}[{i}], '') AS {name}"
        for i, name in enumerate(feed.fields, 1)
    )
    return f"""WITH {FILE_VIEWS}
    SELECT {columns}, file_path AS source_file FROM parsed_{feed.name} WHERE {which_files}"""


def _typed_records_sql(feed: Feed) -> str:
    return f"""WITH {FILE_VIEWS}
    SELECT {", ".join(feed.fields)}, file_path AS source_file, has_bad_value
    FROM parsed_{feed.name} WHERE is_piped"""


def host_file_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all host files as string columns, with headers skipped and fields trimmed and unquoted."""
    return _read_text_records(spark, data_dir, HOSTS)


HOST_FILE_TEXT_SQL = _text_records_sql(HOSTS, "fields")


def listing_file_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all listing files as string columns, replacing null tokens with nulls."""
    return replace_null_tokens(
        _read_text_records(spark, data_dir, LISTINGS),
        list(LISTINGS.fields),
        NULL_TOKENS,
    )


LISTING_FILE_TEXT_SQL = _text_records_sql(LISTINGS, "present")


def all_files_as_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every landed file into the eight booking fields, padding short records and truncating long ones."""
    landing = restore_all_files(ExportedTables(spark, data_dir).landing_files())
    return landing.read_text(BOOKINGS, landing.files())


ALL_FILES_AS_BOOKINGS_SQL = _text_records_sql(BOOKINGS, "fields", which_files="true")


def scheduled_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each file that the scheduled load selects from the full landing zone."""
    landing = restore_all_files(ExportedTables(spark, data_dir).landing_files())
    feed_dfs = {
        feed.name: landing.read_text(feed, landing.scheduled_files(feed)).select(
            SOURCE_FILE
        )
        for feed in FEEDS
    }
    return (
        union_with_label("feed", feed_dfs)
        .groupBy("feed", SOURCE_FILE)
        .agg(F.count("*").alias("record_count"))
    )


SCHEDULED_FILE_SIZES_SQL = f"WITH {FILE_VIEWS} " + per_feed("""
    SELECT '<feed>' AS feed, file_path AS source_file, count(*) AS record_count
    FROM parsed_<feed> WHERE is_scheduled GROUP BY file_path""")


def typed_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all listing files, applying the schema by position regardless of their headers."""
    return _read_typed_records(spark, data_dir, LISTINGS)


TYPED_LISTING_RECORDS_SQL = _typed_records_sql(LISTINGS)


def typed_host_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all host files, casting numbers, dates and booleans and flagging records where a cast fails."""
    return _read_typed_records(spark, data_dir, HOSTS)


TYPED_HOST_RECORDS_SQL = _typed_records_sql(HOSTS)


def stamped_booking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from all booking files, replacing the source `created_at` with the load timestamp."""
    return with_load_timestamp(
        _read_typed_records(spark, data_dir, BOOKINGS), RUNS[-1].time
    )


STAMPED_BOOKING_RECORDS_SQL = f"SELECT *, TIMESTAMP '2026-09-08' AS created_at FROM ({_typed_records_sql(BOOKINGS)})"
