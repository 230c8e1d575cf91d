"""Data quality checks and audits on the exported raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylake.audits import increments, keys, volume
from staylake.feeds import BOOKINGS, FEEDS, HOSTS, LISTINGS, Feed
from staylake.plans import gates
from staylake.plans.refresh import build_stored_fact_checks
from staylake.plans.snapshots import build_stored_history_checks
from staylake.queries.layers import (
    build_warehouse_with_fact,
    build_warehouse_with_snapshots,
)
from staylake.queries.replay import CUTOFFS, RUNS, load_marketplace_views
from staylake.queries.sql_views import MODEL_VIEWS, per_feed
from staylake.sources.exports import ExportedTables


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four source checks that must pass before a refresh."""
    return gates.build_source_checks(
        ExportedTables(spark, data_dir).raw_tables()
    ).report()


def source_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each of the three raw tables has no null keys."""
    return gates.build_source_key_checks(
        ExportedTables(spark, data_dir).raw_tables()
    ).report()


def source_emptiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no raw table is empty."""
    return gates.build_source_not_empty_check(
        ExportedTables(spark, data_dir).raw_tables()
    ).report()


SOURCE_CHECKS_SQL = f"""
    WITH sizes AS ({per_feed("SELECT 'raw_<feed>' AS name, count(*) AS n, count(<id>) AS ids FROM raw_<feed>")})
    SELECT *, failures = 0 AS passed
    FROM (SELECT name || '_id_not_null' AS check_name, n - ids AS failures FROM sizes
          UNION ALL SELECT 'raw_tables_not_empty', count(*) FILTER (n = 0) FROM sizes)"""
SOURCE_KEY_CHECKS_SQL = f"{SOURCE_CHECKS_SQL} WHERE check_name LIKE '%not_null'"
SOURCE_EMPTINESS_CHECK_SQL = f"{SOURCE_CHECKS_SQL} WHERE check_name LIKE '%not_empty'"


def fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven checks on the fact and dimension tables after three runs."""
    return build_stored_fact_checks(
        build_warehouse_with_fact(spark, data_dir, LISTINGS, HOSTS)
    ).report()


def fact_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that `booking_id` is unique in the fact table."""
    return gates.build_fact_uniqueness_check(
        build_warehouse_with_fact(spark, data_dir).fact().read()
    ).report()


def fact_completeness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four not-null checks on the fact table's keys and total amount."""
    return gates.build_fact_not_null_checks(
        build_warehouse_with_fact(spark, data_dir).fact().read()
    ).report()


def fact_relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity from the fact table to the listing and host dimensions."""
    warehouse = build_warehouse_with_fact(spark, data_dir, LISTINGS, HOSTS)
    listing_dim = warehouse.dimension(LISTINGS)
    host_dim = warehouse.dimension(HOSTS)
    return gates.build_fact_relationship_checks(
        warehouse.fact().read(), listing_dim.read(), host_dim.read()
    ).report()


FACT_CHECKS_SQL = f"""WITH {MODEL_VIEWS}
    SELECT *, failures = 0 AS passed FROM (
        UNPIVOT (
            SELECT count(DISTINCT booking_id) FILTER (copies > 1) AS booking_id_unique,
                   count(*) - count(booking_id) AS booking_id_not_null,
                   count(*) - count(total_booking_amount) AS total_booking_amount_not_null,
                   count(*) - count(listing_id) AS listing_id_not_null,
                   count(*) - count(host_id) AS host_id_not_null,
                   count(listing_id) FILTER (listing_id NOT IN (SELECT listing_id FROM current_listings))
                       AS listing_id_relationship,
                   count(host_id) FILTER (host_id NOT IN (SELECT host_id FROM current_hosts))
                       AS host_id_relationship
            FROM (SELECT *, count(*) OVER (PARTITION BY booking_id) AS copies FROM stored_fact))
        ON COLUMNS(*) INTO NAME check_name VALUE failures)"""
FACT_UNIQUENESS_CHECK_SQL = f"{FACT_CHECKS_SQL} WHERE check_name LIKE '%unique'"
FACT_COMPLETENESS_CHECKS_SQL = f"{FACT_CHECKS_SQL} WHERE check_name LIKE '%not_null'"
FACT_RELATIONSHIP_CHECKS_SQL = (
    f"{FACT_CHECKS_SQL} WHERE check_name LIKE '%relationship'"
)


def history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the snapshots have no gaps or overlaps and are up to date with silver after three runs."""
    return build_stored_history_checks(
        build_warehouse_with_snapshots(spark, data_dir)
    ).report()


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw tables, distinguishing exact duplicates from redelivered records."""
    return load_marketplace_views(spark, data_dir).per_feed(keys.repeated_ids)


DUPLICATE_KEYS_SQL = per_feed(
    """
    SELECT 'raw_<feed>' AS table_name, <id>::VARCHAR AS id, count(*) AS row_count,
           count(DISTINCT created_at) AS load_count, count(*) - count(DISTINCT delivery) AS exact_repeats
    FROM raw_<feed> delivery WHERE <id> IS NOT NULL GROUP BY <id> HAVING count(*) > 1"""
)


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the raw tables that have conflicting values within a single load."""
    return load_marketplace_views(spark, data_dir).per_feed(keys.conflicts)


def _conflicts_sql(feed: Feed) -> str:
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
        for column in feed.attributes
    )
    return f"""
    SELECT '{feed.raw_name}' AS table_name, {feed.key}::VARCHAR AS id, created_at, count(*) AS variants,
           concat_ws(',', {conflict_exprs}) AS differing_columns,
           created_at > min(created_at) OVER (PARTITION BY {feed.key}) AS already_known
    FROM (SELECT DISTINCT * FROM {feed.raw_name} WHERE {feed.key} IS NOT NULL)
    GROUP BY {feed.key}, created_at QUALIFY variants > 1"""


MERGE_CONFLICTS_SQL = " UNION ALL ".join(map(_conflicts_sql, FEEDS))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or late-arriving listings and hosts referenced by raw rows."""
    return keys.orphan_references(load_marketplace_views(spark, data_dir))


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}_{parent}' AS relation, {key} AS parent_id, count(*) AS orphan_rows,
           min(created_at) AS first_referenced_at,
           (SELECT min(created_at) FROM raw_{parent}s p WHERE p.{key} = c.{key}) AS parent_arrived_at
    FROM raw_{child}s c
    WHERE {key} IS NOT NULL
      AND NOT EXISTS (FROM raw_{parent}s p WHERE p.{key} = c.{key} AND p.created_at <= c.created_at)
    GROUP BY {key}"""
    for child, parent, key in (
        ("booking", "listing", "listing_id"),
        ("listing", "host", "host_id"),
    )
)


def double_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booking records ingested by both the scheduled load and the streaming pipe."""
    exports = ExportedTables(spark, data_dir)
    return keys.find_duplicate_loads(
        BOOKINGS, exports.raw(BOOKINGS), exports.piped_bookings()
    )


DOUBLE_LOAD_AUDIT_SQL = f"""
    SELECT s.* EXCLUDE (n, first_at), s.n AS scheduled_rows, p.n AS piped_rows,
           s.first_at AS first_scheduled_at, p.first_at AS first_piped_at
    FROM (SELECT * EXCLUDE (created_at), count(*) n, min(created_at) first_at
          FROM raw_bookings GROUP BY ALL) s
    JOIN (SELECT * EXCLUDE (created_at, committed_at), count(*) n, min(created_at) first_at
          FROM piped_bookings GROUP BY ALL) p
      ON s.booking_id = p.booking_id
     AND {" AND ".join(f"s.{column} IS NOT DISTINCT FROM p.{column}" for column in BOOKINGS.attributes)}"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot keys for `listing_id` in the booking feed and `host_id` in the listing feed."""
    return keys.hot_references(load_marketplace_views(spark, data_dir))


APPROX_HOT_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_name, {key} AS key_value, count(*) AS estimated_rows,
           (sum(count(*)) OVER ())::BIGINT AS table_rows
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY 500 * estimated_rows >= table_rows"""
    for key, table in (("listing_id", "raw_bookings"), ("host_id", "raw_listings"))
)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and value range of every raw column."""
    return load_marketplace_views(spark, data_dir).per_feed(volume.column_profile)


def _profile_sql(feed: Feed, column: str, data_type: str) -> str:
    numeric_expr = column if data_type == "bigint" else "NULL"
    time_expr = column if data_type in ("date", "timestamp_ntz") else "NULL"
    string_expr = column if data_type == "string" else "NULL"
    return f"""
    SELECT '{feed.raw_name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({numeric_expr}::BIGINT) AS min_number, max({numeric_expr}::BIGINT) AS max_number,
           min({time_expr}::TIMESTAMP) AS min_time, max({time_expr}::TIMESTAMP) AS max_time,
           max(length({string_expr}::VARCHAR)) AS max_length
    FROM {feed.raw_name}"""


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(feed, column, data_type)
    for feed in FEEDS
    for column, data_type in feed.columns.items()
)


def feed_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours between loads, with the row count of the load after each gap."""
    return volume.outages(load_marketplace_views(spark, data_dir))


FEED_FRESHNESS_GAPS_SQL = per_feed(
    """
    SELECT 'raw_<feed>' AS table_name, lag(created_at) OVER (ORDER BY created_at) AS gap_start,
           created_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
           count(*) AS catch_up_rows
    FROM raw_<feed> GROUP BY created_at QUALIFY gap_end > gap_start + INTERVAL 2 HOUR"""
)


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per feed, flagging large deviations from the median of the previous 14 days."""
    return volume.daily_volume(load_marketplace_views(spark, data_dir))


LOAD_VOLUME_ANOMALIES_SQL = per_feed("""
    WITH days(load_day) AS (
        SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE
        FROM raw_<feed>)
    SELECT *, if(count(*) OVER recent = 14, median(row_count) OVER recent, NULL) AS baseline,
           CASE WHEN 2 * row_count < baseline THEN 'low' WHEN row_count > 2 * baseline THEN 'high'
                WHEN baseline IS NOT NULL THEN 'normal' END AS flag
    FROM (SELECT 'raw_<feed>' AS table_name, load_day, count(created_at) AS row_count
          FROM days LEFT JOIN raw_<feed> ON created_at::DATE = load_day GROUP BY load_day)
    WINDOW recent AS (ORDER BY load_day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)""")


def silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a feed loaded no rows, which the empty-table check cannot detect."""
    return (
        load_volume_anomalies(spark, data_dir)
        .where("row_count = 0")
        .select("table_name", "load_day")
    )


SILENT_DAYS_SQL = f"SELECT table_name, load_day FROM ({LOAD_VOLUME_ANOMALIES_SQL}) WHERE row_count = 0"


def high_water_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an incremental load into a target populated by two runs and into an empty target."""

    def preview_load(feed: Feed, df: DataFrame) -> DataFrame:
        return increments.preview_incremental_load(
            feed, df, {"filled": RUNS[1].seen(df), "empty": df.where("false")}
        )

    return load_marketplace_views(spark, data_dir).per_feed(preview_load)


HIGH_WATER_INCREMENTS_SQL = per_feed(
    """
    WITH cases(target, with_floor) AS (
        VALUES ('filled', true), ('filled', false), ('empty', true), ('empty', false)),
    marks AS (
        SELECT *, coalesce(
            if(target = 'filled', (SELECT max(created_at) FROM raw_<feed> WHERE created_at < '2026-09-01'), NULL),
            if(with_floor, TIMESTAMP '1900-01-01', NULL)) AS high_water
        FROM cases)
    SELECT 'raw_<feed>' AS table_name, target, with_floor, high_water,
           count(created_at) AS admitted_rows, count(DISTINCT <id>) AS admitted_ids
    FROM marks LEFT JOIN raw_<feed> ON created_at > high_water GROUP BY target, with_floor, high_water"""
)


def high_water_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed bookings that hourly loads using a high-water mark would permanently miss."""
    return increments.missed_by_hourly_runs(
        ExportedTables(spark, data_dir).piped_bookings()
    )


HIGH_WATER_MISSED_ROWS_SQL = """
    WITH seen AS (
        SELECT booking_id, created_at, committed_at,
               if(hour = committed_at, hour, hour + INTERVAL 1 HOUR) AS first_seen_run
        FROM (SELECT *, date_trunc('hour', committed_at) AS hour FROM piped_bookings)),
    runs AS (SELECT first_seen_run AS run, max(created_at) AS newest FROM seen GROUP BY ALL)
    FROM (SELECT *, (SELECT max(newest) FROM runs WHERE run < first_seen_run) AS high_water FROM seen)
    WHERE created_at <= high_water"""


def snapshot_missed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record versions that the snapshots never capture when there are only three runs."""
    return load_marketplace_views(spark, data_dir).per_feed(
        partial(increments.missed_by_snapshots, cutoffs=CUTOFFS)
    )


SNAPSHOT_MISSED_VERSIONS_SQL = f"WITH {MODEL_VIEWS} " + per_feed("""
    SELECT 'raw_<feed>' AS table_name, <id>::VARCHAR AS id, created_at,
           lead(created_at) OVER (PARTITION BY <id> ORDER BY created_at) AS overwritten_at,
           max(created_at) OVER (PARTITION BY <id>, run_no) AS captured_at
    FROM versions_of_<feed> QUALIFY created_at < captured_at""")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw booking row counts and amounts across layers for each load day."""
    return increments.reconcile_bookings(load_marketplace_views(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""WITH {MODEL_VIEWS},
    days AS (
        SELECT created_at::DATE AS load_day, count(*) AS raw_rows, count(*) - count(booking_id) AS keyless_rows
        FROM raw_bookings GROUP BY ALL)
    SELECT load_day, raw_rows, keyless_rows, raw_rows - keyless_rows - count(booking_id) AS superseded_rows,
           count(booking_id) AS current_rows, current_rows - count(l.listing_id) AS no_listing_rows,
           count(l.listing_id) - count(h.host_id) AS no_host_rows, count(h.host_id) AS matched_rows,
           coalesce(sum(total_booking_amount), 0)::BIGINT AS current_amount,
           coalesce(sum(total_booking_amount) FILTER (h.host_id IS NOT NULL), 0)::BIGINT AS matched_amount
    FROM days
    LEFT JOIN current_bookings b ON b.created_at::DATE = load_day
    LEFT JOIN current_listings l ON l.listing_id = b.listing_id
    LEFT JOIN current_hosts h ON h.host_id = l.host_id
    GROUP BY load_day, raw_rows, keyless_rows"""
