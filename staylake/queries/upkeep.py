"""Recovery, repair, backfill and publishing jobs for the tables that the refresh maintains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, HOSTS, LISTINGS, LOAD_TIMESTAMP
from staylake.functions.clock import hour_after
from staylake.plans import fact_upkeep, quarantine
from staylake.plans.backfill import backfill
from staylake.plans.change_feed import BookingChangeFeed
from staylake.plans.late_merge import PIPE, SCHEDULED, MergedBookings
from staylake.queries.layers import build_warehouse_with_fact
from staylake.queries.replay import (
    RUNS,
    load_marketplace_views,
    create_scratch_warehouse,
)
from staylake.queries.sql_views import (
    MODEL_VIEWS,
    BOOKING_TOTAL_EXPR,
    model_views_sql,
    per_feed,
)
from staylake.sources.exports import ExportedTables


def fact_hourly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the fact table from raw data as hourly runs would have built it, adding each row's merge hour."""
    warehouse = create_scratch_warehouse(spark)
    raw_tables = ExportedTables(spark, data_dir).raw_tables()
    fact_upkeep.recover_fact(
        warehouse, raw_tables[BOOKINGS], raw_tables[LISTINGS], raw_tables[HOSTS]
    )
    return warehouse.fact().read().withColumn("merged_at", hour_after(LOAD_TIMESTAMP))


FACT_HOURLY_REPLAY_SQL = f"""WITH {MODEL_VIEWS}
    SELECT booking_id, total_booking_amount, b.created_at, l.listing_id, price_per_night,
           h.host_id, response_rate, merged_at
    FROM (SELECT *, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS merged_at FROM current_bookings) b
    ASOF LEFT JOIN versions_of_listings l ON l.listing_id = b.listing_id AND merged_at > l.created_at
    ASOF LEFT JOIN versions_of_hosts h ON h.host_id = l.host_id AND merged_at > h.created_at"""


def fact_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings with a stale listing, host, price or response rate in the fact table after three runs."""
    return fact_upkeep.drift_report(build_warehouse_with_fact(spark, data_dir))


FACT_DRIFT_REPORT_SQL = f"""WITH {MODEL_VIEWS}
    SELECT booking_id,
           CASE WHEN s.listing_id IS DISTINCT FROM r.listing_id THEN 'listing'
                WHEN s.host_id IS DISTINCT FROM r.host_id THEN 'host'
                WHEN s.price_per_night IS DISTINCT FROM r.price_per_night THEN 'price'
                WHEN s.response_rate IS DISTINCT FROM r.response_rate THEN 'rate' END AS reason,
           s.listing_id AS stored_listing_id, r.listing_id AS rebuilt_listing_id,
           s.host_id AS stored_host_id, r.host_id AS rebuilt_host_id,
           s.price_per_night AS stored_price, r.price_per_night AS rebuilt_price,
           s.response_rate AS stored_rate, r.response_rate AS rebuilt_rate
    FROM stored_fact s JOIN rebuilt_fact r USING (booking_id) WHERE reason IS NOT NULL"""


def fact_orphan_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in late-arriving listings and hosts after three runs and return the fact rows with a non-null key."""
    warehouse = build_warehouse_with_fact(spark, data_dir)
    repairs = fact_upkeep.repair_orphans(warehouse).select(
        "booking_id", F.lit(True).alias("repaired")
    )
    fact = warehouse.fact().read().dropna(subset=["booking_id"])
    return fact.join(repairs, "booking_id", "left").fillna(False, "repaired")


FACT_ORPHAN_REPAIR_SQL = f"""WITH {MODEL_VIEWS}
    SELECT booking_id, s.total_booking_amount, s.created_at,
           coalesce(s.listing_id, r.listing_id) AS listing_id,
           if(s.listing_id IS NULL, r.price_per_night, s.price_per_night) AS price_per_night,
           coalesce(s.host_id, r.host_id) AS host_id,
           if(s.host_id IS NULL, r.response_rate, s.response_rate) AS response_rate,
           s.listing_id IS NULL AND r.listing_id IS NOT NULL OR s.host_id IS NULL AND r.host_id IS NOT NULL
               AS repaired
    FROM stored_fact s JOIN rebuilt_fact r USING (booking_id)"""


def backfill_monthly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all raw rows one load month at a time and summarize the fact table after each month."""
    return backfill(
        create_scratch_warehouse(spark), ExportedTables(spark, data_dir).raw_tables()
    )


BACKFILL_MONTHLY_REPLAY_SQL = f"""WITH {model_views_sql(run_no="date_trunc('month', created_at)::DATE")},
    months AS (SELECT DISTINCT month FROM ({per_feed("SELECT run_no AS month FROM all_<feed>")})),
    written AS (
        SELECT booking_id, b.run_no, total_booking_amount, l.listing_id, price_per_night, h.host_id,
               b.run_no = min(b.run_no) OVER (PARTITION BY booking_id) AS is_new
        FROM captured_bookings b
        ASOF LEFT JOIN captured_listings l ON l.listing_id = b.listing_id AND b.run_no >= l.run_no
        ASOF LEFT JOIN captured_hosts h ON h.host_id = l.host_id AND b.run_no >= h.run_no),
    facts AS (
        FROM months LEFT JOIN written ON run_no <= month
        QUALIFY row_number() OVER (PARTITION BY month, booking_id ORDER BY run_no DESC) = 1)
    SELECT month, count(*) FILTER (run_no = month AND is_new) AS inserted,
           count(*) FILTER (run_no = month AND NOT is_new) AS updated, count(booking_id) AS fact_rows,
           fact_rows - count(listing_id) AS no_listing_rows, fact_rows - count(host_id) AS no_host_rows,
           coalesce(sum(total_booking_amount), 0)::BIGINT AS total_amount,
           coalesce(sum(price_per_night), 0)::BIGINT AS price_sum
    FROM facts GROUP BY month"""


def booking_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all booking deliveries against the current listings and hosts and return the quarantined rows."""
    warehouse = create_scratch_warehouse(spark)
    views = load_marketplace_views(spark, data_dir)
    listings = views.current(LISTINGS, "host_id")
    quarantine.validate_and_route_bookings(
        warehouse, views.deliveries[BOOKINGS], listings, views.known_hosts()
    )
    return quarantine.quarantined_bookings(warehouse).read()


BOOKING_QUARANTINE_SQL = f"""WITH {MODEL_VIEWS}
    SELECT b.*, concat_ws(',',
        if(booking_id IS NULL, 'null_id', NULL), if({BOOKING_TOTAL_EXPR} IS NULL, 'null_total', NULL),
        CASE WHEN l.listing_id IS NULL THEN 'no_listing' WHEN h.host_id IS NULL THEN 'no_host' END) AS reasons
    FROM raw_bookings b
    LEFT JOIN current_listings l ON l.listing_id = b.listing_id
    LEFT JOIN current_hosts h ON h.host_id = l.host_id
    WHERE reasons <> ''"""


def booking_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for three upserts, with each booking's operation and old and new total and status."""
    change_feed = BookingChangeFeed(create_scratch_warehouse(spark))
    raw_bookings = ExportedTables(spark, data_dir).raw(BOOKINGS)
    for run in RUNS:
        change_feed.update(run.seen(raw_bookings), run.number)
    return change_feed.read()


BOOKING_CHANGE_FEED_SQL = f"""WITH {MODEL_VIEWS}
    SELECT run_no, booking_id,
           CASE WHEN lag(run_no) OVER by_run IS NULL THEN 'insert'
                WHEN state IS DISTINCT FROM lag(state) OVER by_run THEN 'update'
                ELSE 'unchanged' END AS operation,
           lag(total_booking_amount) OVER by_run AS old_total, total_booking_amount AS new_total,
           lag(booking_status) OVER by_run AS old_status, booking_status AS new_status
    FROM (SELECT *, struct_pack(listing_id, booking_date, total_booking_amount, booking_status) AS state
          FROM captured_bookings)
    WINDOW by_run AS (PARTITION BY booking_id ORDER BY run_no)"""


def merge_late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge piped deliveries into the scheduled deliveries in three batches and return the current bookings."""
    merged_bookings = MergedBookings(create_scratch_warehouse(spark))
    exports = ExportedTables(spark, data_dir)
    merged_bookings.merge(exports.raw(BOOKINGS), SCHEDULED)
    for run in RUNS:
        merged_bookings.merge(
            run.newly_seen(exports.piped_bookings(), "committed_at"), PIPE
        )
    return merged_bookings.read()


MERGE_LATE_BOOKINGS_SQL = f"""
    SELECT booking_id, listing_id, booking_date, {BOOKING_TOTAL_EXPR} AS total_booking_amount, booking_status,
           created_at, origin
    FROM (SELECT *, 'scheduled' AS origin FROM raw_bookings
          UNION ALL SELECT * EXCLUDE (committed_at), 'pipe' FROM piped_bookings)
    WHERE booking_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY booking_id ORDER BY created_at DESC,
        {", ".join(f"{name} DESC NULLS LAST" for name in BOOKINGS.attributes)}, origin = 'pipe')"""
