"""Run the streaming jobs over the exported tables in three batches, restarting before each batch."""

from pyspark.sql import DataFrame, SparkSession

from staylake.feeds import BOOKINGS, HOSTS, LISTINGS
from staylake.plans.refresh import update_silver_layer
from staylake.queries.replay import create_scratch_warehouse, stream_by_run
from staylake.queries.sql_views import MODEL_VIEWS, BOOKING_TOTAL_EXPR
from staylake.sources.exports import ExportedTables
from staylake.streaming.bookings import DeliveryDeduplicator, LiveBookings, LiveFact
from staylake.streaming.figures import DailyRevenue, PipeQualityMetrics
from staylake.streaming.late_listings import LateListingMatcher
from staylake.streaming.listing_history import ListingHistory


def stream_silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each booking from the stream of raw deliveries."""
    return stream_by_run(
        LiveBookings(create_scratch_warehouse(spark)),
        ExportedTables(spark, data_dir).raw(BOOKINGS),
    ).read()


STREAM_SILVER_BOOKINGS_SQL = f"""WITH {MODEL_VIEWS}
    SELECT booking_id, listing_id, booking_date, total_booking_amount, booking_status, created_at
    FROM current_bookings"""


def stream_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 history of each listing from the stream of raw deliveries."""
    return stream_by_run(
        ListingHistory(create_scratch_warehouse(spark)),
        ExportedTables(spark, data_dir).raw(LISTINGS),
    ).read()


STREAM_LISTING_HISTORY_SQL = f"""WITH {MODEL_VIEWS}
    SELECT * EXCLUDE (created_at, run_no), created_at AS valid_from,
           lead(created_at) OVER (PARTITION BY listing_id ORDER BY created_at) AS valid_to,
           valid_to IS NULL AS is_current
    FROM versions_of_listings"""


def stream_fact_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact row for each piped booking as it commits, enriched with the current listing and host."""
    warehouse = create_scratch_warehouse(spark)
    exports = ExportedTables(spark, data_dir)
    update_silver_layer(
        warehouse, {feed: exports.raw(feed) for feed in (LISTINGS, HOSTS)}
    )
    return stream_by_run(
        LiveFact(warehouse), exports.piped_bookings(), arrived="committed_at"
    ).read()


STREAM_FACT_ENRICH_SQL = f"""WITH {MODEL_VIEWS}
    SELECT booking_id, {BOOKING_TOTAL_EXPR} AS total_booking_amount, b.created_at,
           l.listing_id, price_per_night, h.host_id, response_rate
    FROM piped_bookings b
    LEFT JOIN current_listings l ON l.listing_id = b.listing_id
    LEFT JOIN current_hosts h ON h.host_id = l.host_id"""


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate booking deliveries across the scheduled and piped streams."""
    job = DeliveryDeduplicator(create_scratch_warehouse(spark))
    exports = ExportedTables(spark, data_dir)
    return stream_by_run(job, exports.raw(BOOKINGS), exports.piped_bookings()).read()


# Batches arrive in load timestamp order here, so deduplication keeps the earliest timestamp for each payload.
STREAM_DEDUP_DELIVERIES_SQL = """
    SELECT * EXCLUDE (created_at), min(created_at) AS created_at
    FROM (FROM raw_bookings UNION ALL SELECT * EXCLUDE (committed_at) FROM piped_bookings)
    WHERE booking_id IS NOT NULL GROUP BY ALL"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily booking counts and revenue, adjusting for amended, rescheduled or cancelled bookings."""
    return stream_by_run(
        DailyRevenue(create_scratch_warehouse(spark)),
        ExportedTables(spark, data_dir).raw(BOOKINGS),
    ).read()


STREAM_DAILY_REVENUE_SQL = f"""WITH {MODEL_VIEWS}
    SELECT booking_date::DATE AS day, count(*) AS bookings,
           count(*) FILTER (status = 'confirmed') AS confirmed,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           coalesce(sum(total_booking_amount) FILTER (status = 'confirmed'), 0)::BIGINT AS revenue
    FROM current_bookings WHERE booking_date IS NOT NULL GROUP BY ALL"""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pipe's row counts, null counts and commit latency in hourly load time windows."""
    piped_bookings = ExportedTables(spark, data_dir).piped_bookings()
    return stream_by_run(
        PipeQualityMetrics(create_scratch_warehouse(spark)),
        piped_bookings,
        arrived="committed_at",
    ).read()


STREAM_QUALITY_WINDOWS_SQL = f"""
    SELECT date_trunc('hour', created_at) AS window_start, count(*) AS row_count,
           row_count - count(booking_id) AS null_ids, row_count - count(listing_id) AS null_listings,
           row_count - count({BOOKING_TOTAL_EXPR}) AS null_totals, count(*) FILTER (delay > 3600) AS slow_rows,
           max(delay) AS max_delay_seconds, greatest(null_ids, null_listings, null_totals) = 0 AS passed
    FROM (SELECT *, floor((epoch_us(committed_at) - epoch_us(created_at)) / 1e6)::BIGINT AS delay
          FROM piped_bookings)
    GROUP BY window_start"""


def stream_late_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings that arrived before their listing, marked released or expired after both streams end."""
    job = LateListingMatcher(create_scratch_warehouse(spark))
    exports = ExportedTables(spark, data_dir)
    stream_by_run(job, exports.raw(BOOKINGS), exports.raw(LISTINGS)).finish()
    return job.read()


STREAM_LATE_LISTING_MATCH_SQL = """
    WITH arrivals AS (SELECT listing_id, min(created_at) AS arrived_at FROM raw_listings GROUP BY ALL)
    SELECT DISTINCT booking_id, listing_id, created_at,
           if(arrived_at <= created_at + INTERVAL 168 HOUR, 'released', 'expired') AS outcome,
           if(outcome = 'released', arrived_at, NULL) AS released_at
    FROM raw_bookings LEFT JOIN arrivals USING (listing_id)
    WHERE booking_id IS NOT NULL AND listing_id IS NOT NULL AND (arrived_at <= created_at) IS NOT TRUE"""
