"""Historical reports built from all record versions in the exported raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staylake.analytics import histories, prices, trends
from staylake.feeds import BOOKINGS, HOSTS, LISTINGS, Feed
from staylake.queries.replay import load_marketplace_views
from staylake.queries.sql_views import MODEL_VIEWS
from staylake.sources.exports import ExportedTables


def bookings_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to the listing price, host and host status as of its booking date."""
    return histories.bookings_as_booked(load_marketplace_views(spark, data_dir))


BOOKINGS_POINT_IN_TIME_SQL = f"""WITH {MODEL_VIEWS}
    SELECT booking_id, booking_date, b.listing_id, l.created_at AS listing_valid_from, price_per_night,
           l.host_id, h.created_at AS host_valid_from, is_superhost, response_rate
    FROM current_bookings b
    ASOF LEFT JOIN versions_of_listings l ON l.listing_id = b.listing_id AND booking_date >= l.created_at
    ASOF LEFT JOIN versions_of_hosts h ON h.host_id = l.host_id AND booking_date >= h.created_at"""


def listing_host_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge listing and host histories into one gap-free timeline per listing."""
    return histories.listing_host_timeline(load_marketplace_views(spark, data_dir))


LISTING_HOST_TIMELINE_SQL = f"""WITH {MODEL_VIEWS},
    periods AS (
        SELECT *, lead(created_at, 1, 'infinity') OVER (PARTITION BY listing_id ORDER BY created_at) AS ends
        FROM versions_of_listings),
    starts(listing_id, valid_from) AS (
        SELECT listing_id, created_at FROM periods
        UNION
        SELECT listing_id, h.created_at FROM periods l
        JOIN versions_of_hosts h ON h.host_id = l.host_id AND h.created_at BETWEEN l.created_at AND ends)
    SELECT s.*, lead(valid_from) OVER (PARTITION BY s.listing_id ORDER BY valid_from) AS valid_to,
           l.host_id, price_per_night, h.host_id IS NOT NULL AS host_known, is_superhost, response_rate
    FROM starts s
    ASOF JOIN versions_of_listings l ON l.listing_id = s.listing_id AND valid_from >= l.created_at
    ASOF LEFT JOIN versions_of_hosts h ON h.host_id = l.host_id AND valid_from >= h.created_at"""


def host_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return host history, starting a new period only when superhost status or response rate changes."""
    return histories.host_standing_periods(load_marketplace_views(spark, data_dir))


HOST_CHANGE_HISTORY_SQL = f"""WITH {MODEL_VIEWS},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY created_at)
                - row_number() OVER (PARTITION BY host_id, is_superhost, response_rate ORDER BY created_at)
                  AS series
        FROM versions_of_hosts)
    SELECT host_id, min(created_at) AS valid_from,
           lead(min(created_at)) OVER (PARTITION BY host_id ORDER BY min(created_at)) AS valid_to,
           is_superhost, response_rate, count(*) AS version_count
    FROM numbered GROUP BY host_id, is_superhost, response_rate, series"""


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price change with its change ratio and the old and new price bands."""
    return histories.price_changes(load_marketplace_views(spark, data_dir))


LISTING_PRICE_CHANGES_SQL = f"""WITH {MODEL_VIEWS}
    SELECT listing_id, created_at AS changed_at, lag(price_per_night) OVER in_time AS old_price,
           price_per_night AS new_price, lag(price_per_night_tag) OVER in_time AS old_tag,
           price_per_night_tag AS new_tag,
           if(old_price > 0, (new_price - old_price) / old_price, NULL) AS change_ratio
    FROM versions_of_listings WINDOW in_time AS (PARTITION BY listing_id ORDER BY created_at)
    QUALIFY old_tag IS NOT NULL AND old_price IS DISTINCT FROM new_price"""


def booking_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize booking status transitions with their counts and the time spent in the previous status."""
    return histories.status_transitions(load_marketplace_views(spark, data_dir))


BOOKING_STATUS_TRANSITIONS_SQL = f"""WITH {MODEL_VIEWS},
    entered AS (
        SELECT booking_id, created_at, coalesce(status, 'unknown') AS to_status FROM versions_of_bookings
        QUALIFY to_status IS DISTINCT FROM lag(to_status) OVER (PARTITION BY booking_id ORDER BY created_at)),
    moves AS (
        SELECT *, lag(to_status) OVER in_time AS from_status,
               (epoch_us(created_at) - epoch_us(lag(created_at) OVER in_time)) / 3.6e9 AS wait
        FROM entered WINDOW in_time AS (PARTITION BY booking_id ORDER BY created_at))
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT booking_id) AS bookings,
           avg(wait) AS avg_wait_hours, max(wait) AS max_wait_hours
    FROM moves WHERE from_status IS NOT NULL GROUP BY ALL"""


def _states_sql(feed: Feed, unit: str) -> str:
    """Build the CTEs that define `states`: the latest version per key at the end of each day or month."""
    return f"""{MODEL_VIEWS},
    periods(period) AS (
        SELECT unnest(
            generate_series(date_trunc('{unit}', min(created_at)), max(created_at), INTERVAL 1 {unit}))::DATE
        FROM versions_of_{feed.name}),
    states AS (
        FROM periods JOIN versions_of_{feed.name} ON created_at < period + INTERVAL 1 {unit}
        QUALIFY created_at = max(created_at) OVER (PARTITION BY period, {feed.key}))"""


def superhost_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-end host and superhost counts, superhosts gained and lost, and the average response rate."""
    return trends.superhost_trend(ExportedTables(spark, data_dir).raw(HOSTS))


SUPERHOST_MONTHLY_TREND_SQL = f"""WITH {_states_sql(HOSTS, "month")}
    SELECT period AS month, count(*) AS hosts, count(*) FILTER (is_now) AS superhosts,
           count(*) FILTER (is_now AND NOT was) AS gained, count(*) FILTER (was AND NOT is_now) AS lost,
           avg(response_rate) AS avg_response_rate
    FROM (SELECT *, is_superhost IS TRUE AS is_now,
                 (lag(is_superhost) OVER (PARTITION BY host_id ORDER BY period)) IS TRUE AS was FROM states)
    GROUP BY period"""


def daily_listing_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day listing count and average price by country and price band."""
    return trends.listing_supply(ExportedTables(spark, data_dir).raw(LISTINGS))


DAILY_LISTING_SUPPLY_SQL = f"""WITH {_states_sql(LISTINGS, "day")}
    SELECT period AS day, country, price_per_night_tag, count(*) AS listings,
           avg(price_per_night) AS avg_price
    FROM states GROUP BY ALL"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's revenue is restated from one month-end close to the next."""
    return trends.revenue_restatement(ExportedTables(spark, data_dir).raw(BOOKINGS))


REVENUE_RESTATEMENT_SQL = f"""WITH {_states_sql(BOOKINGS, "month")},
    counted AS (
        SELECT *, date_trunc('month', booking_date)::DATE AS booking_month FROM states
        WHERE status = 'confirmed' AND booking_date IS NOT NULL),
    opened AS (SELECT booking_month, min(period) AS first_close FROM counted GROUP BY ALL)
    SELECT period AS close_month, booking_month, count(booking_id) AS bookings,
           coalesce(sum(total_booking_amount), 0)::BIGINT AS revenue,
           revenue - lag(revenue, 1, 0) OVER (PARTITION BY booking_month ORDER BY period) AS revenue_change
    FROM opened JOIN periods ON period >= first_close LEFT JOIN counted USING (period, booking_month)
    GROUP BY period, booking_month"""


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly like-for-like price index that compares the same listings over time."""
    return prices.like_for_like_index(
        load_marketplace_views(spark, data_dir).versions(LISTINGS)
    )
