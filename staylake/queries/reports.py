"""Business reports over the current records of the exported raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staylake.analytics import hosts, prices, revenue, stays
from staylake.analytics.activity import DailyActivity
from staylake.audits.amounts import overstated_totals
from staylake.feeds import BOOKINGS, HOSTS, LISTINGS
from staylake.queries.replay import load_marketplace_views, create_scratch_warehouse
from staylake.queries.sql_views import MODEL_VIEWS
from staylake.sources.exports import ExportedTables

_SALES_VIEWS = f"""{MODEL_VIEWS},
    sold AS (
        SELECT booking_id, booking_date, total_booking_amount AS total, l.listing_id, l.host_id, country, city
        FROM current_bookings b LEFT JOIN current_listings l ON l.listing_id = b.listing_id
        WHERE status = 'confirmed'),
    stays AS (
        SELECT booking_id, listing_id, booking_date::DATE AS first_night,
               first_night + nights_booked::INT - 1 AS last_night
        FROM current_bookings
        WHERE status = 'confirmed' AND listing_id IS NOT NULL AND booking_date IS NOT NULL
          AND nights_booked BETWEEN 1 AND 365)"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed bookings and revenue by country, city and month, with subtotals."""
    return revenue.rollup(load_marketplace_views(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""WITH {_SALES_VIEWS}
    SELECT CASE grouping(country, city, month) WHEN 0 THEN 'month' WHEN 1 THEN 'city' WHEN 3 THEN 'country'
                ELSE 'all' END AS level,
           country, city, month, count(*) AS bookings, count(DISTINCT listing_id) AS listings,
           coalesce(sum(total), 0)::BIGINT AS revenue, avg(total) AS avg_total
    FROM (SELECT *, date_trunc('month', booking_date)::DATE AS month FROM sold)
    GROUP BY ROLLUP (country, city, month)"""


def booking_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much monthly totals are overstated by multiplying per-stay amounts by the number of nights."""
    return overstated_totals(load_marketplace_views(spark, data_dir))


BOOKING_AMOUNT_AUDIT_SQL = f"""WITH {MODEL_VIEWS},
    judged AS (
        SELECT date_trunc('month', booking_date)::DATE AS month, total_booking_amount AS total,
               CASE WHEN (nights_booked > 1 AND booking_amount > 0 AND price_per_night > 0) IS NOT TRUE THEN 'undecided'
                    WHEN abs(booking_amount - nights_booked::HUGEINT * price_per_night)
                         < abs(booking_amount - price_per_night) THEN 'per_stay'
                    ELSE 'per_night' END AS basis,
               if(basis = 'per_stay' AND total IS NOT NULL, (nights_booked - 1) * booking_amount, 0) AS surplus
        FROM current_bookings LEFT JOIN current_listings USING (listing_id))
    SELECT month, basis, count(*) AS bookings, coalesce(sum(total), 0)::BIGINT AS reported_amount,
           sum(surplus)::BIGINT AS overstated_amount, reported_amount - overstated_amount AS corrected_amount
    FROM judged GROUP BY month, basis"""


def cancellation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations for every combination of price band, response band and superhost status."""
    return revenue.cancellation_cube(load_marketplace_views(spark, data_dir))


CANCELLATION_CUBE_SQL = f"""WITH {MODEL_VIEWS},
    labelled AS (
        SELECT status, total_booking_amount, coalesce(price_per_night_tag, 'unknown') AS p,
               coalesce(response_rate_quality, 'unknown') AS r, coalesce(is_superhost::VARCHAR, 'unknown') AS s
        FROM current_bookings LEFT JOIN current_listings USING (listing_id)
        LEFT JOIN current_hosts USING (host_id))
    SELECT coalesce(p, 'ALL') AS price_tag, coalesce(r, 'ALL') AS response_quality,
           coalesce(s, 'ALL') AS superhost, count(*) AS bookings,
           count(*) FILTER (status = 'cancelled') AS cancelled, cancelled / bookings AS cancel_rate,
           coalesce(sum(total_booking_amount) FILTER (status = 'cancelled'), 0)::BIGINT AS cancelled_amount
    FROM labelled GROUP BY CUBE (p, r, s) HAVING count(*) > 0"""


def top_listings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five listings by revenue in each city."""
    return revenue.top_listings(load_marketplace_views(spark, data_dir))


TOP_LISTINGS_PER_CITY_SQL = f"""WITH {_SALES_VIEWS}
    SELECT country, city, (row_number() OVER (place ORDER BY revenue DESC, listing_id))::INT AS position,
           listing_id, bookings, revenue, revenue / nullif(sum(revenue) OVER place, 0) AS city_share
    FROM (SELECT country, city, listing_id, count(*) AS bookings, coalesce(sum(total), 0)::BIGINT AS revenue
          FROM sold WHERE listing_id IS NOT NULL GROUP BY ALL)
    WINDOW place AS (PARTITION BY country, city) QUALIFY position <= 5"""


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confirmed revenue per country, with rolling, year-to-date and prior-year figures."""
    return revenue.rolling(load_marketplace_views(spark, data_dir))


ROLLING_REVENUE_SQL = f"""WITH {_SALES_VIEWS},
    daily AS (
        SELECT country, booking_date::DATE AS day, count(*) AS bookings,
               coalesce(sum(total), 0)::BIGINT AS revenue
        FROM sold WHERE booking_date IS NOT NULL GROUP BY ALL)
    SELECT d.*, (sum(e.revenue) FILTER (d.day - e.day < 7))::BIGINT AS revenue_7d,
           (sum(e.revenue) FILTER (d.day - e.day < 28))::BIGINT AS revenue_28d,
           (sum(e.revenue) FILTER (year(d.day) = year(e.day)))::BIGINT AS revenue_ytd,
           coalesce(sum(e.revenue) FILTER (d.day - e.day = 364), 0)::BIGINT AS revenue_year_ago
    FROM daily d JOIN daily e ON e.country IS NOT DISTINCT FROM d.country AND e.day <= d.day GROUP BY ALL"""


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of booking totals per country."""
    return revenue.total_quantiles(load_marketplace_views(spark, data_dir))


def approx_booked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and booking counts in the booking deliveries per day, per month and overall."""
    activity = DailyActivity(create_scratch_warehouse(spark))
    activity.update(ExportedTables(spark, data_dir).raw(BOOKINGS))
    return activity.report()


def host_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by revenue, with listing, booking and cancellation counts and cumulative revenue share."""
    return hosts.scorecard(load_marketplace_views(spark, data_dir))


HOST_SCORECARD_SQL = f"""WITH {MODEL_VIEWS}
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
           sum(revenue) OVER (ORDER BY revenue DESC) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
    FROM (SELECT host_id, count(DISTINCT listing_id) AS listings, count(booking_id) AS bookings,
                 count(*) FILTER (status = 'cancelled') AS cancelled,
                 coalesce(sum(total_booking_amount) FILTER (status = 'confirmed'), 0)::BIGINT AS revenue
          FROM current_hosts LEFT JOIN current_listings USING (host_id)
          LEFT JOIN current_bookings USING (listing_id) GROUP BY host_id)"""


def host_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly host retention, with cohorts defined by the month of the first confirmed booking."""
    return hosts.cohort_retention(load_marketplace_views(spark, data_dir))


HOST_COHORT_RETENTION_SQL = f"""WITH {_SALES_VIEWS},
    active AS (
        SELECT DISTINCT host_id, date_trunc('month', booking_date)::DATE AS month
        FROM sold SEMI JOIN current_hosts USING (host_id) WHERE booking_date IS NOT NULL),
    cohorts AS (
        SELECT host_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_hosts
        FROM active GROUP BY host_id)
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
           count(*) AS active_hosts, cohort_hosts, count(*) / cohort_hosts AS retention
    FROM active JOIN cohorts USING (host_id) GROUP BY cohort_month, month, cohort_hosts"""


def host_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current host's normalized name and the number of hosts that share it."""
    return hosts.normalized_names(
        load_marketplace_views(spark, data_dir).current(HOSTS, "host_name")
    )


def host_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of host accounts linked by listing transfers."""
    return hosts.transfer_groups(ExportedTables(spark, data_dir).raw(LISTINGS))


HOST_TRANSFER_GROUPS_SQL = """
    WITH RECURSIVE owned AS (
        SELECT DISTINCT listing_id, host_id FROM raw_listings
        WHERE listing_id IS NOT NULL AND host_id IS NOT NULL),
    links(here, there) AS (SELECT DISTINCT a.host_id, b.host_id FROM owned a JOIN owned b USING (listing_id)),
    reached(host_id, here) AS (FROM links UNION SELECT host_id, there FROM reached JOIN links USING (here)),
    members AS (SELECT host_id, min(here) AS group_id FROM reached GROUP BY host_id),
    sizes AS (
        SELECT group_id, count(DISTINCT host_id) AS group_hosts, count(DISTINCT listing_id) AS group_listings
        FROM members JOIN owned USING (host_id) GROUP BY group_id)
    FROM members JOIN sizes USING (group_id)"""


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly occupancy of each listing."""
    return stays.occupancy(load_marketplace_views(spark, data_dir))


LISTING_OCCUPANCY_SQL = f"""WITH {_SALES_VIEWS},
    nights AS (SELECT *, unnest(generate_series(first_night, last_night, INTERVAL 1 DAY)) AS night FROM stays)
    SELECT listing_id, month, count(DISTINCT booking_id) AS stays, count(*) AS booked_nights,
           count(DISTINCT night) AS occupied_nights, occupied_nights / day(last_day(month)) AS occupancy
    FROM (SELECT *, date_trunc('month', night)::DATE AS month FROM nights)
    GROUP BY listing_id, month"""


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed stays that overlap another stay at the same listing by at least one night."""
    return stays.double_bookings(load_marketplace_views(spark, data_dir))


OVERLAPPING_STAYS_SQL = f"""WITH {_SALES_VIEWS}
    SELECT a.*, count(*) AS overlap_count
    FROM stays a JOIN stays b
      ON a.listing_id = b.listing_id AND a.booking_id <> b.booking_id
     AND a.first_night <= b.last_night AND b.first_night <= a.last_night
    GROUP BY ALL"""


def city_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and outlier counts per city and room type."""
    return prices.price_quartiles(
        load_marketplace_views(spark, data_dir).current(LISTINGS)
    )


CITY_PRICE_PERCENTILES_SQL = f"""WITH {MODEL_VIEWS},
    priced AS (
        SELECT *, quantile_cont(price_per_night, [0.25, 0.5, 0.75]) OVER place AS q, 1.5 * (q[3] - q[1]) AS reach
        FROM current_listings WHERE price_per_night IS NOT NULL
        WINDOW place AS (PARTITION BY country, city, room_type))
    SELECT country, city, room_type, count(*) AS listings, q[1] AS p25, q[2] AS median, q[3] AS p75,
           count(*) FILTER (price_per_night NOT BETWEEN q[1] - reach AND q[3] + reach) AS outliers
    FROM priced GROUP BY country, city, room_type, q"""
