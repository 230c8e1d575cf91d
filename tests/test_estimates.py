"""Tests for reports with no SQL equivalent, checked against exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.analytics import prices, revenue
from staylake.analytics.activity import DailyActivity
from staylake.audits.keys import find_hot_keys
from staylake.feeds import BOOKINGS, LISTINGS
from staylake.market import MarketplaceViews
from staylake.queries import building_blocks, histories, reports
from staylake.queries.sql_views import MODEL_VIEWS
from tests.helpers import (
    assert_same_rows,
    booking,
    deliveries,
    listing,
    raw_tables,
    collect_sorted_rows,
    run_sql,
)

ACTIVITY_SQL = """
    WITH dated AS (SELECT *, created_at::DATE AS day FROM raw_bookings)
    SELECT level, period_start, count(*), count(DISTINCT listing_id), count(DISTINCT booking_id)
    FROM (SELECT *, unnest(['day', 'month', 'all']) AS level,
                 unnest([day, date_trunc('month', day)::DATE, (SELECT min(day) FROM dated)]) AS period_start
          FROM dated)
    GROUP BY ALL"""

TOTALS_SQL = f"""WITH {MODEL_VIEWS}
    SELECT country, list(total_booking_amount ORDER BY total_booking_amount)
    FROM current_bookings LEFT JOIN current_listings USING (listing_id)
    WHERE total_booking_amount IS NOT NULL GROUP BY country"""

OBSERVATIONS_SQL = f"""WITH {MODEL_VIEWS}
    SELECT listing_id, date_trunc('month', created_at)::DATE, arg_max(price_per_night, created_at)
    FROM versions_of_listings WHERE price_per_night > 0 GROUP BY ALL"""


@pytest.fixture(params=["exported", "dirty", "empty"])
def data_dir(request, data_root, dirty_dir, empty_dir) -> str:
    return {
        "exported": str(data_root / "sf0.01"),
        "dirty": dirty_dir,
        "empty": empty_dir,
    }[request.param]


def normalize_name(name: str | None) -> str | None:
    return name and name.replace(" ", "_").strip("\t\r\n").upper()


def assert_quantiles_within_rank_error(quantiles, sorted_totals) -> None:
    for fraction, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
        lower_rank = bisect_left(sorted_totals, value)
        upper_rank = bisect_right(sorted_totals, value)
        assert lower_rank < upper_rank
        assert lower_rank <= (fraction + 0.002) * len(sorted_totals) + 1
        assert upper_rank >= (fraction - 0.002) * len(sorted_totals) - 1


def test_normalized_names_and_counts_match_reference(spark, data_dir):
    hosts = run_sql(
        data_dir, f"WITH {MODEL_VIEWS} SELECT host_id, host_name FROM current_hosts"
    ).fetchall()
    name_counts = Counter(normalize_name(name) for _, name in hosts if name is not None)
    expected = [
        (host_id, name, normalize_name(name), name_counts.get(normalize_name(name)))
        for host_id, name in hosts
    ]
    assert_same_rows(reports.host_name_normalize(spark, data_dir).collect(), expected)

    raw_hosts = run_sql(
        data_dir, "SELECT host_id, created_at, host_name FROM raw_hosts"
    ).fetchall()
    expected = [(*row, normalize_name(row[-1])) for row in raw_hosts]
    assert_same_rows(
        building_blocks.delivered_names(spark, data_dir).collect(), expected
    )


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = collect_sorted_rows(reports.approx_booked_listings(spark, data_dir))
    for estimate, exact in zip(
        estimates, sorted(run_sql(data_dir, ACTIVITY_SQL).fetchall()), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_daily_activity_is_correct_across_incremental_runs(spark, warehouse):
    rows = [
        booking("a", "03-01 10:00"),
        booking("a", "03-01 11:00"),
        booking("", "03-01 11:00"),
        booking("a", "03-02"),
    ]
    activity = DailyActivity(warehouse)
    for row_count in (1, 4, 4):
        activity.update(deliveries(spark, BOOKINGS, *rows[:row_count]))
    assert collect_sorted_rows(activity.report()) == [
        ("all", date(2026, 3, 1), 4, 1, 2),
        ("day", date(2026, 3, 1), 3, 1, 2),
        ("day", date(2026, 3, 2), 1, 1, 1),
        ("month", date(2026, 3, 1), 4, 1, 2),
    ]


def test_quantiles_are_within_rank_error(spark, data_dir):
    totals = dict(run_sql(data_dir, TOTALS_SQL).fetchall())
    result = reports.approx_total_quantiles(spark, data_dir).collect()
    assert {row.country: row.bookings for row in result} == {
        country: len(amounts) for country, amounts in totals.items()
    }
    for country, _, *quantiles in result:
        assert_quantiles_within_rank_error(quantiles, totals[country])


def test_quantiles_of_large_totals_stay_accurate_beyond_sketch_capacity(spark):
    min_amount, count = 2**60 + 1, 200_000
    raw = raw_tables(
        spark, booking("", "03-01", nights_booked=1, cleaning_fee=0, service_fee=0)
    )
    exploded_df = raw[BOOKINGS].withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    )
    raw[BOOKINGS] = exploded_df.withColumns(
        {
            "booking_id": F.expr("string(n)"),
            "booking_amount": min_amount + 2 * F.col("n"),
        }
    )
    assert_quantiles_within_rank_error(
        revenue.total_quantiles(MarketplaceViews(raw)).first()[2:],
        range(min_amount, min_amount + 2 * count, 2),
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 IN (1, 2, 4) THEN -2 WHEN id % 1500 = 5 THEN -3 ELSE id END"
    df = spark.range(150_000).selectExpr(f"{key_expr} AS key")
    assert collect_sorted_rows(find_hot_keys(df, "key")) == [
        (-2, 300, 150_000),
        (-1, 50_000, 150_000),
    ]


def test_price_index_matches_listing_fixed_effects_regression(spark, data_dir):
    observations = run_sql(data_dir, OBSERVATIONS_SQL).fetchall()
    months = sorted(Counter(month for _, month, _ in observations).items())
    expected = []
    if observations:
        ids, dates, observed_prices = map(np.array, zip(*observations, strict=True))
        dummies = [dates == month for month, _ in months[1:]] + [
            ids == listing_id for listing_id in set(ids)
        ]
        effects = np.linalg.lstsq(
            np.column_stack(dummies).astype(float), np.log(observed_prices)
        )[0]
        index = 100 * np.exp([0, *effects[: len(months) - 1]])
        expected = [
            (*month, float(value)) for month, value in zip(months, index, strict=True)
        ]
    assert_same_rows(
        histories.like_for_like_price_index(spark, data_dir).collect(), expected
    )


def test_price_index_covers_only_months_linked_to_base_month_by_listings(spark):
    prices_by_listing = {
        1: {"03-01": 100, "05-01": 110},
        2: {"04-01": 1000, "05-01": 2200},
        3: {"06-01": 50, "07-01": 60},
        4: {"03-01": 0, "06-01": 70},
    }
    rows = [
        listing(key, day, price_per_night=price)
        for key, history in prices_by_listing.items()
        for day, price in history.items()
    ]
    index_df = prices.like_for_like_index(deliveries(spark, LISTINGS, *rows))
    assert [row.price_index for row in sorted(index_df.collect())] == pytest.approx(
        [100, 50, 110, None, None]
    )
