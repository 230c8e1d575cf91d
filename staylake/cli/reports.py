"""Registry of the read-only reports available to the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from staylake.analytics import histories, hosts, prices, revenue, stays, trends
from staylake.audits import amounts, files, increments, keys, volume
from staylake.audits.dictionary import data_dictionary, documented_tables
from staylake.feeds import BOOKINGS, HOSTS, LISTINGS
from staylake.functions.clock import utc_now
from staylake.learning.demand import forecast_demand
from staylake.learning.nightly_prices import estimate_prices
from staylake.learning.segments import segment_listings
from staylake.market import MarketplaceViews
from staylake.plans.fact_upkeep import drift_report
from staylake.plans.names import publish_names
from staylake.plans.warehouse import Warehouse

FILE_AUDITS = {
    "listing": files.listing,
    "stage_manifest": files.manifest,
    "file_routing": files.routing,
    "load_error_report": files.bad_values,
    "csv_shape_audit": files.shapes,
}

MARKET_REPORTS: dict[str, Callable[[MarketplaceViews], DataFrame]] = {
    "duplicate_keys": lambda market: market.per_feed(keys.repeated_ids),
    "merge_conflicts": lambda market: market.per_feed(keys.conflicts),
    "raw_column_profile": lambda market: market.per_feed(volume.column_profile),
    "orphan_references": keys.orphan_references,
    "approx_hot_keys": keys.hot_references,
    "feed_freshness_gaps": volume.outages,
    "load_volume_anomalies": volume.daily_volume,
    "layer_reconciliation": increments.reconcile_bookings,
    "booking_amount_audit": amounts.overstated_totals,
    "bookings_point_in_time": histories.bookings_as_booked,
    "listing_host_timeline": histories.listing_host_timeline,
    "host_change_history": histories.host_standing_periods,
    "listing_price_changes": histories.price_changes,
    "booking_status_transitions": histories.status_transitions,
    "superhost_monthly_trend": lambda market: trends.superhost_trend(
        market.versions(HOSTS)
    ),
    "daily_listing_supply": lambda market: trends.listing_supply(
        market.versions(LISTINGS)
    ),
    "revenue_restatement": lambda market: trends.revenue_restatement(
        market.versions(BOOKINGS)
    ),
    "revenue_rollup": revenue.rollup,
    "cancellation_cube": revenue.cancellation_cube,
    "top_listings_per_city": revenue.top_listings,
    "rolling_revenue": revenue.rolling,
    "approx_total_quantiles": revenue.total_quantiles,
    "host_scorecard": hosts.scorecard,
    "host_cohort_retention": hosts.cohort_retention,
    "host_name_normalize": lambda market: hosts.normalized_names(
        market.current(HOSTS, "host_name")
    ),
    "host_transfer_groups": lambda market: hosts.transfer_groups(
        market.deliveries[LISTINGS]
    ),
    "listing_occupancy": stays.occupancy,
    "overlapping_stays": stays.double_bookings,
    "city_price_percentiles": lambda market: prices.price_quartiles(
        market.current(LISTINGS)
    ),
    "like_for_like_price_index": lambda market: prices.like_for_like_index(
        market.versions(LISTINGS)
    ),
    "nightly_price_model": lambda market: estimate_prices(market.current(LISTINGS)),
    "listing_segments": lambda market: segment_listings(market.current(LISTINGS)),
    "demand_forecast": lambda market: forecast_demand(market, utc_now().date()),
}


def _bind_to_raw_tables(
    report: Callable[[MarketplaceViews], DataFrame],
) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: report(MarketplaceViews(warehouse.raw_tables()))


def _build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    publish_names(warehouse)
    return data_dictionary(
        warehouse.spark, documented_tables(warehouse), warehouse.catalog_prefix
    )


REPORTS = {
    "fact_drift_report": drift_report,
    "warehouse_catalog": _build_data_dictionary,
    **{name: _bind_to_raw_tables(report) for name, report in MARKET_REPORTS.items()},
}
