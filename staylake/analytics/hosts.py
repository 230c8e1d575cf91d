"""Host-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.analytics.revenue import listing_metrics
from staylake.feeds import LISTINGS
from staylake.functions.clock import truncate_to_month
from staylake.functions.rentals import normalize_name
from staylake.market import MarketplaceViews
from staylake.operators.components import find_connected_components
from staylake.operators.joins import lookup
from staylake.operators.running import total, with_running_aggregates
from staylake.operators.sizing import materialize, materialize_if_large


def scorecard(market: MarketplaceViews) -> DataFrame:
    """Return each host's portfolio metrics, revenue rank and cumulative revenue share at or above that rank.

    An unpartitioned window would sort all hosts in a single task. Instead, the distinct revenue values are
    ranked in range buckets and the ranks are joined back.
    """
    listings = market.current(LISTINGS, "host_id")
    portfolios = (
        listings.join(listing_metrics(market), "listing_id", "left")
        .groupBy("host_id")
        .agg(
            F.count("*").alias("listings"),
            *(F.sum(name).alias(name) for name in ("bookings", "cancelled", "revenue"))
        )
    )
    hosts = market.known_hosts().join(portfolios, "host_id", "left")
    hosts = materialize(
        hosts.withColumns({name: F.zeroifnull(name) for name in portfolios.columns[1:]})
    )

    histogram = hosts.groupBy("revenue").agg(
        F.count("*").alias("hosts"), F.sum("revenue").alias("earned")
    )
    running_totals = with_running_aggregates(
        histogram,
        [],
        "revenue",
        F.shiftright("revenue", 16),
        True,
        ahead=total("hosts"),
        earned_ahead=total("earned"),
    )
    share = F.try_divide(
        F.col("earned_ahead") + F.col("earned"), hosts.agg(F.sum("revenue")).scalar()
    )
    ranks = running_totals.select(
        "revenue",
        (F.col("ahead") + 1).alias("revenue_rank"),
        share.alias("cumulative_share"),
    )
    return lookup(hosts, ranks, "revenue", "inner").select(
        *hosts.columns, "revenue_rank", "cumulative_share"
    )


def cohort_retention(market: MarketplaceViews) -> DataFrame:
    """Compute monthly host retention, with cohorts defined by the month of the first confirmed booking.

    A host is active in any month in which it has a confirmed booking.
    """
    bookings = market.confirmed_bookings().select(
        "listing_id", truncate_to_month("booking_date").alias("month")
    )
    host_months = market.with_listing(
        bookings, market.current(LISTINGS, "host_id")
    ).select("host_id", "month")
    # Deduplicating by host and month removes key skew, and the join and the window share one shuffle.
    active_months = (
        host_months.dropna()
        .distinct()
        .join(market.known_hosts(), "host_id", "left_semi")
    )
    cohorts = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("host_id"))
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    counts = cohorts.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count("*").alias("active_hosts")
    )
    # Every host is active in its cohort's first month, so the maximum count is the cohort size.
    with_cohort_size = counts.withColumn(
        "cohort_hosts", F.max("active_hosts").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active_hosts") / F.col("cohort_hosts")
    )


def normalized_names(hosts: DataFrame) -> DataFrame:
    """Return each current host's normalized name and how many hosts share it. The silver layer keeps raw names."""
    normalized = materialize_if_large(
        hosts.select("host_id", "host_name", normalize_name().alias("normalized_name"))
    )
    name_counts = normalized.groupBy("normalized_name").agg(
        F.count("*").alias("same_name_hosts")
    )
    return lookup(normalized, name_counts, "normalized_name").select(
        *normalized.columns, "same_name_hosts"
    )


def transfer_groups(listing_deliveries: DataFrame) -> DataFrame:
    """Group hosts into connected components linked by listing transfers. The group ID is the minimum host ID."""
    ownerships = listing_deliveries.select("listing_id", "host_id").dropna()
    # Linking each owner to the listing's minimum host ID connects them all without generating every pair.
    anchors = materialize_if_large(
        ownerships.groupBy("listing_id").agg(F.min("host_id").alias("anchor"))
    )
    components = find_connected_components(
        lookup(ownerships, anchors, "listing_id", "inner"), "host_id", "anchor"
    )

    listing_counts = anchors.groupBy(F.col("anchor").alias("host_id")).agg(
        F.count("*").alias("listings")
    )
    hosts = (
        ownerships.select("host_id").distinct().join(listing_counts, "host_id", "left")
    )
    members = materialize_if_large(
        hosts.join(
            components.withColumnRenamed("node", "host_id"), "host_id", "left"
        ).select("host_id", F.coalesce("root", "host_id").alias("group_id"), "listings")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_hosts"), F.sum("listings").alias("group_listings")
    )
    return lookup(members, groups, "group_id", "inner").select(
        "host_id", *groups.columns
    )
