"""Audits of the rows that incremental runs select or miss."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, LISTINGS, LOAD_TIMESTAMP, Feed
from staylake.functions.clock import (
    day_of,
    hour_from,
    truncate_to_month,
    timestamp_literal,
)
from staylake.functions.rentals import booking_total
from staylake.market import MarketplaceViews
from staylake.operators.high_water import coalesce_timestamp, high_water
from staylake.operators.joins import lookup
from staylake.operators.running import highest, running_min, with_running_aggregates
from staylake.operators.sizing import materialize_if_large
from staylake.operators.timeline import Timeline
from staylake.plans.quarantine import with_host_match


def preview_incremental_load(
    feed: Feed, source: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows and ids each target would load, with and without a default high-water mark for empty targets.

    All scenarios share one scan of the source, and only rows selected by at least one scenario are shuffled.
    """
    scenarios = []
    for name, target in targets.items():
        max_timestamp = timestamp_literal(
            high_water(target, LOAD_TIMESTAMP, floor=None).first().high_water
        )
        scenarios += [
            (name, True, coalesce_timestamp(max_timestamp)),
            (name, False, max_timestamp),
        ]
    new_rows = source.where(
        F.col(LOAD_TIMESTAMP) > F.least(*(watermark for _, _, watermark in scenarios))
    )
    counts_by_id = new_rows.groupBy(feed.key).agg(
        *(
            F.count_if(F.col(LOAD_TIMESTAMP) > watermark).alias(f"rows_{i}")
            for i, (_, _, watermark) in enumerate(scenarios)
        )
    )
    summaries = (
        F.struct(
            F.lit(name).alias("target"),
            F.lit(with_floor).alias("with_floor"),
            watermark.alias("high_water"),
            F.zeroifnull(F.sum(f"rows_{i}")).alias("admitted_rows"),
            F.count_if(F.isnotnull(feed.key) & (F.col(f"rows_{i}") > 0)).alias(
                "admitted_ids"
            ),
        )
        for i, (name, with_floor, watermark) in enumerate(scenarios)
    )
    return counts_by_id.agg(F.array(*summaries).alias("cases")).select(
        F.inline("cases")
    )


def missed_by_hourly_runs(piped: DataFrame) -> DataFrame:
    """Return pipe-loaded bookings committed after an hourly run's high-water mark had reached their load timestamp."""
    bookings = piped.select(
        "booking_id",
        LOAD_TIMESTAMP,
        "committed_at",
        hour_from("committed_at").alias("first_seen_run"),
    )
    runs = bookings.groupBy("first_seen_run").agg(F.max(LOAD_TIMESTAMP).alias("newest"))
    watermarks = with_running_aggregates(
        runs,
        [],
        "first_seen_run",
        truncate_to_month("first_seen_run"),
        high_water=highest("newest"),
    )
    joined = lookup(
        bookings, materialize_if_large(watermarks), "first_seen_run", "inner"
    )
    return joined.where(F.col(LOAD_TIMESTAMP) <= F.col("high_water")).select(
        *bookings.columns, "high_water"
    )


def missed_by_snapshots(
    feed: Feed, deliveries: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the versions that are overwritten in silver before a snapshot captures them.

    Each run reads the rows loaded before its cutoff, and a final run reads all rows. A run captures only the
    latest new version of each id.
    """
    run_number = sum(
        (
            (F.col(LOAD_TIMESTAMP) >= timestamp_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        F.lit(1),
    )
    timeline = Timeline.of(deliveries, feed.key, LOAD_TIMESTAMP)
    # Rank the subsequent versions by earliest run, then by latest load timestamp within that run.
    with_next_capture = timeline.looking_ahead(
        timeline.moments(deliveries),
        overwritten_at=running_min(LOAD_TIMESTAMP),
        next_capture=highest(
            F.struct((-run_number).alias("earliness"), LOAD_TIMESTAMP)
        ),
    )
    return with_next_capture.where(
        F.col("next_capture.earliness") == -run_number
    ).select(
        F.col(feed.key).cast("string").alias("id"),
        LOAD_TIMESTAMP,
        "overwritten_at",
        F.col("next_capture")[LOAD_TIMESTAMP].alias("captured_at"),
    )


def reconcile_bookings(market: MarketplaceViews) -> DataFrame:
    """Reconcile booking row counts and amounts between the raw table and a rebuilt mart, per load day."""
    deliveries = market.deliveries[BOOKINGS]
    listings = market.current(LISTINGS, "host_id")
    hosts = market.known_hosts()
    load_day = day_of(LOAD_TIMESTAMP).alias("load_day")
    has_host = F.col("has_host")
    raw_counts = deliveries.groupBy(load_day).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.isnull("booking_id")).alias("keyless_rows"),
    )
    bookings = market.current(BOOKINGS).select(
        load_day, "listing_id", booking_total().alias("total")
    )
    current_metrics = (
        with_host_match(bookings, listings, hosts, keys_like=deliveries)
        .groupBy("load_day")
        .agg(
            F.count("*").alias("current_rows"),
            F.count_if(has_host.isNull()).alias("no_listing_rows"),
            F.count_if(~has_host).alias("no_host_rows"),
            F.count_if(has_host).alias("matched_rows"),
            F.sum("total").alias("current_amount"),
            F.sum(F.when(has_host, F.col("total"))).alias("matched_amount"),
        )
    )
    metric_columns = current_metrics.columns[1:]
    daily_metrics = raw_counts.join(current_metrics, "load_day", "left").withColumns(
        {name: F.zeroifnull(name) for name in metric_columns}
    )
    superseded_count = F.expr("raw_rows - keyless_rows - current_rows").alias(
        "superseded_rows"
    )
    return daily_metrics.select(*raw_counts.columns, superseded_count, *metric_columns)
