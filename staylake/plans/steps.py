"""Refresh steps. Each incrementally updates one table from its upstream tables.

Each step tracks progress using only its target table. Steps are therefore idempotent, and an interrupted
refresh can be completed by rerunning it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, HOSTS, LISTINGS, SOURCE_FILE, LOAD_TIMESTAMP, Feed
from staylake.operators.history import compute_scd2_changes
from staylake.operators.skew import get_shuffle_partitions
from staylake.plans import models
from staylake.plans.warehouse import Warehouse
from staylake.sources.tables import Table


def to_bronze(deliveries: DataFrame) -> DataFrame:
    """Pass raw records through, adding a null source file column to externally loaded data that lacks one."""
    if SOURCE_FILE in deliveries.columns:
        return deliveries
    return deliveries.withColumn(SOURCE_FILE, F.lit(None).cast("string"))


def update_bronze(warehouse: Warehouse, feed: Feed, raw: Table | DataFrame) -> int:
    """Append new raw records, keeping every version. Like all steps, return the number of rows written."""
    bronze = warehouse.bronze(feed)
    return (
        0
        if bronze.has_caught_up(raw)
        else bronze.append(to_bronze(bronze.pending(raw)))
    )


def update_silver(
    warehouse: Warehouse, feed: Feed, deliveries: Table | DataFrame
) -> int:
    """Upsert the latest new record per key. Records above the high-water mark always supersede stored rows."""
    silver = warehouse.silver(feed)
    if silver.has_caught_up(deliveries):
        return 0
    return silver.upsert(
        models.silver(feed, silver.pending(deliveries)),
        dealt=get_shuffle_partitions(warehouse.spark),
    )


def update_dimension(warehouse: Warehouse, feed: Feed) -> int:
    """Upsert the silver rows above the dimension's high-water mark."""
    silver = warehouse.silver(feed)
    dimension = warehouse.dimension(feed)
    if dimension.has_caught_up(silver):
        return 0
    return dimension.upsert(
        models.dimension(feed, dimension.pending(silver)),
        dealt=silver.contents().buckets,
    )


def fact_rows(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    """Build fact rows for the given silver bookings using the current listings and hosts."""
    listings = warehouse.silver(LISTINGS).read_for(bookings)
    return models.fact(bookings, listings, warehouse.silver(HOSTS).read_for(listings))


def update_fact(warehouse: Warehouse) -> int:
    """Upsert bookings above the fact table's high-water mark. Later listing or host changes do not update rows."""
    silver = warehouse.silver(BOOKINGS)
    fact = warehouse.fact()
    return (
        0
        if fact.has_caught_up(silver)
        else fact.upsert(fact_rows(warehouse, fact.pending(silver)))
    )


def update_snapshot(warehouse: Warehouse, feed: Feed) -> int:
    """Apply SCD Type 2 changes for the silver rows written since the last snapshot update.

    Progress is tracked by silver's commit position, not load timestamps, so late rows from a rebuild are included.
    """
    silver = warehouse.silver(feed)
    history = warehouse.snapshot(feed)
    last_position = history.last_label()
    position = silver.position()
    if last_position == position:
        return 0
    updates = silver.written_since(last_position)
    # Use a sort-merge join: a broadcast would collect the full-width open versions, at several times their size on disk.
    changes = compute_scd2_changes(
        history.read_for(updates).hint("merge"), updates, feed.key, LOAD_TIMESTAMP
    )
    return history.upsert(changes, position, dealt=silver.contents().buckets)
