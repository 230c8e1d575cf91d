"""Maintain the full SCD Type 2 history of listings from a stream with late-arriving versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import LISTINGS, LOAD_TIMESTAMP
from staylake.functions.rentals import price_band
from staylake.operators.joins import lookup
from staylake.operators.merge import get_latest_per_key
from staylake.operators.timeline import Timeline
from staylake.plans.warehouse import Warehouse
from staylake.sources.tables import KeyedTable
from staylake.streaming.job import StreamJob

PERIOD_KEYS = ["listing_id", "valid_from"]
PERIOD_COLUMNS = {
    **LISTINGS.fields,
    "price_per_night_tag": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}


class ListingHistory(StreamJob):
    """Store one validity period per version. Unlike the snapshot, this captures all versions, even out of order."""

    name = "listing_history"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        path = warehouse.path(self.name, "snapshots")
        self.periods = KeyedTable(
            self.spark, path, PERIOD_COLUMNS, PERIOD_KEYS, stamp="valid_from"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        self.periods.upsert(
            get_changed_periods(self.periods.read_for(batch), batch), label
        )

    def read(self) -> DataFrame:
        return self.periods.read()


def get_changed_periods(periods: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the periods that the updates add, replace or shorten. Only affected listings' periods are sorted."""
    incoming = updates.select(
        *LISTINGS.fields, F.col(LOAD_TIMESTAMP).alias("valid_from")
    )
    affected = lookup(
        periods, incoming.select("listing_id").distinct(), "listing_id", "left_semi"
    )
    existing = affected.select(*incoming.columns, F.struct("valid_to").alias("stored"))
    # `stored` is the final tie-breaker and null sorts lowest, so the stored version is kept over an exact duplicate.
    versions = get_latest_per_key(
        existing.unionByName(incoming, allowMissingColumns=True), PERIOD_KEYS
    )

    start_times = periods.select("valid_from").union(incoming.select("valid_from"))
    recomputed = Timeline.of(start_times, "listing_id", "valid_from").with_valid_to(
        versions
    )
    changed = recomputed.where(~F.struct("valid_to").eqNullSafe(F.col("stored")))
    return changed.withColumns(
        {"price_per_night_tag": price_band(), "is_current": F.isnull("valid_to")}
    )
