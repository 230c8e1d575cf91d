"""Track bookings that arrive before their listing (a late-arriving dimension)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import LOAD_TIMESTAMP
from staylake.functions.clock import hours_interval, timestamp_literal
from staylake.operators.joins import lookup
from staylake.operators.merge import with_target_row
from staylake.operators.sizing import materialize_if_large
from staylake.plans.warehouse import Warehouse
from staylake.sources.tables import KeyedTable
from staylake.streaming.job import StreamJob

MAX_WAIT_HOURS = 168

WAITING = "waiting"
RELEASED = "released"
EXPIRED = "expired"
# Initially held, until a late-arriving listing row showed that the listing already existed.
CLEARED = "cleared"

ARRIVAL_COLUMNS = {"listing_id": "bigint", "arrived_at": "timestamp_ntz"}
HOLD_KEYS = {
    "booking_id": "string",
    "listing_id": "bigint",
    LOAD_TIMESTAMP: "timestamp_ntz",
}
HOLD_COLUMNS = {**HOLD_KEYS, "outcome": "string", "released_at": "timestamp_ntz"}


class LateListingMatcher(StreamJob):
    """Hold bookings loaded before their listing's earliest timestamp. Takes the bookings and listings streams.

    A hold is released if the listing arrives within `MAX_WAIT_HOURS`, and expires once the listing high-water
    mark passes that deadline. Outcomes depend only on load timestamps, so they are revised if a listing row
    with an earlier timestamp arrives late.
    """

    name = "late_listing_match"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        path = warehouse.path("listing_arrivals", "silver")
        self.arrivals = KeyedTable(
            self.spark, path, ARRIVAL_COLUMNS, ["listing_id"], stamp="arrived_at"
        )
        self.holds = KeyedTable(
            self.spark,
            warehouse.path("held_bookings", "silver"),
            HOLD_COLUMNS,
            [*HOLD_KEYS],
        )

    def combine(self, bookings: DataFrame, listings: DataFrame) -> DataFrame:
        """Union the two streams. Rows with a null `booking_id` are listings."""
        arrivals = listings.select("listing_id", LOAD_TIMESTAMP).dropna()
        return (
            bookings.select(*HOLD_KEYS)
            .dropna()
            .unionByName(arrivals, allowMissingColumns=True)
        )

    def process(self, batch: DataFrame, label: str) -> None:
        first_arrivals = (
            batch.where(F.isnull("booking_id"))
            .groupBy("listing_id")
            .agg(F.min(LOAD_TIMESTAMP).alias("arrived_at"))
        )
        self.arrivals.upsert(self._earlier_arrivals(first_arrivals), label)
        bookings = batch.where(F.isnotnull("booking_id"))
        candidates = self._revisable_holds(first_arrivals).unionByName(
            bookings, allowMissingColumns=True
        )
        self.holds.upsert(self._changed_holds(materialize_if_large(candidates)), label)

    def finish(self) -> None:
        """Expire all holds that are still waiting. Call this after the streams have ended."""
        waiting = self.holds.read().where(F.col("outcome") == WAITING)
        self.holds.upsert(waiting.withColumn("outcome", F.lit(EXPIRED)))

    def read(self) -> DataFrame:
        return self.holds.read().where(F.col("outcome") != CLEARED)

    def _earlier_arrivals(self, first_arrivals: DataFrame) -> DataFrame:
        joined = with_target_row(
            first_arrivals, self.arrivals.read_for(first_arrivals), ["listing_id"]
        )
        return joined.where(
            F.isnull("stored") | (F.col("arrived_at") < F.col("stored.arrived_at"))
        )

    def _revisable_holds(self, first_arrivals: DataFrame) -> DataFrame:
        """Return waiting holds, plus resolved holds for listings whose earliest timestamp was set by this batch."""
        updated_ids = first_arrivals.join(
            self.arrivals.read_for(first_arrivals), list(ARRIVAL_COLUMNS), "left_semi"
        ).select("listing_id")
        holds = self.read().select(
            *HOLD_KEYS, F.struct("outcome", "released_at").alias("stored")
        )
        is_waiting = F.col("stored.outcome") == WAITING
        return holds.where(is_waiting).unionByName(
            lookup(holds.where(~is_waiting), updated_ids, "listing_id", "left_semi")
        )

    def _changed_holds(self, candidates: DataFrame) -> DataFrame:
        new_state = F.struct("outcome", "released_at")
        arrived_at = F.col("arrived_at")
        joined = lookup(candidates, self.arrivals.read_for(candidates), "listing_id")
        # A listing's earliest timestamp can only decrease, so a new booking that needs no hold now never will.
        relevant = joined.where(
            F.isnotnull("stored")
            | F.isnull(arrived_at)
            | (arrived_at > F.col(LOAD_TIMESTAMP))
        )
        deduplicated = relevant.groupBy(*HOLD_KEYS, arrived_at).agg(
            F.max("stored").alias("stored")
        )

        deadline = F.col(LOAD_TIMESTAMP) + hours_interval(MAX_WAIT_HOURS)
        is_overdue = timestamp_literal(self.arrivals.high_water()) > deadline
        outcome = (
            F.when(arrived_at <= F.col(LOAD_TIMESTAMP), CLEARED)
            .when(arrived_at <= deadline, RELEASED)
            .when(is_overdue | (F.col("stored.outcome") == EXPIRED), EXPIRED)
            .otherwise(WAITING)
        )
        evaluated = deduplicated.withColumn("outcome", outcome)
        evaluated = evaluated.withColumn(
            "released_at", F.when(F.col("outcome") == RELEASED, arrived_at)
        )
        return evaluated.where(~new_state.eqNullSafe(F.col("stored")))
