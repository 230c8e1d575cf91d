"""Change data capture (CDC) for bookings: a current-state table and a change feed of its upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS
from staylake.operators.merge import with_target_row
from staylake.plans import models
from staylake.plans.warehouse import Warehouse
from staylake.sources.tables import KeyedTable, Table

COMPARED_COLUMNS = (
    "listing_id",
    "booking_date",
    "total_booking_amount",
    "booking_status",
)

CHANGE_COLUMNS = {
    "run_no": "int",
    "operation": "string",
    **models.SILVER_COLUMNS[BOOKINGS],
    "old_total": "bigint",
    "old_status": "string",
}


def classify_changes(delta: DataFrame, target: DataFrame) -> DataFrame:
    """Add the `operation` (insert, update or unchanged) and the previous total and status to each silver booking."""
    is_unchanged = F.struct(*COMPARED_COLUMNS) == F.struct(
        *(f"stored.{name}" for name in COMPARED_COLUMNS)
    )
    operation = (
        F.when(F.isnull("stored"), "insert")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
    )
    return with_target_row(delta, target, ["booking_id"]).select(
        *delta.columns,
        operation.alias("operation"),
        F.col("stored.total_booking_amount").alias("old_total"),
        F.col("stored.booking_status").alias("old_status"),
    )


class BookingChangeFeed:
    """A change feed that writes to the change table first, then applies those changes to the bookings table.

    If a run fails between the two writes, the next run replays the stored changes instead of recomputing them,
    so every change is published exactly once.
    """

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        columns = models.SILVER_COLUMNS[BOOKINGS]
        self.changes = Table(
            spark, warehouse.path("booking_changes", "silver"), CHANGE_COLUMNS
        )
        self.bookings = KeyedTable(
            spark, warehouse.path("tracked_bookings", "silver"), columns, ["booking_id"]
        )

    def update(self, source: Table | DataFrame, run_no: int) -> None:
        """Publish and apply the changes from source rows above the high-water mark."""
        self._apply_changes()
        delta = models.to_silver(
            BOOKINGS, models.current(BOOKINGS, self.changes.pending(source))
        )
        changes = classify_changes(delta, self.bookings.read_for(delta))
        self.changes.append(changes.withColumn("run_no", F.lit(run_no)))
        self._apply_changes()

    def read(self) -> DataFrame:
        """Return the consumer-facing feed, with the total and status before and after each change."""
        return self.changes.read().selectExpr(
            "run_no",
            "booking_id",
            "operation",
            "old_total",
            "total_booking_amount AS new_total",
            "old_status",
            "booking_status AS new_status",
        )

    def _apply_changes(self) -> None:
        if self.changes.is_ahead_of(self.bookings):
            self.bookings.upsert(self.bookings.pending(self.changes))
