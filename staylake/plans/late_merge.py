"""Merge bookings from the ingestion pipe, which commits out of order, with those from scheduled loads.

A high-water mark would skip late-arriving records, so incoming and stored rows are compared by load timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS
from staylake.functions.rentals import booking_total
from staylake.plans import models
from staylake.plans.warehouse import Warehouse
from staylake.sources.tables import LatestRecordTable

# Origin is the final tiebreaker and the greater value wins, so a row from both sources is marked as scheduled.
SCHEDULED = "scheduled"
PIPE = "pipe"


class MergedBookings:
    """The latest record for each booking. Raw columns are retained as tiebreakers."""

    def __init__(self, warehouse: Warehouse):
        path = warehouse.path("merged_bookings", "silver")
        columns = {**BOOKINGS.columns, "origin": "string"}
        self.table = LatestRecordTable(warehouse.spark, path, columns, ["booking_id"])

    def merge(self, bookings: DataFrame, origin: str) -> int:
        """Upsert bookings. An older row never overwrites a newer one, so batches can arrive in any order."""
        return self.table.upsert(bookings.withColumn("origin", F.lit(origin)))

    def read(self) -> DataFrame:
        """Return the bookings with the silver schema plus `origin`."""
        with_total = self.table.read().withColumn(
            "total_booking_amount", booking_total()
        )
        return with_total.select(*models.SILVER_COLUMNS[BOOKINGS], "origin")
