"""Streaming jobs that maintain booking tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, LOAD_TIMESTAMP
from staylake.operators.merge import union_all
from staylake.plans import models, steps
from staylake.plans.warehouse import Warehouse
from staylake.session import run_concurrently
from staylake.sources.tables import LatestRecordTable, Table
from staylake.streaming.job import StreamJob


class LiveBookings(StreamJob):
    """Keeps the latest record per booking, regardless of arrival order. Rows with a null ID go to `keyless`."""

    name = "live_bookings"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.latest = LatestRecordTable(
            self.spark,
            warehouse.path(self.name, "silver"),
            BOOKINGS.columns,
            ["booking_id"],
        )
        self.keyless = Table(
            self.spark, warehouse.path("keyless_bookings", "silver"), BOOKINGS.columns
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self.latest.upsert(batch_df, label),
                lambda: self.keyless.append(
                    batch_df.where(F.isnull("booking_id")), label
                ),
            ],
        )

    def read(self) -> DataFrame:
        return models.to_silver(BOOKINGS, self.latest.read())


class LiveFact(StreamJob):
    """Appends one fact row per booking record, enriched with the silver listings and hosts as of processing time."""

    name = "live_fact"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.facts = Table(
            self.spark, warehouse.path(self.name, "gold"), models.FACT_COLUMNS
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.facts.append(
            steps.fact_rows(self.warehouse, models.to_silver(BOOKINGS, batch_df)), label
        )

    def read(self) -> DataFrame:
        return self.facts.read()


class DeliveryDeduplicator(StreamJob):
    """Unions booking streams, drops null IDs and deduplicates records by content, ignoring ingestion timestamps.

    Previously seen records are kept in Spark's state store, so the cost of a batch does not grow with history.
    An aggregation is used instead of `dropDuplicates` because it also combines duplicates before the shuffle.
    """

    name = "distinct_deliveries"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.passed_on = Table(
            self.spark, warehouse.path(self.name, "bronze"), BOOKINGS.columns
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        bookings_df = union_all(
            stream.select(*BOOKINGS.columns) for stream in streams
        ).dropna(subset=["booking_id"])
        # In a streaming query this is the micro-batch timestamp, which is restored from the checkpoint on replay.
        df = bookings_df.withColumn("batch", F.current_timestamp())
        is_new = (F.min("batch") == F.max("batch")).alias("is_new")
        return (
            df.groupBy(*BOOKINGS.fields)
            .agg(F.min(LOAD_TIMESTAMP).alias(LOAD_TIMESTAMP), is_new)
            .where("is_new")
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        if label == self.passed_on.last_label():
            # The rows are already written, but Spark only commits a batch's state if the batch is consumed.
            batch_df.count()
        else:
            self.passed_on.append(batch_df, label)

    def read(self) -> DataFrame:
        return self.passed_on.read()
