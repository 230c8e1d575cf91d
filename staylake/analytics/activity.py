"""Approximate distinct counts of delivered listings and bookings, computed from stored daily sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.feeds import LOAD_TIMESTAMP
from staylake.functions.clock import day_of, truncate_to_month
from staylake.plans.warehouse import Warehouse
from staylake.sources.tables import KeyedTable, Table

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
LOG2_REGISTERS = 14
COUNTED = {"listings": "listing_id", "bookings": "booking_id"}
SUMMARY_COLUMNS = {
    "day": "date",
    LOAD_TIMESTAMP: "timestamp_ntz",
    "row_count": "bigint",
    **dict.fromkeys(COUNTED, "binary"),
}


class DailyActivity:
    """One summary row per load day: latest load timestamp, row count and a HyperLogLog sketch per ID column."""

    def __init__(self, warehouse: Warehouse):
        path = warehouse.path("daily_booking_activity", "marts")
        self.summaries = KeyedTable(warehouse.spark, path, SUMMARY_COLUMNS, ["day"])

    def update(self, deliveries: Table | DataFrame) -> None:
        """Sketch the booking deliveries above the high-water mark and upsert them into the daily summaries."""
        updates = (
            self.summaries.pending(deliveries)
            .groupBy(day_of(LOAD_TIMESTAMP).alias("day"))
            .agg(
                F.max(LOAD_TIMESTAMP).alias(LOAD_TIMESTAMP),
                F.count("*").alias("row_count"),
                *(_sketch(column).alias(name) for name, column in COUNTED.items()),
            )
        )
        if high_water_mark := self.summaries.high_water():
            last_summary = self.summaries.read().where(
                F.col("day") == high_water_mark.date()
            )
            updates = (
                updates.unionByName(last_summary)
                .groupBy("day")
                .agg(F.max(LOAD_TIMESTAMP).alias(LOAD_TIMESTAMP), *_merged())
            )
        self.summaries.upsert(updates)

    def report(self) -> DataFrame:
        """Return row, listing and booking counts at the `day`, `month` and `all` levels, reading only the summaries."""
        level = F.lit(["day", "month", "all"])[F.bit_count(F.grouping_id())]
        periods = (
            self.summaries.read()
            .withColumn("month", truncate_to_month("day"))
            .rollup("month", "day")
            .agg(
                level.alias("level"),
                day_of(F.min(LOAD_TIMESTAMP)).alias("first_day"),
                *_merged(),
            )
        )
        return periods.select(
            "level",
            F.coalesce("day", "month", "first_day").alias("period_start"),
            "row_count",
            *(F.hll_sketch_estimate(name).alias(name) for name in COUNTED),
        )


def _sketch(column: str) -> Column:
    # Hash first, because the sketch would ignore an empty-string ID.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), LOG2_REGISTERS
    )


def _merged() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in COUNTED),
    ]
