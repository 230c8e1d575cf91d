"""Streaming jobs that compute booking metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, LOAD_TIMESTAMP
from staylake.functions.clock import day_of, hour_of, seconds_between
from staylake.functions.rentals import (
    CANCELLED,
    CONFIRMED,
    booking_total,
    has_status,
    is_total_missing,
    sum_or_zero,
)
from staylake.operators.merge import get_rows_to_upsert
from staylake.operators.sizing import cached
from staylake.plans.warehouse import Warehouse
from staylake.sources.tables import KeyedTable, Table
from staylake.streaming.job import StreamJob

DAILY_METRICS = ("bookings", "confirmed", "cancelled", "revenue")
HOURLY_METRICS = (
    "row_count",
    "null_ids",
    "null_listings",
    "null_totals",
    "slow_rows",
    "max_delay_seconds",
)
SLOW_COMMIT_SECONDS = 3600


class DailyRevenue(StreamJob):
    """Tracks booking counts and confirmed revenue per stay date. An update retracts the old record's contribution."""

    name = "daily_revenue"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        columns = {"day": "date", **dict.fromkeys(DAILY_METRICS, "bigint")}
        self.daily = Table(
            self.spark, warehouse.path(self.name, "marts"), columns, stamp=None
        )
        self.counted = KeyedTable(
            self.spark,
            warehouse.path("counted_bookings", "silver"),
            BOOKINGS.columns,
            ["booking_id"],
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        with cached(
            get_rows_to_upsert(
                batch_df,
                self.counted.read_for(batch_df),
                "booking_id",
                [LOAD_TIMESTAMP],
            )
        ) as upserts_df:
            deltas_df = _compute_metric_deltas(upserts_df, F.lit(1)).unionByName(
                _compute_metric_deltas(upserts_df.select("stored.*"), F.lit(-1))
            )
            grouped_by_day = self.daily.read().unionByName(deltas_df).groupBy("day")
            metrics_df = grouped_by_day.agg(
                *(sum_or_zero(metric).alias(metric) for metric in DAILY_METRICS)
            )
            # Write the metrics first: the deltas can only be computed while the old booking rows are still stored.
            self.daily.replace(metrics_df.where(F.col("bookings") > 0), label)
            self.counted.upsert(upserts_df, label)

    def read(self) -> DataFrame:
        return self.daily.read()


def _compute_metric_deltas(bookings_df: DataFrame, sign: Column) -> DataFrame:
    return bookings_df.dropna(subset=["booking_date"]).select(
        day_of("booking_date").alias("day"),
        sign.alias("bookings"),
        F.when(has_status(CONFIRMED), sign).alias("confirmed"),
        F.when(has_status(CANCELLED), sign).alias("cancelled"),
        F.when(has_status(CONFIRMED), sign * booking_total()).alias("revenue"),
    )


class PipeQualityMetrics(StreamJob):
    """Tracks row counts, null counts and commit latency of pipe-ingested bookings, per hour of load time.

    This is a streaming aggregation without a watermark: its state grows by one row per hour, and data that
    arrives days late still updates its window. Spark keeps one state store per shuffle partition, so start this
    job with a low shuffle partition count.
    """

    name = "pipe_quality"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        columns = {
            "window_start": "timestamp_ntz",
            **dict.fromkeys(HOURLY_METRICS, "bigint"),
            "passed": "boolean",
        }
        path = warehouse.path(self.name, "marts")
        self.hourly = KeyedTable(
            self.spark, path, columns, ["window_start"], stamp="window_start"
        )

    def combine(self, bookings_df: DataFrame) -> DataFrame:
        delay_seconds = F.floor(seconds_between(LOAD_TIMESTAMP, "committed_at")).cast(
            "bigint"
        )
        metrics_df = bookings_df.groupBy(
            hour_of(LOAD_TIMESTAMP).alias("window_start")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("booking_id")).alias("null_ids"),
            F.count_if(F.isnull("listing_id")).alias("null_listings"),
            F.count_if(is_total_missing()).alias("null_totals"),
            F.count_if(delay_seconds > SLOW_COMMIT_SECONDS).alias("slow_rows"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
        return metrics_df.withColumn(
            "passed", F.expr("null_ids + null_listings + null_totals = 0")
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        # Omit the label so that replays are not skipped: upserting totals is idempotent, and Spark only commits
        # a batch's state if the batch is consumed.
        self.hourly.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.hourly.read()
