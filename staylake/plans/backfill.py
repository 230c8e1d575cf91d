"""Resumable backfill that processes a backlog one load month at a time."""

from collections.abc import Iterator, Mapping
from datetime import date, datetime, time
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, LOAD_TIMESTAMP, Feed
from staylake.functions.clock import truncate_to_month, timestamp_literal
from staylake.functions.rentals import sum_or_zero
from staylake.operators.merge import union_all
from staylake.operators.sizing import is_broadcastable, materialize
from staylake.plans import steps
from staylake.plans.refresh import update_silver_layer
from staylake.plans.warehouse import Warehouse
from staylake.session import run_concurrently
from staylake.sources.tables import KeyedTable

PROGRESS_COLUMNS = {
    "month": "date",
    "inserted": "bigint",
    "updated": "bigint",
    "fact_rows": "bigint",
    "no_listing_rows": "bigint",
    "no_host_rows": "bigint",
    "total_amount": "bigint",
    "price_sum": "bigint",
}


def progress(warehouse: Warehouse) -> KeyedTable:
    """Return the progress table: one row per completed month, with fact table metrics as of that month."""
    path = warehouse.path("backfill_progress", "gold")
    return KeyedTable(warehouse.spark, path, PROGRESS_COLUMNS, ["month"], stamp=None)


def backfill(warehouse: Warehouse, raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Run or resume the backfill to completion and return the progress table."""
    for _ in backfill_months(warehouse, raw):
        pass
    return progress(warehouse).read()


def backfill_months(
    warehouse: Warehouse, raw: Mapping[Feed, DataFrame]
) -> Iterator[date]:
    """Merge each pending month's rows with non-null keys into silver and the fact table, then yield the month.

    A month is complete once its progress row is written, but the latest completed month is reprocessed if new rows
    have arrived for it or an earlier month. Reprocessing is idempotent: the high-water marks skip rows that are
    already merged, and the progress row is derived from the fact table alone.
    """
    backlog = dict(
        zip(
            raw,
            run_concurrently(
                warehouse.spark,
                [partial(_partition_by_month, df) for df in raw.values()],
            ),
        )
    )
    progress_table = progress(warehouse)
    last_completed = progress_table.read().agg(F.max("month")).first()[0]

    def get_batch(after: date | None, month: date) -> dict[Feed, DataFrame]:
        in_range = (F.col("month") <= month) & (
            F.col("month") > after if after else F.lit(True)
        )
        return {
            feed: df.where(in_range & F.isnotnull(feed.key)).drop("month")
            for feed, df in backlog.items()
        }

    month_rows = (
        union_all(df.select("month") for df in backlog.values())
        .dropna()
        .distinct()
        .collect()
    )
    pending_months = sorted(
        month for (month,) in month_rows if not last_completed or month > last_completed
    )
    if last_completed and _has_new_rows(
        warehouse, last_completed, get_batch(None, last_completed)
    ):
        pending_months.insert(0, last_completed)
    for previous_month, month in pairwise([None, *pending_months]):
        update_silver_layer(warehouse, get_batch(previous_month, month))
        steps.update_fact(warehouse)
        progress_table.upsert(
            _build_progress_row(warehouse.fact().read(), progress_table.read(), month),
            _build_month_label(warehouse, month),
        )
        yield month


def _has_new_rows(
    warehouse: Warehouse, month: date, deliveries: Mapping[Feed, DataFrame]
) -> bool:
    """Check a completed month for rows above silver's high-water marks, or merged but not recorded by a failed run."""
    high_water = warehouse.silver(BOOKINGS).high_water()
    if (
        high_water
        and high_water.date().replace(day=1) <= month
        and progress(warehouse).last_label() != _build_month_label(warehouse, month)
    ):
        return True
    return not all(
        warehouse.silver(feed).pending(df).isEmpty() for feed, df in deliveries.items()
    )


def _build_month_label(warehouse: Warehouse, month: date) -> str:
    return f"{month} up to {warehouse.silver(BOOKINGS).high_water()}"


def _partition_by_month(deliveries: DataFrame) -> DataFrame:
    """Add the load `month`. A large backlog is written once, partitioned by month, to avoid repeated full scans."""
    df = deliveries.withColumn("month", truncate_to_month(LOAD_TIMESTAMP))
    return df if is_broadcastable(df) else materialize(df, "month")


def _build_progress_row(
    fact: DataFrame, progress_df: DataFrame, month: date
) -> DataFrame:
    previous_row_count = (
        progress_df.where(F.col("month") < month)
        .agg(F.zeroifnull(F.max("fact_rows")))
        .scalar()
    )
    totals = fact.agg(
        F.lit(month).alias("month"),
        F.count("*").alias("fact_rows"),
        F.count_if(
            F.col(LOAD_TIMESTAMP) >= timestamp_literal(datetime.combine(month, time()))
        ).alias("merged"),
        F.count_if(F.isnull("listing_id")).alias("no_listing_rows"),
        F.count_if(F.isnull("host_id")).alias("no_host_rows"),
        sum_or_zero("total_booking_amount").alias("total_amount"),
        sum_or_zero("price_per_night").alias("price_sum"),
    )
    metrics_df = totals.withColumn("inserted", F.col("fact_rows") - previous_row_count)
    return metrics_df.withColumn("updated", F.col("merged") - F.col("inserted"))
