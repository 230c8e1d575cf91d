"""Audits of feed freshness, load volume and column statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.feeds import LOAD_TIMESTAMP, Feed
from staylake.functions.clock import day_of, hour_of, seconds_between
from staylake.market import MarketplaceViews
from staylake.session import create_local_df

BASELINE_DAYS = 14

# Profiling unpivots all columns into one value column per type family.
_FAMILY_TYPES = {
    "number": "bigint",
    "time": "timestamp_ntz",
    "text": "string",
    "flag": "boolean",
}
_FAMILY_BY_TYPE = {
    "date": "time",
    **{data_type: family for family, data_type in _FAMILY_TYPES.items()},
}


def outages(market: MarketplaceViews, longer_than_hours: int = 2) -> DataFrame:
    """Return gaps between loads that exceed `longer_than_hours`, with the row count of the load that ended each.

    A gap of an hour or more cannot fit within one clock hour, so the window needs only one row per hour,
    regardless of the number of loads.
    """
    loads = _load_timestamps(market).groupBy("table_name", LOAD_TIMESTAMP).count()
    hourly_loads = loads.groupBy(
        "table_name", hour_of(LOAD_TIMESTAMP).alias("hour")
    ).agg(
        F.min(LOAD_TIMESTAMP).alias("gap_end"),
        F.min_by("count", LOAD_TIMESTAMP).alias("catch_up_rows"),
        F.max(LOAD_TIMESTAMP).alias("last_load"),
    )
    hourly_window = Window.partitionBy("table_name").orderBy("hour")
    gaps = hourly_loads.withColumn("gap_start", F.lag("last_load").over(hourly_window))
    gap_seconds = seconds_between("gap_start", "gap_end")
    return gaps.where(gap_seconds > longer_than_hours * 3600).select(
        "table_name",
        "gap_start",
        "gap_end",
        F.floor(gap_seconds).cast("bigint").alias("gap_seconds"),
        "catch_up_rows",
    )


def daily_volume(market: MarketplaceViews) -> DataFrame:
    """Return daily row counts per table, flagged `low` below half and `high` above twice the trailing median."""
    daily_window = Window.partitionBy("table_name").orderBy("load_day")
    daily_counts = (
        _load_timestamps(market)
        .groupBy("table_name", day_of(LOAD_TIMESTAMP).alias("load_day"))
        .count()
    )
    date_ranges = daily_counts.withColumn(
        "quiet_until", F.coalesce(F.lead("load_day").over(daily_window) - 1, "load_day")
    )
    filled_counts = date_ranges.select(
        "table_name",
        "count",
        F.posexplode(F.sequence("load_day", "quiet_until")).alias("offset", "load_day"),
    ).select(
        "table_name",
        "load_day",
        F.when(F.col("offset") == 0, F.col("count")).otherwise(0).alias("row_count"),
    )

    baseline_window = daily_window.rowsBetween(-BASELINE_DAYS, -1)
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    median = F.when(
        F.count("*").over(baseline_window) == BASELINE_DAYS,
        F.percentile(row_count, 0.5).over(baseline_window),
    )
    flag = (
        F.when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .when(baseline.isNotNull(), "normal")
    )
    return filled_counts.withColumn("baseline", median).withColumn("flag", flag)


def column_profile(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and range of every column in a single table scan."""
    unpivoted = deliveries.select(
        F.inline(
            F.array(
                *(
                    _column_value_struct(name, data_type)
                    for name, data_type in feed.columns.items()
                )
            )
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    # Placeholder rows keep every column in the profile even if the table is empty.
    placeholders = create_local_df(
        deliveries.sparkSession,
        [(name, 0) for name in feed.columns],
        {"column_name": "string", "count": "bigint"},
    )
    is_null = F.expr(" AND ".join(f"{family} IS NULL" for family in _FAMILY_TYPES))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            F.max(F.length("text")).cast("bigint").alias("max_length"),
        )
    )


def _load_timestamps(market: MarketplaceViews) -> DataFrame:
    return market.per_feed(lambda _, deliveries: deliveries.select(LOAD_TIMESTAMP))


def _column_value_struct(name: str, data_type: str) -> Column:
    field_exprs = (
        f"CAST({name if family == _FAMILY_BY_TYPE[data_type] else 'NULL'} AS {family_type}) AS {family}"
        for family, family_type in _FAMILY_TYPES.items()
    )
    return F.struct(F.lit(name).alias("column_name"), *map(F.expr, field_exprs))
