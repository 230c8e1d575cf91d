"""The date dimension of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.clock import day_of
from staylake.plans.warehouse import Warehouse
from staylake.sources.tables import Table

# Maps each integer column to the Spark `extract` field that populates it.
DATE_PARTS = {
    "year": "YEAR",
    "quarter": "QUARTER",
    "month": "MONTH",
    "day_of_month": "DAY",
    "iso_year": "YEAROFWEEK",
    "iso_week": "WEEK",
    "iso_weekday": "DAYOFWEEK_ISO",
}

CALENDAR_COLUMNS = {
    "calendar_date": "date",
    **dict.fromkeys(DATE_PARTS, "int"),
    "is_weekend": "boolean",
}


def date_dimension(warehouse: Warehouse) -> Table:
    """Return the gold `dim_date` table."""
    return Table(
        warehouse.spark,
        warehouse.path("dim_date", "gold"),
        CALENDAR_COLUMNS,
        stamp=None,
    )


def calendar(bookings: DataFrame) -> DataFrame:
    """Generate one row per day from the earliest booking date to the latest, inclusive."""
    booking_date = day_of("booking_date")
    date_range = bookings.agg(
        F.sequence(F.min(booking_date), F.max(booking_date)).alias("days")
    )
    date_parts = {
        name: F.extract(F.lit(part), "calendar_date").cast("int")
        for name, part in DATE_PARTS.items()
    }
    dates_df = date_range.select(F.explode("days").alias("calendar_date")).withColumns(
        date_parts
    )
    return dates_df.withColumn("is_weekend", F.col("iso_weekday") >= 6)


def update_date_dimension(warehouse: Warehouse, bookings: DataFrame) -> Table:
    """Overwrite the gold date dimension to cover the given current bookings, and return the table."""
    table = date_dimension(warehouse)
    table.replace(calendar(bookings))
    return table
