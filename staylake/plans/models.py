"""Table models, defined as pure DataFrame transformations.

raw records -> silver -> dimensions ---+
               silver -> fact ---------+-> mart
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from staylake.feeds import (
    BOOKINGS,
    HOSTS,
    LISTINGS,
    SOURCE_FILE,
    LOAD_TIMESTAMP,
    Columns,
    Feed,
)
from staylake.functions.rentals import booking_total, price_band, response_band
from staylake.operators.joins import denormalize, join_foreign_key_chain
from staylake.operators.merge import deduplicate, get_latest_per_key

DIMENSION_TIMESTAMP_COLUMNS = {
    HOSTS: "hosts_created_at",
    LISTINGS: "listings_created_at",
    BOOKINGS: "booking_created_at",
}

_COLUMN_TYPES = {
    **HOSTS.columns,
    **LISTINGS.columns,
    **BOOKINGS.columns,
    **dict.fromkeys(DIMENSION_TIMESTAMP_COLUMNS.values(), "timestamp_ntz"),
    "response_rate_quality": "string",
    "price_per_night_tag": "string",
    "total_booking_amount": "bigint",
}


def _build_schema(*names: str) -> Columns:
    return {name: _COLUMN_TYPES[name] for name in names}


SILVER_COLUMNS = {
    HOSTS: _build_schema(*HOSTS.fields, "response_rate_quality", LOAD_TIMESTAMP),
    LISTINGS: _build_schema(*LISTINGS.fields, "price_per_night_tag", LOAD_TIMESTAMP),
    BOOKINGS: _build_schema(
        "booking_id",
        "listing_id",
        "booking_date",
        "total_booking_amount",
        "booking_status",
        LOAD_TIMESTAMP,
    ),
}

FACT_COLUMNS = _build_schema(
    "booking_id",
    "total_booking_amount",
    LOAD_TIMESTAMP,
    "listing_id",
    "price_per_night",
    "host_id",
    "response_rate",
)

# Each dimension contains its key and the silver columns that are not fact measures or foreign keys.
DIMENSION_COLUMNS = {
    feed: _build_schema(
        feed.key,
        *(name for name in columns if name not in FACT_COLUMNS),
        DIMENSION_TIMESTAMP_COLUMNS[feed]
    )
    for feed, columns in SILVER_COLUMNS.items()
}

MART_COLUMNS = {
    **_build_schema("total_booking_amount", "price_per_night", "response_rate"),
    **DIMENSION_COLUMNS[BOOKINGS],
    **DIMENSION_COLUMNS[LISTINGS],
    **DIMENSION_COLUMNS[HOSTS],
}


def versions(feed: Feed, records: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per key and load. Conflicts within a load resolve to the row that sorts highest.

    If `attributes` is given, return only those columns plus the key and load timestamp, allowing column pruning.
    """
    return _get_latest_records(feed, records, [feed.key, LOAD_TIMESTAMP], attributes)


def current(feed: Feed, records: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest version of each key. See `versions` for `attributes`."""
    return _get_latest_records(feed, records, [feed.key], attributes)


def silver(feed: Feed, records: DataFrame) -> DataFrame:
    """Return the latest version of each key with its derived column. Null-key rows are kept for validation."""
    return to_silver(
        feed, deduplicate(records, feed.key, _get_precedence_columns(records))
    )


def to_silver(feed: Feed, records: DataFrame) -> DataFrame:
    """Project raw records onto the silver schema without deduplicating."""
    return records.withColumn(*_get_derived_column(feed)).select(*SILVER_COLUMNS[feed])


def dimension(feed: Feed, silver_rows: DataFrame) -> DataFrame:
    """Select the dimension's descriptive columns from silver."""
    return silver_rows.withColumnRenamed(
        LOAD_TIMESTAMP, DIMENSION_TIMESTAMP_COLUMNS[feed]
    ).select(*DIMENSION_COLUMNS[feed])


def fact(bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Enrich each silver booking with its listing's price and the host's response rate.

    `listing_id` and `host_id` come from the matched rows, so they are null for an unknown listing or host.
    """
    join_chain = [
        (listings.select("listing_id", "price_per_night", "host_id"), "listing_id"),
        (hosts.select("host_id", "response_rate"), "host_id"),
    ]
    measures = bookings.select(
        "booking_id", "total_booking_amount", LOAD_TIMESTAMP, "listing_id"
    )
    return join_foreign_key_chain(measures, join_chain, uuids=["booking_id"]).select(
        *FACT_COLUMNS
    )


def mart(
    facts: DataFrame,
    bookings: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    all_keys: DataFrame | None = None,
    partition_by: Column | None = None,
) -> DataFrame:
    """Return one denormalized row per fact row, with point-in-time measures and current dimension attributes.

    Bookings are joined first because the join is one-to-one and, for stored tables, bucketed. The widest
    dimension is joined last. `all_keys` and `partition_by` are passed through to `denormalize`.
    """
    return star_join(
        facts, bookings, listings, hosts, all_keys, partition_by
    ).selectExpr(*MART_COLUMNS)


def star_join(
    facts: DataFrame,
    bookings: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    all_keys: DataFrame | None = None,
    partition_by: Column | None = None,
) -> DataFrame:
    """Join facts to their dimensions as in `mart`, keeping all columns from the four inputs."""
    with_bookings = facts.join(bookings, "booking_id", "left")
    dimensions = [(hosts, "host_id"), (listings, "listing_id")]
    return denormalize(
        with_bookings,
        dimensions,
        facts if all_keys is None else all_keys,
        ["booking_id"],
        partition_by,
    )


def build_mart_from_silver(
    bookings: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Build the mart from silver rows with non-null keys, all from the same point in time.

    There are no historical measures to preserve, so the fact table is skipped and bookings are joined only once.
    """
    bookings, listings, hosts = (
        df.withColumnRenamed(LOAD_TIMESTAMP, DIMENSION_TIMESTAMP_COLUMNS[feed])
        for feed, df in ((BOOKINGS, bookings), (LISTINGS, listings), (HOSTS, hosts))
    )
    return join_foreign_key_chain(
        bookings, [(listings, "listing_id"), (hosts, "host_id")], keys_like
    ).select(*MART_COLUMNS)


def _get_latest_records(
    feed: Feed, records: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    order_by = [name for name in _get_precedence_columns(records) if name not in keys]
    if not attributes:
        return get_latest_per_key(records, keys, order_by)
    # Rows are compared left to right, so columns after the last requested attribute cannot affect the result.
    tiebreakers = feed.attributes[: max(map(feed.attributes.index, attributes)) + 1]
    return get_latest_per_key(
        records.select(*keys, *order_by, *tiebreakers), keys
    ).select(feed.key, LOAD_TIMESTAMP, *attributes)


def _get_precedence_columns(records: DataFrame) -> list[str]:
    """Return the columns that determine the latest record: load timestamp, then source file name if available."""
    return (
        [LOAD_TIMESTAMP, SOURCE_FILE]
        if SOURCE_FILE in records.columns
        else [LOAD_TIMESTAMP]
    )


def _get_derived_column(feed: Feed) -> tuple[str, Column]:
    if feed is HOSTS:
        return "response_rate_quality", response_band()
    if feed is LISTINGS:
        return "price_per_night_tag", price_band()
    return "total_booking_amount", booking_total()
