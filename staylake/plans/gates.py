"""Data quality checks that run before and after a refresh."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import LOAD_TIMESTAMP, Feed
from staylake.operators import checks
from staylake.operators.checks import CheckSuite
from staylake.operators.history import find_invalid_histories, open_valid_to_literal

REQUIRED_FACT_COLUMNS = ("booking_id", "total_booking_amount", "listing_id", "host_id")


def build_source_checks(raw: Mapping[Feed, DataFrame]) -> CheckSuite:
    """Build the pre-refresh checks. They cover entire tables, not just the latest load."""
    return checks.combine_suites(
        build_source_key_checks(raw), build_source_not_empty_check(raw)
    )


def build_source_key_checks(raw: Mapping[Feed, DataFrame]) -> CheckSuite:
    """Build a not-null check on each raw table's key."""
    return checks.combine_suites(
        *(
            checks.not_null(raw[feed], {f"{feed.raw_name}_id_not_null": feed.key})
            for feed in raw
        )
    )


def build_source_not_empty_check(raw: Mapping[Feed, DataFrame]) -> CheckSuite:
    """Build a check that reports the names of empty raw tables as violations."""
    return checks.build_no_rows_check(
        "raw_tables_not_empty",
        checks.find_empty_tables({feed.raw_name: raw[feed] for feed in raw}),
    )


def build_new_id_uniqueness_checks(new_rows: Mapping[Feed, DataFrame]) -> CheckSuite:
    """Build key uniqueness checks on new rows, so strict runs fail on duplicates instead of deduplicating."""
    duplicates = {
        f"{feed.raw_name}_new_ids_unique": checks.duplicates(new_rows[feed], feed.key)
        for feed in new_rows
    }
    return checks.combine_suites(
        *(checks.build_no_rows_check(name, ids) for name, ids in duplicates.items())
    )


def build_fact_checks(
    fact: DataFrame, dim_listings: DataFrame, dim_hosts: DataFrame
) -> CheckSuite:
    """Build the seven post-refresh checks, evaluated in a single pass over the fact table."""
    parents = {"listing_id": dim_listings, "host_id": dim_hosts}
    return checks.build_keyed_table_checks(
        fact, "booking_id", REQUIRED_FACT_COLUMNS, parents
    )


def build_fact_uniqueness_check(fact: DataFrame) -> CheckSuite:
    """Build a check that `booking_id` is unique in the fact table."""
    return checks.build_no_rows_check(
        "booking_id_unique", checks.duplicates(fact, "booking_id")
    )


def build_fact_not_null_checks(fact: DataFrame) -> CheckSuite:
    """Build not-null checks on the keys and booking total. These catch bookings with an unknown listing."""
    return checks.not_null(
        fact, {f"{column}_not_null": column for column in REQUIRED_FACT_COLUMNS}
    )


def build_fact_relationship_checks(
    fact: DataFrame, dim_listings: DataFrame, dim_hosts: DataFrame
) -> CheckSuite:
    """Build referential integrity checks from the fact table to the listing and host dimensions."""
    return checks.build_relationship_checks(
        fact, {"listing_id": dim_listings, "host_id": dim_hosts}
    )


def build_history_checks(
    feed: Feed, history: DataFrame, silver: DataFrame
) -> CheckSuite:
    """Build snapshot checks that each key's versions are contiguous and its open version matches silver."""
    open_versions = (
        history.where(F.col("valid_to") == open_valid_to_literal())
        .select(feed.key, LOAD_TIMESTAMP)
        .toDF("open_id", "opened")
    )
    # A range predicate keeps the timestamp out of the join key, avoiding a shuffle of tables bucketed by ID.
    is_recorded = (F.col(feed.key) == F.col("open_id")) & F.col(LOAD_TIMESTAMP).between(
        F.col("opened"), F.col("opened")
    )
    current = silver.dropna(subset=[feed.key]).select(
        feed.key, LOAD_TIMESTAMP, *silver.drop(feed.key, LOAD_TIMESTAMP).columns
    )
    unmatched = current.join(open_versions, is_recorded, "left_anti")
    return checks.combine_suites(
        checks.build_no_rows_check(
            f"{feed.name}_snapshot_unbroken", find_invalid_histories(history, feed.key)
        ),
        checks.build_no_rows_check(f"{feed.name}_snapshot_current", unmatched),
    )
