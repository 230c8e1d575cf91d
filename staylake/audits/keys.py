"""Audits of the raw tables' keys, which are declared but not enforced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, HOSTS, LISTINGS, LOAD_TIMESTAMP, Feed
from staylake.market import MarketplaceViews
from staylake.operators.joins import lookup
from staylake.operators.merge import union_with_label
from staylake.operators.sizing import materialize_if_large
from staylake.operators.skew import repartition_unless_skewed

# Per-partition sketches are merged in this many groups, so that no single task has to merge them all.
SUMMARY_GROUPS = 64


def repeated_ids(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of rows, distinct loads and exact duplicates."""
    record_counts = (
        repartition_unless_skewed(deliveries, feed.key)
        .groupBy(*feed.columns)
        .agg(F.count("*").alias("copies"))
    )
    counts_by_id = record_counts.groupBy(
        F.col(feed.key).cast("string").alias("id")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.count_distinct(LOAD_TIMESTAMP).alias("load_count"),
        F.sum(F.col("copies") - 1).alias("exact_repeats"),
    )
    return counts_by_id.where(F.col("row_count") > 1)


def conflicts(feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Return the ids with conflicting values within a single load, and the columns that differ.

    `already_known` is true if an earlier load contained the id, so the conflict affects an update. Duplicates within
    a load are rare, so they are found first using only the key and load timestamp, and only those ids are compared.
    """
    keyed_rows = deliveries.select(*feed.columns).dropna(subset=[feed.key])
    duplicate_keys = (
        keyed_rows.groupBy(feed.key, LOAD_TIMESTAMP)
        .count()
        .where(F.col("count") > 1)
        .select(feed.key)
        .distinct()
    )
    variants = materialize_if_large(
        lookup(
            keyed_rows, materialize_if_large(duplicate_keys), feed.key, "left_semi"
        ).distinct()
    )

    # Wrap each value in a struct so that `min` and `max` do not ignore nulls.
    differing_columns = (
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in feed.attributes
    )
    variants_per_load = variants.groupBy(feed.key, LOAD_TIMESTAMP).agg(
        F.count("*").alias("variants"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
    )
    conflicting_keys = variants_per_load.where(F.col("variants") > 1)
    return lookup(
        conflicting_keys,
        first_arrivals(variants, feed.key),
        feed.key,
        "inner",
        keys_like=variants,
    ).select(
        F.col(feed.key).cast("string").alias("id"),
        LOAD_TIMESTAMP,
        "variants",
        "differing_columns",
        (F.col("arrived_at") < F.col(LOAD_TIMESTAMP)).alias("already_known"),
    )


def first_arrivals(deliveries: DataFrame, key: str) -> DataFrame:
    """Return the earliest load timestamp for each id as `arrived_at`."""
    return deliveries.groupBy(key).agg(F.min(LOAD_TIMESTAMP).alias("arrived_at"))


def find_missing_parents(
    children: DataFrame, parents: DataFrame, join_key: str
) -> DataFrame:
    """Return referenced parent ids that are missing or arrived after a child row that references them."""
    joined = lookup(
        children.select(join_key, LOAD_TIMESTAMP).dropna(),
        first_arrivals(parents, join_key),
        join_key,
    )
    orphans = joined.where(
        F.isnull("arrived_at") | (F.col(LOAD_TIMESTAMP) < F.col("arrived_at"))
    )
    return orphans.groupBy(F.col(join_key).alias("parent_id")).agg(
        F.count("*").alias("orphan_rows"),
        F.min(LOAD_TIMESTAMP).alias("first_referenced_at"),
        F.min("arrived_at").alias("parent_arrived_at"),
    )


def orphan_references(market: MarketplaceViews) -> DataFrame:
    """Run `find_missing_parents` on the booking-to-listing and listing-to-host foreign keys."""
    raw_tables = market.deliveries
    orphans_by_relation = {
        "booking_listing": find_missing_parents(
            raw_tables[BOOKINGS], raw_tables[LISTINGS], "listing_id"
        ),
        "listing_host": find_missing_parents(
            raw_tables[LISTINGS], raw_tables[HOSTS], "host_id"
        ),
    }
    return union_with_label("relation", orphans_by_relation)


def find_duplicate_loads(
    feed: Feed, scheduled: DataFrame, piped: DataFrame
) -> DataFrame:
    """Return records ingested by both the scheduled load and the pipe, with row counts for each. Ignore null keys."""
    combined = scheduled.select(
        *feed.fields, F.col(LOAD_TIMESTAMP).alias("scheduled_at")
    ).unionByName(
        piped.select(*feed.fields, F.col(LOAD_TIMESTAMP).alias("piped_at")),
        allowMissingColumns=True,
    )
    record_counts = (
        combined.dropna(subset=[feed.key])
        .groupBy(*feed.fields)
        .agg(
            F.count("scheduled_at").alias("scheduled_rows"),
            F.count("piped_at").alias("piped_rows"),
            F.min("scheduled_at").alias("first_scheduled_at"),
            F.min("piped_at").alias("first_piped_at"),
        )
    )
    return record_counts.where("scheduled_rows > 0 AND piped_rows > 0")


def find_hot_keys(
    df: DataFrame, column: str, inverse_min_share: int = 500
) -> DataFrame:
    """Return the values that account for at least `1 / inverse_min_share` of a column's non-null rows.

    A hot key must reach that share in at least one group of partitions, so it appears in that group's frequent-items sketch.
    Only those candidates, at most `2 * inverse_min_share` per group, are broadcast and counted, so the
    shuffle size does not grow with the column's cardinality.
    """
    values = df.select(F.col(column).alias("key_value")).dropna()
    frequent_items = F.expr(
        f"approx_top_k(key_value, {2 * inverse_min_share}, {20 * inverse_min_share}).item AS frequent"
    )
    summaries = (
        values.withColumn("group", F.spark_partition_id() % SUMMARY_GROUPS)
        .groupBy("group")
        .agg(frequent_items)
    )
    candidates = summaries.select(F.explode("frequent").alias("key_value"))
    candidate_rows = values.join(F.broadcast(candidates), "key_value", "left_semi")
    counts = candidate_rows.groupBy("key_value").agg(
        F.count("*").alias("estimated_rows")
    )
    counts_with_total = counts.withColumn(
        "table_rows", df.agg(F.count(column)).scalar()
    )
    return counts_with_total.where(
        F.col("estimated_rows") * inverse_min_share >= F.col("table_rows")
    )


def hot_references(market: MarketplaceViews) -> DataFrame:
    """Return the hot foreign keys: listing ids in the booking feed and host ids in the listing feed."""
    feed_by_key = {"listing_id": BOOKINGS, "host_id": LISTINGS}
    return union_with_label(
        "key_name",
        {
            key: find_hot_keys(market.deliveries[feed], key)
            for key, feed in feed_by_key.items()
        },
    )
