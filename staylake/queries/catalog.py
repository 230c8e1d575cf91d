"""Query the warehouse through the catalog, as other Spark sessions would."""

from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from staylake.audits.dictionary import data_dictionary, documented_tables
from staylake.feeds import FEEDS, Columns
from staylake.operators.history import HISTORY_COLUMNS
from staylake.plans import models, refresh, steps
from staylake.plans.names import publish_names
from staylake.plans.warehouse import Warehouse
from staylake.queries import layers
from staylake.queries.replay import RUNS
from staylake.session import run_concurrently, create_local_df, working_folder
from staylake.sources.exports import ExportedTables

# All sessions in an application share the catalog, so replays must run one at a time.
_NAMES = Lock()


def warehouse_catalog(
    spark: SparkSession, data_dir: str, catalog_prefix: str = ""
) -> DataFrame:
    """Return the data dictionary as read by a new session after three runs without quality gates.

    Each run registers all tables in the catalog. Unlike the other replays, this repoints `gold.fact` and the other
    entries to its own warehouse. Pass a `catalog_prefix` if a live warehouse shares the catalog.
    """
    warehouse = Warehouse(spark, working_folder(spark, "warehouse"), catalog_prefix)
    exports = ExportedTables(spark, data_dir)
    raw_tables = {feed: warehouse.raw(feed) for feed in FEEDS}
    with _NAMES:
        for run in RUNS:
            batch_dfs = {
                feed: steps.to_bronze(run.newly_seen(exports.raw(feed)))
                for feed in FEEDS
            }
            run_concurrently(
                spark,
                [partial(raw_tables[feed].append, batch_dfs[feed]) for feed in FEEDS],
            )
            refresh.update_all(warehouse, raw_tables)
            publish_names(warehouse)
        dictionary_df = data_dictionary(
            spark.newSession(), documented_tables(warehouse), catalog_prefix
        )
        # Copy the result to the caller's session; this collects only one row per column.
        return create_local_df(
            spark, dictionary_df.collect(), dict(dictionary_df.dtypes)
        )


def _catalog_entries_sql(
    layer: str, table_name: str, columns: Columns, source_sql: str
) -> str:
    null_counts_sql = ", ".join(f"count(*) - count({column})" for column in columns)
    return f"""
    SELECT '{layer}' AS layer, '{table_name}' AS table_name, unnest({list(columns)}) AS column_name,
           generate_subscripts(nulls, 1)::INT AS column_no, unnest({list(columns.values())}) AS data_type,
           row_count, unnest(nulls) AS null_count
    FROM (SELECT count(*) AS row_count, [{null_counts_sql}] AS nulls FROM ({source_sql}))"""


_FEED_TABLES = [
    table
    for feed, silver_sql, dimension_sql, snapshot_sql in zip(
        FEEDS,
        (
            layers.SILVER_HOSTS_SQL,
            layers.SILVER_LISTINGS_SQL,
            layers.SILVER_BOOKINGS_SQL,
        ),
        (layers.DIM_HOSTS_SQL, layers.DIM_LISTINGS_SQL, layers.DIM_BOOKINGS_SQL),
        (
            layers.HOSTS_SNAPSHOT_SQL,
            layers.LISTINGS_SNAPSHOT_SQL,
            layers.BOOKINGS_SNAPSHOT_SQL,
        ),
        strict=True,
    )
    for table in (
        ("staging", feed.raw_name, feed.columns, f"FROM {feed.raw_name}"),
        ("bronze", f"bronze_{feed.name}", feed.columns, f"FROM {feed.raw_name}"),
        ("silver", f"silver_{feed.name}", models.SILVER_COLUMNS[feed], silver_sql),
        ("gold", f"dim_{feed.name}", models.DIMENSION_COLUMNS[feed], dimension_sql),
        (
            "snapshots",
            f"{feed.name}_snapshot",
            {**models.SILVER_COLUMNS[feed], **HISTORY_COLUMNS},
            snapshot_sql,
        ),
    )
]
_STAR_TABLES = [
    ("gold", "fact", models.FACT_COLUMNS, layers.FACT_BOOKINGS_SQL),
    ("marts", "obt", models.MART_COLUMNS, layers.BOOKING_MART_SQL),
]
WAREHOUSE_CATALOG_SQL = " UNION ALL ".join(
    _catalog_entries_sql(*table) for table in _FEED_TABLES + _STAR_TABLES
)
