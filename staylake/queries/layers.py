"""Queries that build the warehouse tables by replaying the exported raw tables in three incremental runs."""

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, FEEDS, HOSTS, LISTINGS, Feed
from staylake.functions.clock import timestamp_text
from staylake.operators.merge import union_all
from staylake.plans import models, refresh, steps
from staylake.plans.date_dimension import update_date_dimension
from staylake.plans.mart import patch_mart, replace_mart
from staylake.plans.snapshots import mart_as_of
from staylake.plans.warehouse import Warehouse
from staylake.queries.replay import RUNS, create_scratch_warehouse
from staylake.queries.sql_views import (
    MODEL_VIEWS,
    OPEN_VALID_TO,
    TIMESTAMP_FORMAT,
    mart_sql,
    per_feed,
    run_number_sql,
)
from staylake.session import run_concurrently, create_local_df
from staylake.sources.exports import ExportedTables


def _build_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Build the bronze table and read back each run's appended rows, tagged with the run number."""
    warehouse = create_scratch_warehouse(spark)
    raw_df = ExportedTables(spark, data_dir).raw(feed)
    bronze_table = warehouse.bronze(feed)
    batch_dfs = []
    for run in RUNS:
        position = bronze_table.position()
        steps.update_bronze(warehouse, feed, run.seen(raw_df))
        batch_dfs.append(
            bronze_table.written_since(position).select(
                *feed.columns, F.lit(run.number).alias("run_no")
            )
        )
    return union_all(batch_dfs)


def bronze_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze host record with the number of the run that appended it."""
    return _build_bronze(spark, data_dir, HOSTS)


def bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze listing record with the number of the run that appended it."""
    return _build_bronze(spark, data_dir, LISTINGS)


def bronze_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze booking record with the number of the run that appended it."""
    return _build_bronze(spark, data_dir, BOOKINGS)


BRONZE_HOSTS_SQL = f"SELECT *, {run_number_sql('created_at')} AS run_no FROM raw_hosts"
BRONZE_LISTINGS_SQL = (
    f"SELECT *, {run_number_sql('created_at')} AS run_no FROM raw_listings"
)
BRONZE_BOOKINGS_SQL = (
    f"SELECT *, {run_number_sql('created_at')} AS run_no FROM raw_bookings"
)


def _build_single_feed_warehouse(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    *downstream_steps: Callable[[Warehouse, Feed], int],
) -> Warehouse:
    """Build a warehouse for one feed, updating silver and then applying `downstream_steps` in each run."""
    warehouse = create_scratch_warehouse(spark)
    raw_df = ExportedTables(spark, data_dir).raw(feed)
    for run in RUNS:
        steps.update_silver(warehouse, feed, run.seen(raw_df))
        for step in downstream_steps:
            step(warehouse, feed)
    return warehouse


def silver_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each host, with its response band."""
    return _build_single_feed_warehouse(spark, data_dir, HOSTS).silver(HOSTS).read()


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each listing, with its price band."""
    return (
        _build_single_feed_warehouse(spark, data_dir, LISTINGS).silver(LISTINGS).read()
    )


def silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each booking, with its total amount."""
    return (
        _build_single_feed_warehouse(spark, data_dir, BOOKINGS).silver(BOOKINGS).read()
    )


def _silver_sql(feed: Feed) -> str:
    return f"WITH {MODEL_VIEWS} SELECT {', '.join(models.SILVER_COLUMNS[feed])} FROM silver_{feed.name}"


SILVER_HOSTS_SQL = _silver_sql(HOSTS)
SILVER_LISTINGS_SQL = _silver_sql(LISTINGS)
SILVER_BOOKINGS_SQL = _silver_sql(BOOKINGS)


def dim_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host dimension, upserted from silver."""
    return (
        _build_single_feed_warehouse(spark, data_dir, HOSTS, steps.update_dimension)
        .dimension(HOSTS)
        .read()
    )


def dim_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing dimension, upserted from silver."""
    return (
        _build_single_feed_warehouse(spark, data_dir, LISTINGS, steps.update_dimension)
        .dimension(LISTINGS)
        .read()
    )


def dim_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking dimension, upserted from silver."""
    return (
        _build_single_feed_warehouse(spark, data_dir, BOOKINGS, steps.update_dimension)
        .dimension(BOOKINGS)
        .read()
    )


DIM_HOSTS_SQL = f"""
    SELECT * EXCLUDE (response_rate) RENAME (created_at AS hosts_created_at)
    FROM ({SILVER_HOSTS_SQL})"""
DIM_LISTINGS_SQL = f"""
    SELECT * EXCLUDE (host_id, price_per_night) RENAME (created_at AS listings_created_at)
    FROM ({SILVER_LISTINGS_SQL})"""
DIM_BOOKINGS_SQL = f"""
    SELECT * EXCLUDE (listing_id, total_booking_amount) RENAME (created_at AS booking_created_at)
    FROM ({SILVER_BOOKINGS_SQL})"""


def with_string_valid_to(history_df: DataFrame) -> DataFrame:
    """Format `valid_to` as a string, because the year 9999 is outside the pandas timestamp range."""
    return history_df.withColumn("valid_to", timestamp_text("valid_to"))


def _snapshot(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return with_string_valid_to(
        _build_single_feed_warehouse(spark, data_dir, feed, steps.update_snapshot)
        .snapshot(feed)
        .read()
    )


def hosts_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's SCD Type 2 history, with one version per run that loaded new rows for it."""
    return _snapshot(spark, data_dir, HOSTS)


def listings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's SCD Type 2 history, with one version per run that loaded new rows for it."""
    return _snapshot(spark, data_dir, LISTINGS)


def bookings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's SCD Type 2 history, with one version per run that loaded new rows for it."""
    return _snapshot(spark, data_dir, BOOKINGS)


def history_columns_sql(key: str) -> str:
    """Return the SQL for the four SCD Type 2 columns, assuming one input row per version."""
    return f"""md5({key} || '|' || strftime(created_at, {TIMESTAMP_FORMAT})) AS scd_id,
        created_at AS updated_at, created_at AS valid_from,
        strftime(lead(created_at, 1, {OPEN_VALID_TO}) OVER (PARTITION BY {key} ORDER BY created_at),
                 {TIMESTAMP_FORMAT}) AS valid_to"""


def _snapshot_sql(feed: Feed) -> str:
    return f"""WITH {MODEL_VIEWS}
    SELECT {", ".join(models.SILVER_COLUMNS[feed])}, {history_columns_sql(feed.key)}
    FROM captured_{feed.name}"""


HOSTS_SNAPSHOT_SQL = _snapshot_sql(HOSTS)
LISTINGS_SNAPSHOT_SQL = _snapshot_sql(LISTINGS)
BOOKINGS_SNAPSHOT_SQL = _snapshot_sql(BOOKINGS)


def build_warehouse_with_fact(
    spark: SparkSession, data_dir: str, *dimensions: Feed
) -> Warehouse:
    """Build a warehouse, updating silver and then the fact table and given dimensions in each run."""
    warehouse = create_scratch_warehouse(spark)
    raw_tables = ExportedTables(spark, data_dir).raw_tables()
    for run in RUNS:
        refresh.update_silver_layer(warehouse, run.seen_tables(raw_tables))
        refresh.update_gold_layer(warehouse, dimensions)
    return warehouse


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's total, with the price and response rate as of the run that last merged it."""
    return build_warehouse_with_fact(spark, data_dir).fact().read()


FACT_BOOKINGS_SQL = f"WITH {MODEL_VIEWS} FROM stored_fact"


def _build_mart(
    spark: SparkSession,
    raw_tables: Mapping[Feed, DataFrame],
    update_mart: Callable[[Warehouse], int],
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    for run in RUNS:
        refresh.update_silver_layer(warehouse, run.seen_tables(raw_tables))
        refresh.update_gold_layer(warehouse)
        update_mart(warehouse)
    return warehouse.read_mart()


def booking_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized mart: the incremental fact table joined to current dimension attributes."""
    return _build_mart(
        spark, ExportedTables(spark, data_dir).raw_tables(), replace_mart
    )


def patched_booking_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same table as `booking_mart`, writing only the changed rows in each run."""
    return _build_mart(spark, ExportedTables(spark, data_dir).raw_tables(), patch_mart)


BOOKING_MART_SQL = f"WITH {MODEL_VIEWS} {mart_sql('stored_fact')}"
PATCHED_BOOKING_MART_SQL = BOOKING_MART_SQL


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, covering the date range of all current bookings."""
    bookings_df = models.current(
        BOOKINGS, ExportedTables(spark, data_dir).raw(BOOKINGS), "booking_date"
    )
    return update_date_dimension(create_scratch_warehouse(spark), bookings_df).read()


DIM_DATE_SQL = f"""WITH {MODEL_VIEWS},
    days(d) AS (
        SELECT unnest(generate_series(min(booking_date)::DATE, max(booking_date)::DATE, INTERVAL 1 DAY))::DATE
        FROM current_bookings)
    SELECT d AS calendar_date, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
           day(d)::INT AS day_of_month, isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week,
           isodow(d)::INT AS iso_weekday, dayname(d) IN ('Saturday', 'Sunday') AS is_weekend
    FROM days"""


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create typed raw tables from the exports, load bronze and silver, and list table row counts by layer."""
    warehouse = create_scratch_warehouse(spark)
    exports = ExportedTables(spark, data_dir)
    raw_tables = {feed: warehouse.raw(feed) for feed in FEEDS}
    run_concurrently(
        spark,
        [
            partial(raw_tables[feed].replace, steps.to_bronze(exports.raw(feed)))
            for feed in FEEDS
        ],
    )
    refresh.update_bronze_layer(warehouse, raw_tables)
    refresh.update_silver_layer(warehouse)
    rows = [
        (table.layer, table.name, table.count())
        for table in warehouse.tables()
        if table.version()
    ]
    return create_local_df(
        spark, rows, {"layer": "string", "table_name": "string", "row_count": "bigint"}
    )


LAYER_INVENTORY_SQL = f"WITH {MODEL_VIEWS} " + per_feed("""
    SELECT 'staging' AS layer, 'raw_<feed>' AS table_name, count(*) AS row_count FROM raw_<feed>
    UNION ALL SELECT 'bronze', 'bronze_<feed>', count(*) FROM raw_<feed>
    UNION ALL SELECT 'silver', 'silver_<feed>', count(*) FROM silver_<feed>""")


def build_warehouse_with_snapshots(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse, updating silver and the three snapshots in each run."""
    warehouse = create_scratch_warehouse(spark)
    raw_tables = ExportedTables(spark, data_dir).raw_tables()
    for run in RUNS:
        refresh.update_silver_layer(warehouse, run.seen_tables(raw_tables))
        run_concurrently(
            spark, [partial(steps.update_snapshot, warehouse, feed) for feed in FEEDS]
        )
    return warehouse


def mart_at_august_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the mart as of the end of August from the snapshots after all three runs."""
    return mart_as_of(
        build_warehouse_with_snapshots(spark, data_dir),
        RUNS[1].time - timedelta(microseconds=1),
    )


_AUGUST_CLOSE_VIEWS = ", ".join(
    f"{feed.raw_name} AS (FROM {feed.raw_name} WHERE created_at < '2026-09-01' AND {feed.key} IS NOT NULL)"
    for feed in FEEDS
)
MART_AT_AUGUST_CLOSE_SQL = (
    f"WITH {_AUGUST_CLOSE_VIEWS}, {MODEL_VIEWS} {mart_sql('rebuilt_fact')}"
)
