"""Individual operators and column expressions applied to full exported tables. These also serve as examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import BOOKINGS, FEEDS, HOSTS, LISTINGS, LOAD_TIMESTAMP
from staylake.functions import rentals
from staylake.functions.clock import truncate_to_month
from staylake.operators import checks, history
from staylake.operators.high_water import (
    coalesce_timestamp,
    high_water,
    filter_above_high_water_mark,
)
from staylake.operators.joins import orphans
from staylake.operators.merge import deduplicate, union_all, upsert
from staylake.operators.sizing import materialize, materialize_if_large
from staylake.plans import models, steps
from staylake.queries.layers import (
    SILVER_LISTINGS_SQL,
    history_columns_sql,
    with_string_valid_to,
)
from staylake.queries.replay import (
    RUNS,
    load_marketplace_views,
    create_scratch_warehouse,
)
from staylake.queries.sql_views import (
    MODEL_VIEWS,
    PRICE_BAND_EXPR,
    RESPONSE_BAND_EXPR,
    BOOKING_TOTAL_EXPR,
    mart_sql,
    per_feed,
    run_number_sql,
)
from staylake.sources.exports import PIPED_COLUMNS, ExportedTables
from staylake.sources.tables import Table

_GREATEST_BOOKING_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in (LOAD_TIMESTAMP, *BOOKINGS.attributes)
)


def booking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount of each raw booking record."""
    total = rentals.booking_total().alias("total_booking_amount")
    return (
        ExportedTables(spark, data_dir)
        .raw(BOOKINGS)
        .select("booking_id", LOAD_TIMESTAMP, total)
    )


BOOKING_TOTALS_SQL = f"SELECT booking_id, created_at, {BOOKING_TOTAL_EXPR} AS total_booking_amount FROM raw_bookings"


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a price band to each raw listing record."""
    band = rentals.price_band().alias("band")
    return (
        ExportedTables(spark, data_dir)
        .raw(LISTINGS)
        .select("listing_id", LOAD_TIMESTAMP, "price_per_night", band)
    )


PRICE_BANDS_SQL = f"SELECT listing_id, created_at, price_per_night, {PRICE_BAND_EXPR} AS band FROM raw_listings"


def response_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a response rate band to each raw host record."""
    band = rentals.response_band().alias("band")
    return (
        ExportedTables(spark, data_dir)
        .raw(HOSTS)
        .select("host_id", LOAD_TIMESTAMP, "response_rate", band)
    )


RESPONSE_BANDS_SQL = f"SELECT host_id, created_at, response_rate, {RESPONSE_BAND_EXPR} AS band FROM raw_hosts"


def delivered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the name in each raw host record."""
    name = rentals.normalize_name().alias("normalized_name")
    return (
        ExportedTables(spark, data_dir)
        .raw(HOSTS)
        .select("host_id", LOAD_TIMESTAMP, "host_name", name)
    )


def floored_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each raw booking record, defaulting nulls to 1900-01-01."""
    booking_date = coalesce_timestamp("booking_date").alias("booking_date")
    return (
        ExportedTables(spark, data_dir)
        .raw(BOOKINGS)
        .select("booking_id", LOAD_TIMESTAMP, booking_date)
    )


FLOORED_BOOKING_DATES_SQL = """
    SELECT booking_id, created_at, coalesce(booking_date, '1900-01-01') AS booking_date FROM raw_bookings"""


def raw_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return checks.count_rows_by_table(
        {feed.raw_name: ExportedTables(spark, data_dir).raw(feed) for feed in FEEDS}
    )


RAW_TABLE_SIZES_SQL = per_feed(
    "SELECT 'raw_<feed>' AS table_name, count(*) AS row_count FROM raw_<feed>"
)


def raw_table_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark (latest load timestamp) of each raw table, or null if it is empty."""
    return load_marketplace_views(spark, data_dir).per_feed(
        lambda _, df: high_water(df, LOAD_TIMESTAMP, floor=None)
    )


RAW_TABLE_MARKS_SQL = per_feed("""
    SELECT 'raw_<feed>' AS table_name, max(created_at) AS high_water FROM raw_<feed>""")


def redelivered_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate booking IDs in the raw table."""
    return checks.duplicates(
        ExportedTables(spark, data_dir).raw(BOOKINGS), "booking_id"
    )


REDELIVERED_BOOKINGS_SQL = """
    SELECT booking_id, count(*) AS row_count FROM raw_bookings GROUP BY ALL HAVING count(booking_id) > 1"""


def bookings_of_unknown_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned booking records that reference a listing missing from the raw listings table."""
    exports = ExportedTables(spark, data_dir)
    return orphans(
        exports.raw(BOOKINGS), "listing_id", exports.raw(LISTINGS), "listing_id"
    )


BOOKINGS_OF_UNKNOWN_LISTINGS_SQL = """
    FROM raw_bookings ANTI JOIN raw_listings USING (listing_id) WHERE listing_id IS NOT NULL"""


def all_booking_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the booking records from the scheduled load and the pipe, keeping duplicates."""
    exports = ExportedTables(spark, data_dir)
    return union_all(
        [exports.raw(BOOKINGS), exports.piped_bookings().drop("committed_at")]
    )


ALL_BOOKING_DELIVERIES_SQL = (
    "FROM raw_bookings UNION ALL SELECT * EXCLUDE (committed_at) FROM piped_bookings"
)


def listing_delivery_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age in days of each raw listing record, relative to the table's latest load."""
    raw_df = ExportedTables(spark, data_dir).raw(LISTINGS)
    age = F.datediff(high_water(raw_df, LOAD_TIMESTAMP).scalar(), LOAD_TIMESTAMP)
    return raw_df.select("listing_id", LOAD_TIMESTAMP, age.alias("age_days"))


LISTING_DELIVERY_AGES_SQL = """
    SELECT listing_id, created_at, (max(created_at::DATE) OVER () - created_at::DATE)::INT AS age_days
    FROM raw_listings"""


def bookings_above_the_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw booking records newer than the first run's high-water mark."""
    raw_df = ExportedTables(spark, data_dir).raw(BOOKINGS)
    return filter_above_high_water_mark(raw_df, RUNS[0].seen(raw_df), LOAD_TIMESTAMP)


BOOKINGS_ABOVE_THE_MARK_SQL = (
    f"FROM raw_bookings WHERE {run_number_sql('created_at')} > 1"
)


def piped_above_an_unfloored_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return piped bookings above the first run's high-water mark, or no rows if none had committed by then."""
    piped_df = ExportedTables(spark, data_dir).piped_bookings()
    return filter_above_high_water_mark(
        piped_df, RUNS[0].seen(piped_df, "committed_at"), LOAD_TIMESTAMP, floor=None
    )


PIPED_ABOVE_AN_UNFLOORED_MARK_SQL = f"""
    FROM piped_bookings QUALIFY created_at > max(created_at) FILTER ({run_number_sql("committed_at")} = 1) OVER ()"""


def appended_piped_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append piped bookings over three incremental runs. Late commits at or below the high-water mark are lost."""
    piped_df = ExportedTables(spark, data_dir).piped_bookings()
    table = Table(
        spark,
        create_scratch_warehouse(spark).path("piped_bookings", "bronze"),
        PIPED_COLUMNS,
    )
    for run in RUNS:
        table.append(table.pending(run.seen(piped_df, "committed_at")))
    return table.read()


APPENDED_PIPED_BOOKINGS_SQL = f"""
    FROM piped_bookings
    QUALIFY (created_at <= max(created_at) OVER (
        ORDER BY {run_number_sql("committed_at")} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE"""


def bookings_overwritten_by_pipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert piped bookings into the scheduled bookings. Piped rows take precedence regardless of timestamp."""
    exports = ExportedTables(spark, data_dir)
    target_df = deduplicate(exports.raw(BOOKINGS), "booking_id", [LOAD_TIMESTAMP])
    updates_df = deduplicate(
        exports.piped_bookings().drop("committed_at"), "booking_id", [LOAD_TIMESTAMP]
    )
    return upsert(target_df, updates_df, keys=["booking_id"])


BOOKINGS_OVERWRITTEN_BY_PIPE_SQL = f"""
    SELECT * EXCLUDE (committed_at) FROM (FROM raw_bookings UNION ALL BY NAME FROM piped_bookings)
    QUALIFY booking_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY booking_id ORDER BY committed_at IS NULL, {_GREATEST_BOOKING_FIRST})"""


def replaced_silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver listings after overwriting the first run's output with a full rebuild."""
    warehouse = create_scratch_warehouse(spark)
    raw_df = ExportedTables(spark, data_dir).raw(LISTINGS)
    steps.update_silver(warehouse, LISTINGS, RUNS[0].seen(raw_df))
    warehouse.silver(LISTINGS).replace(models.silver(LISTINGS, raw_df))
    return warehouse.silver(LISTINGS).read()


REPLACED_SILVER_LISTINGS_SQL = SILVER_LISTINGS_SQL


def bookings_laid_out_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw bookings partitioned by booking month and sorted by date, then read them back."""
    path = create_scratch_warehouse(spark).path("bookings_by_date")
    columns = {**BOOKINGS.columns, "booking_month": "date"}
    table = Table(
        spark, path, columns, partition_by=["booking_month"], sort_by=["booking_date"]
    )
    table.replace(
        ExportedTables(spark, data_dir)
        .raw(BOOKINGS)
        .withColumn("booking_month", truncate_to_month("booking_date"))
    )
    return table.read()


BOOKINGS_LAID_OUT_BY_DATE_SQL = """
    SELECT *, date_trunc('month', booking_date)::DATE AS booking_month FROM raw_bookings"""


def open_host_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial SCD Type 2 snapshot, with one open version per current host."""
    hosts_df = models.current(HOSTS, ExportedTables(spark, data_dir).raw(HOSTS))
    return with_string_valid_to(
        history.build_open_versions(hosts_df, "host_id", LOAD_TIMESTAMP)
    )


OPEN_HOST_VERSIONS_SQL = f"""WITH {MODEL_VIEWS}
    SELECT {", ".join(HOSTS.columns)}, {history_columns_sql("host_id")} FROM current_hosts"""


def piped_booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of piped bookings over three runs, ignoring late rows with older timestamps."""
    piped_df = ExportedTables(spark, data_dir).piped_bookings()
    history_df = None
    for run in RUNS:
        latest_df = models.current(
            BOOKINGS, run.newly_seen(piped_df, "committed_at").drop("committed_at")
        )
        history_df = materialize(
            history.snapshot(history_df, latest_df, "booking_id", LOAD_TIMESTAMP)
        )
    return with_string_valid_to(history_df)


PIPED_BOOKING_HISTORY_SQL = f"""
    WITH offered AS (
        SELECT * EXCLUDE (committed_at), {run_number_sql("committed_at")} AS run_no FROM piped_bookings
        WHERE booking_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY booking_id, run_no ORDER BY {_GREATEST_BOOKING_FIRST}) = 1),
    taken AS (
        FROM offered a ANTI JOIN offered b
          ON a.booking_id = b.booking_id AND b.run_no < a.run_no AND b.created_at >= a.created_at)
    SELECT * EXCLUDE (run_no), {history_columns_sql("booking_id")} FROM taken"""


def listing_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw listing record to the listing dimension schema."""
    return models.dimension(
        LISTINGS,
        models.to_silver(LISTINGS, ExportedTables(spark, data_dir).raw(LISTINGS)),
    )


LISTING_DIMENSION_ROWS_SQL = f"""
    SELECT * EXCLUDE (host_id, price_per_night, created_at), {PRICE_BAND_EXPR} AS price_per_night_tag,
           created_at AS listings_created_at
    FROM raw_listings"""


def current_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table directly from the raw tables, joining current bookings to their listings and hosts."""
    exports = ExportedTables(spark, data_dir)
    return models.fact(
        *(
            materialize_if_large(models.silver(f, exports.raw(f)))
            for f in (BOOKINGS, LISTINGS, HOSTS)
        )
    )


CURRENT_FACT_SQL = f"WITH {MODEL_VIEWS} FROM rebuilt_fact"


def current_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart directly from the raw tables, without a warehouse."""
    exports = ExportedTables(spark, data_dir)
    silver_dfs = {
        feed: materialize_if_large(models.silver(feed, exports.raw(feed)))
        for feed in (BOOKINGS, LISTINGS, HOSTS)
    }
    dimension_dfs = (models.dimension(feed, df) for feed, df in silver_dfs.items())
    return models.mart(
        materialize_if_large(models.fact(*silver_dfs.values())), *dimension_dfs
    )


CURRENT_MART_SQL = f"WITH {MODEL_VIEWS} {mart_sql('rebuilt_fact')}"
