"""Common table expressions (CTEs) shared by the queries' `*_SQL` constants, in the DuckDB dialect."""

from staylake.feeds import BOOKINGS, FEEDS, HOSTS, LISTINGS, Feed

BOOKING_TOTAL_EXPR = "nights_booked * booking_amount + service_fee + cleaning_fee"
PRICE_BAND_EXPR = """CASE WHEN price_per_night < 100 THEN 'low' WHEN price_per_night < 200 THEN 'medium'
                     ELSE 'high' END"""
RESPONSE_BAND_EXPR = """CASE WHEN response_rate > 95 THEN 'Excellent' WHEN response_rate > 80 THEN 'Good'
                        WHEN response_rate > 60 THEN 'Fair' ELSE 'Poor' END"""
TIMESTAMP_FORMAT = "'%Y-%m-%d %H:%M:%S.%f'"
OPEN_VALID_TO = "TIMESTAMP '9999-12-31'"


def run_number_sql(timestamp_col: str) -> str:
    """Build an expression that maps a row's arrival time to the number of the first run that processes it."""
    return f"1 + ({timestamp_col} >= TIMESTAMP '2026-07-01')::INT + ({timestamp_col} >= TIMESTAMP '2026-09-01')::INT"


def per_feed(template: str) -> str:
    """Union a query template over all feeds, replacing `<feed>` and `<id>` with each feed's name and key."""
    queries = (
        template.replace("<feed>", feed.name).replace("<id>", feed.key)
        for feed in FEEDS
    )
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def mart_sql(fact_view: str) -> str:
    """Build the mart query over one of the fact CTEs from `model_views_sql`."""
    return f"""
    SELECT f.total_booking_amount, f.price_per_night, f.response_rate,
           f.booking_id, booking_date, booking_status, b.created_at AS booking_created_at,
           f.listing_id, l.* EXCLUDE (listing_id, host_id, price_per_night, created_at, run_no),
           l.created_at AS listings_created_at,
           f.host_id, h.* EXCLUDE (host_id, response_rate, created_at, run_no),
           h.created_at AS hosts_created_at
    FROM {fact_view} f
    LEFT JOIN current_bookings b ON b.booking_id = f.booking_id
    LEFT JOIN current_listings l ON l.listing_id = f.listing_id
    LEFT JOIN current_hosts h ON h.host_id = f.host_id"""


def model_views_sql(run_no: str = run_number_sql("created_at")) -> str:
    """Build CTEs for each feed's rows, versions, current rows, silver table and latest versions per run.

    Also defines `stored_fact`, the result of incremental runs, and `rebuilt_fact`, the result of a full rebuild.
    """

    def feed_views_sql(feed: Feed, derived_columns: str) -> str:
        name, key = feed.name, feed.key
        tiebreak_order = ", ".join(
            f"{column} DESC NULLS LAST" for column in feed.attributes
        )
        return f"""
        all_{name} AS (SELECT *, {derived_columns}, {run_no} AS run_no FROM raw_{name}),
        versions_of_{name} AS (
            FROM all_{name} WHERE {key} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key}, created_at ORDER BY {tiebreak_order}) = 1),
        current_{name} AS (
            FROM versions_of_{name} QUALIFY created_at = max(created_at) OVER (PARTITION BY {key})),
        silver_{name} AS (FROM current_{name} UNION ALL FROM all_{name} WHERE {key} IS NULL),
        captured_{name} AS (
            FROM versions_of_{name} QUALIFY created_at = max(created_at) OVER (PARTITION BY {key}, run_no))"""

    fact_select = """SELECT booking_id, total_booking_amount, b.created_at, l.listing_id, price_per_night,
                     h.host_id, response_rate FROM silver_bookings b"""
    return f"""
    {feed_views_sql(HOSTS, f"{RESPONSE_BAND_EXPR} AS response_rate_quality")},
    {feed_views_sql(LISTINGS, f"{PRICE_BAND_EXPR} AS price_per_night_tag")},
    {feed_views_sql(BOOKINGS, f"{BOOKING_TOTAL_EXPR} AS total_booking_amount, lower(trim(booking_status, ' ')) AS status")},
    stored_fact AS ({fact_select}
        ASOF LEFT JOIN captured_listings l ON l.listing_id = b.listing_id AND b.run_no >= l.run_no
        ASOF LEFT JOIN captured_hosts h ON h.host_id = l.host_id AND b.run_no >= h.run_no),
    rebuilt_fact AS ({fact_select}
        LEFT JOIN current_listings l ON l.listing_id = b.listing_id
        LEFT JOIN current_hosts h ON h.host_id = l.host_id)"""


MODEL_VIEWS = model_views_sql()

_FIELD_PATTERN = r'(?:[ \t]*"(?:[^"]|"")*")?[^,\n]*'
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_CONVERSIONS = {
    "string": "<text>",
    "bigint": r"""CASE WHEN <text> SIMILAR TO '[+-]?\d+(\.\d+)?'
                  THEN try_cast(round(try_cast(<text> AS DECIMAL(38, 12))) AS BIGINT) END""",
    "boolean": """CASE WHEN lower(<text>) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                       WHEN lower(<text>) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END""",
    "date": f"CASE WHEN <text> SIMILAR TO '{_DATE_PATTERN}' THEN try_cast(<text> AS DATE) END",
    "timestamp_ntz": rf"""CASE WHEN <text> SIMILAR TO '{_DATE_PATTERN}([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?)?'
                          THEN try_cast(<text> AS TIMESTAMP) END""",
}


def _feed_file_views_sql(feed: Feed) -> str:
    """Build CTEs that parse every file with the feed's schema and select the scheduled and pipe-loaded rows."""
    name = feed.name
    cast_exprs = {
        column: _CONVERSIONS[data_type].replace("<text>", f"present[{i}]")
        for i, (column, data_type) in enumerate(feed.fields.items(), 1)
    }
    bad_value_exprs = ", ".join(
        f"CASE WHEN present[{i}] IS NOT NULL AND {column} IS NULL THEN ['{column}', present[{i}]] END"
        for i, column in enumerate(feed.fields, 1)
    )
    return rf"""
    files_{name} AS (
        SELECT file_path, landed_at, {run_number_sql("landed_at")} AS run_no,
               file_path SIMILAR TO '.*{name}.*\.csv' AS is_piped,
               file_path LIKE '{name}/%' AND file_path SIMILAR TO '.*{name}(_.*)?\.csv' AS is_scheduled
        FROM landing_files),
    parsed_{name} AS (
        SELECT *, [v FOR v IN [{bad_value_exprs}] IF v IS NOT NULL] AS bad_values, len(bad_values) > 0 AS has_bad_value
        FROM (SELECT *, {", ".join(f"{expr} AS {column}" for column, expr in cast_exprs.items())}
              FROM records JOIN files_{name} USING (file_path) WHERE record_no > 0)),
    first_failure_{name} AS (
        SELECT coalesce(min(run_no), 4) AS run_no FROM parsed_{name} WHERE is_scheduled AND has_bad_value),
    loaded_{name} AS (
        SELECT {", ".join(feed.fields)}, run_time AS created_at, file_path AS source_file
        FROM parsed_{name} JOIN runs USING (run_no)
        WHERE is_scheduled AND run_no < (FROM first_failure_{name})),
    piped_{name}_rows AS (
        SELECT {", ".join(feed.fields)}, landed_at AS created_at, file_path AS source_file
        FROM parsed_{name} WHERE is_piped QUALIFY NOT bool_or(has_bad_value) OVER (PARTITION BY file_path))"""


FILE_VIEWS = rf"""
    runs(run_no, run_time) AS (
        VALUES (1, TIMESTAMP '2026-07-01'), (2, TIMESTAMP '2026-09-01'), (3, TIMESTAMP '2026-09-08')),
    file_records AS (
        SELECT file_path,
               [text FOR text IN regexp_extract_all(ltrim(csv_text, chr(65279)), '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')
                IF text NOT SIMILAR TO '\s*'] AS texts
        FROM landing_files),
    padded_records AS (
        SELECT file_path, generate_subscripts(texts, 1) - 1 AS record_no,
               regexp_extract_all(unnest(texts) || ',', '({_FIELD_PATTERN}),', 1) AS padded
        FROM file_records),
    records AS (
        SELECT *, [if(text IN ('NULL', 'null', 'NA', ''), NULL, text) FOR text IN fields] AS present
        FROM (SELECT file_path, record_no,
                     [if(text LIKE '"%', replace(text[2:-2], '""', '"'), text)
                      FOR text IN [trim(field, E' \t\r') FOR field IN padded]] AS fields
              FROM padded_records)),
    {",".join(map(_feed_file_views_sql, FEEDS))}"""
