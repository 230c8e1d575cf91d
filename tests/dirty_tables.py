"""Generate exports in which almost every row is an edge case. All names and malformed values are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from staylake.feeds import (
    BOOKINGS,
    FEEDS,
    HOSTS,
    LISTINGS,
    LOAD_TIMESTAMP,
    Columns,
    Feed,
)
from staylake.sources.exports import ARCHIVE_COLUMNS, PIPED_COLUMNS
from tests.helpers import at

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Covers a time in the daylight saving gap, the run cutoffs, and a month with no loads.
TIMESTAMPS = [
    at(text)
    for text in (
        "03-04 10:00",
        "03-04 10:59:59.999999",
        "03-04 11:00",
        "03-04 13:00",
        "03-04 15:00:00.000001",
        "03-08 02:30",
        "03-15 02:30",
        "03-31 23:59:59.5",
        "05-01",
        "06-30 23:59:59.999999",
        "07-01",
        "07-01 00:20",
        "08-15 08:00",
        "09-01",
        "09-03 04:05:06.007",
    )
]

NAMES = [
    "Ann Lee",
    " ann  lee ",
    "ANN_LEE",
    'Lee, "Al"',
    "Straße\t",
    "two\nlines",
    "李 明",
    "N/A",
    "",
]
DATES = [
    *TIMESTAMPS,
    at("03-30"),
    at("04-01"),
    at("08-03"),
    datetime(2025, 3, 5),
    datetime(2025, 12, 31),
]

# Values to sample for each column. The first value of each ID column is a hot key covering a third of the rows.
VALUES_BY_COLUMN = {
    "host_id": [1] * 12 + list(range(2, 25)) + [999_999_999_999_999_999],
    "host_name": NAMES,
    "host_since": [date(1970, 1, 1), date(2020, 2, 29)],
    "is_superhost": [False, True],
    "response_rate": [-1, 60, 61, 80, 81, 95, 96, 120],
    "listing_id": [1] * 25 + list(range(-3, 47)),
    "property_type": ["House", "house ", "Null"],
    "room_type": ["Entire home", "Private room"],
    "city": ["Port Ash", "port ash", "Élan"],
    "country": ["Norland", "Sudmark", ""],
    "accommodates": [1, 2, 8],
    "bedrooms": [0, 1, 4],
    "bathrooms": [1, 2],
    "price_per_night": [-1, 0, 99, 100, 199, 200, 99_999],
    "booking_id": ["hot"] * 100 + ["", " ", "B-1", *(f"b-{i}" for i in range(200))],
    "booking_date": DATES,
    "nights_booked": [-1, 0, 1, 2, 3, 31, 365, 366],
    "booking_amount": [-50, 0, 100, 4_000_000_000],
    "cleaning_fee": [0, 20],
    "service_fee": [5, 10],
    "booking_status": [
        "confirmed",
        "confirmed",
        " Confirmed ",
        "CANCELLED",
        "cancelled",
        "pending",
        "confirmed\t",
    ],
}

# Scheduled paths are ingested by both the scheduled load and the pipe; the others by pipes only or not at all.
SCHEDULED_PATHS = [
    "{}/{}_N.csv",
    "{}/2026/{}_N (1).csv",
    "{}/fixed_{}_N+[a]%20.csv",
    "{}/_{}_N:é.csv",
]
OTHER_PATHS = [
    "{}/{}N.csv",
    "partner/{}_N_for_hosts.csv",
    "{}/{}_N.CSV",
    "{}/{}_N.csv.bak",
]


def write_dirty_tables(output_dir: Path, seed: int = 0) -> None:
    """Write the five export tables to `output_dir`, filled with dirty data."""
    rng = Random(seed)
    rows_by_feed = {
        feed: _generate_deliveries(rng, feed, count)
        for feed, count in ((HOSTS, 70), (LISTINGS, 160), (BOOKINGS, 400))
    }
    for feed, rows in rows_by_feed.items():
        _write(output_dir, feed.raw_name, feed.columns, rows)

    redelivered = [
        {**row, LOAD_TIMESTAMP: rng.choice(TIMESTAMPS)}
        for row in rng.sample(rows_by_feed[BOOKINGS], 40)
    ]
    delays = [
        timedelta(seconds=seconds) for seconds in (-0.5, 0, 2.5, 3600, 3601, 70 * 86400)
    ]
    piped_rows = [
        {**row, "committed_at": row[LOAD_TIMESTAMP] + rng.choice(delays)}
        for row in redelivered + _generate_deliveries(rng, BOOKINGS, 120)
    ]
    _write(output_dir, "piped_bookings", PIPED_COLUMNS, piped_rows)
    _write(
        output_dir,
        "landing_files",
        ARCHIVE_COLUMNS,
        [file for feed in FEEDS for file in _files(rng, feed)],
    )


def write_empty_tables(output_dir: Path) -> None:
    """Write the five export tables to `output_dir` with no rows."""
    schemas = {"piped_bookings": PIPED_COLUMNS, "landing_files": ARCHIVE_COLUMNS}
    for name, columns in (
        schemas | {feed.raw_name: feed.columns for feed in FEEDS}
    ).items():
        _write(output_dir, name, columns, [])


def _write(output_dir: Path, name: str, columns: Columns, rows: list[dict]) -> None:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def _generate_delivery(rng: Random, feed: Feed, loaded_at: datetime) -> dict:
    """Generate a random record. Only the last load has null keys, so that earlier runs pass the source checks."""
    row = {
        name: None if rng.random() < 0.08 else rng.choice(VALUES_BY_COLUMN[name])
        for name in feed.attributes
    }
    has_null_key = loaded_at == TIMESTAMPS[-1] and rng.random() < 0.5
    return {
        feed.key: None if has_null_key else rng.choice(VALUES_BY_COLUMN[feed.key]),
        **row,
        LOAD_TIMESTAMP: loaded_at,
    }


def _generate_deliveries(rng: Random, feed: Feed, count: int) -> list[dict]:
    rows = [_generate_delivery(rng, feed, rng.choice(TIMESTAMPS)) for _ in range(count)]
    return rows + rng.sample(rows, count // 5)


def _files(rng: Random, feed: Feed) -> list[dict]:
    header = ",".join(feed.columns)
    initial_csv = _generate_csv_text(rng, feed, TIMESTAMPS[0], 40)
    malformed_csv = f"{header}\n1,1.5.0,2026-02-30,maybe,9223372036854775808,,1e3\n2\n"
    files = [
        ("{}/{}.csv", TIMESTAMPS[0], initial_csv),
        ("{}/{}_again.csv", TIMESTAMPS[-3], initial_csv),
        ("{}/{}_empty.csv", TIMESTAMPS[1], ""),
        ("{}/{}_header.csv", TIMESTAMPS[-4], header),
        ("{}/{}_damaged.csv", TIMESTAMPS[-1], malformed_csv),
        ("partner/{}_damaged.csv", TIMESTAMPS[2], malformed_csv),
    ]
    for i, loaded_at in enumerate(TIMESTAMPS[5:]):
        for templates in (SCHEDULED_PATHS, OTHER_PATHS):
            path = templates[i % len(templates)].replace("N", str(i))
            files.append((path, loaded_at, _generate_csv_text(rng, feed, loaded_at, 6)))
    return [
        {
            "file_path": path.format(feed.name, feed.name),
            "landed_at": landed_at,
            "csv_text": text,
        }
        for path, landed_at, text in files
    ]


def _generate_csv_text(rng: Random, feed: Feed, loaded_at: datetime, count: int) -> str:
    lines = [rng.choice(["", "", "\ufeff", "renamed_"]) + ",".join(feed.columns)]
    for _ in range(count):
        key, *other_values = _generate_delivery(rng, feed, loaded_at).values()
        # A blank ID in a CSV file is parsed as null, which would fail the first refresh.
        fields = [
            _format_csv_field(rng, value)
            for value in ("blank" if key in ("", " ") else key, *other_values)
        ]
        lines.append(
            ",".join(
                rng.choice([fields, fields, fields, fields[:3], [*fields, "more"]])
            )
        )
        lines += rng.choice([[], [], [], [""]])
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _format_csv_field(rng: Random, value: object) -> str:
    if value is None:
        text = rng.choice(["NULL", "null", "NA", ""])
    elif isinstance(value, bool):
        text = rng.choice(
            ["True", "y", "ON", "1"] if value else ["False", "N", "off", "0"]
        )
    elif isinstance(value, int):
        text = f"{value}{rng.choice(['', '', '', '.49', '.5'])}"
    elif isinstance(value, datetime):
        text = rng.choice([str(value), value.isoformat(), str(value.date())])
    else:
        text = str(value)
    if set(text) & set(',"\n') or rng.random() < 0.2:
        text = '"' + text.replace('"', '""') + '"'
    return rng.choice(["{}", "{}", " {}", "{}\t "]).format(text)
