"""Schemas of the three source feeds. A host has listings and a listing has bookings.

Feeds have no explicit update or delete events: a change arrives as a new record with the same id, and the
load timestamp distinguishes the versions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

LOAD_TIMESTAMP = "created_at"
SOURCE_FILE = "source_file"

Columns = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in table order."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed and its file schema. Fields are in file order, and the first is the id."""

    name: str
    fields: Columns

    @property
    def key(self) -> str:
        """The name of the id column."""
        return next(iter(self.fields))

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key fields."""
        return list(self.fields)[1:]

    @property
    def columns(self) -> Columns:
        """The schema of a loaded record: the source fields followed by the load timestamp."""
        return {**self.fields, LOAD_TIMESTAMP: "timestamp_ntz"}

    @property
    def raw_name(self) -> str:
        """The name of the feed's raw table."""
        return f"raw_{self.name}"


HOSTS = Feed(
    "hosts",
    {
        "host_id": "bigint",
        "host_name": "string",
        "host_since": "date",
        "is_superhost": "boolean",
        "response_rate": "bigint",
    },
)

LISTINGS = Feed(
    "listings",
    {
        "listing_id": "bigint",
        "host_id": "bigint",
        "property_type": "string",
        "room_type": "string",
        "city": "string",
        "country": "string",
        "accommodates": "bigint",
        "bedrooms": "bigint",
        "bathrooms": "bigint",
        "price_per_night": "bigint",
    },
)

BOOKINGS = Feed(
    "bookings",
    {
        "booking_id": "string",
        "listing_id": "bigint",
        "booking_date": "timestamp_ntz",
        "nights_booked": "bigint",
        "booking_amount": "bigint",
        "cleaning_fee": "bigint",
        "service_fee": "bigint",
        "booking_status": "string",
    },
)

FEEDS = (HOSTS, LISTINGS, BOOKINGS)
