"""Readers for Parquet exports of the raw tables, pipe-ingested bookings and the landing area archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylake.feeds import BOOKINGS, FEEDS, Columns, Feed, to_ddl

PIPED_COLUMNS = {**BOOKINGS.columns, "committed_at": "timestamp_ntz"}
ARCHIVE_COLUMNS = {
    "file_path": "string",
    "landed_at": "timestamp_ntz",
    "csv_text": "string",
}


@dataclass(frozen=True)
class ExportedTables:
    """Reads tables with fixed schemas from `<folder>/<name>.parquet`, which may be a file or a directory."""

    spark: SparkSession
    folder: str

    def raw(self, feed: Feed) -> DataFrame:
        """Read all of the feed's records that were ingested by scheduled loads."""
        return self._read(feed.raw_name, feed.columns)

    def raw_tables(self) -> dict[Feed, DataFrame]:
        """Return the `raw` table for each feed."""
        return {feed: self.raw(feed) for feed in FEEDS}

    def piped_bookings(self) -> DataFrame:
        """Read the booking records ingested by the pipe. `committed_at` is when each row became visible."""
        return self._read("piped_bookings", PIPED_COLUMNS)

    def landing_files(self) -> DataFrame:
        """Read the landing archive, which has one row per file with its full text."""
        return self._read("landing_files", ARCHIVE_COLUMNS)

    def _read(self, table_name: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
