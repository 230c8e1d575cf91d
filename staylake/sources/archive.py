"""Landing area archive, stored as a table with each file's `file_path`, `landed_at` and `csv_text`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import SOURCE_FILE
from staylake.folders import Folder
from staylake.functions.csv_text import strip_byte_order_mark
from staylake.operators.sizing import materialize_if_large
from staylake.sources.csv import CsvDialect
from staylake.sources.files import write_escaped
from staylake.sources.landing import LandingArea

RECORDS_PER_CHUNK = 1000


@dataclass(frozen=True)
class Archive:
    """Provides the `LandingArea` interface used by file audits without restoring the files."""

    table: DataFrame
    dialect: CsvDialect = CsvDialect()

    def files(self) -> DataFrame:
        """Return one row per file, keyed by `source_file`."""
        return self.table.withColumnRenamed("file_path", SOURCE_FILE)

    def digests(self) -> DataFrame:
        """Return each file's landing time, size and checksums. See `LandingArea.digests`."""
        content = F.col("csv_text").cast("binary")
        size_bytes = F.length(content).cast("bigint").alias("size_bytes")
        checksums = F.md5(content).alias("md5"), F.sha2(content, 256).alias("sha256")
        return materialize_if_large(
            self.files().select(SOURCE_FILE, "landed_at", size_bytes, *checksums)
        )

    def records(self, files: DataFrame) -> DataFrame:
        """Return numbered records like `LandingArea.records`, repartitioning file chunks to parse them in parallel."""
        chunk_array = self.dialect.split_pieces(
            strip_byte_order_mark(F.col("csv_text")), RECORDS_PER_CHUNK
        )
        chunks = files.select(
            SOURCE_FILE, F.posexplode(chunk_array).alias("piece_no", "piece")
        )
        records = F.posexplode(self.dialect.split_records(F.col("piece"))).alias(
            "offset", "record"
        )
        record_index = F.col("piece_no").cast("bigint") * RECORDS_PER_CHUNK + F.col(
            "offset"
        )
        return (
            chunks.repartition(SOURCE_FILE, "piece_no")
            .select("*", records)
            .select(
                SOURCE_FILE,
                (record_index + 1 - self.dialect.header_records).alias("record_no"),
                "record",
            )
        )


def restore(files: DataFrame, root: str, preserve_mtime: bool = False) -> LandingArea:
    """Restore the archived files under `root` and return the landing area. Existing files are not overwritten.

    `preserve_mtime` sets each file's modification time to its `landed_at` and requires a shared filesystem.
    """
    folder = Folder(files.sparkSession, root)
    folder.create()
    select_exprs = ["file_path AS name", "CAST(csv_text AS binary) AS content"]
    if preserve_mtime:
        epoch_seconds = "CAST(landed_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(19,6))"
        select_exprs.append(f"bigint({epoch_seconds} * 1000000) AS modified_micros")
    write_escaped(files.selectExpr(*select_exprs), folder.uri)
    return LandingArea(files.sparkSession, root, escaped_names=True)
