"""The landing area for incoming CSV files. Files arrive atomically and are never modified or deleted."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import SOURCE_FILE, Feed
from staylake.folders import Folder
from staylake.functions.parsing import full_match
from staylake.operators.merge import union_all
from staylake.operators.sizing import BYTES_PER_TASK, materialize, allocate_scratch_path
from staylake.session import create_empty_df, create_local_df, tuned
from staylake.sources import csv
from staylake.sources.csv import BAD_VALUE, FILE_URI, CsvDialect
from staylake.sources.files import (
    STORED_NAME,
    contents,
    copy_escaped,
    escape_file_name,
    listing,
    with_digests,
)

# The paths that each ingestion mode loads for a feed, relative to the landing root.
FIRST_EXTRACT_PATH = "{feed}/{feed}.csv"
SCHEDULED_PATTERN = r".*{feed}(_.*)?\.csv"
PIPE_PATTERN = r".*{feed}.*\.csv"

FILES_PER_BATCH = 20_000
# By default, a file stream ignores files more than a week older than the newest one and has no batch size limit.
STREAM_OPTIONS = {"maxFileAge": "36500d", "maxFilesPerTrigger": str(FILES_PER_BATCH)}
# Opening a file costs about as much as parsing this many bytes. Spark assumes 4 MB, which results in one task,
# and therefore one output file, for every 32 hourly files.
FILE_HEAD_BYTES = 16 * 2**10

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RECORD_COLUMNS = {SOURCE_FILE: "string", "record_no": "bigint", "record": "string"}


def is_first_extract(path: Column, feed: Feed) -> Column:
    """Check whether the path is the feed's initial load file."""
    return path == FIRST_EXTRACT_PATH.format(feed=feed.name)


def is_scheduled(path: Column, feed: Feed) -> Column:
    """Check whether the path is in the feed's own directory and matches its scheduled load pattern."""
    return path.startswith(f"{feed.name}/") & full_match(
        path, SCHEDULED_PATTERN.format(feed=feed.name)
    )


def is_piped(path: Column, feed: Feed) -> Column:
    """Check whether the path matches the feed's pipe pattern, in any directory. A file may match several pipes."""
    return full_match(path, PIPE_PATTERN.format(feed=feed.name))


@dataclass(frozen=True)
class LandingArea:
    """A landing directory whose files are identified by `source_file`, their path relative to `root`.

    Names that start with a dot are in-progress uploads and are ignored. If `escaped_names` is set, the stored
    names are percent-encoded versions of the original names.
    """

    spark: SparkSession
    root: str
    dialect: CsvDialect = CsvDialect()
    escaped_names: bool = False

    @property
    def settings(self) -> dict[str, str]:
        """Spark config overrides to pass to `tuned` when reading this directory.

        Spark needs each file's status to plan a scan, and runs a distributed listing job for more than 32 files.
        That helps on remote storage, but on a disk it is cheaper to look up a batch's files on the driver.
        """
        if not self._folder.uri.startswith("file:"):
            return {}
        return {
            "spark.sql.sources.parallelPartitionDiscovery.threshold": str(
                FILES_PER_BATCH
            )
        }

    def files(self, subfolder: str = "") -> DataFrame:
        """List each file's `source_file`, `size_bytes` and `landed_at` without opening it. Includes empty files."""
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no landing area at {self.root}.")
        return self._named(listing(self.spark, self._folder.uri, subfolder))

    def scheduled_files(self, feed: Feed) -> DataFrame:
        """List the files that the feed's scheduled load ingests."""
        return self.files(feed.name).where(is_scheduled(F.col(SOURCE_FILE), feed))

    def stream(self, feed: Feed) -> DataFrame:
        """Stream the metadata of files arriving for the feed's pipe, excluding `unstreamed_files`."""
        reader = self.spark.readStream.options(
            **STREAM_OPTIONS, recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        stream_df = (
            reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(self.root)
        )
        files_df = self._named(
            stream_df.select(
                self._stored_name(csv.file_uri()), F.col("length").alias("size_bytes")
            )
        )
        return files_df.where(
            is_piped(F.col(SOURCE_FILE), feed) & ~_has_underscore_prefixed_segment()
        )

    def unstreamed_files(self, feed: Feed) -> DataFrame:
        """List the feed's pipe files that Spark's file streams skip because a path segment starts with `_`."""
        return self.files().where(
            is_piped(F.col(SOURCE_FILE), feed) & _has_underscore_prefixed_segment()
        )

    def digests(self) -> DataFrame:
        """List all files with their `md5` and `sha256` digests."""
        return materialize(with_digests(self.files(), self._folder.uri))

    def records(self, files_df: DataFrame) -> DataFrame:
        """Read the given files into rows of `source_file`, `record_no` and raw `record` text, including headers."""
        parallelism = self.spark.sparkContext.defaultParallelism
        non_empty_df = (
            files_df.where("size_bytes > 0")
            .select(STORED_NAME, "size_bytes")
            .coalesce(parallelism)
        )
        is_small = F.col("size_bytes") <= self.dialect.split_above
        num_small_files, scan_cost_bytes, large_file_names = non_empty_df.agg(
            F.count_if(is_small),
            F.sum(F.when(is_small, F.col("size_bytes") + FILE_HEAD_BYTES)),
            F.collect_set(F.when(~is_small, F.col(STORED_NAME))),
        ).first()
        scans = self._split_scans(large_file_names)
        if num_small_files:
            # Open small files in tasks, since Spark's readers need every path and status on the driver to plan a scan.
            num_tasks = min(
                num_small_files, max(parallelism, scan_cost_bytes // BYTES_PER_TASK)
            )
            names_df = (
                non_empty_df.where(is_small)
                .select(STORED_NAME)
                .repartition(num_tasks, STORED_NAME)
                .distinct()
            )
            scans.append(
                self._named(
                    csv.read_whole_files(
                        contents(names_df, self._folder.uri), self.dialect
                    )
                )
            )
        return union_all(
            df.select(*_RECORD_COLUMNS)
            for df in (create_empty_df(self.spark, _RECORD_COLUMNS), *scans)
        )

    def read_text(self, feed: Feed, files_df: DataFrame) -> DataFrame:
        """Parse the given files into string columns plus `source_file`, leaving null tokens unchanged."""
        return csv.parse_fields(
            self.records(files_df), list(feed.fields), self.dialect
        ).drop("field_count")

    def read(self, feed: Feed, files_df: DataFrame) -> DataFrame:
        """Parse the given files into typed columns plus `source_file` and the `BAD_VALUE` flag."""
        raw_df = csv.parse_fields(
            self.records(files_df), list(feed.fields), self.dialect
        )
        df = csv.cast_fields(
            csv.replace_null_tokens(
                raw_df, list(feed.fields), self.dialect.null_tokens
            ),
            feed.fields,
        )
        if self.dialect.strict_field_count:
            df = df.withColumn(
                BAD_VALUE,
                F.col(BAD_VALUE) | (F.col("field_count") != len(feed.columns)),
            )
        return df.drop("field_count")

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.root)

    def _split_scans(self, file_names: Sequence[str]) -> list[DataFrame]:
        scans = []
        # Spark skips files whose base name starts with an underscore, so read those from copies with escaped names.
        if hidden_names := {
            name for name in file_names if name.rpartition("/")[2].startswith("_")
        }:
            scratch_area = replace(
                self, root=allocate_scratch_path(self.spark), escaped_names=True
            )
            hidden_files_df = create_local_df(
                self.spark, zip(hidden_names), {STORED_NAME: "string"}
            )
            copy_escaped(hidden_files_df, self._folder.uri, scratch_area._folder.uri)
            scans += scratch_area._split_scans(
                [escape_file_name(name) for name in hidden_names]
            )
        root = self._folder.location
        if paths := [
            f"{root}/{name}" for name in sorted(set(file_names) - hidden_names)
        ]:
            with tuned(self.spark, self.settings):
                records_df = csv.read_split_files(self.spark, paths, self.dialect)
            scans.append(
                self._named(records_df.select("*", self._stored_name(F.col(FILE_URI))))
            )
        return scans

    def _stored_name(self, uri: Column) -> Column:
        # Spark formats the URI scheme inconsistently, so match the root without it.
        root_uri = urlsplit(self._folder.uri)
        prefix = f"{root_uri.netloc}{root_uri.path.rstrip('/')}/"
        return _percent_decode(F.substr(uri, F.instr(uri, prefix) + len(prefix))).alias(
            STORED_NAME
        )

    def _named(self, df: DataFrame) -> DataFrame:
        stored_name = F.col(STORED_NAME)
        return df.withColumn(
            SOURCE_FILE,
            _percent_decode(stored_name) if self.escaped_names else stored_name,
        )


def _has_underscore_prefixed_segment() -> Column:
    return F.col(STORED_NAME).rlike("(^|/)_")


def _percent_decode(text: Column) -> Column:
    # `url_decode` is meant for form data and would turn a plus into a space.
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
