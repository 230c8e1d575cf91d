"""Audits of files in the landing area or its archive. No data is loaded into the warehouse."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.feeds import FEEDS, SOURCE_FILE, LOAD_TIMESTAMP, Feed
from staylake.functions.clock import (
    truncate_to_second,
    seconds_between,
    timestamp_literal,
)
from staylake.functions.parsing import CONVERTED_TYPES, parse
from staylake.operators.joins import lookup
from staylake.sources.archive import Archive
from staylake.sources.landing import LandingArea, is_piped, is_scheduled

FileSource = LandingArea | Archive


def manifest(landed: FileSource) -> DataFrame:
    """Return each file's size and MD5. For non-empty duplicates, `copy_of` is the first identical file to land."""
    digests = landed.digests().withColumnRenamed(SOURCE_FILE, "file_path")
    earliest_path = F.min(F.struct("landed_at", "file_path"))["file_path"].alias(
        "original"
    )
    # MD5 collisions can be constructed, so detect duplicates by SHA-256.
    originals = (
        digests.where(F.col("size_bytes") > 0).groupBy("sha256").agg(earliest_path)
    )
    return lookup(digests, originals, "sha256").select(
        "file_path",
        "landed_at",
        "size_bytes",
        "md5",
        F.nullif("original", "file_path").alias("copy_of"),
    )


def listing(landing: LandingArea) -> DataFrame:
    """Return each file's landing time and size. Unlike `manifest`, this does not open any files."""
    return landing.files().select(
        F.col(SOURCE_FILE).alias("file_path"), "landed_at", "size_bytes"
    )


def backlog(
    landing: LandingArea, loaded_files: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each file's `state`: `loaded`, `waiting` for its feed's scheduled load, or `unscheduled`.

    No files are opened. `loaded_files` has the schema returned by `plans.load.loaded_files`. Modification times
    are truncated to seconds, the maximum precision of many file systems. Files newer than `as_of` report a wait
    of 0 seconds.
    """
    files = landing.files().withColumns(
        {
            "feed": _scheduled_feed(F.col(SOURCE_FILE)),
            "modified_at": truncate_to_second("landed_at"),
        }
    )
    state = (
        F.when(F.isnull("feed"), "unscheduled")
        .when(F.isnull(LOAD_TIMESTAMP), "waiting")
        .otherwise("loaded")
    )
    waiting_seconds = F.greatest(
        seconds_between("modified_at", timestamp_literal(as_of)).cast("bigint"),
        F.lit(0),
    )
    return files.join(loaded_files, ["feed", SOURCE_FILE], "left").select(
        F.col(SOURCE_FILE).alias("file_path"),
        "size_bytes",
        "modified_at",
        "feed",
        state.alias("state"),
        F.col(LOAD_TIMESTAMP).alias("loaded_at"),
        F.when(state == "waiting", waiting_seconds).alias("waiting_seconds"),
    )


def routing(landed: FileSource) -> DataFrame:
    """Return the scheduled load and the pipes that match each file. `route` is `both`, `pipe_only` or `none`."""
    files = landed.files().withColumnRenamed(SOURCE_FILE, "file_path")
    path = F.col("file_path")
    scheduled_feed = _scheduled_feed(path)
    pipe_feeds = F.nullif(F.array_join(F.array_sort(_pipe_feeds(path)), ","), F.lit(""))
    route = (
        F.when(F.isnotnull("scheduled_feed"), "both")
        .when(F.isnotnull("pipe_feeds"), "pipe_only")
        .otherwise("none")
    )
    return files.select(
        path, scheduled_feed.alias("scheduled_feed"), pipe_feeds.alias("pipe_feeds")
    ).withColumn("route", route)


def bad_values(landed: FileSource) -> DataFrame:
    """Return every value that would fail a load, with its file, feed, record number and column."""
    records = _parse_records(landed).where(F.col("record_no") > 0)
    # With a non-outer explode, Spark would filter out empty arrays before the shuffle and so parse the fields there.
    fields = records.select(
        "*", F.posexplode_outer("fields").alias("position", "raw_value")
    )

    column_name = F.get(_array_for_feed(lambda feed: feed.fields), "position").alias(
        "column_name"
    )
    column_type = F.get(_array_for_feed(lambda feed: feed.fields.values()), "position")
    value = F.col("raw_value")
    is_invalid = F.coalesce(
        *(
            F.when(column_type == dtype, parse(value, dtype).isNull())
            for dtype in CONVERTED_TYPES
        )
    )
    is_null = value.isin("", *landed.dialect.null_tokens)
    return fields.where(~is_null & is_invalid).select(
        "file_path", "feed", "record_no", column_name, value
    )


def shapes(landed: FileSource) -> DataFrame:
    """Report issues hidden by permissive parsing per file and feed: header mismatches, ragged records, null tokens."""
    header = _array_for_feed(lambda feed: feed.columns)
    fields = F.col("fields")
    expected_size = F.size(header)
    is_header = F.col("record_no") == 0
    is_record = F.col("record_no") > 0
    null_tokens = ("", *landed.dialect.null_tokens)
    null_token_count = F.size(
        F.filter(
            F.slice(fields, 1, expected_size - 1),
            lambda field: field.isin(*null_tokens),
        )
    )
    return (
        _parse_records(landed)
        .groupBy("file_path", "feed")
        .agg(
            (F.count_if(is_header & (fields == header)) > 0).alias("header_ok"),
            F.count_if(is_record).alias("record_count"),
            F.count_if(is_record & (F.size(fields) < expected_size)).alias(
                "short_records"
            ),
            F.count_if(is_record & (F.size(fields) > expected_size)).alias(
                "long_records"
            ),
            F.sum(F.when(is_record, null_token_count).otherwise(0)).alias(
                "null_tokens"
            ),
        )
    )


def _scheduled_feed(path: Column) -> Column:
    return F.coalesce(*(F.when(is_scheduled(path, feed), feed.name) for feed in FEEDS))


def _pipe_feeds(path: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(is_piped(path, feed), feed.name) for feed in FEEDS))
    )


def _array_for_feed(get_values: Callable[[Feed], Iterable[str]]) -> Column:
    """Return `get_values(feed)` as an array column, for the feed named in each row's `feed` column."""
    arrays = F.array(*(F.lit(list(get_values(feed))) for feed in FEEDS))
    return F.map_from_arrays(F.lit([feed.name for feed in FEEDS]), arrays)[
        F.col("feed")
    ]


def _parse_records(landed: FileSource) -> DataFrame:
    """Return one row of `fields` per record and per feed whose pipe matches the file. The header is record 0.

    Each file also gets a placeholder row of nulls, so that files without records still appear in the output.
    """
    path = F.col(SOURCE_FILE)
    files = landed.files().where(F.size(_pipe_feeds(path)) > 0)
    records = landed.records(files).unionByName(
        files.select(SOURCE_FILE), allowMissingColumns=True
    )
    fields = landed.dialect.split_fields(F.col("record")).alias("fields")
    # With a non-outer explode, Spark would recompute each record's feeds to check that the array is not empty.
    feed = F.explode_outer(_pipe_feeds(path)).alias("feed")
    return records.select(path.alias("file_path"), feed, "record_no", fields)
