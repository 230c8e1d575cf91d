"""CSV parsing for the feeds: permissive about field counts, strict about data types.

Blank lines are ignored, and the header is skipped without validation. Fields map to columns by position: missing
fields are null and extra fields are dropped.

`read_whole_files` parses each hourly file in a single task. An initial extract may hold a third of a feed, so
large files use `read_split_files`. Both return the same records, numbered from 1 after the header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from staylake.feeds import Columns
from staylake.functions.csv_text import CsvGrammar, strip_byte_order_mark
from staylake.functions.parsing import nullify, parse
from staylake.operators.joins import lookup
from staylake.operators.sizing import materialize

BAD_VALUE = "has_bad_value"
FILE_URI = "file_uri"

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("NULL", "null", "NA", "")

_BLOCK = [FILE_URI, "block"]
_GLOB_ESCAPES = str.maketrans({char: "\\" + char for char in "\\*?[]{}"})


@dataclass(frozen=True)
class CsvDialect(CsvGrammar):
    """A source's CSV format options and the size threshold in bytes for splitting a file across tasks.

    With `strict_field_count`, a record whose field count differs from the feed's schema counts as having a bad value.
    """

    header_records: int = 1
    null_tokens: Sequence[str] = NULL_TOKENS
    strict_field_count: bool = False
    split_above: int = 8 * 2**20


def file_uri() -> Column:
    """Return the percent-encoded URI of a scanned row's source file."""
    return F.col("_metadata.file_path").alias(FILE_URI)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return path.translate(_GLOB_ESCAPES)


def read_whole_files(files: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Split each file's `content` into rows of `record_no` and `record` text. Headers have `record_no` <= 0."""
    metadata_cols = files.drop("content").columns
    text = strip_byte_order_mark(F.col("content").cast("string"))
    records = F.posexplode_outer(dialect.split_records(text)).alias("offset", "record")
    record_no = F.col("offset").cast("bigint") + 1 - dialect.header_records
    # With a non-outer explode, Spark would split each file an extra time just to check that it has records.
    return (
        files.select(*metadata_cols, records)
        .dropna()
        .select(*metadata_cols, record_no.alias("record_no"), "record")
    )


def read_split_files(
    spark: SparkSession, paths: Sequence[str], dialect: CsvDialect
) -> DataFrame:
    """Read records like `read_whole_files`, identifying files by `FILE_URI` and splitting them across tasks by size.

    Whether a line starts inside quotes depends on all preceding lines. However, a line can only preserve, toggle
    or reset the quote state, and the same holds for each block of lines that a task reads. These transitions are
    composed first across a file's blocks and then within each block. Lines are only ever collected per record.
    """
    lines = _stored_lines(spark, paths, dialect)
    blocks = materialize(_summarize_blocks(lines))
    enriched_lines = lookup(lines, blocks, _BLOCK, "inner")
    block_window = Window.partitionBy(*_BLOCK).orderBy("line")
    irregular_lines = (
        _with_quote_state(
            enriched_lines.where("NOT is_plain"), block_window, F.col("starts_inside")
        )
        # Treat a quote that is never closed as a literal character.
        .withColumn(
            "continues",
            F.expr("inside = 1 AND (struct(block, line) <= last_close) IS TRUE"),
        )
        .where("continues OR is_filled")
        .withColumn("ordinal", F.count_if(~F.col("continues")).over(block_window))
        .select(
            *_BLOCK,
            "line",
            "text",
            "ordinal",
            F.expr("continues OR opens AS is_wrapped"),
        )
    )
    plain_lines = enriched_lines.where("is_plain").selectExpr(
        *_BLOCK, "line", "text", "line - first_line + 1", "false"
    )

    record_counts = irregular_lines.groupBy(*_BLOCK).agg(F.max("ordinal").alias("size"))
    record_counts = record_counts.union(
        blocks.where("is_plain").select(*_BLOCK, "size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(FILE_URI).orderBy("block")
    ) - F.col("size")
    offsets = materialize(
        record_counts.select(
            *_BLOCK, (preceding_count - dialect.header_records).alias("offset")
        )
    )
    numbered_lines = lookup(
        irregular_lines.union(plain_lines), offsets, _BLOCK
    ).withColumn("record_no", F.expr("offset + ordinal"))

    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line", "text")))["text"], "\n"
    )
    multiline_records = (
        numbered_lines.where("is_wrapped")
        .groupBy(FILE_URI, "record_no")
        .agg(record_text.alias("record"))
    )
    return multiline_records.union(
        numbered_lines.where("NOT is_wrapped").select(FILE_URI, "record_no", "text")
    )


def parse_fields(
    records: DataFrame, fields: Sequence[str], dialect: CsvDialect
) -> DataFrame:
    """Parse non-header records into one string column per field, plus `field_count`. Empty fields become null."""
    split_records = records.where("record_no > 0").withColumn(
        "record", dialect.split_fields(F.col("record"))
    )
    field_exprs = (
        f"nullif(get(record, {position}), '') AS {name}"
        for position, name in enumerate(fields)
    )
    return split_records.selectExpr(
        *field_exprs, "size(record) AS field_count", "* EXCEPT (record, record_no)"
    )


def replace_null_tokens(
    df: DataFrame, fields: Sequence[str], null_tokens: Sequence[str]
) -> DataFrame:
    """Replace values matching `null_tokens` with null in the given fields."""
    return df.withColumns({name: nullify(F.col(name), null_tokens) for name in fields})


def cast_fields(df: DataFrame, fields: Columns) -> DataFrame:
    """Cast string fields to their declared types and set `BAD_VALUE` on rows where any cast fails."""
    non_string_fields = {
        name: data_type for name, data_type in fields.items() if data_type != "string"
    }
    typed_df = df.withColumns(
        {
            "_text": F.struct(*non_string_fields),
            **{
                name: parse(F.col(name), data_type)
                for name, data_type in non_string_fields.items()
            },
        }
    )
    cast_failed = " OR ".join(
        f"{name} IS NULL AND _text.{name} IS NOT NULL" for name in non_string_fields
    )
    return typed_df.withColumn(BAD_VALUE, F.expr(cast_failed or "false")).drop("_text")


def _stored_lines(
    spark: SparkSession, paths: Sequence[str], dialect: CsvDialect
) -> DataFrame:
    """Read lines with their quote state transitions, materialized because a rescan could change block boundaries."""
    text = F.col("value")
    lines = spark.read.text(
        [*map(literal_path, paths)], lineSep="\n", recursiveFileLookup=True
    ).select(
        file_uri(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        text.alias("text"),
        (~dialect.is_blank(text)).alias("is_filled"),
        dialect.ends_inside_quotes(text).alias("opens"),
        dialect.ends_inside_quotes(text, starts_inside=True).alias("stays_open"),
        dialect.closes_quotes(text).alias("closes"),
    )
    transition_exprs = (
        "if(opens = stays_open, int(opens), NULL) AS reset",
        "int(opens AND NOT stays_open) AS flips",
    )
    return materialize(lines).selectExpr("*", *transition_exprs)


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's line range, whether it `starts_inside` quotes and `is_plain` (one record per line)."""
    summaries = lines.groupBy(*_BLOCK).agg(
        F.expr("min(line) AS first_line"),
        F.expr("count(*) AS size"),
        F.expr("bool_and(is_filled AND NOT opens) AS has_plain_lines"),
        F.expr("max(struct(block, line)) FILTER (WHERE closes) AS last_close"),
        F.expr(
            "max(struct(line, reset)) FILTER (WHERE reset IS NOT NULL) AS last_reset"
        ),
        F.expr("collect_list(line) FILTER (WHERE flips = 1) AS flipping"),
    )
    transitions = summaries.selectExpr(
        "*",
        "last_reset.reset",
        "size(filter(flipping, line -> line > coalesce(last_reset.line, -1))) AS flips",
    )
    file_window = Window.partitionBy(FILE_URI)
    return _with_quote_state(
        transitions, file_window.orderBy("block"), F.lit(0)
    ).select(
        *_BLOCK,
        "first_line",
        "size",
        F.expr("inside AS starts_inside"),
        F.expr("has_plain_lines AND inside = 0 AS is_plain"),
        F.max("last_close").over(file_window).alias("last_close"),
    )


def _with_quote_state(df: DataFrame, window: WindowSpec, initial: Column) -> DataFrame:
    """Add `inside`, the quote state (1 or 0) before each row. A row applies its `reset`, if any, then its `flips`."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    flip_counts = df.withColumn(
        "flipped", F.zeroifnull(F.sum("flips").over(preceding_window))
    )
    reset_offset = F.last(F.col("reset") - F.col("flipped"), ignorenulls=True).over(
        preceding_window
    )
    return flip_counts.withColumn(
        "inside", F.pmod(F.coalesce(reset_offset, initial) + F.col("flipped"), F.lit(2))
    )
