"""SCD Type 2 history: one row per key and version, valid in `[valid_from, valid_to)`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.clock import timestamp_literal, timestamp_text
from staylake.operators.merge import upsert, with_target_row

# Sentinel `valid_to` for the open (current) version of a key.
OPEN_VALID_TO = datetime(9999, 12, 31)

HISTORY_COLUMNS = {
    "scd_id": "string",
    "updated_at": "timestamp_ntz",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}


def open_valid_to_literal() -> Column:
    """Return `OPEN_VALID_TO` as a literal column."""
    return timestamp_literal(OPEN_VALID_TO)


def build_open_versions(source: DataFrame, key: str, updated_at_col: str) -> DataFrame:
    """Convert each row with a non-null key to an open version. `scd_id` is the MD5 of `<key>|<timestamp>`."""
    hash_input = F.concat_ws(
        "|", F.col(key).cast("string"), timestamp_text(updated_at_col)
    )
    return source.dropna(subset=[key]).withColumns(
        {
            "scd_id": F.md5(hash_input),
            "updated_at": F.col(updated_at_col),
            "valid_from": F.col(updated_at_col),
            "valid_to": open_valid_to_literal(),
        }
    )


def compute_scd2_changes(
    history: DataFrame, source: DataFrame, key: str, updated_at_col: str
) -> DataFrame:
    """Return the rows to upsert into the history by key and `valid_from`. `source` must be unique by key.

    A new key opens a version. A row strictly newer than its key's open version closes that version and opens
    another, even if no value differs. All other rows, and keys missing from `source`, produce no changes.
    """
    columns = history.columns
    open_versions = history.where(F.col("valid_to") == open_valid_to_literal())
    joined_df = with_target_row(
        build_open_versions(source, key, updated_at_col), open_versions, [key]
    )
    new_version = F.struct(*columns)
    closed_version = F.col("stored").withField("valid_to", F.col("valid_from"))
    changes = F.when(F.isnull("stored"), F.array(new_version)).when(
        F.col("valid_from") > F.col("stored.valid_from"),
        F.array(closed_version, new_version),
    )
    return joined_df.select(F.inline(changes))


def snapshot(
    history: DataFrame | None, source: DataFrame, key: str, updated_at_col: str
) -> DataFrame:
    """Return the full history after merging in `source`. Pass None as `history` on the first run."""
    if history is None:
        return build_open_versions(source, key, updated_at_col)
    return upsert(
        history,
        compute_scd2_changes(history, source, key, updated_at_col),
        keys=[key, "valid_from"],
    )


def get_records_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the records valid at `timestamp`, without the history columns."""
    as_of = timestamp_literal(timestamp)
    return history.where(
        (F.col("valid_from") <= as_of) & (as_of < F.col("valid_to"))
    ).drop(*HISTORY_COLUMNS)


def find_invalid_histories(history: DataFrame, key: str) -> DataFrame:
    """Return keys whose versions do not form a contiguous, non-overlapping sequence ending in one open version.

    In a valid history, each closed version's `valid_to` cancels out the next version's `valid_from`. Counting
    these boundaries needs no sort, so a key may have any number of versions.
    """
    boundaries = F.array(
        F.struct(F.col("valid_from").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("valid_to").alias("moment"), F.lit(-1).alias("step")),
    )
    is_valid_interval = F.coalesce(
        F.col("valid_from") < F.col("valid_to"), F.lit(False)
    )
    net_counts = (
        history.select(
            key, is_valid_interval.alias("runs_forward"), F.inline(boundaries)
        )
        .groupBy(key, "moment")
        .agg(
            F.sum("step").alias("step"),
            F.bool_and("runs_forward").alias("runs_forward"),
        )
    )
    num_unmatched = F.sum(F.abs("step"))
    is_open = F.bool_or(F.col("moment").eqNullSafe(open_valid_to_literal()))
    validity_df = net_counts.groupBy(key).agg(
        ((num_unmatched == 2) & is_open & F.bool_and("runs_forward")).alias("is_sound")
    )
    return validity_df.where(~F.col("is_sound")).select(key)
