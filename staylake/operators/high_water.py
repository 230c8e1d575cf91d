"""High-water marks: an incremental run loads only rows newer than the target's latest timestamp.

The comparison is strict, so late-arriving rows with an equal or older timestamp are never loaded.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.clock import timestamp_literal

# High-water mark used when the target exists but is empty.
DEFAULT_HIGH_WATER_MARK = datetime(1900, 1, 1)


def coalesce_timestamp(
    timestamp_col: Column | str, floor: datetime | None = DEFAULT_HIGH_WATER_MARK
) -> Column:
    """Return the timestamp, or `floor` if it is null."""
    return F.coalesce(timestamp_col, timestamp_literal(floor))


def high_water(
    target: DataFrame,
    timestamp_col: str,
    floor: datetime | None = DEFAULT_HIGH_WATER_MARK,
) -> DataFrame:
    """Return one row whose `high_water` is the target's latest timestamp, or `floor` if the target is empty."""
    return target.agg(
        coalesce_timestamp(F.max(timestamp_col), floor).alias("high_water")
    )


def filter_above_high_water_mark(
    source: DataFrame,
    target: DataFrame,
    timestamp_col: str,
    target_timestamp_col: str | None = None,
    floor: datetime | None = DEFAULT_HIGH_WATER_MARK,
) -> DataFrame:
    """Return source rows above the target's high-water mark. If `floor` is None, an empty target yields no rows.

    The mark is a scalar subquery, so this works lazily on any two DataFrames. Stored tables provide their mark
    without a scan; see `Table.pending`.
    """
    return source.where(
        F.col(timestamp_col)
        > high_water(target, target_timestamp_col or timestamp_col, floor).scalar()
    )
