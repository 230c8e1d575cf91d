"""Window operations and as-of joins over the time-ordered versions of each key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.clock import truncate_to_minute
from staylake.operators.running import (
    RunningAggregate,
    highest,
    running_min,
    with_running_aggregates,
)
from staylake.operators.sizing import is_broadcastable
from staylake.operators.skew import Salting

MAX_VERSIONS_PER_WINDOW = 100_000


@dataclass(frozen=True)
class Timeline:
    """Operations on versions: rows that are unique by a non-null `key` and `time`.

    With `by_minute`, each window holds at most one minute of a key's versions, at the cost of extra shuffles.
    """

    key: str
    time: str
    by_minute: bool = False

    @classmethod
    def of(cls, df: DataFrame, key: str, time_col: str) -> Self:
        """Create a timeline for `df`, enabling `by_minute` if a key could have too many versions for one window.

        A key has at most one version per distinct timestamp. Hourly loads produce few timestamps regardless of
        row count, so one window per key is then safe even for the hottest key.
        """
        if is_broadcastable(df):
            return cls(key, time_col)
        num_timestamps = df.agg(F.approx_count_distinct(time_col)).first()[0]
        return cls(key, time_col, by_minute=num_timestamps > MAX_VERSIONS_PER_WINDOW)

    def moments(self, df: DataFrame) -> DataFrame:
        """Return the distinct non-null (key, time) pairs in `df`.

        Deduplication reuses the sort that `looking_ahead` needs, so tasks do not also hold a hash table.
        Only when a key is hot does it run in a separate stage before that shuffle.
        """
        pairs_df = df.select(self.key, self.time).dropna()
        if self.by_minute or Salting.measure(pairs_df, [self.key]).pieces:
            return pairs_df.distinct()
        next_time = F.lag(self.time).over(
            Window.partitionBy(self.key).orderBy(F.desc(self.time))
        )
        return (
            pairs_df.withColumn("_repeats", next_time.eqNullSafe(F.col(self.time)))
            .where("NOT _repeats")
            .drop("_repeats")
        )

    def looking_back(
        self, versions: DataFrame, **measures: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over each key's earlier versions."""
        return with_running_aggregates(
            versions, [self.key], self.time, self._block(), **measures
        )

    def looking_ahead(
        self, versions: DataFrame, **measures: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over each key's later versions."""
        return with_running_aggregates(
            versions, [self.key], self.time, self._block(), descending=True, **measures
        )

    def with_previous(self, versions: DataFrame, *columns: str) -> DataFrame:
        """Add the struct `previous` with the prior version's timestamp and `columns` (null for the first version)."""
        return self.looking_back(
            versions, previous=highest(F.struct(self.time, *columns))
        )

    def with_valid_to(self, versions: DataFrame) -> DataFrame:
        """Add `valid_to`, the next version's timestamp (null for the last version)."""
        return self.looking_ahead(versions, valid_to=running_min(self.time))

    def changes(self, versions: DataFrame, *columns: str) -> DataFrame:
        """Return each key's first version and every version that differs from `previous` in any of `columns`."""
        previous_values = F.struct(*(f"previous.{name}" for name in columns))
        is_changed = F.isnull("previous") | (F.struct(*columns) != previous_values)
        return self.with_previous(versions, *columns).where(is_changed)

    def as_of(
        self,
        probes: DataFrame,
        versions: DataFrame,
        as_of_col: str,
        output_col: str,
        strictly_before: bool = False,
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add the struct `output_col` with the latest version of each probe row's key as of `as_of_col`.

        The struct is null if no version matches, or if the key or timestamp is null. Probes and versions are
        unioned and sorted rather than joined pairwise, and hot probe keys are salted. See `lookup` for `keys_like`.
        """
        keys = [self.key]
        if self.by_minute:
            # First find the latest minute in which the key had a version, then search only that minute.
            minute_groups = versions.groupBy(
                self.key, truncate_to_minute(self.time).alias("_minute")
            )
            first_times = minute_groups.agg(F.min(self.time).alias("_time"))
            probes = _join_as_of(
                probes,
                first_times,
                keys,
                as_of_col,
                "_minute",
                strictly_before,
                keys_like,
            )
            keys, keys_like = [self.key, "_minute"], None
        events = versions.withColumns(
            {
                "_minute": truncate_to_minute(self.time),
                "_time": F.col(self.time),
                output_col: F.struct(*versions.columns),
            }
        )
        return _join_as_of(
            probes, events, keys, as_of_col, output_col, strictly_before, keys_like
        ).drop("_minute")

    def _block(self) -> Column | None:
        return truncate_to_minute(self.time) if self.by_minute else None


def _join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    value_col: str,
    strictly_before: bool,
    keys_like: DataFrame | None,
) -> DataFrame:
    """Add `value_col` to each probe row from its key's latest event (by `_time`) as of `as_of_col`."""
    salting = Salting.measure(probes if keys_like is None else keys_like, keys)
    salted_probes = salting.split(probes).withColumns(
        {"_time": F.col(as_of_col), "_is_probe": F.lit(True)}
    )
    replicated_events = salting.replicate(
        events.select(*keys, "_time", value_col, F.lit(False).alias("_is_probe"))
    )
    tiebreaker = F.desc("_is_probe") if strictly_before else F.asc("_is_probe")
    running_window = (
        Window.partitionBy(*salting.salted_keys)
        .orderBy(F.asc_nulls_first("_time"), tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_probes.unionByName(replicated_events, allowMissingColumns=True)
        .withColumn(value_col, F.last(value_col, ignorenulls=True).over(running_window))
        .where("_is_probe")
        .select(*probes.columns, value_col)
    )
