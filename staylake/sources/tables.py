"""Partitioned Parquet tables with atomic writes.

Plain Parquet has no atomic overwrite or MERGE, so each write creates a new partition, called a *part*, that becomes
visible only when a new manifest is published. A failed write leaves an orphaned directory that readers ignore.
Published parts are never deleted automatically; `Table.unused` lists the paths that are safe to remove.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import LOAD_TIMESTAMP, Columns, to_ddl
from staylake.folders import Folder, VersionLog
from staylake.functions.clock import timestamp_literal
from staylake.operators.high_water import DEFAULT_HIGH_WATER_MARK
from staylake.operators.merge import get_latest_per_key, drop_superseded_rows
from staylake.operators.sizing import input_bytes, is_broadcastable, materialize
from staylake.operators.skew import is_hot_key
from staylake.session import create_empty_df
from staylake.sources.layout import PART_COLUMN, TableLayout, get_target_bucket_count

PUBLISHED = "_published"
# A table more than this many times the size of a batch is filtered to the batch's IDs before the two are joined.
SEARCH_RATIO = 10
# Maximum number of upserted keys per task in a shuffle hash join, whose hash table cannot spill.
HASHED_KEYS = 500_000


class PartMetadata(NamedTuple):
    """Statistics for a part. `rows` counts all rows and `keyless` null IDs. Names are unique and sort in write order."""

    name: str
    rows: int
    keyless: int
    high_water: datetime | None


class TableManifest(NamedTuple):
    """A table's parts and layout after `version` writes. The sequence `number` also counts compactions.

    A bucketed table is bucketed by the `bucket_by` columns, or by the full key if there are none.
    """

    number: int = 0
    version: int = 0
    label: str = ""
    buckets: int = 0
    bucket_by: Sequence[str] = ()
    parts: Sequence[PartMetadata] = ()


@dataclass(frozen=True, eq=False)
class Table:
    """A table that supports appends and overwrites. It reads as empty until the first write.

    `stamp` is the high-water mark column. `partition_by` partitions each part into subdirectories, whose files
    are sorted by `sort_by`. Once the table has `max_parts` parts, the next write compacts them.

    A write may have a `label`, such as a micro-batch ID. It is skipped if the label equals `last_label`, which
    makes retries idempotent. For input that is already hash-partitioned, pass the partition count as `dealt`
    to avoid a shuffle; see `TableLayout.arranged`.
    """

    spark: SparkSession
    path: str
    columns: Columns
    _: KW_ONLY
    stamp: str | None = LOAD_TIMESTAMP
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    max_parts: int = 24

    @property
    def name(self) -> str:
        """The table name, taken from the last path segment."""
        return self.path.split("/")[-1]

    @property
    def layer(self) -> str:
        """The layer name, taken from the table's parent directory."""
        return self.path.split("/")[-2]

    def contents(self) -> TableManifest:
        """Load the latest published manifest."""
        *fields, parts = json.loads(
            self._published.latest() or json.dumps(TableManifest())
        )
        parts = [
            PartMetadata(*values, timestamp and datetime.fromisoformat(timestamp))
            for *values, timestamp in parts
        ]
        return TableManifest(*fields, parts=parts)

    def parts(self) -> Sequence[PartMetadata]:
        """Return the published parts, oldest first."""
        return self.contents().parts

    def version(self) -> int:
        """Return the number of published writes."""
        return self.contents().version

    def last_label(self) -> str:
        """Return the label of the latest published write that had one."""
        return self.contents().label

    def position(self) -> str:
        """Return an ID for the current snapshot. Unlike a version, it is never reused if the table is recreated."""
        return " ".join(part.name for part in self.parts())

    def high_water(self) -> datetime | None:
        """Return the high-water mark (the maximum `stamp` value), or None if there is none."""
        return max(
            (part.high_water for part in self.parts() if part.high_water), default=None
        )

    def count(self) -> int:
        """Return the row count from the manifest, without a scan."""
        return sum(part.rows for part in self.parts())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self.contents())

    def read_after(self, mark: datetime) -> DataFrame:
        """Read rows with `stamp` strictly after `mark`, pruning all parts before the first one with such rows."""
        df = self._read_from(
            lambda part: bool(part.high_water and part.high_water > mark)
        )
        return df.where(F.col(self.stamp) > timestamp_literal(mark))

    def written_since(self, position: str) -> DataFrame:
        """Read the rows written since the given `position`, plus any older rows compacted with them."""
        return self._read_from(lambda part: part.name not in position)

    def pending(self, source: "Table | DataFrame") -> DataFrame:
        """Return the source rows to load: all on the first run, then those above this table's high-water mark."""
        is_table = isinstance(source, Table)
        if not self.version():
            return source.read() if is_table else source
        mark = self.high_water() or DEFAULT_HIGH_WATER_MARK
        return (
            source.read_after(mark)
            if is_table
            else source.where(F.col(LOAD_TIMESTAMP) > timestamp_literal(mark))
        )

    def is_ahead_of(self, other: "Table") -> bool:
        """Check whether this table's high-water mark is later than the other table's."""
        return (self.high_water() or datetime.min) > (
            other.high_water() or datetime.min
        )

    def has_caught_up(self, source: "Table | DataFrame") -> bool:
        """Check whether the high-water marks show nothing is `pending`, so an idle run can skip its Spark jobs."""
        return (
            isinstance(source, Table)
            and self.version() > 0
            and not source.is_ahead_of(self)
        )

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append the rows and return the number written."""
        return self._write(df, label)

    def append_if(self, df: DataFrame, accept: Callable[[], bool]) -> int:
        """Stage the rows, then publish them only if `accept()` returns True. Return the number staged.

        This lets a caller use an `Observation` to validate rows in the same pass that writes them.
        """
        return self._write(df, accept=accept)

    def replace(self, df: DataFrame, label: str = "", dealt: int = 0) -> int:
        """Overwrite the table and return the number of rows written. `df` may read from this table."""
        return self._write(df, label, whole=True, dealt=dealt)

    def stage(
        self,
        df: DataFrame,
        label: str = "",
        after: TableManifest | None = None,
        dealt: int = 0,
    ) -> TableManifest:
        """Write a part and return an unpublished manifest that adds it to `after` (default: the current manifest)."""
        after = after or self.contents()
        df = df.selectExpr(*self.columns)
        if dict(df.dtypes) != dict(self.columns):
            raise TypeError(
                f"{self.name} takes ({to_ddl(self.columns)}), not ({to_ddl(dict(df.dtypes))})."
            )
        part_name = f"{after.number + 1:09d}-{uuid.uuid4().hex}"
        observation = Observation()
        after = after if after.parts else self._laid_out_for(df, after)
        layout = self.layout(after)
        df = layout.arranged(df, dealt).observe(
            observation,
            F.count("*").alias("rows"),
            F.count_if(self._is_keyless()).alias("keyless"),
            F.max(self.stamp or timestamp_literal(None)).alias("high_water"),
        )
        layout.write(df, part_name)
        parts = [*after.parts, PartMetadata(part_name, **observation.get)]
        staged_manifest = after._replace(
            number=after.number + 1, version=after.version + 1, parts=parts
        )
        return staged_manifest._replace(label=label or after.label)

    def publish(self, staged_manifest: TableManifest) -> None:
        """Commit a staged manifest. If two jobs start from the same manifest, only one succeeds."""
        if not self._published.claim(
            staged_manifest.number, json.dumps(staged_manifest, default=str)
        ):
            raise RuntimeError(
                f"Another job wrote to {self.name} during this write, which is not published."
            )

    def compact(self) -> None:
        """Compact recent parts into one, skipping leading parts that have more rows than all later parts combined."""
        current, start = self.contents(), 0
        while start < len(current.parts) - 2 and current.parts[start].rows > sum(
            p.rows for p in current.parts[start + 1 :]
        ):
            start += 1
        if len(current.parts) > 2:
            self._rewrite_from(start, current)

    def unused(self) -> list[str]:
        """List superseded parts, unpublished parts and old manifests. They are safe to delete while no job runs."""
        active_names = {
            PUBLISHED,
            *(f"{PART_COLUMN}={part.name}" for part in self.parts()),
        }
        entries = [
            name
            for name in Folder(self.spark, self.path).names()
            if name not in active_names
        ]
        entries += [f"{PUBLISHED}/{name}" for name in self._published.outdated()]
        return sorted(f"{self.path}/{entry}" for entry in entries)

    def layout(self, manifest: TableManifest) -> TableLayout:
        """Return the physical layout of the manifest's parts."""
        return TableLayout(
            self.spark, self.path, self.columns, self.partition_by, self.sort_by
        )

    @cached_property
    def _published(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}/{PUBLISHED}")

    def _write(
        self,
        df: DataFrame,
        label: str = "",
        whole: bool = False,
        accept: Callable[[], bool] = lambda: True,
        dealt: int = 0,
    ) -> int:
        current = self.contents()
        if label and label == current.label:
            return 0
        if not whole and len(current.parts) >= self.max_parts:
            self.compact()
            current = self.contents()
        staged_manifest = self.stage(
            df, label, current._replace(parts=()) if whole else current, dealt
        )
        new_part = staged_manifest.parts[-1]
        # An empty append to an existing table is a no-op and does not increment the version.
        if accept() and (new_part.rows or len(staged_manifest.parts) == 1):
            self.publish(staged_manifest)
        else:
            Folder(self.spark, self.path).remove_child(f"{PART_COLUMN}={new_part.name}")
        return new_part.rows

    def _rewrite_from(self, start: int, current: TableManifest) -> None:
        df = self._read(current._replace(parts=current.parts[start:]))
        self.publish(
            self.stage(
                df, after=current._replace(parts=current.parts[:start])
            )._replace(version=current.version)
        )

    def _laid_out_for(self, df: DataFrame, empty: TableManifest) -> TableManifest:
        return empty

    def _is_keyless(self) -> Column:
        return F.lit(False)

    def _read_from(self, is_start_part: Callable[[PartMetadata], bool]) -> DataFrame:
        current = self.contents()
        start = next(
            (index for index, part in enumerate(current.parts) if is_start_part(part)),
            len(current.parts),
        )
        return self._read(current._replace(parts=current.parts[start:]))

    def _read(self, manifest: TableManifest) -> DataFrame:
        return self._scan(manifest).selectExpr(*self.columns)

    def _scan(self, manifest: TableManifest) -> DataFrame:
        names = [part.name for part in manifest.parts if part.rows]
        return (
            self.layout(manifest).scan(names)
            if names
            else create_empty_df(self.spark, {**self.columns, PART_COLUMN: "string"})
        )


@dataclass(frozen=True, eq=False)
class KeyedTable(Table):
    """A merge-on-read table with one row per key, maintained by upserts. The first key column is called the ID.

    An upsert writes only the incoming rows, and readers drop the rows they supersede. Unless it is small enough to
    broadcast, the table is bucketed by key, so merging, joining and aggregating on the key do not shuffle it.
    Set `bucket_by` to bucket by a subset of the key columns instead, provided that few rows share each value.
    """

    keys: Sequence[str]
    bucket_by: Sequence[str] = ()

    def count(self) -> int:
        """Return the row count. With multiple parts, this requires a scan to exclude superseded rows."""
        return self.read().count() if len(self.parts()) > 1 else super().count()

    def append(self, df: DataFrame, label: str = "") -> int:
        """Raise `TypeError`, because an append could create duplicate keys."""
        raise TypeError(f"{self.name} is kept by upserts.")

    def upsert(self, df: DataFrame, label: str = "", dealt: int = 0) -> int:
        """Upsert the rows and return the number written. Non-null keys must be unique within `df`."""
        rows_written = self._write(df, label, dealt=dealt)
        current = self.contents()
        if (
            rows_written
            and len(current.parts) > 1
            and not current.buckets
            and self._buckets_for(self.read_unmerged())
        ):
            self._rewrite_from(0, current)
        return rows_written

    def read_unmerged(self) -> DataFrame:
        """Read all stored rows, including superseded ones. Use this to avoid a join when extra rows are harmless."""
        return self._scan(self.contents())

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read the table for a join with the batch, pre-filtering to the batch's IDs if the batch is small enough."""
        table_df = self.read()
        if is_broadcastable(table_df) or input_bytes(
            table_df
        ) <= SEARCH_RATIO * input_bytes(batch_df):
            return table_df
        return materialize(
            table_df.join(
                batch_df.select(self.keys[0]).distinct(), self.keys[0], "left_semi"
            )
        )

    def layout(self, manifest: TableManifest) -> TableLayout:
        bucket_by = manifest.bucket_by or self.keys
        buckets = manifest.buckets
        return TableLayout(
            self.spark,
            self.path,
            self.columns,
            self.partition_by,
            self.sort_by,
            bucket_by,
            buckets,
        )

    def _laid_out_for(self, df: DataFrame, empty: TableManifest) -> TableManifest:
        return empty._replace(buckets=self._buckets_for(df), bucket_by=self.bucket_by)

    def _buckets_for(self, df: DataFrame) -> int:
        return (
            0
            if self.partition_by or is_broadcastable(df)
            else get_target_bucket_count(self.spark)
        )

    def _is_keyless(self) -> Column:
        return F.isnull(self.keys[0])

    def _read(self, manifest: TableManifest) -> DataFrame:
        parts = manifest.parts
        if len(parts) < 2:
            return super()._read(manifest)
        df = self._scan(manifest)
        updates_df = self._scan(manifest._replace(parts=parts[1:]))
        if (
            manifest.buckets
            and sum(part.rows for part in parts[1:]) <= HASHED_KEYS * manifest.buckets
        ):
            # A per-bucket hash join avoids sorting the table or broadcasting the updated keys.
            updates_df = updates_df.hint("shuffle_hash")
        if not is_hot_key(
            self.spark,
            sum(part.keyless for part in parts),
            sum(part.rows for part in parts),
        ):
            return self._merged(df, updates_df, manifest.bucket_by)
        # Rows with a null ID bypass the join: they are never superseded and would all be sent to one task.
        null_id_df = (
            self._scan(manifest._replace(buckets=0))
            .where(self._is_keyless())
            .select(*self.columns)
        )
        return self._merged(
            df.where(~self._is_keyless()), updates_df, manifest.bucket_by
        ).unionByName(null_id_df)

    def _merged(
        self, df: DataFrame, later: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        return drop_superseded_rows(
            df, later, self.keys, PART_COLUMN, bucket_by
        ).selectExpr(*self.columns)


class LatestRecordTable(KeyedTable):
    """A keyed table that keeps the row with the latest `stamp` for each key, regardless of write order.

    Ties are broken by taking the greater row. Batches can therefore arrive out of order or be replayed, and an
    upsert never has to read the table.
    """

    def upsert(self, df: DataFrame, label: str = "", dealt: int = 0) -> int:
        """Deduplicate the rows by key, upsert them and return the number of keys. Rows with a null key are dropped."""
        return super().upsert(self._merged(df, df), label, dealt)

    def _merged(
        self, df: DataFrame, later: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        return get_latest_per_key(df.selectExpr(*self.columns), self.keys, [self.stamp])


def get_combined_version(tables: Sequence[Table]) -> str:
    """Return a combined ID for the tables' current snapshots, for use as the write label of derived data."""
    return ",".join(table.position() for table in tables)
