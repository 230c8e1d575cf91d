"""Skew handling: hot key detection and selective salting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.sizing import (
    BYTES_PER_TASK,
    UNKNOWN_SIZE,
    input_bytes,
    is_broadcastable,
)
from staylake.operators.uuids import with_packed_uuids

SALT = "_salt"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SAMPLE_BYTES = 16 * 2**20
# A key is hot once it exceeds half of an average shuffle partition. It is split into salt buckets well below
# that size, because buckets hash to arbitrary partitions and may collide.
HOT_LOAD = 0.5
PIECES_PER_PARTITION = 8


@dataclass(frozen=True)
class Salting:
    """A salting plan: `pieces` maps each hot key to its number of salt buckets. Other keys use a single bucket.

    Keys are identified by their hash, so they may have any type, span several columns or be null. Since a
    hash depends on the data type, `keys` maps each key column to the type used for hashing.

    The choice of hot keys affects only load balancing, never the result.
    """

    keys: Mapping[str, str]
    pieces: Mapping[int, int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys from their frequency in a sample."""
        return cls.measure_each(df, [keys])[0]

    @classmethod
    def measure_each(
        cls, df: DataFrame, key_lists: Sequence[Sequence[str]]
    ) -> list[Self]:
        """Detect hot keys for several lists of key columns in a single pass."""
        salt_counts: list[dict[int, int]] = [{} for _ in key_lists]
        if key_lists and not is_broadcastable(df):
            size = input_bytes(df)
            num_partitions = get_shuffle_partitions(df.sparkSession)
            fraction = (
                SAMPLE_BYTES / size if SAMPLE_BYTES < size < UNKNOWN_SIZE else 1.0
            )
            hashes = F.posexplode(
                F.array(*(F.xxhash64(*keys) for keys in key_lists))
            ).alias("which", "key")
            grouped = (
                df.sample(fraction, seed=0)
                .select(hashes)
                .groupingSets([["which", "key"], []], "which", "key")
            )
            # Upper bound on the number of hot keys. Take one extra row for the grand total, which sorts first.
            max_hot_keys = len(key_lists) * math.ceil(num_partitions / HOT_LOAD)
            top_counts = (
                grouped.count().orderBy(F.desc("count"), "which").take(max_hot_keys + 1)
            )
            for list_index, key_hash, count in top_counts[1:]:
                if (
                    load := count
                    * num_partitions
                    * len(key_lists)
                    / top_counts[0]["count"]
                ) > HOT_LOAD:
                    salt_counts[list_index][key_hash] = math.ceil(
                        load * PIECES_PER_PARTITION
                    )
        return [
            cls(dict(df.select(*keys).dtypes), counts)
            for keys, counts in zip(key_lists, salt_counts, strict=True)
        ]

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Perform a salted join of `df` to `lookup_df`, which must have at most one row per key."""
        return (
            self.split(df)
            .join(self.replicate(lookup_df), self.salted_keys, how)
            .drop(SALT)
        )

    @property
    def salted_keys(self) -> list[str]:
        """The columns to join or partition by after `split` and `replicate`."""
        return [*self.keys, SALT] if self.pieces else list(self.keys)

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from the row's content and input partition, not from randomness or row order. It is
        therefore deterministic across task retries, while exact duplicates are still spread across buckets.
        """
        if not self.pieces:
            return df
        salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), self._piece_count())
        return df.withColumn(SALT, F.when(self._is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        if not self.pieces:
            return df
        max_salt = F.when(self._is_hot(), self._piece_count() - 1).otherwise(0)
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    # The next two expressions are built as SQL strings to avoid thousands of JVM calls.
    def _is_hot(self) -> Column:
        return F.expr(
            f"{self._hash_sql()} IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces)})"
        )

    def _piece_count(self) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.pieces.items()
        )
        return F.expr(f"map({entries})[{self._hash_sql()}]")

    def _hash_sql(self) -> str:
        casts = (f"try_cast(`{name}` AS {dtype})" for name, dtype in self.keys.items())
        return f"xxhash64({', '.join(casts)})"


def repartition_unless_skewed(df: DataFrame, key: str) -> DataFrame:
    """Drop null keys and, unless skewed, repartition by `key` for consecutive aggregations or windows on it.

    If no hot key is detected, all steps reuse this one shuffle. Otherwise the partitioning is left unchanged,
    so each step can reduce hot keys map-side before shuffling. Small inputs skip the check and the repartition.
    """
    keyed_df = df.dropna(subset=[key])
    return (
        keyed_df
        if is_broadcastable(keyed_df) or Salting.measure(keyed_df, [key]).pieces
        else keyed_df.repartition(key)
    )


def cluster_by_value(
    df: DataFrame, value: Column, uuids: Sequence[str] = ()
) -> DataFrame:
    """Rebalance by `value`, splitting oversized partitions. The `uuids` columns are packed for the shuffle."""
    keyed_df = df.withColumn("_gathered", value)
    return with_packed_uuids(
        keyed_df, uuids, lambda packed_df: packed_df.hint("rebalance", "_gathered")
    ).drop("_gathered")


def is_hot_key(spark: SparkSession, key_rows: int, all_rows: int) -> bool:
    """Return whether a key with `key_rows` rows would overload its task in a shuffle of `all_rows` rows."""
    return key_rows > HOT_LOAD * all_rows / get_shuffle_partitions(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Return the smallest multiple of the shuffle partition count with at most `BYTES_PER_TASK` of input each."""
    size = input_bytes(df)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        num_partitions * math.ceil(size / BYTES_PER_TASK / num_partitions)
        if 0 < size < UNKNOWN_SIZE
        else num_partitions
    )
