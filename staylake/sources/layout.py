"""Physical table layout: each part is a partition of a single, optionally bucketed, external Parquet table."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import Columns, to_ddl
from staylake.folders import Folder
from staylake.operators.sizing import UNMARKED
from staylake.operators.skew import cluster_by_value

PART_COLUMN = "part"
BUCKETS_CONFIG_KEY = "spark.staylake.buckets"
# Snappy, the default codec, does not shrink IDs and hashes. Zstandard's fastest level compresses them best.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Steps run concurrently, and `IF NOT EXISTS` does not prevent a race to create the same table.
_CREATE_LOCK = Lock()


def get_target_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a full table write: `BUCKETS_CONFIG_KEY` if set, else the shuffle partition count."""
    return int(
        spark.conf.get(BUCKETS_CONFIG_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


@dataclass(frozen=True)
class TableLayout:
    """A directory partitioned by `PART_COLUMN`, then `partition_by`. Bucketed by `bucket_by` unless `buckets` is 0."""

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0

    def arranged(self, df: DataFrame, num_hash_partitions: int = 0) -> DataFrame:
        """Repartition the rows so that each task writes few files.

        A rebalance splits a large bucket or partition across tasks and, unlike range partitioning, needs no sampling.
        If the input is already hash-partitioned, pass `num_hash_partitions` to skip the shuffle. For a bucketed
        table, those partitions must match the buckets. For `partition_by`, any hash partitioning works, and each
        task then writes one file per partition directory.
        """
        if self.buckets and self.buckets != num_hash_partitions:
            return cluster_by_value(
                df, F.pmod(F.hash(*self.bucket_by), self.buckets), uuids=self.bucket_by
            )
        if self.partition_by:
            partitioned_df = (
                df if num_hash_partitions else df.hint("rebalance", *self.partition_by)
            )
            return partitioned_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        return df

    def write(self, df: DataFrame, part_name: str) -> None:
        """Write the output of `arranged` as a new part."""
        if self.buckets:
            table = self.registered([])
            df.withColumn(PART_COLUMN, F.lit(part_name)).select(
                self.spark.table(table).columns
            ).write.insertInto(table)
        else:
            writer = df.write.options(**UNMARKED, **COMPRESSION)
            writer.partitionBy(*self.partition_by).parquet(
                f"{self.path}/{PART_COLUMN}={part_name}"
            )

    def scan(self, part_names: Sequence[str]) -> DataFrame:
        """Read the given parts, including `PART_COLUMN`. Spark only gets bucketing metadata from the catalog."""
        if self.buckets:
            return self.spark.table(self.registered(part_names)).where(
                F.col(PART_COLUMN).isin(*part_names)
            )
        reader = self.spark.read.schema(
            to_ddl({**self.columns, PART_COLUMN: "string"})
        ).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{PART_COLUMN}={part_name}" for part_name in part_names)
        )

    def registered(self, part_names: Sequence[str]) -> str:
        """Register the external table and at least the given parts in the session catalog, and return its name."""
        location = (
            Folder(self.spark, self.path)
            .location.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        bucket_keys = ", ".join(self.bucket_by)
        options = ", ".join(
            f"'{name}' '{value}'" for name, value in COMPRESSION.items()
        )
        table_ddl = (
            f"({to_ddl({**self.columns, PART_COLUMN: 'string'})}) USING parquet LOCATION '{location}' "
            f"OPTIONS ({options}) PARTITIONED BY ({', '.join([PART_COLUMN, *self.partition_by])}) "
            + f"CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {self.buckets} BUCKETS"
            * bool(self.buckets)
        )
        sanitized_name = re.sub(r"\W", "_", self.path.split("/")[-1], flags=re.ASCII)
        table = f"default.staylake_{sanitized_name}_{hashlib.sha256(table_ddl.encode()).hexdigest()[:16]}"
        with _CREATE_LOCK:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {table_ddl}")
        if part_names and self.partition_by:
            self.spark.catalog.recoverPartitions(table)
        elif part_names:
            partition_specs = " ".join(
                f"PARTITION ({PART_COLUMN} = '{part_name}')" for part_name in part_names
            )
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
        return table
