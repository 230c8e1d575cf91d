"""Executor-side file operations that Spark's readers and writers lack: listing, reading, hashing and writing.

Spark's own listing is collected on the driver and skips empty files and names that start with an underscore.
These functions use Arrow filesystems to access a shared disk, HDFS, S3, GCS or Azure. Files are identified by
`stored_name`, their path relative to the root directory.
"""

import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staylake.operators.merge import union_all
from staylake.operators.sizing import materialize

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

STORED_NAME = "stored_name"
LISTING = pa.schema(
    {
        STORED_NAME: pa.string(),
        "size_bytes": pa.int64(),
        "landed_at": pa.timestamp("us"),
    }
)
ENTRIES = LISTING.append(pa.field("is_folder", pa.bool_()))
READ_BYTES = 2**20

# Matches what must be escaped: special characters, and any leading character that would make a path segment
# hidden or empty, or allow path traversal.
_UNSAFE = re.compile(r"[^A-Za-z0-9 ()._/-]|(?<![^/])[._/]")


def escape_file_name(name: str) -> str:
    """Percent-encode a file name so that it is valid on any filesystem and readable by Spark."""
    return _UNSAFE.sub(lambda match: "%" + match[0].encode().hex("%").upper(), name)


def listing(spark: SparkSession, uri: str, subfolder: str = "") -> DataFrame:
    """Recursively list the files under `subfolder` with their UTC modification times, skipping dot-prefixed names.

    The traversal is eager and breadth-first. Each level's directories are listed in parallel and the results
    are materialized.
    """

    def list_entries(batches: Batches) -> Batches:
        filesystem, root = _reach(uri)
        for name in (
            name for batch in batches for name in batch[STORED_NAME].to_pylist()
        ):
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{name}".rstrip("/"), allow_not_found=True)
            )
            entries = [
                entry for entry in entries if not entry.base_name.startswith(".")
            ]
            rows = [
                (e.path[len(root) + 1 :], e.size, e.mtime_ns // 1000, False)
                for e in entries
                if e.is_file
            ]
            rows += [
                (e.path[len(root) + 1 :], None, None, True)
                for e in entries
                if e.type == fs.FileType.Directory
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=ENTRIES)

    dirs_df = spark.range(1, numPartitions=1).select(
        F.lit(subfolder).alias(STORED_NAME)
    )
    level_dfs = []
    while True:
        observation = Observation()
        level_df = dirs_df.mapInArrow(list_entries, from_arrow_schema(ENTRIES, True))
        level_df = materialize(
            level_df.observe(observation, F.count_if("is_folder").alias("folders"))
        )
        level_dfs.append(level_df)
        if not observation.get["folders"]:
            return union_all(level_dfs).where("NOT is_folder").drop("is_folder")
        num_tasks = min(
            observation.get["folders"], spark.sparkContext.defaultParallelism
        )
        dirs_df = (
            level_df.where("is_folder")
            .select(STORED_NAME)
            .repartition(num_tasks, STORED_NAME)
        )


def with_digests(files_df: DataFrame, uri: str) -> DataFrame:
    """Add `md5` and `sha256` hex digest columns. Files are hashed in chunks, so they can be any size."""

    def hash_files(batches: Batches) -> Batches:
        filesystem, root = _reach(uri)
        for batch in batches:
            hashers = [
                (hashlib.md5(usedforsecurity=False), hashlib.sha256())
                for _ in range(len(batch))
            ]
            for name, (md5, sha256) in zip(batch[STORED_NAME], hashers, strict=True):
                with filesystem.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as source:
                    while chunk := source.read(READ_BYTES):
                        md5.update(chunk)
                        sha256.update(chunk)
            md5s, sha256s = (
                pa.array([hasher.hexdigest() for hasher in column])
                for column in zip(*hashers)
            )
            yield batch.append_column("md5", md5s).append_column("sha256", sha256s)

    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, STORED_NAME
    )
    return repartitioned_df.mapInArrow(
        hash_files, f"{files_df.schema.toDDL()}, md5 string, sha256 string"
    )


def contents(files_df: DataFrame, uri: str) -> DataFrame:
    """Return each file's `stored_name` and binary `content`, without repartitioning. Intended for small files."""
    schema = pa.schema({STORED_NAME: pa.string(), "content": pa.binary()})

    def read_files(batches: Batches) -> Batches:
        filesystem, root = _reach(uri)
        rows, buffered_bytes = [], 0
        for name in (
            name for batch in batches for name in batch[STORED_NAME].to_pylist()
        ):
            with filesystem.open_input_file(f"{root}/{name}") as source:
                content = source.read()
            rows.append((name, content))
            buffered_bytes += len(name) + len(content)
            if buffered_bytes >= READ_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return files_df.select(STORED_NAME).mapInArrow(
        read_files, from_arrow_schema(schema)
    )


def copy_escaped(files_df: DataFrame, uri: str, target_uri: str) -> None:
    """Copy the files to `target_uri`, encoding their names with `escape_file_name`."""

    def copy_file(row: dict, sink: pa.NativeFile) -> None:
        filesystem, root = _reach(uri)
        with filesystem.open_input_stream(
            f"{root}/{row['name']}", compression=None
        ) as source:
            while chunk := source.read(READ_BYTES):
                sink.write(chunk)

    _create_files_atomically(
        files_df.selectExpr(f"{STORED_NAME} AS name"), target_uri, copy_file
    )


def write_escaped(files_df: DataFrame, uri: str) -> None:
    """Write each row's binary `content` to a file, encoding its `name` with `escape_file_name`.

    An optional `modified_micros` column (microseconds since the Unix epoch) sets the modification times.
    It is only supported on a shared disk (`file:` URIs).
    """
    if "modified_micros" in files_df.columns and not uri.startswith("file:"):
        raise ValueError(f"Modification times cannot be set under {uri}.")
    _create_files_atomically(
        files_df, uri, lambda row, sink: sink.write(row["content"])
    )


def _create_files_atomically(
    df: DataFrame, uri: str, write_content: Callable[[dict, pa.NativeFile], object]
) -> None:
    """Create one file per row, skipping files that already exist.

    Each file is written to a hidden temporary path and then renamed, so neither a running pipe nor a retried task
    sees a partial file.
    """

    def create_files(batches: Batches) -> Batches:
        filesystem, root = _reach(uri)
        tmp_path = f"{root}/.partial-{TaskContext.get().taskAttemptId()}"
        create_dir = lru_cache(filesystem.create_dir)
        for batch in batches:
            for row in batch.to_pylist():
                target_path = f"{root}/{escape_file_name(row['name'])}"
                if not filesystem.get_file_info(target_path).is_file:
                    create_dir(target_path.rpartition("/")[0])
                    with filesystem.open_output_stream(
                        tmp_path, compression=None
                    ) as sink:
                        write_content(row, sink)
                    if "modified_micros" in row:
                        os.utime(tmp_path, ns=(1000 * row["modified_micros"],) * 2)
                    filesystem.move(tmp_path, target_path)
            yield batch.select(["name"])

    df.mapInArrow(create_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _reach(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))
    return filesystem, root.rstrip("/")
