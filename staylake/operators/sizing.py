"""Size estimates for choosing execution strategies, and materialization of reused intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from staylake.folders import Folder
from staylake.session import working_folder

UNKNOWN_SIZE = 2**63 - 1
BYTES_PER_TASK = 32 * 2**20
# Writer options that skip the `_SUCCESS` marker, for output that is only read after the write has returned.
UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Paths created by `materialize` within the innermost `scratch_space`.
_scratch_paths: ContextVar[list[str]] = ContextVar("made_folders")


def input_bytes(rows: DataFrame) -> int:
    """Return the plan's total input size, or `UNKNOWN_SIZE`. Uses file listings and does not trigger a job."""
    execution = rows._jdf.queryExecution()
    # The size of a partitioned catalog table is only available after partition pruning.
    for plan in (execution.analyzed, execution.optimizedPlan):
        leaves = plan().collectLeaves()
        size = sum(
            int(leaves.apply(i).computeStats().sizeInBytes())
            for i in range(leaves.size())
        )
        if size < UNKNOWN_SIZE:
            return size
    return UNKNOWN_SIZE


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The bytes that a broadcast may have: `spark.sql.autoBroadcastJoinThreshold`, which is negative for none."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the plan's total input size is within the broadcast threshold.

    This also bounds the output size, as long as the plan does not multiply rows.
    """
    return input_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def allocate_scratch_path(spark: SparkSession) -> str:
    """Return a new path in the shared working directory, cleaned up by the enclosing `scratch_space`, if any."""
    path = working_folder(spark, "rows")
    _scratch_paths.get([]).append(path)
    return path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to a new path in the shared working directory and read it back.

    This truncates the lineage in a way that survives executor loss, and provides accurate size statistics.
    """
    path = allocate_scratch_path(rows.sparkSession)
    rows.write.options(**UNMARKED).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_coalesced(rows: DataFrame) -> DataFrame:
    """Coalesce based on input size to avoid small files, then `materialize`. Useful in iterative algorithms.

    Each task then processes many partitions, so the last step must not be a shuffled hash join: Spark only frees
    its hash tables when the task ends.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        input_bytes(rows) // BYTES_PER_TASK,
    )
    return materialize(rows.coalesce(min(num_partitions, 2**31 - 1)))


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for reuse. Small ones are cheaper to recompute than to store."""
    return rows if is_broadcastable(rows) else materialize(rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside the `with` block.

    Intended for jobs that write out their results. DataFrames used after the block must not depend on these paths.
    """
    created_paths: list[str] = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in created_paths:
            parent, _, name = path.rpartition("/")
            Folder(spark, parent).remove_child(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
