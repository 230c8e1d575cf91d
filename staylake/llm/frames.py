"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def row_key(*columns: Column | str) -> Column:
    """Build a join key from `doc_id` and a hash of `columns`, usable even if the ID is null or duplicated.

    Results are computed in narrow tables on this key and joined back, so the text is never stored twice.
    """
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.struct(
        "doc_id", F.xxhash64(*values, *map(F.isnull, values)).alias("content")
    )


def wrap_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return `key` and all columns nested in a `row` struct to avoid name clashes. Unwrap with `select("row.*")`."""
    # Parquet makes all fields nullable. A mismatched key type would force a cast in joins and reshuffle the text.
    ((_, stored_type),) = docs.select(key).dtypes
    return docs.select(key.cast(stored_type).alias("key"), F.struct("*").alias("row"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Apply a shuffle hash join hint to the key-only side of a join with the text.

    That side grows with the corpus, so it must not be broadcast. Hashing it per partition avoids sorting the text.
    """
    return df.hint("shuffle_hash")


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising `ValueError` if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


def sample_at_most(materialized_df: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the lowest `doc_id` hashes, ordered by hash.

    Rows are counted and prefiltered first. Otherwise every task would send its own `limit` rows to a single task.
    """
    id_hash = F.xxhash64("doc_id")
    fraction = (1.1 * limit + 1000) / max(materialized_df.count(), 1)
    return (
        materialized_df.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *materialized_df.columns)
        .limit(limit)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
