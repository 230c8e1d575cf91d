"""Deduplication and upsert operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a `label_col` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest (highest-ranked) row for each key. Rows with a null in any key column are dropped.

    Rows are sorted descending by `order_by`, then by all other columns from left to right, nulls last, so the
    result is independent of input order. Spark also applies the row number limit before the shuffle
    (`WindowGroupLimit`), so each task emits one row per key regardless of the number of duplicates.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
    order_sql = ", ".join(f"{name} DESC NULLS LAST" for name in sort_cols)
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql}) AS _rank"
    return (
        df.dropna(subset=list(keys))
        .selectExpr("*", rank_sql)
        .where("_rank = 1")
        .drop("_rank")
    )


def deduplicate(df: DataFrame, key: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate like `get_latest_per_key`, but keep all null-key rows, since nulls never match each other."""
    return get_latest_per_key(df, [key], order_by).unionByName(df.where(F.isnull(key)))


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a delta that is unique by key: fully replace matched rows and insert rows with new or null keys.

    Target rows with null keys bypass the join, which would otherwise shuffle them all to one task.
    """
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in keys))
    unmatched_df = target.where(~has_null_key).join(delta, list(keys), "left_anti")
    return union_all([target.where(has_null_key), unmatched_df, delta])


def drop_superseded_rows(
    df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    bucket_by: Sequence[str] = (),
) -> DataFrame:
    """Drop rows whose key is in `updates` with a higher `sequence_col`. One join handles any number of deltas."""
    return df.alias("old").join(
        updates.alias("new"),
        F.expr(build_supersedes_condition(keys, sequence_col, bucket_by)),
        "left_anti",
    )


def build_supersedes_condition(
    keys: Sequence[str], sequence_col: str, bucket_by: Sequence[str] = ()
) -> str:
    """Build the SQL join condition under which row `new` supersedes row `old`.

    Spark shuffles unless the bucket columns cover all equi-join keys, so keys outside `bucket_by` use range predicates.
    """
    equalities = [f"old.{name} = new.{name}" for name in bucket_by or keys]
    ranges = [
        f"old.{name} BETWEEN new.{name} AND new.{name}"
        for name in keys
        if name not in (bucket_by or keys)
    ]
    return " AND ".join(
        [*equalities, *ranges, f"old.{sequence_col} < new.{sequence_col}"]
    )


def with_target_row(
    delta: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the matching target row to each delta row as the struct `stored` (null if unmatched)."""
    stored_df = target.dropna(subset=list(keys)).select(
        *keys, F.struct(*target.columns).alias("stored")
    )
    return delta.join(stored_df, list(keys), "left")


def get_rows_to_upsert(
    source: DataFrame, target: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest source row if it is new or outranks the target row, which is included as `stored`.

    Upserting only these rows makes a merge idempotent and independent of batch order.
    """
    sort_cols = [
        *order_by,
        *(name for name in target.columns if name != key and name not in order_by),
    ]
    joined_df = with_target_row(
        get_latest_per_key(source, [key], sort_cols), target, [key]
    )
    is_newer = F.struct(*sort_cols) > F.struct(
        *(f"stored.{name}" for name in sort_cols)
    )
    return joined_df.where(F.isnull("stored") | is_newer)
