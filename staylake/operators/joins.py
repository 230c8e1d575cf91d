"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.sizing import is_broadcastable, materialize
from staylake.operators.skew import SALT, Salting, cluster_by_value
from staylake.operators.uuids import with_packed_uuids


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    uuids: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per key. Null keys never match.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with the hot keys
    of `df` salted. Detecting hot keys requires a scan of the key columns; if `df` is expensive to compute,
    pass a cheaper DataFrame with a similar key distribution as `keys_like`. The `uuids` columns of `df`
    are packed for the shuffle and must not be join keys.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    salting = Salting.measure(df if keys_like is None else keys_like, join_keys)
    return with_packed_uuids(
        df, uuids, lambda packed_df: salting.join(packed_df, lookup_df, how)
    )


def join_foreign_key_chain(
    df: DataFrame,
    chain: Sequence[tuple[DataFrame, str]],
    keys_like: DataFrame | None = None,
    uuids: Sequence[str] = (),
) -> DataFrame:
    """Left-join along a chain of foreign keys, each referencing a row in the next table.

    An unmatched key becomes null, as do all columns further along the chain. The last table is joined
    first, so the largest side, `df`, is shuffled at most once. See `lookup` for `keys_like` and `uuids`.
    """
    if not chain:
        return df
    (parent, key), *ancestors = chain
    parent = join_foreign_key_chain(parent, ancestors).withColumn(
        "_matched_key", F.col(key)
    )
    joined_df = lookup(df, parent, key, keys_like=keys_like, uuids=uuids)
    return joined_df.drop(key).withColumnRenamed("_matched_key", key)


def denormalize(
    fact: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str]],
    keys_df: DataFrame | None = None,
    uuids: Sequence[str] = (),
    cluster_by: Column | None = None,
) -> DataFrame:
    """Left-join each dimension to the fact table, like `lookup`, but shuffle the fact table at most once.

    Large dimensions are first joined to the distinct combinations of their keys. If `fact` is expensive to
    compute, pass a cheaper `keys_df` that contains all of its key combinations with a similar distribution.
    All fact rows and their key values are preserved.

    The shuffle happens before any dimension columns are added. If all dimensions are broadcastable, it is only
    needed to co-locate rows with equal `cluster_by` values, e.g. for a partitioned write.
    """
    keys_df = fact if keys_df is None else keys_df
    large_dims = {
        key: dimension
        for dimension, key in dimensions
        if not is_broadcastable(dimension)
    }
    if len(large_dims) > 1:
        wide_df = with_packed_uuids(
            fact, uuids, lambda df: _join_combined_dimensions(df, large_dims, keys_df)
        )
    elif large_dims:
        ((key, dimension),) = large_dims.items()
        wide_df = lookup(fact, dimension, key, keys_like=keys_df, uuids=uuids)
    else:
        wide_df = (
            fact if cluster_by is None else cluster_by_value(fact, cluster_by, uuids)
        )
    for dimension, key in dimensions:
        if key not in large_dims:
            wide_df = lookup(wide_df, dimension, key)
    return wide_df


def _join_combined_dimensions(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], keys_df: DataFrame
) -> DataFrame:
    distinct_keys = materialize(keys_df.select(*dimensions).distinct())
    combined_dims = distinct_keys
    for key, salting in zip(
        dimensions, Salting.measure_each(distinct_keys, [[key] for key in dimensions])
    ):
        combined_dims = salting.join(combined_dims, dimensions[key], "left")

    salting = Salting.measure(keys_df, list(dimensions))
    key_aliases = {key: f"_described_{key}" for key in salting.salted_keys}
    # A hash join avoids sorting the fact. Join null-safely so a row with a null key gets its other keys' attributes.
    combined_dims = (
        salting.replicate(combined_dims)
        .withColumnsRenamed(key_aliases)
        .hint("shuffle_hash")
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return (
        salting.split(fact)
        .join(combined_dims, join_conditions, "left")
        .drop(SALT, *key_aliases.values())
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Return child rows whose non-null foreign key `column` has no match in the parent's `field`."""
    parent_keys = parent.select(F.col(field).alias(column)).distinct()
    return lookup(
        child.dropna(subset=[column]), parent_keys, column, "left_anti"
    ).select(*child.columns)
