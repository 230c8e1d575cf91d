"""Running aggregates over groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function, and a function that merges nullable partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 before the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def highest(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null before the first non-null value."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null before the first non-null value."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column | None = None,
    descending: bool = False,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a column for each measure, aggregated over the strictly preceding rows with the same key.

    Keys must not be null, and `order_by` must be unique within a key. Without `block`, there is one window per
    key. `block` is a coarser form of `order_by`, such as the hour of a timestamp: windows then span a single
    block, and only one summary row per block is accumulated across the key.
    """

    def preceding_window(partition_cols: Sequence[str], sort_col: str) -> WindowSpec:
        sort_order = F.desc(sort_col) if descending else F.asc(sort_col)
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    partition_cols = list(keys)
    prior_aggs = {name: F.lit(None) for name in measures}
    if block is not None:
        df, partition_cols = df.withColumn("_block", block), [*keys, "_block"]
        block_aggs = df.groupBy(*partition_cols).agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        block_window = preceding_window(keys, "_block")
        prior_struct = F.struct(
            *(
                m.aggregate(name).over(block_window).alias(name)
                for name, m in measures.items()
            )
        )
        df = df.join(
            block_aggs.select(*partition_cols, prior_struct.alias("_carry")),
            partition_cols,
        )
        prior_aggs = {name: F.col("_carry")[name] for name in measures}

    row_window = preceding_window(partition_cols, order_by)
    results = {
        name: m.combine(prior_aggs[name], m.aggregate(m.value).over(row_window))
        for name, m in measures.items()
    }
    return df.withColumns(results).drop("_block", "_carry")
