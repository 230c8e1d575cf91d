"""End-of-day and end-of-month balances computed from versioned records."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.clock import day_of, truncate_to_month
from staylake.operators.merge import get_latest_per_key
from staylake.operators.skew import repartition_unless_skewed


def get_period_end_states(
    df: DataFrame, key: str, time_col: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Return the latest row per key and `period`, with the `next_period` in which it is superseded.

    Each key's window partition has at most one row per period, regardless of how often the key was loaded.
    """
    with_period = repartition_unless_skewed(df, key).withColumn(
        "period", _period(time_col, unit)
    )
    states = get_latest_per_key(with_period, [key, "period"], [time_col])
    return states.withColumn(
        "next_period", F.lead("period").over(Window.partitionBy(key).orderBy("period"))
    )


def get_latest_period(
    df: DataFrame, key: str, time_col: str, unit: Literal["day", "month"]
) -> Column:
    """Return the period of the latest row with a non-null key, as a scalar subquery."""
    return df.dropna(subset=[key]).agg(_period(F.max(time_col), unit)).scalar()


def compute_period_balances(
    states: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    unit: Literal["day", "month"],
    end_period: Column,
) -> DataFrame:
    """Sum `measures` over active states per group and `period`, from the group's first period through `end_period`.

    `<measure>_change` is the delta from the previous period. To avoid exploding each state across its periods,
    it is added when it starts and subtracted when it ends, and only the running totals are forward-filled.
    """

    def make_entry(period_col: str, sign: int) -> Column:
        return F.struct(F.col(period_col).alias("period"), F.lit(sign).alias("sign"))

    entries = states.withColumns(dict(measures)).select(
        *group_cols,
        *measures,
        F.inline(F.array(make_entry("period", 1), make_entry("next_period", -1))),
    )
    deltas = (
        entries.dropna(subset=["period"])
        .groupBy(*group_cols, "period")
        .agg(
            *(
                F.sum(F.zeroifnull(name) * F.col("sign")).alias(f"{name}_change")
                for name in measures
            )
        )
    )
    window = Window.partitionBy(*group_cols).orderBy("period")
    step = F.expr(f"INTERVAL 1 {unit}")
    balances = deltas.withColumns(
        {
            **{name: F.sum(f"{name}_change").over(window) for name in measures},
            "_through": F.coalesce(F.lead("period").over(window) - step, end_period),
        }
    )
    periods = F.posexplode(F.sequence("period", "_through", step)).alias(
        "_offset", "_period"
    )
    return balances.select("*", periods).select(
        *group_cols,
        F.col("_period").alias("period"),
        *measures,
        *(
            F.expr(f"if(_offset = 0, {name}_change, 0) AS {name}_change")
            for name in measures
        ),
    )


def _period(time_col: Column | str, unit: Literal["day", "month"]) -> Column:
    return day_of(time_col) if unit == "day" else truncate_to_month(time_col)
