"""Data quality checks. Each check queries for rows that violate a rule and passes if there are none."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import orphans
from staylake.operators.merge import union_with_label, union_all


def nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of `columns`. Parquet statistics let the scan skip row groups without nulls."""
    return rows.where(" OR ".join(f"{name} IS NULL" for name in columns))


def duplicates(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column`, with their `row_count`."""
    counts = (
        rows.dropna(subset=[column])
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.where(F.col("row_count") > 1)


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, including empty tables."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def find_empty_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each empty table. Each task reads at most one row."""
    return count_rows_by_table(
        {name: df.limit(1) for name, df in tables.items()}
    ).where(F.col("row_count") == 0)


@dataclass(frozen=True)
class CheckSuite:
    """Named checks that are evaluated together.

    Failures are counted separately from fetching the violating rows, so checks of the same type share one table
    scan. Each DataFrame in `tallies` has a single row with one failure count column per check.
    """

    tallies: Sequence[DataFrame]
    finders: Mapping[str, Callable[[], DataFrame]]

    def violations(self, check_name: str) -> DataFrame:
        """Return the rows that fail the given check."""
        return self.finders[check_name]()

    def report(self) -> DataFrame:
        """Return one row per check: `check_name`, its number of `failures`, and whether it `passed`."""
        counts = union_all(
            df.unpivot([], df.columns, "check_name", "failures") for df in self.tallies
        )
        return counts.withColumn("passed", F.col("failures") == 0)

    def failures(self) -> dict[str, int]:
        """Run all checks and return the failing ones with their counts."""
        return {
            row.check_name: row.failures
            for row in self.report().collect()
            if not row.passed
        }

    def passes(self) -> bool:
        """Run all checks and return whether they all pass."""
        return not self.failures()


def combine_suites(*suites: CheckSuite) -> CheckSuite:
    """Combine suites so that their checks run as one job."""
    failure_counts = [df for suite in suites for df in suite.tallies]
    return CheckSuite(
        failure_counts,
        {name: finder for suite in suites for name, finder in suite.finders.items()},
    )


def build_no_rows_check(check_name: str, violations: DataFrame) -> CheckSuite:
    """Build a check that passes if `violations` is empty."""
    return CheckSuite(
        [violations.selectExpr(f"count(*) AS {check_name}")],
        {check_name: lambda: violations},
    )


def not_null(rows: DataFrame, columns: Mapping[str, str]) -> CheckSuite:
    """Build not-null checks from a mapping of check name to column name."""
    count_exprs = (
        f"count_if({column} IS NULL) AS {name}" for name, column in columns.items()
    )
    failure_counts = nulls(rows, *columns.values()).selectExpr(*count_exprs)
    return CheckSuite(
        [failure_counts],
        {name: partial(nulls, rows, column) for name, column in columns.items()},
    )


def build_relationship_checks(
    rows: DataFrame, parents: Mapping[str, DataFrame]
) -> CheckSuite:
    """Build `<column>_relationship` checks: non-null foreign keys must exist in the parent column of the same name.

    The columns must share a type. Values are aggregated before the join, so a hot key is reduced to a single row.
    """
    columns = list(parents)
    fk_counts = (
        rows.unpivot([], columns, "source", "value")
        .dropna()
        .groupBy("source", "value")
        .count()
    )
    parent_keys = union_with_label(
        "source",
        {
            name: parent.select(F.col(name).alias("value"))
            for name, parent in parents.items()
        },
    )
    failure_counts = fk_counts.join(
        parent_keys, ["source", "value"], "left_anti"
    ).selectExpr(
        *(
            f"zeroifnull(sum(count) FILTER (WHERE source = '{name}')) AS {name}_relationship"
            for name in columns
        )
    )
    finders = {
        f"{name}_relationship": partial(orphans, rows, name, parents[name], name)
        for name in columns
    }
    return CheckSuite([failure_counts], finders)


def build_keyed_table_checks(
    rows: DataFrame,
    key: str,
    required_cols: Sequence[str],
    parents: Mapping[str, DataFrame],
) -> CheckSuite:
    """Build `<key>_unique`, `<column>_not_null` and `<column>_relationship` checks, all counted in one pass.

    If the table is bucketed by its key, only the counts per foreign key are shuffled.
    """
    not_null_checks = {f"{column}_not_null": column for column in required_cols}
    # Count each duplicate key once, on its second row. Salt null keys to keep them spread across tasks.
    key_window = Window.partitionBy(
        key, F.when(F.isnull(key), F.hash(*rows.columns))
    ).orderBy(key)
    failure_flags = {
        f"{key}_unique": F.isnotnull(key) & (F.row_number().over(key_window) == 2),
        **{name: F.isnull(column) for name, column in not_null_checks.items()},
    }
    fk_counts = (
        rows.withColumns(failure_flags)
        .unpivot(list(failure_flags), list(parents), "source", "value")
        .groupBy("source", "value")
        .agg(
            F.count("value").alias("uses"),
            *(F.count_if(name).alias(name) for name in failure_flags),
        )
    )
    parent_keys = union_with_label(
        "source",
        {
            name: parent.select(name).distinct().toDF("value")
            for name, parent in parents.items()
        },
    )
    failure_counts = fk_counts.join(
        parent_keys.withColumn("known", F.lit(True)), ["source", "value"], "left"
    ).selectExpr(
        *(
            f"zeroifnull(sum({name})) div {len(parents)} AS {name}"
            for name in failure_flags
        ),
        *(
            f"zeroifnull(sum(uses) FILTER (WHERE source = '{name}' AND known IS NULL)) AS {name}_relationship"
            for name in parents
        ),
    )
    finders = {
        f"{key}_unique": partial(duplicates, rows, key),
        **{
            name: partial(nulls, rows, column)
            for name, column in not_null_checks.items()
        },
        **{
            f"{name}_relationship": partial(orphans, rows, name, parent, name)
            for name, parent in parents.items()
        },
    }
    return CheckSuite([failure_counts], finders)
