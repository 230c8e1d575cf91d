"""The data dictionary: what a reader finds under the published table names."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.feeds import FEEDS, SOURCE_FILE
from staylake.operators.merge import union_all
from staylake.plans.warehouse import MART_PARTITION, Warehouse

METADATA_COLUMNS = (SOURCE_FILE, MART_PARTITION)


def documented_tables(warehouse: Warehouse) -> list[tuple[str, str]]:
    """The layer and name of the three raw tables and of the fourteen that are made from them."""
    return [
        (table.layer, table.name)
        for table in (*map(warehouse.raw, FEEDS), *warehouse.refreshed_tables())
    ]


def data_dictionary(
    reader: SparkSession, tables: Iterable[tuple[str, str]], catalog_prefix: str = ""
) -> DataFrame:
    """One row per column of each table, given by layer and name: its place, type and nulls, and the table's size.

    Only the catalog is asked, so this shows what any other session gets. Each table is scanned once.
    """
    return union_all(
        _profile_columns(
            reader.table(f"{catalog_prefix}{layer}.{name}").drop(*METADATA_COLUMNS)
        ).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")
        for layer, name in tables
    )


def _profile_columns(rows: DataFrame) -> DataFrame:
    entries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(number).alias("column_no"),
            F.lit(kind).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for number, (name, kind) in enumerate(rows.dtypes, 1)
    )
    return rows.agg(F.array(*entries).alias("entries")).select(
        F.inline_outer("entries")
    )
