"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and long chains converge in a logarithmic number of iterations in practice. No step collects an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import lookup
from staylake.operators.sizing import materialize_coalesced


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component. Root nodes are excluded."""
    current_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_edges = materialize_coalesced(
        current_edges.where(F.col("high") != F.col("low")).distinct()
    )
    while True:
        next_edges = _small_star(_large_star(current_edges), keys_like=current_edges)
        checkpoint_df = materialize_coalesced(
            next_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        current_edges = checkpoint_df.drop("moved")
        if checkpoint_df.where("moved").isEmpty():
            return current_edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _get_min_neighbours(edges, "low"), "low")
    return joined_df.select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = lookup(
        edges, _get_min_neighbours(edges, "high"), "high", "inner", keys_like
    )
    is_not_min = F.col("low") != F.col("least")
    return joined_df.select(
        F.when(is_not_min, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | is_not_min).alias("moved"),
    )
