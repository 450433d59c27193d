"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.operators.joins import Lookup, lookup_join
from roomtally.scratch import staged


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its smallest reachable id as ``component``.

    The edge count never grows, and the iteration count is logarithmic in a component's diameter.
    Each iteration uses aggregations and salted joins, so no single task receives all neighbours of
    a high-degree node.
    """
    endpoints = F.greatest(*pairs_df.columns).alias("high"), F.least(
        *pairs_df.columns
    ).alias("low")
    edges_df = pairs_df.select(*endpoints)
    while True:
        edges_df = staged(edges_df.hint("rebalance"))
        bidirectional_df = edges_df.select(
            F.stack(F.lit(2), "high", "low", "low", "high").alias("id", "to")
        )
        nodes = bidirectional_df.groupBy("id").agg(
            F.least("id", F.min("to")).alias("component"), F.max("to").alias("highest")
        )
        # At convergence every component is a star: each node either has a smaller id than all of
        # its neighbours or has only one neighbour.
        is_unconverged = (F.col("component") < F.col("id")) & (
            F.col("component") < F.col("highest")
        )
        nodes = Lookup(nodes, ["id"], unsettled=F.count_if(is_unconverged))
        if not nodes.totals["unsettled"]:
            return nodes.rows.drop("highest")
        edges_df = _small_star(_large_star(edges_df, nodes))


def _large_star(edges_df: DataFrame, nodes: Lookup) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest id in its neighbourhood."""
    joined_df = nodes.join_to(edges_df.withColumnRenamed("low", "id"), "inner")
    return joined_df.select("high", F.col("component").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    source_id = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup_join(edges_df, min_neighbours_df, ["high"], "inner")
    return joined_df.select(
        source_id.alias("high"), F.col("lowest").alias("low")
    ).distinct()
