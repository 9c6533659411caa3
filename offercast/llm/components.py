"""Connected components using the large-star and small-star steps of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from offercast.llm.frames import Store, join_lookup
from offercast.operators.scratch import materialize


def connected_components(
    input_edges: DataFrame, store: Store = materialize
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two node columns. The edge count never grows, the number of iterations is
    logarithmic in the longest path, and no step collects a node's full adjacency list.
    """
    high = greatest(*input_edges.columns)
    low = least(*input_edges.columns)
    edges = input_edges.where(high != low).select(high.alias("node"), low.alias("root"))
    while True:
        edges = store(edges.distinct())
        min_neighbours = store(
            edges.union(edges.select("root", "node"))
            .groupBy("node")
            .agg(F.min("root").alias("lowest"), count("*").alias("degree"))
            .where((col("lowest") < col("node")) & (col("degree") > 1))
            .select(col("node").alias("root"), "lowest")
        )
        if min_neighbours.isEmpty():
            return edges
        edges = _small_star(_large_star(edges, min_neighbours), store)


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    new_root = coalesce("lowest", "root").alias("root")
    return join_lookup(edges, min_neighbours, "root", "left").select("node", new_root)


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("lowest")))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return join_lookup(edges, min_neighbours, "node").select(
        new_node.alias("node"), col("lowest").alias("root")
    )
