"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.operators.joins import join_lookup
from sales_margin.sources.scratch import IterationCheckpointer


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component as ``root``.

    ``input_edges`` has two node columns. Uses the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
    grows logarithmically with path length, and adjacency lists are never materialized.
    """
    src_col, dst_col = input_edges.columns
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(
        input_edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.store(_apply_small_star(_apply_large_star(edges)))
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    unconverged_nodes = edges_by_node.agg(
        F.count("*").alias("edges"),
        F.count_if(F.col("root") < F.col("node")).alias("upward"),
    ).filter((F.col("upward") > 0) & (F.col("edges") > 1))
    return unconverged_nodes.isEmpty()


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _get_min_neighbours(edges), {"root": "node"})
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(
        src_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
    )
