"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with component size, regardless of the component's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellflow.operators.joins import join_back
from dwellflow.sources.scratch import ScratchFolder, materialize


def connected_components(
    edges: DataFrame, scratch: ScratchFolder | None = None
) -> DataFrame:
    """Return (node, root) for every node connected to another, where ``root`` is its component's minimum node.

    ``edges`` must have two columns of the same type. Each iteration is checkpointed to ``scratch``, so losing
    an executor only recomputes part of one iteration. The returned DataFrame reads from that folder.
    """
    scratch = scratch or ScratchFolder(edges.sparkSession, "components")
    node_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    )
    current_edges = materialize(_clean_edges(oriented_edges), scratch)
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), scratch)
    roots = current_edges.select("other").distinct()
    return current_edges.union(roots.select("other", "other")).toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    rewired = join_back(edges, min_neighbours, "other", "left").select(
        "node", F.coalesce("lowest", "other")
    )
    return _clean_edges(rewired.toDF("node", "other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    rewired = join_back(edges, min_neighbours, "node").select(
        F.explode(F.array("node", "other")), "lowest"
    )
    return _clean_edges(rewired.toDF("node", "other"))


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node is a leaf, i.e. has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("is_upper_end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_upper_end").alias("links_down")
    )
    return degrees.filter((F.col("links_down") == 1) & (F.col("degree") > 1)).isEmpty()
