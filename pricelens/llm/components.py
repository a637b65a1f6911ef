"""Connected components over an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.salting import salted_join
from pricelens.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Input rows are (``node``, ``other``) edges. Roots get no output row. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until every component is a star. Each step is a ``min``
    with map-side partial aggregation and a salted join, so no task collects all of a node's
    neighbours. The edges are materialized after every step.
    """
    endpoint_cols = ("node", "other")
    edges = materialize(
        pairs_df.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .filter("node != root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges))
        edges = materialize(_small_star(edges).distinct())
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_roots_df = _min_roots(edges).withColumnRenamed("node", "root")
    joined_df = salted_join(edges, min_roots_df, "root", spread_by="node", how="left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = salted_join(edges, _min_roots(edges), "node", spread_by="root")
    return joined_df.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.max("is_upper") & (F.count("*") > 1)).alias("tangled")
    )
    return nodes_df.filter("tangled").count() == 0


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one per node, preserving connected components."""
    nodes, node_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_idx.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
