"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, xxhash64

from flowgravity.llm.joins import skew_join
from flowgravity.runtime import checkpoint, count_rows


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their component, given edges (``src``, ``dst``)."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _contract_graph(edges: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Label each node with the lowest-ranked among itself and its neighbours.

    Returns the (id, label) rows and the edges between labels. The first iteration ranks by id, which resolves
    star-shaped components immediately. Each later iteration uses a new random order, which shrinks any graph by a
    constant factor.
    """
    adjacency = edges.selectExpr(
        "inline(array(struct(one, other), struct(other AS one, one AS other))) AS (id, peer)"
    )

    def rank_key(node_col: str):
        priority = xxhash64(lit(iteration), node_col) if iteration else col(node_col)
        return struct(priority.alias("priority"), col(node_col).alias("node"))

    min_node = F.min(least(rank_key("id"), rank_key("peer")))["node"]
    labels = checkpoint(
        adjacency.groupBy("id").agg(min_node.alias("label"), count("*").alias("degree"))
    )
    by_edge = skew_join(adjacency, labels, "id", "degree").groupBy(
        least("id", "peer"), greatest("id", "peer")
    )
    contracted = by_edge.agg(F.min("label").alias("one"), F.max("label").alias("other"))
    return labels.drop("degree"), checkpoint(
        contracted.select("one", "other").where("one != other").distinct()
    )


def _relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return (id, label), replacing each label with its ``name`` from the (label, nodes, name) mapping, if any."""
    return skew_join(labels, checkpoint(mapping), "label", "nodes").selectExpr(
        "id", "coalesce(name, label) AS label"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component_id) for each node in ``edges``, where ``component_id`` is the component's smallest id.

    ``edges`` has two long columns. Self-loops and edges with a null endpoint are ignored. Each iteration merges
    neighbours using joins and is checkpointed, until no edges remain. The final labels are then propagated back
    through the earlier iterations.
    """
    edges = checkpoint(edges.toDF("one", "other").where("one != other").distinct())
    label_history = []
    while count_rows(edges):
        labels, edges = _contract_graph(edges, len(label_history))
        label_history.append(labels)
    roots = label_history[-1] if label_history else edges
    node_count = count("*").alias("nodes")
    for labels in reversed(label_history[:-1]):
        roots = _relabel(
            labels,
            labels.groupBy("label")
            .agg(node_count)
            .join(roots.toDF("label", "name"), "label"),
        )
    if len(label_history) > 1:
        # Only the first iteration labels by smallest id, so relabel each component with its minimum.
        roots = checkpoint(roots)
        roots = _relabel(
            roots, roots.groupBy("label").agg(node_count, F.min("id").alias("name"))
        )
    return roots.toDF("id", "component_id")
