"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors (Zhang et al., 2017).

Shingles are hashed into buckets, and each set is represented by its vector of per-bucket counts. Two sets can share at
most the smaller count in each bucket, so the sum of the element-wise minima is an upper bound on their overlap. The
upper corner of a bounding box gives the same bound for every point inside it, which lets the search prune whole
subtrees. The remaining candidate pairs are verified against the actual sets.

In high dimensions, bounding boxes prune too poorly for a single corpus-wide tree to outperform an all-pairs comparison.
``set_join`` therefore first partitions the corpus into cells without losing any matches, and each cell has its own tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowgravity.llm.batches import list_lengths, unnest
from flowgravity.llm.cells import MAX_BLOCK_LOAD
from flowgravity.llm.set_join import JaccardThreshold, link_similar_sets
from flowgravity.llm.words import shingle_sets

_LEAF_SIZE = 16
_FAN_OUT = 4
# The bound is tight at about one shingle per bucket; beyond this many buckets, computing it costs more than it saves.
_MAX_GROUPS = 256


def count_vectors(sets: pa.ListArray, n_buckets: int) -> np.ndarray:
    """Count the elements of each set that fall into each hash bucket."""
    set_idx, elements = unnest(sets)
    counts = np.bincount(
        set_idx * n_buckets + elements % n_buckets, minlength=len(sets) * n_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0))).reshape(
        len(sets), n_buckets
    )


class CountRTree:
    """A packed R-tree. Each node splits its points on the dimension with the highest variance, including set size."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None):
        self.rows = np.arange(len(points)) if rows is None else rows
        self.points = points[self.rows]
        self.sizes = self.points.sum(axis=1, dtype=np.int64)
        self.upper_corner = self.points.max(axis=0)
        self.children = []
        if len(self.rows) > _LEAF_SIZE:
            axes = np.column_stack([self.sizes, self.points])
            order = self.rows[
                np.argsort(axes[:, axes.var(axis=0).argmax()], kind="stable")
            ]
            n_children = min(_FAN_OUT, -(-len(order) // _LEAF_SIZE))
            self.children = [
                CountRTree(points, child_rows)
                for child_rows in np.array_split(order, n_children)
            ]

    def _reach(
        self,
        queries: np.ndarray,
        sizes: np.ndarray,
        active: np.ndarray,
        threshold: JaccardThreshold,
    ) -> Iterator[tuple[CountRTree, np.ndarray]]:
        """Yield the leaves under this node, each with the indices of the queries that its bounding box does not prune."""
        overlap = np.minimum(queries[active], self.upper_corner).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(overlap, self.sizes.max())
        active = active[
            threshold.is_met(
                overlap, sizes[active], np.maximum(overlap, self.sizes.min())
            )
        ]
        if len(active) and not self.children:
            yield self, active
        elif len(active):
            for child in self.children:
                yield from child._reach(queries, sizes, active, threshold)

    def candidates(
        self, queries: np.ndarray, threshold: JaccardThreshold, wanted: np.ndarray
    ) -> np.ndarray:
        """Filter ``wanted``, a queries-by-points mask, to the pairs whose overlap upper bound meets the threshold."""
        sizes = queries.sum(axis=1, dtype=np.int64)
        candidate_mask = np.zeros_like(wanted)
        for leaf, active in self._reach(
            queries, sizes, np.flatnonzero(wanted.any(axis=1)), threshold
        ):
            upper_bound = np.minimum(queries[active, None], leaf.points).sum(
                axis=2, dtype=np.int64
            )
            candidate_mask[np.ix_(active, leaf.rows)] = threshold.is_met(
                upper_bound, sizes[active, None], leaf.sizes
            )
        return candidate_mask & wanted


def _find_similar_pairs(
    sets: pa.ListArray,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
    threshold: JaccardThreshold,
) -> np.ndarray:
    points = count_vectors(
        sets, int(np.clip(list_lengths(sets).mean(), 1, _MAX_GROUPS))
    )
    return threshold.verify(
        sets,
        left,
        right,
        CountRTree(points[right]).candidates(points[left], threshold, wanted),
    )


def jaccard_join(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_block_load: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row (``id_col``, n_shingles, component_id, n_links) per document.

    Two documents are linked if the Jaccard similarity of their ``shingle_sets`` is at least ``threshold``. There are
    no false negatives; shingles are compared by their 64-bit hashes. ``component_id`` is the smallest id in the
    connected component, and ``n_links`` is the number of directly linked documents, including exact duplicates.
    Counting requires visiting every link between distinct texts; ``count_links=False`` omits that column and is much
    cheaper for large clusters of near-duplicates.

    A text that is null or has no words has no shingles and no links. Ids must be integers. Rows with a null id are
    dropped, and rows that share an id are deduplicated deterministically. Empty input produces no rows. Other columns
    are ignored.
    """
    if width < 1:
        raise ValueError("a shingle has at least one word")
    min_similarity = JaccardThreshold.of(threshold)
    components_df = link_similar_sets(
        docs.select(col(id_col).cast("long").alias("id"), col(text_col).alias("text")),
        partial(shingle_sets, width=width),
        min_similarity,
        partial(_find_similar_pairs, threshold=min_similarity),
        every_link=count_links,
        block_seats=max_block_load,
    )
    result_df = components_df.select(
        col("id").alias(id_col),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return result_df if count_links else result_df.drop("n_links")
