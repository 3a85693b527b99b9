"""Find near-duplicate embeddings with collision-counting LSH on random projections (Huang et al., 2015).

For a Gaussian direction, the difference between the projections of two unit vectors is normally distributed, with a
standard deviation equal to their distance. Each projection is sorted, and a vector collides with every vector in a
window centred on it. Cosine similarity is computed for pairs that reach a minimum collision count, derived from the
target recall.

Each window covers a fixed fraction of all vectors, so large groups are first partitioned into small cells by the signs
of additional projections. Partitioning is repeated in as many independent passes as the target recall requires. These
passes shuffle a sketch of one byte per projection. Full vectors are sent only to the cells where their sketch reached
the minimum collision count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    forall,
    greatest,
    lit,
    log2,
    size,
    when,
    xxhash64,
)

from flowgravity.llm.batches import list_lengths, to_list_array
from flowgravity.llm.cells import MAX_BLOCK_LOAD, find_links_in_cells, prune_cells
from flowgravity.llm.copies import ExactDuplicates, content_digest
from flowgravity.llm.joins import skew_join
from flowgravity.llm.words import mix64
from flowgravity.runtime import checkpoint

# Half-width of the collision window, as a multiple of the distance between a pair at the similarity threshold.
_COLLISION_WINDOW = 2.0
# Quantization steps per unit. Projections of unit vectors are standard normal, so a byte covers +/-4 sigma.
_SKETCH_STEPS = 32


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to L2-normalized rows, rescaling first to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _count_collisions(
    queries: np.ndarray, candidates: np.ndarray, radius: float
) -> np.ndarray:
    """For each (query, candidate) pair of projected rows, count the projections that are within ``radius``."""
    counts = np.zeros((len(queries), len(candidates)), np.uint8)
    ranks = np.empty(len(candidates), np.min_scalar_type(len(candidates)))
    for centres, values in zip(queries.T, candidates.T):
        order = np.argsort(values)
        ranks[order] = np.arange(len(order))
        start, stop = np.searchsorted(
            values[order], [centres - radius, centres + radius]
        ).astype(ranks.dtype)
        counts += (start[:, None] <= ranks) & (ranks < stop[:, None])
    return counts


@dataclass(frozen=True)
class CollisionIndex:
    """LSH index that finds a pair at cosine similarity ``threshold`` with probability at least ``recall``.

    More similar pairs are found with higher probability. The false-negative budget is split evenly between collision
    counting and cell partitioning.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    projections: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and projections between 1 and 255"
            )

    @property
    def required_collisions(self) -> int:
        """The highest collision cutoff within the false-negative budget, by the binomial CDF at the threshold."""
        p_collision = math.erf(_COLLISION_WINDOW / math.sqrt(2))
        p_miss = 0.0
        trials = self.projections
        for count in range(trials):
            p_miss += (
                math.comb(trials, count)
                * p_collision**count
                * (1 - p_collision) ** (trials - count)
            )
            if p_miss > (1 - self.recall) / 2:
                return count
        return trials

    @property
    def reach(self) -> float:
        """The half-width of the collision window."""
        return _COLLISION_WINDOW * math.sqrt(2 - 2 * self.threshold)

    def passes(self, depth: int) -> int:
        """Return the number of partitioning passes needed to meet the recall target, with ``depth`` splits per pass."""
        p_separated = 1 - (1 - math.acos(self.threshold) / math.pi) ** depth
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log(p_separated))
            if depth
            else 1
        )

    def _directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )

    def cells(self, vectors: pa.Array, groups: pa.Array, depths: pa.Array) -> pa.Array:
        """Return each vector's cell ids, one per partitioning pass over its group."""
        shapes = np.stack([list_lengths(vectors), depths.to_numpy()], axis=1)
        cells_by_row = {}
        for dimensions, depth in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == (dimensions, depth)).all(axis=1))
            num_passes = self.passes(depth)
            sign_bits = (
                _normalize_rows(vectors.take(rows))
                @ self._directions(0, dimensions, num_passes * depth)
                > 0
            )
            buckets = sign_bits.reshape(len(rows), num_passes, depth) @ (
                1 << np.arange(depth)
            ) + (np.arange(num_passes) << depth)
            cell_ids = (
                mix64(buckets.view(np.uint64)).view(np.int64)
                ^ groups.to_numpy()[rows, None]
            )
            cells_by_row.update(zip(rows.tolist(), cell_ids))
        return to_list_array(
            [cells_by_row[row] for row in range(len(vectors))], np.int64
        )

    def count_collisions(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """For each pair of unit vectors, count the projections where the candidate falls in the query's window."""
        directions = self._directions(1, queries.shape[1], self.projections)
        return _count_collisions(
            queries @ directions, candidates @ directions, self.reach
        )

    def sketches(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's projections, quantized to one byte each by rounding down."""
        lengths = list_lengths(vectors)
        sketches = np.empty((len(vectors), self.projections), np.int8)
        for dimensions in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == dimensions)
            projected = _normalize_rows(vectors.take(rows)) @ self._directions(
                1, dimensions, self.projections
            )
            sketches[rows] = np.clip(np.floor(projected * _SKETCH_STEPS), -128, 127)
        return to_list_array(sketches, np.int8)

    def screen(
        self,
        sketches: pa.ListArray,
        left: np.ndarray,
        right: np.ndarray,
        pair_mask: np.ndarray,
    ) -> np.ndarray:
        """Filter ``pair_mask`` to pairs whose sketches reach the required collision count.

        The window is widened so that quantization causes no false negatives.
        """
        quantized = (
            sketches.flatten().to_numpy().astype(np.float32).reshape(len(sketches), -1)
        )
        radius = math.ceil(self.reach * _SKETCH_STEPS) + 0.5
        return pair_mask & (
            _count_collisions(quantized[left], quantized[right], radius)
            >= self.required_collisions
        )

    def search(
        self,
        vectors: pa.ListArray,
        left: np.ndarray,
        right: np.ndarray,
        pair_mask: np.ndarray,
    ) -> np.ndarray:
        """Filter ``pair_mask`` to pairs that reach the required collision count and cosine threshold (in float64)."""
        normalized = _normalize_rows(vectors)
        matches = pair_mask & (
            self.count_collisions(normalized[left], normalized[right])
            >= self.required_collisions
        )
        rows = matches.any(axis=1)
        columns = matches.any(axis=0)
        matches[np.ix_(rows, columns)] &= (
            normalized[left[rows]] @ normalized[right[columns]].T >= self.threshold
        )
        return matches


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda component: coalesce(F.abs(component) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda component: component != 0)


def deduplicate_embeddings(
    vectors: DataFrame,
    index: CollisionIndex = CollisionIndex(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    block_seats: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return one row (``id_col``, n_links, component_id, kept) per vector.

    ``n_links`` counts the other vectors found at or above the similarity threshold, including exact duplicates; pairs
    below the threshold are never linked. ``component_id`` is the smallest id in the connected component, and ``kept``
    is true for that vector. If ``group_col`` is set, vectors are compared only within the same group.

    Vectors that are null, empty or all zeros, contain a null or non-finite component, or have a null group are never
    linked, nor are vectors of different lengths. Ids must be integers. Rows with a null id are dropped, and rows that
    share an id are deduplicated deterministically. Empty input returns no rows. Other columns are ignored.
    """
    group = col(group_col) if group_col else lit(0)
    df = vectors.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).alias("item"),
        group.alias("group"),
    )
    is_valid = col("group").isNotNull() & _is_finite_nonzero(col("item"))
    df = df.where("id IS NOT NULL").withColumn(
        "size", when(is_valid, size("item")).otherwise(0)
    )
    df = df.withColumn(
        "digest",
        when(col("size") > 0, content_digest("group", "item")).otherwise(
            content_digest("id")
        ),
    )
    exact_duplicates = ExactDuplicates.of(df)

    distinct_df = df.join(
        exact_duplicates.originals.drop("size"), ["id", "digest"]
    ).dropDuplicates(["id", "digest"])
    distinct_df = checkpoint(
        distinct_df.select(
            "id", "copies", "item", xxhash64("group", "size").alias("group")
        )
    )
    group_sizes = checkpoint(distinct_df.groupBy("group").count())
    # Cell sizes are skewed, so target half the block capacity.
    depth = greatest(ceil(log2(2 * col("count") / block_seats)), lit(0))

    def assign_cells(
        embeddings: pa.Array, groups: pa.Array, depths: pa.Array
    ) -> pa.Array:
        return index.cells(embeddings, groups, depths)

    def compute_sketches(embeddings: pa.Array) -> pa.Array:
        return index.sketches(embeddings)

    sketches = skew_join(distinct_df, group_sizes, "group", "count").select(
        "id",
        "copies",
        arrow_udf(assign_cells, "array<long>")("item", "group", depth).alias("cells"),
        arrow_udf(compute_sketches, "array<byte>")("item").alias("item"),
    )
    candidates = distinct_df.drop("group").join(
        prune_cells(sketches, index.screen, block_seats), "id"
    )
    components = exact_duplicates.classes(
        find_links_in_cells(
            candidates, index.search, every_link=True, block_seats=block_seats
        )
    )
    is_representative = (col("id") == col("component_id")).alias("kept")
    return components.select(
        col("id").alias(id_col), "n_links", "component_id", is_representative
    )
