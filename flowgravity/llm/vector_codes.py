"""Product quantisation of vectors (Jégou, Douze and Schmid, 2011), in exact integer arithmetic.

Each vector is split into subvectors (parts), and each subvector is encoded as the index of the nearest centroid (entry)
in its codebook. The codebooks are trained on all vectors with Lloyd's algorithm. In each iteration, every task assigns
its vectors batch by batch using ``dual_tree`` and emits one count and sum per centroid. Vectors are never shuffled, and
the result does not depend on how they are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from flowgravity.llm.batches import coalesce_batches, list_lengths
from flowgravity.llm.dual_tree import Assignment, assign, squared_norms
from flowgravity.llm.joins import skew_join
from flowgravity.runtime import checkpoint

_INT64_INFO = np.iinfo(np.int64)
_NON_FINITE_VALUES = (math.nan, -math.inf, math.inf)
_BLOCK_BYTES = 4 * 1024 * 1024
_TOTALS_SCHEMA = "part long, entry long, totals array<decimal(38, 0)>"


def _filter_finite_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Return the rows whose components are all finite, as ``row`` (a struct of the other columns) and ``vector``."""
    vector = col(vector_col)
    # array_contains returns null if there is no match and the array has a null, so those rows are filtered out too.
    has_nan, has_neg_inf, has_pos_inf = (
        array_contains(vector, lit(x).cast("float")) for x in _NON_FINITE_VALUES
    )
    other_cols = struct(
        *(col(f"`{name}`") for name in vectors.drop(vector_col).columns)
    )
    return vectors.where(~(has_nan | has_neg_inf | has_pos_inf)).select(
        other_cols.alias("row"), vector.alias("vector")
    )


def _to_fixed_point(
    vectors: pa.ListArray, scale: int, parts: int, width: int
) -> np.ndarray:
    """Convert vectors to a fixed-point array of shape (parts, rows, width), zero-padding short vectors."""
    lengths = list_lengths(vectors)
    if lengths.max(initial=0) > parts * width:
        raise ValueError(
            f"the codebooks were trained for vectors of up to {parts * width} components"
        )
    components = vectors.flatten().cast(pa.float64(), safe=False).to_numpy()
    scaled = np.floor(components.clip(_INT64_INFO.min, -_INT64_INFO.min) * scale).clip(
        min=_INT64_INFO.min
    )
    in_range = scaled < -_INT64_INFO.min
    matrix = np.zeros((len(vectors), parts * width), np.int64)
    matrix[np.arange(parts * width) < lengths[:, None]] = np.where(
        in_range, (scaled * in_range).astype(np.int64), _INT64_INFO.max
    )
    return matrix.reshape(len(vectors), parts, width).swapaxes(0, 1)


def _narrowest_distance_dtype(n_dims: int, *arrays: np.ndarray) -> type:
    """Return the narrowest (fastest) integer dtype that holds any squared distance between vectors of these values."""
    max_abs = max(max(-int(values.min()), int(values.max())) for values in arrays)
    return next(
        (
            dtype
            for dtype in (np.int32, np.int64)
            if n_dims * (2 * max_abs) ** 2 <= np.iinfo(dtype).max
        ),
        object,
    )


@dataclass(frozen=True)
class ProductQuantiser:
    """A product quantiser with integer ``codebooks`` of shape (parts, entries, width), in units of 1 / ``scale``."""

    codebooks: np.ndarray
    scale: int

    @classmethod
    def train(
        cls,
        vectors: DataFrame,
        *,
        parts: int = 4,
        entries: int = 256,
        rounds: int = 4,
        scale: int = 1_024,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> ProductQuantiser:
        """Train the codebooks for ``rounds`` iterations, seeded from the vectors with the ``entries`` smallest ids.

        Each component x is converted to floor(``scale`` * x), clamped to the range of a long. Each centroid is updated
        to the mean of its assigned subvectors, rounded down, and is left unchanged if its cluster is empty.

        Vectors that are null or contain a null or non-finite component are dropped. Shorter vectors, including empty
        ones, are zero-padded to the maximum length, rounded up to a multiple of ``parts``. Rows are not deduplicated.
        Null ids sort last, and ties on id are broken by vector. With fewer rows than ``entries``, the codebooks have
        one centroid per row; an empty table yields empty codebooks.
        """
        if parts < 1 or not 1 <= entries <= 256:
            raise ValueError(
                "a code has at least one part, and each is one byte, for 1 to 256 entries"
            )
        valid_df = _filter_finite_vectors(
            vectors.select(id_col, vector_col), vector_col
        )
        max_length = valid_df.agg(F.max(size("vector"))).first()[0]
        seed_df = valid_df.orderBy(col("row")[id_col].asc_nulls_last(), "vector").limit(
            entries
        )
        seeds = seed_df.select("vector").toArrow()["vector"].combine_chunks()
        quantiser = cls(
            _to_fixed_point(seeds, scale, parts, math.ceil((max_length or 1) / parts)),
            scale,
        )
        for _ in range(rounds if len(seeds) else 0):
            quantiser = quantiser._moved(valid_df.select("vector"))
        return quantiser

    def _assigned(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, Assignment]]:
        """Yield the batch's subvectors and their nearest-centroid assignment for each part."""
        parts, _, width = self.codebooks.shape
        for subvectors, centroids in zip(
            _to_fixed_point(batch["vector"], self.scale, parts, width), self.codebooks
        ):
            dtype = _narrowest_distance_dtype(parts * width, subvectors, centroids)
            subvectors = subvectors.astype(dtype)
            yield subvectors, assign(subvectors, centroids.astype(dtype))

    def _totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's partial aggregates: the count, then the component sums, of each non-empty cluster."""
        parts, entries, width = self.codebooks.shape
        totals = np.zeros((parts, entries, 1 + width), object)
        for batch in coalesce_batches(batches, _BLOCK_BYTES):
            for part_totals, (_, assignment) in zip(totals, self._assigned(batch)):
                part_totals += np.column_stack([assignment.counts, assignment.sums])
        part, entry = np.nonzero(totals[:, :, 0])
        totals_array = pa.array(
            totals[part, entry].tolist(), pa.list_(pa.decimal128(38))
        )
        yield pa.record_batch({"part": part, "entry": entry, "totals": totals_array})

    def _moved(self, vectors: DataFrame) -> ProductQuantiser:
        partials = vectors.mapInArrow(self._totals, _TOTALS_SCHEMA).select(
            "part", "entry", posexplode("totals")
        )
        parts, entries, width = self.codebooks.shape
        totals = np.zeros((parts, entries, 1 + width), object)
        for part, entry, position, total in (
            partials.groupBy("part", "entry", "pos").sum("col").collect()
        ):
            totals[part, entry, position] = int(total)
        counts, sums = totals[:, :, :1], totals[:, :, 1:]
        means = (sums // np.maximum(counts, 1)).astype(np.int64)
        return replace(self, codebooks=np.where(counts > 0, means, self.codebooks))

    def _coded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _BLOCK_BYTES):
            codes, errors = [], 0
            for centroids, (subvectors, assignment) in zip(
                self.codebooks, self._assigned(batch)
            ):
                codes.append(assignment.codes.astype(np.uint8))
                errors = errors + squared_norms(
                    subvectors - centroids[assignment.codes]
                )
            code_array = pa.array(
                [code.tobytes() for code in np.column_stack(codes)], pa.binary()
            )
            error_array = pa.array(
                np.minimum(errors, _INT64_INFO.max).astype(np.int64),
                mask=errors > _INT64_INFO.max,
            )
            yield pa.record_batch(
                {"row": batch["row"], "code": code_array, "error": error_array}
            )

    def encode(self, vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Replace each valid vector with its ``code`` (one byte per part) and squared reconstruction ``error``.

        Each subvector maps to its nearest centroid, with ties broken by the lower index. The error is null if it
        overflows a long. Invalid rows are dropped as in ``train``; all others, including duplicates, are kept with
        their other columns. Existing ``code`` and ``error`` columns are overwritten.
        """
        valid_df = _filter_finite_vectors(vectors.drop("code", "error"), vector_col)
        schema = (
            valid_df.select("row").schema.add("code", "binary").add("error", "long")
        )
        return valid_df.mapInArrow(self._coded, schema).select("row.*", "code", "error")

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return (
            self.codebooks[np.arange(len(self.codebooks)), list(code)].ravel()
            / self.scale
        )


def with_group_errors(
    encoded_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``error`` per ``group_col``, or null if it overflows a long. Null keys form a single group."""
    keyed_df = checkpoint(encoded_df).select(
        struct(group_col).alias("group"), struct("*").alias("row")
    )
    error = col("row.error")
    total = when(
        count(error) == count("*"), F.sum(error.cast("decimal(38, 0)")).try_cast("long")
    )
    totals_df = checkpoint(
        keyed_df.groupBy("group").agg(total.alias("total"), count("*").alias("uses"))
    )
    joined_df = skew_join(keyed_df, totals_df, "group", "uses", "inner")
    return joined_df.select(
        col("row").withField(output_col, col("total")).alias("row")
    ).select("row.*")
