"""Tests for product quantisation, using brute-force Lloyd's algorithm in exact integer arithmetic as the reference."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowgravity.llm.dual_tree import assign
from flowgravity.llm.queries import embedding_codes
from flowgravity.llm.vector_codes import ProductQuantiser, with_group_errors
from tests.llm.corpus import table
from tests.support import rows, read_source_rows

SCHEMA = "vec_id long, embedding array<float>, label int"
GRID_POINTS = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=40
).map(np.array)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_quantize(
    vectors: list[list[float]],
    num_subspaces: int,
    num_centroids: int,
    num_iterations: int,
    dtype: type = np.int64,
) -> tuple:
    """Return the codebooks, codes and squared errors for ``vectors``, which must be sorted by id."""
    fixed_point = np.array(
        [[math.floor(1_024 * x) for x in vector] for vector in vectors], dtype
    )
    codebooks, codes, errors = [], [], 0
    for points in np.split(fixed_point, num_subspaces, axis=1):
        codebook = points[:num_centroids].copy()
        for _ in range(num_iterations):
            nearest = distances(points, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = points[nearest == cluster].sum(axis=0) // int(
                    np.sum(nearest == cluster)
                )
        codebooks.append(codebook)
        codes.append(distances(points, codebook).argmin(axis=1))
        errors = errors + distances(points, codebook).min(axis=1)
    return np.array(codebooks), [bytes(code) for code in zip(*codes)], errors.tolist()


@given(
    GRID_POINTS,
    GRID_POINTS,
    st.integers(1, 5),
    st.sampled_from([np.int32, np.int64, object]),
)
def test_dual_tree_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    points, centroids, leaf_size, dtype
):
    result = assign(points.astype(dtype), centroids.astype(dtype), leaf_size)
    nearest = distances(points, centroids).argmin(axis=1)
    assert result.codes.tolist() == nearest.tolist()
    assert (
        result.counts.tolist()
        == np.bincount(nearest, minlength=len(centroids)).tolist()
    )
    assert result.sums.tolist() == [
        points[nearest == cluster].sum(axis=0).tolist()
        for cluster in range(len(centroids))
    ]


def test_pruning_skips_most_distances_for_clustered_points_and_all_for_duplicates():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (256, 3))
    points = centroids[rng.integers(0, 256, 60_000)] + rng.integers(-3, 4, (60_000, 3))
    result = assign(points, centroids, leaf_points=16)
    assert (
        result.codes[:3_000].tolist()
        == distances(points[:3_000], centroids).argmin(axis=1).tolist()
    )
    assert result.distances < 0.05 * len(points) * len(centroids)
    assert (
        assign(
            np.tile(points[0], (1_000, 1)), np.tile(centroids[:128], (2, 1))
        ).distances
        == 0
    )


def test_codes_match_brute_force_on_sample_data(spark, sample_dir):
    input_rows = sorted(
        read_source_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    codebooks, codes, errors = brute_force_quantize(
        [row["embedding"] for row in input_rows], 4, 256, 4
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(input_rows, errors):
        error_by_label[row["label"]] += error
    assert rows(embedding_codes(spark, sample_dir)) == [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(input_rows, codes, errors)
    ]


def test_handles_edge_case_rows_and_drops_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    valid_rows = [
        (vec_id, (rng.integers(-8, 8, 4) / 4_096).tolist(), vec_id % 2 or None)
        for vec_id in range(30)
    ]
    valid_rows = [
        valid_rows[0],
        *valid_rows,
        (30, [0.5], 1),
        (31, [], 1),
        (None, [0.25, 0.0, 0.0, 0.25], 2),
    ]
    invalid_rows = [
        (-1, None, 1),
        (-2, [0.0, None, 0.0, 0.0], 1),
        (-3, [math.nan] * 9, 1),
        (-4, [-math.inf] * 4, 1),
    ]
    vectors_df = table(spark, invalid_rows + valid_rows[::-1], SCHEMA).selectExpr(
        "*", "1 AS code", "2 AS error", "3 AS point"
    )
    quantiser = ProductQuantiser.train(vectors_df, parts=2, entries=6, rounds=2)

    codebooks, codes, errors = brute_force_quantize(
        [(vector + [0] * 4)[:4] for _, vector, _ in valid_rows], 2, 6, 2
    )
    totals = [
        sum(error for row, error in zip(valid_rows, errors) if row[2] == label)
        for *_, label in valid_rows
    ]
    result = with_group_errors(quantiser.encode(vectors_df), "label", "total")
    assert quantiser.codebooks.tolist() == codebooks.tolist()
    assert Counter(
        rows(result.select("vec_id", "code", "error", "total", "point"))
    ) == Counter(
        (row[0], code, error, total, 3)
        for row, code, error, total in zip(valid_rows, codes, errors, totals)
    )
    assert (
        np.sum((1_024 * (quantiser.decode(codes[-1]) - valid_rows[-1][1])) ** 2)
        == errors[-1]
    )


def test_distances_exceeding_int64_are_compared_exactly(spark):
    vectors = [[2.0**40, 0.0], [-(2.0**40), 1.0], [2.0**40, 0.5], [2.0**30, 0.25]]
    vectors_df = table(
        spark,
        [(vec_id, vector, vec_id // 3) for vec_id, vector in enumerate(vectors)],
        SCHEMA,
    )
    quantiser = ProductQuantiser.train(vectors_df, parts=1, entries=2, rounds=1)
    codebooks, codes, errors = brute_force_quantize(vectors, 1, 2, 1, object)
    assert quantiser.codebooks.tolist() == codebooks.tolist()
    assert rows(quantiser.encode(vectors_df).select("vec_id", "code", "error")) == [
        (vec_id, code, error if error < 2**63 else None)
        for vec_id, (code, error) in enumerate(zip(codes, errors))
    ]


@pytest.mark.parametrize("reach", [16_383, 16_384, 2**30 - 1, 2**30])
def test_distances_at_int32_and_int64_overflow_boundaries(spark, reach):
    vectors = (
        np.array([[1, 1], [1, 0], [-1, -1], [-1, 1], [1, -1]]) * reach / 1_024
    ).tolist()
    vectors_df = table(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    quantiser = ProductQuantiser.train(vectors_df, parts=1, entries=1, rounds=0)
    _, codes, errors = brute_force_quantize(vectors, 1, 1, 0, object)
    assert rows(quantiser.encode(vectors_df).select("vec_id", "code", "error")) == [
        (vec_id, code, error if error < 2**63 else None)
        for vec_id, (code, error) in enumerate(zip(codes, errors))
    ]


def test_sums_of_int32_points_do_not_overflow():
    points = np.tile(np.int32([[20_000], [-20_000]]), (150_000, 1))
    for leaf_size in (64, len(points)):
        assert assign(points, points[:2], leaf_size).sums.tolist() == [
            [3 * 10**9],
            [-3 * 10**9],
        ]


def test_components_are_floored_and_clamped_to_int64_range(spark):
    vectors_df = table(
        spark,
        [(0, [1e308, -1e308, 2.0**53, -1e-300, -0.0])],
        "vec_id long, embedding array<double>",
    )
    quantiser = ProductQuantiser.train(vectors_df, parts=1, rounds=1)
    assert quantiser.codebooks.ravel().tolist() == [
        2**63 - 1,
        -(2**63),
        2**63 - 1,
        -1,
        0,
    ]


def test_empty_input_returns_no_codes_and_oversized_codebook_raises(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert rows(embedding_codes(spark, str(tmp_path))) == []
    with pytest.raises(ValueError, match="one byte"):
        ProductQuantiser.train(table(spark, [], SCHEMA), entries=257)
