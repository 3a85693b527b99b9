"""Tests for embedding near-duplicate detection against a brute-force all-pairs reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from flowgravity.llm.embedding_dedup import CollisionIndex, deduplicate_embeddings
from tests.llm.corpus import brute_force_components, table
from tests.support import rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def are_close(one: tuple, other: tuple) -> bool:
    (a, a_label), (b, b_label) = one, other
    return a_label == b_label and a @ b >= 0.98 * np.linalg.norm(a) * np.linalg.norm(b)


@pytest.mark.parametrize("block_seats", [512, 16])
def test_match_counts_and_clusters_equal_brute_force(spark, block_seats):
    rng = np.random.default_rng(3)
    vectors = [
        (vector, i % 2) for i, vector in enumerate(rng.standard_normal((120, 24)))
    ]
    vectors += [
        (3 * make_vector_at_cosine(rng, vector, rng.choice([0.9799, 0.9801])), label)
        for vector, label in vectors[:60]
    ]
    vectors += [
        (make_vector_at_cosine(rng, vectors[0][0], rng.uniform(0.97, 1)), 0)
        for _ in range(80)
    ]
    vectors += [vectors[1]] * 40 + [(vectors[1][0], 7)]
    for _ in range(15):
        vectors.append((make_vector_at_cosine(rng, vectors[-1][0], 0.985), 7))
    vectors_by_id = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))

    df = table(
        spark,
        [
            (key, vector.tolist(), label)
            for key, (vector, label) in vectors_by_id.items()
        ],
        SCHEMA,
    )
    expected = [
        (key, n, root, key == root)
        for key, (n, root) in brute_force_components(vectors_by_id, are_close).items()
    ]
    assert rows(
        deduplicate_embeddings(df, group_col="label", block_seats=block_seats)
    ) == sorted(expected)


def test_meets_target_recall_at_threshold_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(5)
    index = CollisionIndex(recall=0.95)
    anchors = np.array(
        [
            make_vector_at_cosine(rng, vector, 1)
            for vector in rng.standard_normal((1_500, 64))
        ]
    )
    neighbours = np.array(
        [make_vector_at_cosine(rng, vector, 0.98) for vector in anchors]
    )
    passed = index.count_collisions(anchors, neighbours) >= index.required_collisions
    groups = pa.array([0] * len(anchors))
    split_depths = pa.array([12] * len(anchors))
    cells = (
        index.cells(pa.array(side.tolist()), groups, split_depths).to_pylist()
        for side in (anchors, neighbours)
    )
    shares_cell = np.array(
        [bool(set(left) & set(right)) for left, right in zip(*cells)]
    )
    assert 0.95 <= (passed.diagonal() & shares_cell).mean() < 1
    assert passed.sum() == passed.diagonal().sum()


@pytest.mark.parametrize("threshold", [0.9, 0.98, 0.9999])
def test_sketch_filter_has_no_false_negatives_and_few_false_positives(threshold):
    rng = np.random.default_rng(7)
    index = CollisionIndex(threshold, recall=0.5)
    anchors = [
        make_vector_at_cosine(rng, vector, 1)
        for vector in rng.standard_normal((300, 48))
    ]
    unit_vectors = np.array(
        anchors + [make_vector_at_cosine(rng, vector, threshold) for vector in anchors]
    )
    left, right = np.split(np.arange(len(unit_vectors)), 2)
    passed = (
        index.count_collisions(unit_vectors[left], unit_vectors[right])
        >= index.required_collisions
    )
    candidates = index.screen(
        index.sketches(pa.array(unit_vectors.tolist())),
        left,
        right,
        np.ones_like(passed),
    )
    assert passed.any() and candidates[passed].all()
    assert candidates.sum() <= len(anchors)


def test_invalid_vectors_match_nothing(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    data = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
    ]
    singletons = [(key, 0, key, True) for key, _, _ in data]
    data += [(30, [1e300, 1e300], 1), (31, [1e-300, 1e-300], 1)] * 2 + [
        (32, [1.0] * 3, 1),
        (None, [1.0, 1.0], 1),
    ]
    result = rows(deduplicate_embeddings(table(spark, data, SCHEMA), group_col="label"))
    assert result == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(deduplicate_embeddings(table(spark, [], SCHEMA))) == []
