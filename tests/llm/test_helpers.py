"""Tests for prefix sums, skew joins, connected components and the array helpers."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count

from flowgravity.llm import joins
from flowgravity.llm.batches import SLICE_BYTES, iter_slices, map_texts
from flowgravity.llm.cells import overlap_counts
from flowgravity.llm.components import connected_components
from flowgravity.llm.neighbours import with_next_value
from flowgravity.llm.prefix_sums import with_prefix_sums
from flowgravity.llm.words import shingle_sets
from tests.llm.corpus import brute_force_components, shingles, table
from tests.support import rows


@given(
    st.lists(
        st.text("aAbÄä \t\n\x0b\x00\x1c\xa0😀", max_size=30), min_size=2, max_size=5
    ),
    st.integers(1, 4),
)
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, width):
    hashed = [
        set(hashes)
        for hashes in shingle_sets(pa.array(texts, pa.string()), width).to_pylist()
    ]
    expected = [shingles(text, width) for text in texts]
    assert [len(left & right) for left in hashed for right in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@given(st.lists(st.sets(st.integers(-5, 20)), min_size=4, max_size=7))
def test_overlap_counts_are_intersection_sizes(sets):
    lists = pa.array([sorted(values) for values in sets], pa.list_(pa.int64()))
    left = np.array([0, 2])
    right = np.array([1, *range(3, len(sets))])
    assert overlap_counts(lists, left, right).tolist() == [
        [len(sets[i] & sets[j]) for j in right] for i in left
    ]


def test_slices_cover_batch_exactly_once():
    texts = pa.array(["", "a" * 3 * SLICE_BYTES, "b", *["c" * (SLICE_BYTES // 3)] * 7])
    parts = list(iter_slices(texts))
    assert (
        len(parts) > 3
        and all(len(part) for part in parts)
        and pa.concat_arrays(parts).equals(texts)
    )


def test_map_texts_replaces_nulls_and_invalid_utf8(spark):
    texts_df = spark.sql(
        "SELECT * FROM VALUES (string(X'61FF')), (NULL) AS texts(text)"
    )
    assert rows(texts_df.select(map_texts("text", lambda batch: batch, "string"))) == [
        ("",),
        ("a�",),
    ]


def test_prefix_sums_continue_across_partitions_and_restart_in_each_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    data = [
        ("hot" if i % 3 else random.Random(i).choice([None, "a", "z"]), i, i % 7)
        for i in range(600)
    ]
    input_df = table(session, data, "g string, at long, n long").select("g", "at", "n")
    for group, position, _, rank, offset in rows(
        with_prefix_sums(input_df, ["at"], "n", ["g"])
    ):
        preceding = [
            n
            for g, other_position, n in data
            if g == group and other_position < position
        ]
        assert (rank, offset) == (len(preceding), sum(preceding))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_plain_join_when_only_some_hot_keys_are_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    facts_df = spark.range(4_000).selectExpr(
        "id", "if(id < 3000, id % 2, nullif(id % 50, 7)) AS k"
    )
    counts_df = facts_df.where("k < 40").groupBy("k").agg(count("*").alias("uses"))
    assert rows(joins.skew_join(facts_df, counts_df, "k", "uses", how)) == rows(
        facts_df.join(counts_df, "k", how)
    )


@pytest.mark.parametrize("small_bytes", [0, joins.SMALL_BYTES])
def test_connected_components_match_brute_force(spark, monkeypatch, small_bytes):
    monkeypatch.setattr(joins, "SMALL_BYTES", small_bytes)
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    star = [(2**62, leaf) for leaf in range(200, 300)]
    edges = [
        *pairwise(chain),
        *star,
        *((rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(50)),
    ]
    edge_set = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    expected = brute_force_components(
        {node: node for edge in edge_set for node in edge},
        lambda *nodes: set(nodes) in edge_set,
    )
    edges_df = table(
        spark, [*edges, *star, (None, 1), (900, 900)], "a long, b long"
    ).select("a", "b")
    assert rows(connected_components(edges_df)) == sorted(
        (node, c) for node, (_, c) in expected.items()
    )


@pytest.mark.parametrize(
    ("links", "expected"), [([], []), ([(3, 1), (1, 2)], [(1, 1), (2, 1), (3, 1)])]
)
def test_small_graph_is_not_coalesced_to_one_partition(spark, links, expected):
    components_df = connected_components(
        table(spark, links, "a long, b long").select("a", "b")
    )
    assert (
        "Coalesce 1"
        not in components_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(components_df) == expected


def test_next_value_crosses_range_boundaries_for_dense_and_sparse_ids(spark):
    rng = random.Random(2)
    ids = sorted(
        [
            *range(-40, 200),
            -(2**63),
            2**63 - 1,
            *(rng.randrange(2**40, 2**62) for _ in range(60)),
        ]
    )
    result_df = with_next_value(
        table(spark, [(key, str(key)) for key in ids]),
        "doc_id",
        "text",
        stretch_rows=16,
    )
    assert rows(result_df) == [
        (key, str(key), str(next_key)) for key, next_key in pairwise([*ids, ids[0]])
    ]


def test_null_and_duplicate_ids_form_one_chain_regardless_of_row_order(spark):
    data = [
        (1, "first"),
        *((2, f"tie {i % 9}") for i in range(12)),
        (3, "third"),
        (None, "last"),
        (None, "last"),
    ]
    result = rows(with_next_value(table(spark, data), "doc_id", "text", stretch_rows=4))
    reversed_result = rows(with_next_value(table(spark, data[::-1]), "doc_id", "text"))
    assert result == reversed_result and sorted(row[2] for row in result) == sorted(
        text for _, text in data
    )
    assert result[:2] == [(None, "last", "first"), (None, "last", "last")] and result[
        -1
    ] == (3, "third", "last")
    assert result[2][2].startswith("tie") and [
        row[0] for row in result if row[2] == "third"
    ] == [2]
