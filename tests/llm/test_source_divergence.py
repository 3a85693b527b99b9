"""Tests for the source divergence audit, using dense group-by-term tables as the reference."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from flowgravity.llm.queries import source_audit
from flowgravity.llm.source_divergence import TermCounts
from flowgravity.llm.sparse_merge import (
    PROBABILITY_SCALE,
    SparseCounts,
    chi_square_divergences,
    intersect_sorted,
)
from flowgravity.llm.statements import SOURCE_DIVERGENCES_SQL
from tests.llm.corpus import generate_text, table
from tests.support import rows

SCHEMA = "text string, lang string, source string"
SPARSE_COUNTS = st.dictionaries(st.integers(0, 49), st.integers(1, 10**13))


def run_reference_sql(documents: pa.Table) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        return sorted(conn.sql(SOURCE_DIVERGENCES_SQL).fetchall())


@given(
    st.sets(st.integers(-50, 400), max_size=40),
    st.sets(st.integers(0, 300), max_size=300),
)
def test_intersect_sorted_finds_common_values(left, right):
    left_sorted, right_sorted = (
        np.array(sorted(values), np.int64) for values in (left, right)
    )
    left_indices, right_indices = intersect_sorted(left_sorted, right_sorted)
    assert (
        left_sorted[left_indices].tolist()
        == right_sorted[right_indices].tolist()
        == sorted(left & right)
    )


@given(SPARSE_COUNTS, SPARSE_COUNTS)
def test_chi_square_divergences_are_exact_for_large_counts(left, right):
    totals = [sum(side.values()) + 50 for side in (left, right)]
    dense = ([side.get(term, 0) for term in range(50)] for side in (left, right))
    p, q = (
        [1 + PROBABILITY_SCALE * (count + 1) // total for count in counts]
        for counts, total in zip(dense, totals)
    )
    sparse = (
        np.array(sorted(side.items()), np.int64).reshape(-1, 2).T
        for side in (left, right)
    )
    result = chi_square_divergences(
        *(SparseCounts(*side, total) for side, total in zip(sparse, totals)), 50
    )
    assert result.tolist() == [
        sum((a - b) ** 2 // b for a, b in zip(*pair)) for pair in ((p, q), (q, p))
    ]


def test_audit_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert rows(source_audit(spark, sample_dir)) == run_reference_sql(
        pq.read_table(f"{sample_dir}/documents.parquet")
    )


def test_edge_case_rows_match_reference_sql_across_blocks_and_panels(spark):
    rng = random.Random(4)
    data = [
        (
            generate_text(rng, 40),
            "aa",
            rng.choice(["hot", "hot", "b", "É", "😀", "￿", None, ""]),
        )
        for _ in range(80)
    ]
    data += [
        (None, "aa", "silent"),
        ("", None, None),
        ("rare words", "bb", "x"),
        ("12 34", "bb", "y"),
    ]
    data += [("Tie_tie2TIE ÉCOLE école\xa0x a`b{c 😀 ￿", None, "s")] * 3 + [
        ("tie a", None, "t")
    ]
    data += [
        (generate_text(rng, 100_000), "aa", "long"),
        *[(generate_text(rng, 400, "cc"), "aa", "foreign")] * 3,
    ]
    docs = table(spark, data, SCHEMA)
    counts = TermCounts.of(docs)
    expected = run_reference_sql(docs.toArrow())

    def get_expected_rows(part_name: str) -> list[tuple]:
        return [
            (lang, source, *rest)
            for lang, source, part, *rest in expected
            if part == part_name
        ]

    assert rows(
        counts.source_divergences(block_terms=3_000, panel_sources=2)
    ) == get_expected_rows("pair")
    assert rows(counts.distinctive_terms()) == get_expected_rows("term")
    assert ("bb", "x", "y", 0, 1) in get_expected_rows("pair") and max(
        row[-1] for row in get_expected_rows("term")
    ) == 200


def test_distinctive_terms_are_exact_when_scaled_counts_exceed_int64(spark):
    count, source_total = 3 * 10**12, 7 * 10**12
    terms = spark.sql(
        f"SELECT 'aa' lang, 'the' term, 0L term_id, {count} total, array(struct('s' AS source, {count} AS count)) uses"
    )
    groups = spark.sql(
        f"SELECT 'aa' lang, 's' source, {source_total} mass, {2 * source_total} lang_mass"
    )
    p, q = (
        1 + PROBABILITY_SCALE * (count + 1) // total
        for total in (source_total, 2 * source_total)
    )
    assert rows(TermCounts(terms, groups).distinctive_terms()) == [
        ("aa", "s", "the", (p - q) ** 2 // q, 1)
    ]


def test_empty_input_returns_empty_audit(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(source_audit(spark, str(tmp_path))) == []
