"""Tests for spot signature extraction and matching, using word-by-word and all-pairs references."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flowgravity.llm.queries import document_fingerprints
from flowgravity.llm.spot_signatures import (
    SpotSignatures,
    compare_versions,
    jaccard_similarity,
    match_fingerprints,
)
from tests.llm.corpus import (
    brute_force_components,
    edited,
    jaccard_at_least,
    generate_text,
    table,
)
from tests.support import rows, read_source_rows


def reference_spot_signatures(
    text: str | None, config: SpotSignatures = SpotSignatures()
) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())

    def build_chain(pos: int) -> tuple[str, ...]:
        content_words = [
            word
            for word in words[pos + 1 :]
            if word not in config.anchors + config.skipped
        ]
        return (
            words[pos],
            *content_words[config.distance - 1 :: config.distance][: config.chain],
        )

    anchor_positions = [
        pos
        for pos, word in enumerate(words)
        if word in config.anchors and len(build_chain(pos)) > 1
    ]
    gaps = [
        range(before + 1, after)
        for before, after in pairwise([-1, *anchor_positions, len(words)])
    ]
    unanchored_positions = [
        pos
        for gap in gaps
        if len(gap) >= config.long_stretch or not anchor_positions
        for pos in gap
    ]
    return {build_chain(pos) for pos in anchor_positions + unanchored_positions}


def article(rng: random.Random, num_clauses: int) -> str:
    return " ".join(
        f"{rng.choice(['the', 'is', 'of a'])} {generate_text(rng, rng.randint(1, 4))},"
        for _ in range(num_clauses)
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from("The the, is of cat Émile émile 42 — 東京".split())
        ).map(" ".join),
        min_size=1,
    ),
    st.integers(1, 3),
    st.integers(1, 2),
    st.sampled_from([1, 2, 3, 5, 24]),
)
def test_signature_set_sizes_and_overlaps_match_reference(
    texts, chain_length, distance, min_gap_length
):
    config = SpotSignatures(
        chain=chain_length, distance=distance, long_stretch=min_gap_length
    )
    hashed = [
        set(signatures)
        for signatures in config.of_batch(pa.array(texts, pa.string())).to_pylist()
    ]
    expected = [reference_spot_signatures(text, config) for text in texts]
    assert [len(left & right) for left in hashed for right in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_unanchored_text_is_fingerprinted_after_anchored_line():
    rng = random.Random(3)
    anchored_line, first, second, third = "the red fox", *(
        generate_text(rng, 100, "bb") for _ in range(3)
    )
    texts = [
        f"{anchored_line} {first} {second}",
        f"{first} {second}",
        f"{anchored_line} {first} {third}",
        f"{anchored_line} {third}",
    ]
    original, *variants = map(
        set, SpotSignatures().of_batch(pa.array(texts)).to_pylist()
    )
    assert [
        len(original & variant) / len(original | variant) for variant in variants
    ] == pytest.approx([1, 1 / 3, 0], abs=0.05)


def test_similarity_ignores_boilerplate_and_does_not_truncate_long_text(spark):
    rng = random.Random(4)
    short_text = article(rng, 40)
    long_text = article(rng, 30_000)
    pairs = [
        (short_text, f"Home | Sports | Login {short_text} end end | Imprint"),
        (None, ""),
        (None, short_text),
        ("red fox", "blue fox"),
        (long_text, f"{long_text} {article(rng, 30_000)}"),
    ]
    pairs_df = table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at long, one string, other string",
    )
    fingerprints_df = pairs_df.select(
        "at", *(SpotSignatures().of(name).alias(name) for name in ("one", "other"))
    )
    left, right = col("one"), col("other")
    _, exact, pruned = zip(
        *rows(
            fingerprints_df.select(
                "at",
                jaccard_similarity(left, right),
                jaccard_similarity(left, right, 0.7),
            )
        )
    )
    assert exact == pytest.approx([1, 1, 0, 1 / 3, 0.5], abs=0.05)
    assert pruned == (*exact[:3], 0, 0)


def test_compares_versions_per_row_and_fingerprints_each_text_once(spark):
    text = "the red fox is very quick"
    pairs = [
        (1, text, text.upper()),
        (2, text, "the red fox"),
        (3, None, ""),
        (4, None, text),
        (4, None, text),
    ]
    docs = table(
        spark,
        [(*pair, "x") for pair in pairs],
        "doc_id long, text string, draft string, fingerprint string",
    )
    compared = compare_versions(docs, ["draft"])
    assert compared.columns == [
        *docs.columns,
        "draft_fingerprint",
        "n_signatures",
        "near_draft",
    ]
    assert compared._jdf.queryExecution().optimizedPlan().toString().count("run(") == 2
    select_exprs = (
        "doc_id",
        "n_signatures",
        "length(fingerprint)",
        "fingerprint = draft_fingerprint",
        "near_draft",
    )
    expected = [
        (1, 2, 32, True, 1.0),
        (2, 2, 32, False, 0.5),
        (3, 0, 0, True, 1.0),
        *[(4, 0, 0, False, 0.0)] * 2,
    ]
    assert rows(compared.selectExpr(*select_exprs)) == expected
    assert rows(
        compare_versions(docs.where("doc_id = 2"), ["draft"], at_least=0.8).select(
            "near_draft"
        )
    ) == [(0.0,)]


@pytest.mark.parametrize(("threshold", "block_seats"), [("0.8", 10), ("0.44", 512)])
def test_components_match_all_pairs_reference(spark, threshold, block_seats):
    rng = random.Random(9)
    texts = [article(rng, num_clauses) for num_clauses in range(1, 60)]
    texts += [f"{text} {article(rng, rng.randint(1, 8))}" for text in texts]
    texts += [edited(rng, texts[50], rng.randint(0, 9)) for _ in range(50)] + [
        None,
        None,
        "",
        "!?",
    ]
    signatures = {
        doc_id: reference_spot_signatures(text) for doc_id, text in enumerate(texts)
    }
    components = brute_force_components(signatures, jaccard_at_least(threshold))
    docs = table(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    result = match_fingerprints(
        docs, threshold=float(threshold), block_seats=block_seats
    )
    assert rows(result) == [
        (doc_id, len(signatures[doc_id]), root)
        for doc_id, (_, root) in components.items()
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert rows(table(spark, []).select(SpotSignatures().of("text"))) == []
    assert (
        rows(compare_versions(table(spark, [], "text string, draft string"), ["draft"]))
        == []
    )


def assert_signature_comparisons(result: list, texts: list[str]) -> None:
    def compute_jaccard(*fingerprints: str) -> float:
        left, right = (
            {fingerprint[i : i + 16] for i in range(0, len(fingerprint), 16)}
            for fingerprint in fingerprints
        )
        return len(left & right) / len(left | right) if left | right else 1.0

    for row, next_row, text, next_text in zip(
        result, result[1:] + result[:1], texts, texts[1:] + texts[:1], strict=True
    ):
        edited_text = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            hashlib.sha256(edited_text.encode()).hexdigest(),
        )
        assert row.near_edited == compute_jaccard(
            row.fingerprint, row.edited_fingerprint
        )
        assert row.near_next == compute_jaccard(row.fingerprint, next_row.fingerprint)


def test_edited_version_splices_in_text_from_next_document(spark, sample_dir):
    docs = sorted(
        read_source_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    result = sorted(document_fingerprints(spark, sample_dir).collect())
    assert_signature_comparisons(result, [doc["text"] or "" for doc in docs])


@pytest.mark.parametrize(
    "docs",
    [
        [],
        [(5, "the 😀 only one")],
        [(-(2**62), "a b"), (0, None), (2**62 + 1, "c d e")],
    ],
)
def test_edited_versions_on_empty_and_small_inputs(spark, tmp_path, docs):
    spark.createDataFrame(docs, "doc_id long, text string").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = sorted(document_fingerprints(spark, str(tmp_path)).collect())
    assert_signature_comparisons(result, [text or "" for _, text in docs])


def test_fingerprints_are_matched_across_all_documents(spark, tmp_path):
    fox_text, owl_text = (
        " ".join(f"the {word}{i} {word}" for i in range(30)) for word in ("fox", "owl")
    )
    docs = [
        (1, fox_text),
        (2, owl_text),
        (3, f"{fox_text} the very end"),
        (4, None),
        (5, owl_text.upper()),
        (6, ""),
    ]
    spark.createDataFrame(docs, "doc_id long, text string").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = sorted(document_fingerprints(spark, str(tmp_path)).collect())
    assert [row.component_id for row in result] == [1, 2, 1, 4, 2, 6]
