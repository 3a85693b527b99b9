"""Tests for source mixing: target sizes, block-to-shard assignment and output rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from flowgravity.llm import mixing
from flowgravity.llm.mixing import (
    assign_blocks_to_shards,
    plan_mixture,
    with_capped_targets,
    with_shard_positions,
)
from flowgravity.llm.queries import source_mixture
from flowgravity.runtime import checkpoint
from tests.llm.corpus import generate_text, table
from tests.support import frame, rows

SCHEMA = "doc_id long, text string, source string"


def redistribute_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    targets = np.zeros(len(weights))
    capped = weights == 0
    while not capped.all():
        targets[~capped] = (
            (budget - targets[capped].sum()) * weights[~capped] / weights[~capped].sum()
        )
        if not (over_cap := targets > caps).any():
            break
        targets[over_cap], capped = caps[over_cap], capped | over_cap
    return targets


@settings(max_examples=20)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 50))), st.integers(0, 300))
def test_capped_targets_match_iterative_redistribution(spark, sources, budget):
    weights, caps = np.array(sources, float).reshape(-1, 2).T
    result = with_capped_targets(
        spark.createDataFrame(pa.table({"weight": weights, "cap": caps})).coalesce(1),
        budget,
    )
    assert [row.target for row in result.collect()] == pytest.approx(
        redistribute_capped_budget(weights, caps, budget)
    )


def test_assigns_each_block_once_with_hypergeometric_variance(spark):
    quotas, num_shards = [9_000, 0, 3_000, 7], 300
    assigned = frame(
        assign_blocks_to_shards(
            table(spark, list(enumerate(quotas)), "source_no long, quota long"),
            num_shards,
            seed=1,
        )
    )
    assert sorted(zip(assigned.source_no, assigned.block)) == [
        (source_no, block)
        for source_no, quota in enumerate(quotas)
        for block in range(quota)
    ]
    assert (
        set(assigned.shard.value_counts()) == {40, 41}
        and assigned.shard.nunique() == num_shards
    )
    third_source_counts = np.bincount(
        assigned.shard[assigned.source_no == 2], minlength=num_shards
    )
    assert third_source_counts.var() == pytest.approx(40 * 0.25 * 0.75, rel=0.25)


@pytest.fixture(scope="module")
def data() -> list[tuple]:
    rng = random.Random(8)
    sources = rng.choices(
        ["web", "Books", "éditions", "code", None], [12, 1, 3, 3, 3], k=900
    )
    records = [
        (doc_id, generate_text(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *records,
        records[0],
        (None, "no id", "code"),
        (901, None, "web"),
        (902, " ", "blank"),
    ]


def test_sources_meet_targets_regardless_of_row_order(spark, data, tmp_path):
    for name, records in (("one", data), ("other", data[::-1])):
        table(spark, records, SCHEMA).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
    ledger = rows(source_mixture(spark, str(tmp_path / "one")))
    assert len(ledger) == len(data) and ledger == rows(
        source_mixture(spark, str(tmp_path / "other"))
    )

    names = ["Books", "blank", "code", "web", "éditions", None]
    source_by_id = {doc_id: source for doc_id, _, source in data}
    sizes = np.array(
        [
            sum(len((text or "").split()) for _, text, source in data if source == name)
            for name in names
        ]
    )
    targets = redistribute_capped_budget(
        np.array([5.0, 2, 1, 5, 2, 1]), 2.0 * sizes, 1.5 * sizes.sum()
    )
    for name, source_size, target in zip(names, sizes, targets):
        source_rows = [row for row in ledger if source_by_id[row[0]] == name]
        assert all(
            row[2:4] == (source_size, pytest.approx(target)) for row in source_rows
        )
        assert abs(sum(row[4] for row in source_rows) - target) <= 40
        repeats = {
            sampled_size / size
            for _, size, _, _, sampled_size, *_ in source_rows
            if size
        }
        assert repeats <= {0, 1} or repeats <= {1, 2}

    placements = sorted(
        placement
        for row in ledger
        for placement in (row[5:7], row[7:9])
        if placement != (None, None)
    )
    shard_counts = Counter(shard for shard, _ in placements)
    assert placements == [
        (shard, position)
        for shard, count in shard_counts.items()
        for position in range(count)
    ]
    assert len(shard_counts) > 12 and len(placements) == sum(
        row[4] // row[1] for row in ledger if row[1]
    )


@pytest.mark.parametrize("tree_sources", [mixing.TREE_SOURCES, 2])
def test_row_counts_per_source_and_shard_match_block_assignment(
    spark, monkeypatch, tree_sources
):
    monkeypatch.setattr(mixing, "TREE_SOURCES", tree_sources)
    docs = table(
        spark,
        [(doc_id, "two words", f"s{doc_id % 5}") for doc_id in range(1_000)],
        SCHEMA,
    )
    mixture = plan_mixture(
        docs, col("source_no") + 1, total_share=0.6, block_size=8, seed=3
    )
    quotas = table(
        spark,
        [(source_no, 10 * (source_no + 1)) for source_no in range(5)],
        "source_no long, quota long",
    )
    block_counts = Counter(
        (f"s{row.source_no}", row.shard)
        for row in assign_blocks_to_shards(quotas, 16, seed=3).collect()
    )
    row_counts = Counter(
        (row.source, placement.shard)
        for row in mixture.ledger().collect()
        for placement in row.places
    )
    assert row_counts == {
        key: 4 * num_blocks for key, num_blocks in block_counts.items()
    }
    assert {shard for _, shard in row_counts} == set(range(16))


def reference_mix_sources(
    candidates: list,
    sizes: list[int],
    targets: np.ndarray,
    block_size: int,
    num_shards: int,
) -> list:
    """Return (id, shard) rows by recursively assigning blocks to shards, then scanning each source's ``candidates``."""

    def assign_blocks(low: int, high: int, quotas: np.ndarray) -> list[list[int]]:
        if high - low == 1 or not quotas.any():
            return [[low] * quota for quota in quotas]
        rng = np.random.default_rng([0, 0, low, high])
        middle = (low + high) // 2
        left_quotas = np.zeros_like(quotas)
        left_total = (quotas.sum() * (middle - low) + rng.integers(high - low)) // (
            high - low
        )
        left_quotas[quotas > 0] = rng.multivariate_hypergeometric(
            quotas[quotas > 0], left_total
        )
        return [
            left + right
            for left, right in zip(
                assign_blocks(low, middle, left_quotas),
                assign_blocks(middle, high, quotas - left_quotas),
            )
        ]

    assignments = []
    for source, shard_by_block in enumerate(
        assign_blocks(0, num_shards, np.ceil(targets / block_size).astype(int))
    ):
        offset = 0
        for *_, doc_id in sorted(
            candidate for candidate in candidates if candidate[0] == source
        ):
            block = int(
                (offset + sizes[doc_id] / 2) / targets[source] * len(shard_by_block)
            )
            assignments += [
                (doc_id, shard) for shard in shard_by_block[block : block + 1]
            ]
            offset += sizes[doc_id]
    return sorted(assignments)


def test_sampled_rows_match_sequential_reference(spark):
    sizes = random.Random(9).choices(range(1, 60), k=400)
    records = [
        (doc_id, size, str(min(doc_id % 9, 2))) for doc_id, size in enumerate(sizes)
    ]
    docs = table(spark, records, "doc_id long, n int, source string")
    mixture = plan_mixture(
        docs, {"0": 5, "1": 1, "2": 4}, total_share=1.2, block_size=100, size=col("n")
    )
    caps = 2.0 * np.bincount(np.minimum(np.arange(400) % 9, 2), sizes)
    targets = redistribute_capped_budget(np.array([5.0, 1, 4]), caps, 1.2 * sum(sizes))
    epochs = docs.withColumn("epoch", explode(lit([0, 1])))
    candidates = rows(
        epochs.selectExpr(
            "int(source)", "epoch", "xxhash64(0, epoch, doc_id, source, 0L)", "doc_id"
        )
    )
    result = mixture.ledger().selectExpr("id", "explode(places.shard)")
    assert rows(result) == reference_mix_sources(candidates, sizes, targets, 100, 16)


def test_rows_match_ledger_and_shards_are_shuffled_and_proportional(spark, data):
    docs = table(spark, [*data, (903, "long " * 100_000, "unlisted")], SCHEMA)
    mixture = plan_mixture(
        docs,
        {"web": 3, None: 1},
        total_share=0.1,
        block_size=50,
        shard_size=3_000,
        least_shards=1,
    )
    mixed = mixture.rows("shard").collect()
    expected = Counter()
    for row in mixture.ledger().collect():
        expected[row.id] += row.repeats
    assert (
        Counter(row.doc_id for row in mixed) == +expected
        and mixture.rows().columns == docs.columns
    )
    for shard in range(4):
        shard_rows = [row for row in mixed if row.shard == shard]
        assert np.mean([row.source == "web" for row in shard_rows]) == pytest.approx(
            0.75, abs=0.15
        )
        assert 0.3 < np.mean(np.diff([row.doc_id for row in shard_rows]) > 0) < 0.7


def test_rows_match_planned_shards_with_single_shuffle_or_shuffled_hash_join(
    spark, data
):
    docs = checkpoint(table(spark, [*data, (0, None, data[0][2])], SCHEMA))
    weights = {"web": 1, "Books": 9, "code": 1, None: 2}
    mixture = plan_mixture(
        docs, weights, total_share=1.3, max_epochs=3, block_size=20, shard_size=400
    )
    planned = rows(mixture.ledger().selectExpr("id", "inline(places)"))
    base_df = mixture.rows()
    for positioned_df in (
        mixture.rows("shard", "position"),
        with_shard_positions(base_df),
        with_shard_positions(checkpoint(base_df)),
    ):
        assert rows(positioned_df.select("doc_id", "shard", "position")) == planned

    unique_docs = docs.where("doc_id > 0")
    mixture = plan_mixture(
        unique_docs,
        weights,
        total_share=1.3,
        max_epochs=3,
        block_size=20,
        shard_size=400,
    )
    single_shuffle_df = mixture.rows("shard").select(
        "doc_id", "shard", "text", spark_partition_id().alias("partition")
    )
    assert (
        single_shuffle_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count(" Exchange ")
        == 1
    )
    mixed = single_shuffle_df.collect()
    expected = Counter(
        (row.id, placement.shard)
        for row in mixture.ledger().collect()
        for placement in row.places
    )
    assert Counter(row[:2] for row in mixed) == expected
    assert mixture.shards > 50 and all(row.partition == row.shard for row in mixed)
    assert sum(row.repeats for row in mixture.ledger().collect()) == len(mixed)

    shuffle_join_df = mixture.rows("shard", max_broadcast_rows=0).select(
        "doc_id", "shard", "text"
    )
    assert (
        "ShuffledHashJoin"
        in shuffle_join_df._jdf.queryExecution().executedPlan().toString()
    )
    assert shuffle_join_df.collect() == [row[:3] for row in mixed]


def test_duplicate_rows_with_null_ids_are_sampled_separately(spark):
    docs = table(spark, [(None, "the same text", "web")] * 300, SCHEMA)
    mixed = plan_mixture(docs, {"web": 1}, total_share=0.8, block_size=9).rows("shard")
    assert Counter(row.shard for row in mixed.collect()) == dict.fromkeys(range(16), 15)


def test_custom_size_column_determines_sampled_rows(spark):
    records = [(1, 5, "web"), (2, 0, "web"), (3, None, "web"), (4, 7, "web")]
    docs = table(spark, records, "doc_id long, n_tokens int, source string")
    mixture = plan_mixture(docs, {"web": 1}, total_share=2, size=col("n_tokens"))
    assert rows(mixture.rows().select("doc_id")) == [(1,), (1,), (4,), (4,)]


def test_empty_input_returns_empty_mixture(spark):
    mixture = plan_mixture(table(spark, [], SCHEMA), {"web": 1})
    assert rows(mixture.ledger()) == rows(mixture.rows()) == []
