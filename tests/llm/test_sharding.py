"""Tests for shard planning and writing, using a sequential cumulative sum as the reference."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowgravity.llm.sharding import plan_shards, write_shards
from tests.llm.corpus import generate_text, table
from tests.support import rows


def reference_assign_shards(
    records: list[tuple], num_shards: int, colocate_duplicates: bool
) -> list[tuple]:
    doc_stats = [
        (doc_id, len(encoded := (text or "").encode()) + 1, zlib.crc32(encoded))
        for doc_id, text in records
    ]
    doc_stats.sort(
        key=lambda row: (
            row[:0:-1] if colocate_duplicates else (),
            row[0] is not None,
            row[0],
            row[:0:-1],
        )
    )
    total_size = sum(size for _, size, _ in doc_stats)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for doc_id, size, checksum in doc_stats:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((doc_id, size, checksum, shard, shard_counts[shard], offset))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    return assignments


@pytest.fixture(scope="module")
def data() -> list[tuple]:
    rng = random.Random(6)
    records = [
        (
            doc_id,
            (
                generate_text(rng, rng.randint(1, 60), "bb")
                if doc_id % 3
                else "a hot copy"
            ),
        )
        for doc_id in range(-100, 500)
    ]
    return [*records, records[1], (None, "no id"), (600, None), (601, "")]


@pytest.mark.parametrize("copies_together", [False, True])
def test_shards_are_contiguous_and_balanced_regardless_of_partition_count(
    spark, data, copies_together
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    plan = rows(plan_shards(table(session, data), 7, copies_together=copies_together))
    assert Counter(plan) == Counter(reference_assign_shards(data, 7, copies_together))
    shard_sizes = [sum(row[1] for row in plan if row[3] == shard) for shard in range(7)]
    assert max(abs(size - sum(shard_sizes) / 7) for size in shard_sizes) <= max(
        row[1] for row in plan
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, data, tmp_path):
    docs = table(spark, data)
    output_dir = str(tmp_path / "shards")
    write_shards(docs, plan_shards(docs, 3), output_dir)
    assert Counter(
        rows(spark.read.parquet(output_dir).select("doc_id", "text"))
    ) == Counter(data)
    slots = [row.slot for row in spark.read.parquet(f"{output_dir}/shard=1").collect()]
    assert slots == list(range(len(slots)))


def test_large_shard_is_split_into_files_ordered_by_slot(spark, data, tmp_path):
    docs, file_bytes = table(spark, data), 10_000
    write_shards(
        docs,
        plan := plan_shards(docs, 2),
        str(tmp_path / "shards"),
        file_bytes=file_bytes,
    )
    planned = plan.orderBy("byte_offset").collect()
    for shard in range(2):
        files = [
            pq.ParquetFile(path).read()
            for path in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ]
        file_sizes = [
            sum(len((text or "").encode()) + 1 for text in file["text"].to_pylist())
            for file in files
        ]
        assert len(files) > 5 and max(file_sizes) <= file_bytes + max(
            row.size for row in planned
        )
        written = pa.concat_tables(files)
        assert written["slot"].to_pylist() == list(range(len(written)))
        assert written["doc_id"].to_pylist() == [
            row.doc_id for row in planned if row.shard == shard
        ]


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(
        docs := table(spark, []), plan_shards(docs, 2), str(tmp_path / "shards")
    )
    assert not list(tmp_path.glob("shards/shard=*"))


@pytest.mark.parametrize("few", [[], [(1, "a"), (2, "long " * 400_000), (3, None)]])
def test_fewer_rows_than_shards_leaves_empty_shards(spark, few):
    assert rows(plan_shards(table(spark, few), 16)) == reference_assign_shards(
        few, 16, False
    )
