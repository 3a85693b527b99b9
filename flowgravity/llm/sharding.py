"""Split a corpus into contiguous shards of equal byte size using global prefix sums. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, octet_length, struct

from flowgravity.llm.prefix_sums import with_prefix_sums
from flowgravity.runtime import broadcast_if_small, checkpoint

# Target bytes of text per write task, so that a large shard is split into several files.
FILE_BYTES = 256 * 1024 * 1024
# Spark pads part-file numbers to five digits, so more tasks would break filename ordering. File size grows instead.
_MAX_TASKS = 100_000


def _row_metadata_columns(id_col: str, text_col: str) -> list[Column]:
    content = coalesce(text_col, lit("")).cast("binary")
    size = octet_length(content).cast("long") + 1
    return [
        col(id_col).alias("id"),
        size.alias("size"),
        crc32(content).alias("text_crc32"),
    ]


def plan_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    copies_together: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each row a shard and a slot, returning (``id_col``, size, text_crc32, shard, slot, byte_offset).

    A row's size is the UTF-8 length of its text plus one separator byte. Rows are ordered by id or, with
    ``copies_together``, by checksum and then id so that duplicate texts are adjacent. The resulting byte stream is
    split into equal ranges, and each row goes to the shard that contains its midpoint. A shard's size therefore
    differs from the mean by at most the size of the largest row; to preserve this bound, a group of duplicates that
    spans a boundary is split. ``slot`` is the zero-based position within the shard, and ``byte_offset`` is the row's
    global start offset. Only ids and sizes are shuffled.

    Null text is treated as empty and null ids sort first. Duplicate rows each get their own slot. Shards may be empty
    if there are few rows or one is very large. Empty input returns no rows. Other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sizes = checkpoint(docs.select(*_row_metadata_columns(id_col, text_col)))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    sort_cols = (
        ["text_crc32", "size", "id"]
        if copies_together
        else ["id", "text_crc32", "size"]
    )
    shard = expr(
        f"cast(2 * offset + size AS decimal(20)) * {num_shards} div {2 * total_bytes}"
    ).cast("int")
    assigned = checkpoint(
        with_prefix_sums(sizes, sort_cols, "size").withColumn("shard", shard)
    )
    shard_starts = checkpoint(
        assigned.groupBy("shard").agg(F.min("rank").alias("first"))
    )
    return assigned.join(broadcast_if_small(shard_starts), "shard").select(
        col("id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        (col("rank") - col("first")).alias("slot"),
        col("offset").alias("byte_offset"),
    )


def write_shards(
    docs: DataFrame,
    plan: DataFrame,
    path: str,
    *,
    file_bytes: int = FILE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write slots, ids and texts to Parquet as assigned by ``plan_shards``, with one ``shard=N`` directory per shard.

    Each task writes a ``file_bytes`` range of the global byte stream, regardless of the number of shards. Reading a
    shard's files in filename order yields its rows in slot order. Empty shards have no directory. ``path`` must not
    already exist.
    """
    last_offset = plan.agg(F.max("byte_offset")).first()[0] or 0
    file_bytes = max(file_bytes, last_offset // _MAX_TASKS + 1)
    task = expr(f"int(byte_offset div {file_bytes})").alias("task")

    texts = docs.select(
        struct(*_row_metadata_columns(id_col, text_col)).alias("key"),
        col(text_col).alias("text"),
    )
    assignments = plan.select(
        struct(col(id_col).alias("id"), "size", "text_crc32").alias("key"),
        "shard",
        "slot",
        task,
    )
    joined = assignments.join(texts.dropDuplicates(["key"]), "key").repartitionById(
        last_offset // file_bytes + 1, "task"
    )
    output = joined.select(
        "shard", "slot", col("key.id").alias(id_col), col("text").alias(text_col)
    )
    output.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
