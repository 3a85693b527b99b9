"""Index rows with duplicate keys and look up each row's next value, without a single-partition sort."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from flowgravity.llm.prefix_sums import with_prefix_sums
from flowgravity.runtime import broadcast_if_small, checkpoint, count_rows

# Maximum number of rows per bucket of consecutive ids when looking up the next row.
BUCKET_ROWS = 256


def with_duplicate_index(df: DataFrame, key_col: str) -> DataFrame:
    """Add ``copy``, a zero-based index among rows with the same ``key_col`` (a struct), ordered by content hash.

    Only the key is read to detect duplicates, and only duplicate rows are shuffled. Their sort is distributed across
    tasks, however many there are.
    """
    dup_keys = checkpoint(
        df.groupBy(key_col).count().where("count > 1").select(key_col)
    )
    if not count_rows(dup_keys):
        return df.withColumn("copy", lit(0).cast("long"))
    dup_keys = broadcast_if_small(dup_keys)
    tiebreakers = {
        "_content": xxhash64(to_json(struct("*"))),
        "_row": monotonically_increasing_id(),
    }
    duplicates = checkpoint(
        df.join(dup_keys, key_col, "left_semi").withColumns(tiebreakers)
    )
    ranked = with_prefix_sums(
        duplicates.withColumn("_one", lit(1)),
        ["_content", "_row"],
        "_one",
        within=[key_col],
    )
    unique_df = df.join(dup_keys, key_col, "left_anti").withColumn(
        "copy", lit(0).cast("long")
    )
    return unique_df.unionByName(ranked.select(*df.columns, col("rank").alias("copy")))


def _build_range_buckets(df: DataFrame, stretch_rows: int) -> tuple[Column, DataFrame]:
    """Return the bucket expression and a checkpointed DataFrame with the ``first`` key of each bucket.

    Each iteration narrows the id ranges until no bucket has more than ``stretch_rows`` rows.
    """
    key, shift = col("key"), 63
    mean_gap = (F.max(key["id"].cast("decimal(20, 0)")) - F.min(key["id"]) + 1).cast(
        "double"
    ) / count("*")
    agg_exprs = (
        F.min(struct("key", "copy")).alias("first"),
        count("*").alias("n"),
        mean_gap.alias("gap"),
    )
    while True:
        sub_bucket = lit(0) if shift else expr(f"copy div {stretch_rows}")
        bucket = struct(
            key["missing"],
            shiftright(key["id"], shift).alias("high"),
            sub_bucket.alias("part"),
        )
        bucket_stats = checkpoint(df.groupBy(bucket.alias("stretch")).agg(*agg_exprs))
        if not (
            densest := bucket_stats.where(col("n") > stretch_rows)
            .orderBy("gap")
            .first()
        ):
            return bucket, bucket_stats
        shift = min(int(math.log2(max(densest.gap * stretch_rows, 1))), shift - 1)


def with_next_value(
    df: DataFrame, id_col: str, value_col: str, stretch_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return (``id_col``, ``value_col``, next), where ``next`` is the next id's value, wrapping around at the end.

    Ids are bucketed by their high bits, dropping as many low bits as possible while keeping every bucket small. The
    first row of each bucket is also replicated to the previous bucket. The values are therefore shuffled once if there
    are few enough buckets to broadcast, and twice otherwise.

    Ids must be integers, and nulls sort last. Rows with the same id are ordered deterministically by their values.
    A single row gets its own value as ``next``, and an empty input returns no rows. Other columns are ignored.
    """
    row_id = col(id_col).cast("long")
    key = struct(
        row_id.isNull().alias("missing"), zeroifnull(row_id).alias("id")
    ).alias("key")
    indexed = with_duplicate_index(df.select(key, col(value_col).alias("value")), "key")
    bucket, bucket_stats = _build_range_buckets(indexed, stretch_rows)
    ranked = with_prefix_sums(bucket_stats, ["stretch"], "n")
    prev_buckets = ranked.selectExpr(
        f"(rank + 1) % {max(count_rows(bucket_stats), 1)} AS rank", "stretch AS host"
    )
    boundary_keys = broadcast_if_small(
        checkpoint(ranked.join(prev_buckets, "rank").select("first.*", "host"))
    )

    target_buckets = posexplode(array_compact(array(bucket, col("host")))).alias(
        "guest", "seat"
    )
    bucketed = indexed.join(boundary_keys, ["key", "copy"], "left").select(
        "*", target_buckets
    )
    next_value = lead("value").over(
        Window.partitionBy("seat").orderBy("guest", "key", "copy")
    )
    paired = bucketed.withColumn("next", next_value).where("guest = 0")
    return paired.selectExpr("if(key.missing, NULL, key.id)", "value", "next").toDF(
        id_col, value_col, "next"
    )
