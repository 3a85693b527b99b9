"""Distributed row numbers and prefix sums that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from flowgravity.runtime import checkpoint


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], size_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` and ``offset``: the row count and the sum of ``size_col`` over the preceding rows in each group.

    Rows are grouped by ``within``, including null values; if it is empty, the whole table is one group. Rows are
    range-partitioned in sort order, so a large group can span several partitions. Each partition is summed
    independently and then offset by the totals of the preceding partitions. Nulls sort first; ties get consecutive
    ranks in arbitrary order.
    """
    partitioned = df.repartitionByRange(*within, *order_by)
    # Range bounds are resampled on every evaluation, so the totals and the rows must come from the same checkpoint.
    group_key = struct(lit(0).alias("_all"), *within)
    checkpointed = checkpoint(
        partitioned.withColumn("_range", spark_partition_id())
    ).withColumn("_group", group_key)

    prior_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = checkpointed.groupBy("_group", "_range").agg(
        count("*").alias("_rank"), F.sum(size_col).alias("_offset")
    )
    prior_totals = totals.withColumns(
        {name: F.sum(name).over(prior_window) for name in ("_rank", "_offset")}
    )
    # Only a partition's first group can start in an earlier partition, so this is at most one row per partition.
    partition_offsets = broadcast(prior_totals.where(col("_rank").isNotNull()))

    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return checkpointed.join(partition_offsets, ["_group", "_range"], "left").select(
        *df.columns,
        (zeroifnull("_rank") + row_number().over(local_window) - 1).alias("rank"),
        (
            zeroifnull("_offset") + F.sum(size_col).over(local_window) - col(size_col)
        ).alias("offset"),
    )
