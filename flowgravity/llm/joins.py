"""A skew-resistant lookup join that keeps tasks balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from flowgravity.runtime import checkpoint_bytes

# Keys with more rows than this are hot and use a broadcast join, limited to the MAX_HOT_KEYS most frequent.
HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 100_000
# A checkpointed lookup table whose files are no larger than this is broadcast in full.
SMALL_BYTES = 2 * 1024 * 1024


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, uses: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup_df`` that is unique on ``key`` and has each key's row count in column ``uses``.

    Hot keys use a broadcast join, so their rows are never shuffled into a single task. The remaining keys use a shuffle
    join, and each has at most ``HOT_KEY_ROWS`` rows or ``1 / MAX_HOT_KEYS`` of all rows, whichever is larger. Both
    inputs are read twice and should be checkpointed. ``how`` must be ``left`` or ``inner``.
    """
    if (
        size_bytes := checkpoint_bytes(lookup_df)
    ) is not None and size_bytes <= SMALL_BYTES:
        return rows.join(broadcast(lookup_df), key, how)
    hot_keys_df = (
        lookup_df.where(col(uses) > HOT_KEY_ROWS)
        .orderBy(desc(uses), key)
        .limit(MAX_HOT_KEYS)
    )
    non_skewed_df = rows.join(
        broadcast(hot_keys_df.select(key)), key, "left_anti"
    ).join(lookup_df, key, how)
    return non_skewed_df.unionByName(rows.join(broadcast(hot_keys_df), key))
