"""Generic reshaping utilities: unpivoting, nesting, row numbering, batching and cross joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from flowgravity.functions.literals import literal_array
from flowgravity.functions.names import quoted
from flowgravity.functions.text import concat_ordered
from flowgravity.runtime import checkpoint

# The maximum number of tasks that one group's cross join is split across.
CROSS_JOIN_BUCKETS = 8


def melt_sheet(
    sheet: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], cell_type: str
) -> DataFrame:
    """Unpivot ``value_cols`` to rows of ``id_cols``, ``column_no``, ``sheet_column`` and ``cell``, keeping empty cells.

    Exploding a single array keeps the query plan small, whereas ``unpivot`` adds a projection for every column.
    """
    cells = expr(f"array({', '.join(map(quoted, value_cols))})").cast(
        f"array<{cell_type}>"
    )
    melted = sheet.select(*id_cols, posexplode(cells).alias("column_no", "cell"))
    return melted.withColumn(
        "sheet_column", literal_array(value_cols)[col("column_no")]
    )


def merge_header_row(
    sheet: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    parse: Callable[[Column, Column], Column],
) -> DataFrame:
    """Melt a sheet whose first data row is a second header row.

    ``parse`` builds a struct from a column's first cell and name. Its fields are added to the column's other cells.
    """
    first_row = melt_sheet(
        sheet.orderBy("row_no").limit(1), ["row_no"], value_cols, "string"
    )
    header = first_row.withColumn("parsed", parse(col("cell"), col("sheet_column")))
    # Safe to broadcast: the header has one row per sheet column.
    header = broadcast(
        header.select("column_no", col("row_no").alias("header_row"), "parsed.*")
    )
    cells = melt_sheet(sheet, ["row_no", *id_cols], value_cols, "string").join(
        header, "column_no"
    )
    return cells.where(col("row_no") != col("header_row")).drop("header_row")


def explode_values(
    df: DataFrame, name: str, values: Iterable, value_type: str = "string"
) -> DataFrame:
    """Repeat every row for each value in a short list, without a shuffle."""
    return df.withColumn(name, explode(literal_array(values, value_type)))


def nest_groups(df: DataFrame, by: Sequence[str], name: str = "rows") -> DataFrame:
    """Collect each group's non-key columns into a sorted array of structs; the inverse of ``inline``.

    Each group becomes a single value, so use this only for groups of bounded size, such as a country's partners.
    """
    value_cols = [column for column in df.columns if column not in by]
    return df.groupBy(*by).agg(
        sort_array(collect_list(struct(*value_cols))).alias(name)
    )


def with_distributed_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n_partitions: int,
    name: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group as ``name``, without sorting a whole group in one task.

    The rows are range-partitioned. Each partition is numbered independently and offset by the preceding row count.
    """
    partitioned = checkpoint(
        df.repartitionByRange(n_partitions, *by, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    rows_before = F.sum("count").over(Window.partitionBy(*by).orderBy("range")) - col(
        "count"
    )
    offsets = (
        partitioned.groupBy(*by, "range")
        .count()
        .select(*by, "range", rows_before.alias("rows_before"))
    )
    row_number = col("rows_before") + F.row_number().over(
        Window.partitionBy(*by, "range").orderBy(*order_by)
    )
    return partitioned.join(offsets, [*by, "range"]).select(
        *df.columns, row_number.alias(name)
    )


def assign_batches(
    df: DataFrame, order_by: str, batch_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based ``batch_no`` that splits each group into batches of ``batch_size`` rows."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(order_by))
    return df.withColumn("batch_no", floor((row_number - 1) / batch_size).cast("int"))


def batch_keys(
    df: DataFrame,
    column_map: dict[str, str],
    order_by: str,
    batch_size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per batch. ``column_map`` maps each output column to the input column it joins with commas."""
    aggs = (
        concat_ordered(col(column).cast("string"), ",", order_by).alias(name)
        for name, column in column_map.items()
    )
    return (
        assign_batches(df, order_by, batch_size, by).groupBy(*by, "batch_no").agg(*aggs)
    )


def bucketed_cross_join(
    left: DataFrame, right: DataFrame, right_key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Cross join ``left`` and ``right`` within each group, for outputs that require the full Cartesian product.

    Right rows are hashed into buckets and the bucket is added to the join key, spreading each group across tasks.
    """
    bucketed = right.withColumn(
        "tile", pmod(F.hash(right_key), lit(CROSS_JOIN_BUCKETS))
    )
    return (
        explode_values(left, "tile", range(CROSS_JOIN_BUCKETS), "int")
        .join(bucketed, [*within, "tile"])
        .drop("tile")
    )


def build_ordered_pairs(
    locations: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Build all ordered pairs of distinct locations, suffixing non-grouping columns with ``_from`` and ``_to``.

    Use this only for covariates defined per country pair, where the output needs every pair.
    """
    location_cols = [column for column in locations.columns if column not in within]
    origins, destinations = (
        locations.withColumnsRenamed({c: f"{c}_{suffix}" for c in location_cols})
        for suffix in ("from", "to")
    )
    pairs = bucketed_cross_join(origins, destinations, f"{key}_to", within)
    return pairs.where(col(f"{key}_from") != col(f"{key}_to"))
