"""Fit one model per group with Newton's method, for groups of any size.

A group known to be small is fitted in a single task. A larger group is never collected in one place: it is split into
partitions, each of which sends one row of partial sums to the solver per iteration. Both paths use the same kernels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowgravity.kernels import batches
from flowgravity.kernels.ascent import (
    NewtonOptimizer,
    ModelPartition,
    advance_from_parts,
)
from flowgravity.runtime import broadcast_if_small, cached, checkpoint

# With a dozen regressors and their working copies, this many rows use about 300 MB per task.
ROWS_PER_TASK = 500_000

_STATE_SCHEMA = """totals array<double>, basis array<array<double>>, point array<double>, trial array<double>,
    reach array<double>, stride double, root array<array<double>>, deviance double, pearson double,
    max_iterations int, iterations int, halvings int, steady_rounds int, aimed boolean, finished boolean"""


def extend_schema(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> StructType:
    """Build a nullable schema from the given ``columns`` of ``df``, followed by the fields in ``extra_ddl``."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(extra_ddl)]
    ).toNullable()


def map_groups(
    groups: DataFrame, row_fn: Callable[[dict], dict], schema: StructType
) -> DataFrame:
    """Apply a solver step to a DataFrame with one row per group."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            yield from batches.build_table_from_rows(
                (), [row_fn(row) for row in batch.to_pylist()], arrow_schema
            ).to_batches()

    return groups.mapInArrow(map_batches, schema)


def route_by_size(
    df: DataFrame,
    by: Sequence[str],
    fit_small_groups: Callable[[DataFrame], DataFrame],
    fit_large_groups: Callable[[DataFrame], DataFrame],
    max_group_rows: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Route each group to a single-task or distributed fit. Counting is skipped if ``max_group_rows`` fits in a task.

    Rows passed to ``fit_large_groups`` have a ``part_no`` salt that splits each group into task-sized partitions.
    """
    if max_group_rows is not None and max_group_rows <= rows_per_task:
        return fit_small_groups(df)
    large_groups = checkpoint(
        df.groupBy(*by).count().where(col("count") > rows_per_task)
    )
    if large_groups.isEmpty():
        return fit_small_groups(df)
    large_groups = broadcast_if_small(large_groups)
    small_fits = fit_small_groups(df.join(large_groups, list(by), "left_anti"))
    salt = pmod(
        xxhash64(monotonically_increasing_id()), ceil(col("count") / rows_per_task)
    )
    salted = df.join(large_groups, list(by)).select(*df.columns, salt.alias("part_no"))
    return small_fits.unionByName(fit_large_groups(checkpoint(salted)))


def fit_distributed(
    df: DataFrame,
    by: Sequence[str],
    partition_column: str,
    build_partition: Callable[[pa.Table], ModelPartition],
    init_optimizer: Callable[[np.ndarray], tuple[np.ndarray, NewtonOptimizer]],
    summarize: Callable[[np.ndarray, NewtonOptimizer], dict],
    schema: StructType,
) -> DataFrame:
    """Fit each group from its partitions and return its ``summarize`` output. Finished groups skip later iterations.

    The input is shuffled once. State is checkpointed after every iteration, so executor loss repeats only one.
    """
    by, partition_key = list(by), [*by, partition_column]
    vector_schema = extend_schema(df, partition_key, "vector array<double>")
    arrow_schema = to_arrow_schema(vector_schema)

    def compute_profile(key: tuple, table: pa.Table) -> pa.Table:
        return batches.build_table_from_rows(
            key, [{"vector": build_partition(table).profile()}], arrow_schema
        )

    def compute_moments(key: tuple, table: pa.Table, state: pa.Table) -> pa.Table:
        with np.errstate(all="ignore"):
            moments = build_partition(table).moments(
                NewtonOptimizer.from_row(state.to_pylist()[0])
            )
        return batches.build_table_from_rows(
            key, [{"vector": moments.pack()}], arrow_schema
        )

    def init_state(row: dict) -> dict:
        totals, optimizer = init_optimizer(np.array(row["parts"], dtype=float))
        return row | vars(optimizer) | {"totals": totals}

    def collect_vectors(vectors: DataFrame) -> DataFrame:
        sorted_vectors = sort_array(collect_list(struct(partition_column, "vector")))[
            "vector"
        ]
        return vectors.groupBy(*by).agg(sorted_vectors.alias("parts"))

    with cached(df.repartition(*partition_key)) as partitioned:
        profiles = checkpoint(
            partitioned.groupBy(*partition_key).applyInArrow(
                compute_profile, vector_schema
            )
        )
        states = checkpoint(
            map_groups(
                collect_vectors(profiles),
                init_state,
                extend_schema(df, by, _STATE_SCHEMA),
            )
        )
        while not (active_states := states.where(~col("finished"))).isEmpty():
            active_partitions = partitioned.join(
                broadcast_if_small(active_states.select(*by)), by, "left_semi"
            ).groupBy(*partition_key)
            partial_sums = active_partitions.cogroup(
                profiles.select(*partition_key)
                .join(active_states, by)
                .groupBy(*partition_key)
            ).applyInArrow(compute_moments, vector_schema)
            updated_states = map_groups(
                active_states.join(collect_vectors(partial_sums), by),
                advance_from_parts,
                states.schema,
            )
            states = checkpoint(states.where("finished").unionByName(updated_states))
    return map_groups(
        states,
        lambda row: row
        | summarize(np.array(row["totals"]), NewtonOptimizer.from_row(row)),
        schema,
    )
