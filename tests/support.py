"""Test helpers for writing source tables, running SQL statements and comparing DataFrames."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowgravity.jobs import discover_jobs
from flowgravity.sources.schemas import (
    CHUNK_RECORD_FIELDS,
    SHEET_CELL_TYPES,
    SOURCE_SCHEMAS,
)
from flowgravity.sources.tables import Table
from flowgravity.statements import build_query

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_PAYLOAD_TYPE = pa.struct(
    {
        "validation": pa.list_(
            pa.struct(dict.fromkeys(("leaf", "leaf_value"), pa.string()))
        ),
        "records": pa.list_(pa.struct(dict.fromkeys(CHUNK_RECORD_FIELDS, pa.string()))),
    }
)


def append_source_file(
    data_dir: Path | str, name: str, rows: Sequence[Mapping]
) -> None:
    """Append one Parquet file to a source table. Columns missing from a row are written as null."""
    column_types = dict(SOURCE_SCHEMAS[name])
    if name in SHEET_CELL_TYPES:
        column_types |= {
            column: SHEET_CELL_TYPES[name]
            for row in rows
            for column in row
            if column not in column_types
        }
    schema = pa.schema(
        {
            column: _ARROW_TYPES.get(dtype, _PAYLOAD_TYPE)
            for column, dtype in column_types.items()
        }
    )
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f".{file_name}"
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_sources(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, rows in tables.items():
        append_source_file(data_dir, name, rows)
    return str(data_dir)


def read_source_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def interrupt_on_write(table: str, method: str, after: bool = False):
    """Return a context manager that raises ``InterruptedError`` just before or after a write to ``table``."""
    original_write = getattr(Table, method)

    def patched_write(self: Table, *args, **kwargs) -> None:
        is_target = self.path.endswith(f"/{table}")
        if after or not is_target:
            original_write(self, *args, **kwargs)
        if is_target:
            raise InterruptedError(table)

    return mock.patch.object(Table, method, patched_write)


def run_sql_statement(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL statement in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for source in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{source}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(source)
        return connection.sql(build_query(name)).to_arrow_table().to_pandas()


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_plan_nodes(df: DataFrame) -> list[str]:
    """Return the node names in a DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return re.findall(r"^\(\d+\) (\w+)", plan.getvalue(), re.MULTILINE)


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Sum a metric over the plan nodes whose names start with ``node_prefix``. Collect ``df`` first."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def start_jobs(
    spark: SparkSession, names: Iterable[str], *dirs: str
) -> dict[str, Future]:
    """Run jobs concurrently, since a single job leaves most cores idle on small inputs."""
    jobs = discover_jobs()
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=jobs[name]: frame(job(spark, *dirs)))
            for name in names
        }


def assert_frames_equal(
    actual: DataFrame | pd.DataFrame,
    expected: pd.DataFrame,
    atol: float = 1e-9,
    rtol: float = 1e-9,
) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    actual = frame(actual) if isinstance(actual, DataFrame) else actual
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_columns = [
        c
        for c in actual.columns
        if "f" in (actual[c].dtype.kind, expected[c].dtype.kind) or c == "shares"
    ]
    sort_columns = [column for column in actual.columns if column not in float_columns]
    actual_sorted, expected_sorted = (
        pdf.sort_values(sort_columns)
        .reset_index(drop=True)
        .astype(object)
        .where(lambda t: t.notna(), math.nan)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual_sorted,
        expected_sorted,
        check_dtype=False,
        check_exact=False,
        atol=atol,
        rtol=rtol,
    )
