"""Conversions between Arrow and NumPy within a task. Arrow nulls map to NaN and vice versa."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa


def to_matrix(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Convert the named columns to a matrix of doubles."""
    return np.array([table[name].to_numpy() for name in names], dtype=float).T


def design(table: pa.Table, regressors: Sequence[str]) -> np.ndarray:
    """Build a design matrix with an intercept column followed by the regressors."""
    return np.array(
        [np.ones(len(table)), *(table[name].to_numpy() for name in regressors)],
        dtype=float,
    ).T


def _to_arrow_array(values: np.ndarray, data_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, data_type, from_pandas=True)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, _to_arrow_array(values.ravel(), data_type.value_type), data_type
    )


def build_batch_from_columns(
    key: Sequence[pa.Scalar], columns: Mapping[str, np.ndarray], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch from the grouping key followed by the given columns. A matrix becomes a list column."""
    arrays = [
        _to_arrow_array(columns[field.name], field.type)
        for field in list(schema)[len(key) :]
    ]
    return pa.record_batch(
        [*(pa.repeat(key_value, len(arrays[0])) for key_value in key), *arrays],
        schema=schema,
    )


def extended(
    table: pa.Table, columns: Mapping[str, np.ndarray], schema: pa.Schema
) -> pa.Table:
    """Return the table with the given columns appended."""
    new_columns = (
        _to_arrow_array(columns[field.name], field.type)
        for field in list(schema)[table.num_columns :]
    )
    return pa.table([*table.columns, *new_columns], schema=schema)


def _to_python(value):
    return value.tolist() if isinstance(value, np.ndarray | np.generic) else value


def build_table_from_rows(
    key: Sequence[pa.Scalar], rows: Sequence[Mapping], schema: pa.Schema
) -> pa.Table:
    """Build a table from a few rows, each prefixed with the grouping key. Missing fields become null."""
    key_fields = {
        schema.names[index]: key_value.as_py() for index, key_value in enumerate(key)
    }
    records = [
        key_fields | {name: _to_python(value) for name, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_struct_array(
        pa.array(records, pa.struct(schema), from_pandas=True)
    )
