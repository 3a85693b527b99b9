"""Poisson pseudo-maximum-likelihood (PPML) regression for many groups and model specifications in one job."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowgravity.functions.literals import literal_array
from flowgravity.functions.names import quoted
from flowgravity.kernels import batches, poisson
from flowgravity.operators.newton import (
    ROWS_PER_TASK,
    fit_distributed,
    route_by_size,
    extend_schema,
)
from flowgravity.runtime import checkpoint

INTERCEPT = "intercept"

# Arrays and matrices are ordered by ``terms``. ``inverse_root`` is the lower-triangular L where L @ L.T is the
# inverse information matrix; leverages computed from it lose half as many digits as those from the covariance.
_FIT_SCHEMA = """model string, terms array<string>, status string, fittable boolean, n_obs bigint, n_terms int,
    deviance double, null_deviance double, dispersion double, n_rounds int, converged boolean,
    estimates array<double>, std_errors array<double>,
    covariance array<array<double>>, inverse_root array<array<double>>"""

_SCORE_SCHEMA = "fitted_log double, leverage double, deviance double, dispersion double, n_obs bigint, n_terms int"

Models = Mapping[str, Sequence[str]]


def _is_usable(df: DataFrame, regressors: Sequence[str]) -> Column:
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    conditions = (
        (
            f"abs({quoted(name)}) < double('inf')"
            if name in float_cols
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in ("value", *regressors)
    )
    return expr(" AND ".join(["value >= 0", *conditions]))


def filter_usable_rows(df: DataFrame, regressors: Sequence[str]) -> DataFrame:
    """Keep the rows with a finite, non-negative value and finite regressors."""
    return df.where(_is_usable(df, regressors))


def _distinct_regressors(models: Models) -> list[str]:
    return list(
        dict.fromkeys(name for regressors in models.values() for name in regressors)
    )


def fit_ppml(
    df: DataFrame,
    by: Sequence[str],
    models: Models,
    group_bound: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit E[value] = exp(intercept + regressors x estimates), returning one row per group and model.

    Standard errors are quasi-Poisson. A term collinear with earlier terms gets a null estimate. A group that
    cannot be fitted reports the reason in ``status`` without failing the others. ``by`` columns must not be null.
    """
    return route_by_size(
        df.select(*by, "value", *_distinct_regressors(models)),
        by,
        lambda rows: _fit_small_groups(rows, by, dict(models)),
        lambda rows: reduce(
            DataFrame.unionByName,
            (_fit_large_groups(rows, by, *model) for model in models.items()),
        ),
        group_bound,
        rows_per_task,
    )


def fit_with_slices(
    df: DataFrame,
    by: Sequence[str],
    models: Models,
    slice_by: str,
    slice_models: Models,
) -> DataFrame:
    """Fit ``models`` per group and ``slice_models`` per slice of each group in one shuffle, with ``fit_ppml`` output.

    Every group must fit in a single task. Group-level fits have a null ``slice_by``, and input rows with a null
    ``slice_by`` are used only in those fits.
    """
    rows = df.select(
        slice_by, *by, "value", *_distinct_regressors({**models, **slice_models})
    )
    schema = extend_schema(rows, [slice_by, *by], _FIT_SCHEMA)
    group_fitter = _make_fitter(dict(models), schema)
    slice_fitter = _make_fitter(dict(slice_models), schema)

    def fit_group(key: tuple, table: pa.Table) -> pa.Table:
        fits = [group_fitter((pa.scalar(None), *key), table)]
        labels = table[slice_by]
        for label in labels.unique().drop_null():
            fits.append(
                slice_fitter((label, *key), table.filter(pc.equal(labels, label)))
            )
        return pa.concat_tables(fits).combine_chunks()

    return rows.groupBy(*by).applyInArrow(fit_group, schema)


def score_ppml(
    df: DataFrame, fits: DataFrame, key: Sequence[str], regressors: Sequence[str]
) -> DataFrame:
    """Score the usable rows, replacing their regressors with ``fitted_log`` and ``leverage``.

    ``fits`` has one row per ``key``, and each key's rows must fit in a single task; for a large group, replicate
    its fit for each slice. Rows whose fit has no estimates are dropped. Leverage is a quadratic form in all the
    terms, so it is computed in NumPy: the equivalent column expression is too large for the JVM to compile.
    """
    schema, score_table = _make_scorer(df, regressors)

    def score_slice(table: pa.Table, fit: pa.Table) -> pa.Table:
        return score_table(table, fit.to_pylist()[0] if len(fit) else {})

    slices = filter_usable_rows(df, regressors).groupBy(*key)
    return slices.cogroup(fits.drop("covariance").groupBy(*key)).applyInArrow(
        score_slice, schema
    )


def fit_and_score(
    df: DataFrame,
    by: Sequence[str],
    regressors: Sequence[str],
    slice_key: Sequence[str],
    group_bound: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Combine ``fit_ppml`` and ``score_ppml``. Each small group is fitted and scored in the same task."""
    schema, score_table = _make_scorer(df, regressors)

    def fit_and_score_group(table: pa.Table) -> pa.Table:
        return score_table(
            table,
            poisson.fit(batches.design(table, regressors), table["value"].to_numpy()),
        )

    def score_large_groups(rows: DataFrame) -> DataFrame:
        fits = (
            rows.select(*slice_key)
            .distinct()
            .join(_fit_large_groups(rows, by, "", regressors), list(by))
        )
        return score_ppml(rows.drop("part_no"), checkpoint(fits), slice_key, regressors)

    def score_small_groups(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by).applyInArrow(fit_and_score_group, schema)

    return route_by_size(
        filter_usable_rows(df, regressors),
        by,
        score_small_groups,
        score_large_groups,
        group_bound,
        rows_per_task,
    )


def _make_scorer(
    df: DataFrame, regressors: Sequence[str]
) -> tuple[StructType, Callable[[pa.Table, Mapping], pa.Table]]:
    passthrough_cols = [column for column in df.columns if column not in regressors]
    schema = extend_schema(df, passthrough_cols, _SCORE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def score_table(table: pa.Table, fit: Mapping) -> pa.Table:
        if fit.get("estimates") is None:
            return arrow_schema.empty_table()
        scores = poisson.score(batches.design(table, regressors), fit)
        return batches.extended(table.select(passthrough_cols), scores, arrow_schema)

    return schema, score_table


def _make_fitter(
    models: Models, schema: StructType
) -> Callable[[tuple, pa.Table], pa.Table]:
    arrow_schema = to_arrow_schema(schema)

    def fit_group(key: tuple, table: pa.Table) -> pa.Table:
        fits, (response,) = [], batches.to_matrix(table, ["value"]).T
        for model_name, regressors in models.items():
            valid_rows = poisson.filter_valid_rows(
                batches.design(table, regressors), response
            )
            fits.append(
                {
                    "model": model_name,
                    "terms": [INTERCEPT, *regressors],
                    **poisson.fit(*valid_rows),
                }
            )
        return batches.build_table_from_rows(key, fits, arrow_schema)

    return fit_group


def _fit_small_groups(df: DataFrame, by: Sequence[str], models: Models) -> DataFrame:
    schema = extend_schema(df, by, _FIT_SCHEMA)
    return df.groupBy(*by).applyInArrow(_make_fitter(models, schema), schema)


def _fit_large_groups(
    df: DataFrame, by: Sequence[str], model_name: str, regressors: Sequence[str]
) -> DataFrame:
    def build_partition(table: pa.Table) -> poisson.PoissonPartition:
        return poisson.filter_valid_rows(
            batches.design(table, regressors), batches.to_matrix(table, ["value"])[:, 0]
        )

    schema = extend_schema(df, by, _FIT_SCHEMA)
    fits = fit_distributed(
        df, by, "part_no", build_partition, poisson.begin, poisson.describe, schema
    )
    return fits.withColumns(
        {"model": lit(model_name), "terms": literal_array([INTERCEPT, *regressors])}
    )
