"""Gravity model with exporter-year and importer-year fixed effects."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowgravity.functions.literals import literal_array
from flowgravity.kernels import batches, effects
from flowgravity.operators.newton import ROWS_PER_TASK, fit_distributed, route_by_size
from flowgravity.operators.panel import Panel
from flowgravity.operators.ppml import filter_usable_rows
from flowgravity.settings import FLOW_KEY

_GROUP_KEY = ["product"]
_FIT_SCHEMA = (
    "product string, status string, n_rounds int, n_obs bigint, estimates array<double>"
)


def fit_fixed_effects(
    df: DataFrame,
    panel: Panel,
    terms: Sequence[str],
    max_group_size: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit a Poisson regression on ``terms`` per product. ``df`` must have one row per product, year and directed pair.

    The fixed effects are absorbed, not estimated as dummies. Exporter-years and importer-years without trade are
    dropped, and a term that is collinear with the fixed effects or earlier terms has a null estimate. There is no
    iteration limit; ``status`` is ``converged``, ``no_finite_maximum``, ``no_free_term`` or, if no step improves the
    fit, ``not_converged``.
    """
    schema = StructType.fromDDL(_FIT_SCHEMA)
    columns = ["origin", "destination", "value", *terms]
    arrow_schema = to_arrow_schema(schema)

    def to_matrices(table: pa.Table) -> effects.TradeMatrices:
        return effects.TradeMatrices(batches.to_matrix(table, columns))

    def fit_product(key: tuple, table: pa.Table) -> pa.Table:
        years = table["year"].to_numpy()
        fit = effects.fit(
            [to_matrices(table.filter(years == year)) for year in np.unique(years)]
        )
        return batches.build_table_from_rows(key, [fit], arrow_schema)

    fits = route_by_size(
        panel.numbered(
            filter_usable_rows(df, terms).select(*FLOW_KEY, "value", *terms)
        ),
        _GROUP_KEY,
        lambda small_df: small_df.groupBy(*_GROUP_KEY).applyInArrow(
            fit_product, schema
        ),
        lambda large_df: fit_distributed(
            large_df,
            _GROUP_KEY,
            "year",
            to_matrices,
            effects.begin,
            effects.describe,
            schema,
        ),
        max_group_size,
        rows_per_task,
    )
    return fits.withColumn("terms", literal_array(terms))


def tidy_effects(fits: DataFrame) -> DataFrame:
    """Return one row per product and term, excluding products without observations."""
    exploded = fits.where(col("n_obs") > 0).select(
        "product", "n_obs", inline(arrays_zip("terms", "estimates"))
    )
    return exploded.selectExpr(
        "product", "terms AS term", "estimates AS estimate", "n_obs"
    )
