"""Build the gravity panel and its model frame, and fit gravity specifications to it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    log,
    raise_error,
    sequence,
    try_divide,
    when,
)

from flowgravity.functions.numeric import finite_or_null, sum_where
from flowgravity.operators.newton import ROWS_PER_TASK
from flowgravity.operators.panel import Panel, build_dominant_cells, build_dense_cells
from flowgravity.operators.ppml import (
    fit_and_score,
    fit_ppml,
    fit_with_slices,
    score_ppml,
)
from flowgravity.operators.reshape import explode_values, nest_groups
from flowgravity.runtime import MAX_BROADCAST_ROWS, broadcast_if_small, checkpoint
from flowgravity.settings import AGREEMENTS, FLOW_KEY, LOOKUP_ORDER, NETWORK_KEY, YEARS

PANEL_MEASURES = (
    "value",
    *AGREEMENTS,
    "gdp_from",
    "gdp_to",
    "distance_km",
    "spread_from",
    "spread_to",
    "ei",
)

_SIZE_TERMS = ("dist_log", "gdp_from", "gdp_to")
_EXPORTER_TERMS = ("ei", "spread_from")
# Trade agreements included as regressors.
AGREEMENT_TERMS = ("gcc", "mercosur", "efta", "comesa", "afta", "nafta")


@dataclass(frozen=True)
class Specification:
    """A gravity model specification, fitted per product either by year or pooled over all years."""

    name: str
    regressors: tuple[str, ...]
    pooled: bool = False

    @property
    def by(self) -> list[str]:
        return ["product"] if self.pooled else NETWORK_KEY

    def group_bound(self, pairs: int) -> int:
        """Return the maximum row count of one fit, given at most ``pairs`` rows per year and product."""
        return pairs * len(YEARS) if self.pooled else pairs

    def fits_in(self, fits: DataFrame) -> DataFrame:
        """Filter a fit table to this specification."""
        model_fits = fits.where(col("model") == self.name)
        return model_fits.drop("year") if self.pooled else model_fits


IMPORTANCE_YEARLY = Specification(
    "gravity_importance_yearly", (*_SIZE_TERMS, *_EXPORTER_TERMS)
)
IMPORTANCE_POOLED = Specification(
    "gravity_importance_pooled", IMPORTANCE_YEARLY.regressors, pooled=True
)
AGREEMENTS_YEARLY = Specification(
    "gravity_agreements_yearly", (*_SIZE_TERMS, *AGREEMENT_TERMS)
)
FULL_YEARLY = Specification(
    "gravity_full_yearly", (*_SIZE_TERMS, *AGREEMENT_TERMS, *_EXPORTER_TERMS)
)
FULL_POOLED = Specification("gravity_full_pooled", FULL_YEARLY.regressors, pooled=True)
SPECIFICATIONS = (
    IMPORTANCE_YEARLY,
    IMPORTANCE_POOLED,
    AGREEMENTS_YEARLY,
    FULL_YEARLY,
    FULL_POOLED,
)


def _key_by_node_ids(
    covariate: DataFrame, panel: Panel, **node_columns: str
) -> DataFrame:
    """A covariate for the panel's countries, broadcast if it is small. Short axes prove that without counting."""
    is_yearly = "year" in covariate.columns
    keyed = panel.numbered(
        covariate.where(col("year").isin(*panel.years)) if is_yearly else covariate,
        **node_columns,
    )
    max_rows = panel.side ** len(node_columns) * (len(panel.years) if is_yearly else 1)
    return (
        broadcast(keyed)
        if max_rows <= MAX_BROADCAST_ROWS
        else broadcast_if_small(checkpoint(keyed))
    )


def _all_broadcastable(panel: Panel, *covariates: DataFrame | None) -> bool:
    """Return whether ``_key_by_node_ids`` is guaranteed to broadcast every supplied covariate."""
    if panel.side**2 * len(panel.years) <= MAX_BROADCAST_ROWS:
        return True
    return all(
        covariate is None or covariate.count() <= MAX_BROADCAST_ROWS
        for covariate in covariates
    )


def _join_country_covariate(
    rows: DataFrame, panel: Panel, covariate: DataFrame, value_column: str
) -> DataFrame:
    keyed = _key_by_node_ids(
        covariate.select("year", "geo", value_column), panel, node="geo"
    )
    for node_column, suffix in (("origin", "from"), ("destination", "to")):
        rows = rows.join(
            keyed.toDF("year", node_column, f"{value_column}_{suffix}"),
            ["year", node_column],
            "left",
        )
    return rows


def _join_pair_covariate(
    rows: DataFrame, panel: Panel, covariate: DataFrame
) -> DataFrame:
    keyed = _key_by_node_ids(covariate, panel, origin="geo_from", destination="geo_to")
    return rows.join(
        keyed,
        [key for key in ("year", "origin", "destination") if key in keyed.columns],
        "left",
    )


def _join_importance_scores(
    rows: DataFrame, panel: Panel, importance: DataFrame
) -> DataFrame:
    """Join the scores as one array per network. The join key matches the rows' partitioning, so they avoid a shuffle."""
    keyed = panel.numbered(
        importance.select(*NETWORK_KEY, "geo_omit", "ei"), node="geo_omit"
    )
    aligned = when(
        col("nodes.node") == sequence(lit(0), lit(panel.side - 1)), col("nodes.ei")
    )
    scores = aligned.otherwise(
        raise_error("the importance scores are not for the panel's countries")
    )
    nested = nest_groups(keyed, NETWORK_KEY, "nodes").select(
        *NETWORK_KEY, scores.alias("scores")
    )
    return rows.join(nested, NETWORK_KEY, "left")


def gravity_panel(
    panel: Panel,
    agreements: DataFrame | None = None,
    gdp: DataFrame | None = None,
    distances: DataFrame | None = None,
    spreads: DataFrame | None = None,
    importance: DataFrame | None = None,
    directed: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Join the supplied covariates to each pair's dominant flow, or to both directions if ``directed``.

    Missing numeric covariates are null and missing agreement flags are false. ``importance`` must cover every country
    in the panel. With ``in_order``, the result is range-partitioned and sorted in lookup order.
    """
    # Pairs generated in sorted order keep that order only if every covariate is joined by broadcast.
    preserves_order = (
        in_order
        and not directed
        and _all_broadcastable(panel, agreements, gdp, distances, spreads)
    )
    if preserves_order:
        networks = (
            panel.networks
            if importance is None
            else _join_importance_scores(panel.networks, panel, importance)
        )
        rows = build_dominant_cells(replace(panel, networks=networks), in_order=True)
    else:
        rows = (
            build_dense_cells(panel).where("origin != destination")
            if directed
            else build_dominant_cells(panel)
        )
        rows = (
            rows
            if importance is None
            else _join_importance_scores(rows, panel, importance)
        )
    if importance is not None:
        rows = rows.withColumn("ei", get("scores", "origin"))
    if agreements is not None:
        rows = _join_pair_covariate(rows, panel, agreements).fillna(
            False, list(AGREEMENTS)
        )
    if gdp is not None:
        rows = _join_country_covariate(rows, panel, gdp, "gdp")
    if distances is not None:
        rows = _join_pair_covariate(rows, panel, distances)
    if spreads is not None:
        rows = _join_country_covariate(rows, panel, spreads, "spread")
    rows = panel.coded(rows).select(
        *FLOW_KEY, *(column for column in PANEL_MEASURES if column in rows.columns)
    )
    return rows.orderBy(*LOOKUP_ORDER) if in_order and not preserves_order else rows


def build_model_frame(panel: DataFrame) -> DataFrame:
    """Log-transform distance and GDP and cast flags to 0 or 1. Zero flows are kept and negative flows are dropped."""
    features = {
        **{
            column: log(finite_or_null(col(column)))
            for column in ("gdp_from", "gdp_to")
        },
        **{flag: col(flag).cast("int") for flag in AGREEMENTS},
        **{
            column: finite_or_null(col(column))
            for column in ("ei", "spread_from", "spread_to")
        },
    }
    return panel.where((col("value") >= 0) & (col("distance_km") > 0)).select(
        *FLOW_KEY,
        "value",
        log("distance_km").alias("dist_log"),
        *(
            expr.alias(column)
            for column, expr in features.items()
            if column in panel.columns
        ),
    )


def _max_network_rows(df: DataFrame) -> int:
    return df.groupBy(*NETWORK_KEY).count().agg(F.max("count")).first()[0] or 0


def _select_model_columns(df: DataFrame, model: Specification) -> DataFrame:
    return df.select(*FLOW_KEY, "value", *model.regressors)


def fit_specifications(
    df: DataFrame,
    models: Sequence[Specification],
    pairs: int | None = None,
    networks: DataFrame | None = None,
) -> DataFrame:
    """Fit several specifications and return their fit table. Those with the same grouping share one pass over the data.

    Yearly and pooled specifications also share a pass if all years of a product fit in one task.
    ``pairs`` is an upper bound on the rows per year and product; if omitted, the rows are counted. Pooled fits have
    a null ``year`` when returned alongside yearly ones. ``networks``, if given, must be a materialized table of
    distinct network keys, and restricts the yearly fits to those networks.
    """
    pairs, fits = _max_network_rows(df) if pairs is None else pairs, []
    yearly, pooled = (
        {m.name: m.regressors for m in models if m.pooled == is_pooled}
        for is_pooled in (False, True)
    )
    max_group_rows = max(model.group_bound(pairs) for model in models)
    if networks is not None:
        flagged = df.join(
            broadcast_if_small(networks).withColumn("listed", lit(True)),
            NETWORK_KEY,
            "left",
        )
        df = flagged.withColumn("year", when(col("listed"), col("year")))
    if yearly and pooled and max_group_rows <= ROWS_PER_TASK:
        return fit_with_slices(df, ["product"], pooled, "year", yearly)
    if yearly:
        fits.append(
            fit_ppml(
                df if networks is None else df.where("listed"),
                NETWORK_KEY,
                yearly,
                pairs,
            )
        )
    if pooled:
        fits.append(fit_ppml(df, ["product"], pooled, max_group_rows))
    return (
        fits[0]
        if len(fits) == 1
        else fits[0].unionByName(fits[1], allowMissingColumns=True)
    )


def fit_and_score_specification(
    df: DataFrame, model: Specification, pairs: int | None = None
) -> DataFrame:
    """Fit a specification and return the rows it used, with their fitted values and leverages."""
    max_group_rows = model.group_bound(
        _max_network_rows(df) if pairs is None else pairs
    )
    return fit_and_score(
        _select_model_columns(df, model),
        model.by,
        model.regressors,
        NETWORK_KEY,
        max_group_rows,
    )


def score_specification(
    df: DataFrame, fits: DataFrame, model: Specification
) -> DataFrame:
    """Score each network independently from stored fits, giving the same output as ``fit_and_score_specification``."""
    model_fits = model.fits_in(fits)
    network_fits = (
        explode_values(model_fits, "year", YEARS, "int") if model.pooled else model_fits
    )
    return score_ppml(
        _select_model_columns(df, model), network_fits, NETWORK_KEY, model.regressors
    )


def count_covariate_gaps(panel: DataFrame) -> DataFrame:
    """Count the excluded pairs by reason and compute the usable share of trade value, per year and product."""
    value = col("value")
    conditions = {
        "n_negative": value >= 0,
        "n_no_distance": col("distance_km") > 0,
        "n_no_gdp": (finite_or_null(col("gdp_from")) > 0)
        & (finite_or_null(col("gdp_to")) > 0),
        "n_no_spread": finite_or_null(col("spread_from")).isNotNull(),
    }
    checks = {
        name: coalesce(condition, lit(False)) for name, condition in conditions.items()
    }
    is_usable = least(*checks.values())
    return panel.groupBy(*NETWORK_KEY).agg(
        count("*").alias("n_pairs"),
        *(count_if(~condition).alias(name) for name, condition in checks.items()),
        count_if(is_usable).alias("n_usable"),
        try_divide(sum_where(is_usable, value), sum_where(value > 0, value)).alias(
            "usable_value_share"
        ),
    )
