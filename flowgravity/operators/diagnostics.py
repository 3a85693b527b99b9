"""Diagnostics for fitted gravity models: coefficients, predictions, residuals and response curves."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from flowgravity.functions.geography import undirected_pair_key
from flowgravity.functions.numeric import finite_or_null, small_group_median
from flowgravity.functions.statistics import two_sided_p_value, unit_deviance
from flowgravity.functions.text import concat_ordered
from flowgravity.operators.commodities import label_product_numbers, label_products
from flowgravity.operators.gravity import Specification
from flowgravity.operators.ppml import INTERCEPT, filter_usable_rows
from flowgravity.runtime import broadcast_if_small
from flowgravity.settings import AGREEMENTS, FLOW_KEY, NETWORK_KEY

# Above this leverage a row determines its own fitted value, and statistics that divide by 1 - leverage are unstable.
MAX_LEVERAGE = 0.999999
TOP, BOTTOM = "top", "bottom"
POOLED = "pooled"
FIT_KEY = ["model", "product", "fit_period"]


def _pivot_coefficients(fits: DataFrame, model: Specification) -> DataFrame:
    """Pivot each fit's estimates into ``intercept`` and one ``slope_`` column per regressor (0 if it was dropped).

    The rows these are joined to can be skewed by product, so stored fits are counted and broadcast if small.
    """
    slopes = (
        f"coalesce(estimates[{i}], 0D) AS slope_{name}"
        for i, name in enumerate(model.regressors, start=1)
    )
    model_fits = broadcast_if_small(model.fits_in(fits))
    return model_fits.selectExpr(
        "model", *model.by, "estimates", "estimates[0] AS intercept", *slopes
    )


def _linear_predictor(model: Specification) -> Column:
    """Return the log of the fitted mean, or null if the group has no fit."""
    return expr(
        " + ".join(
            ["intercept", *(f"slope_{name} * {name}" for name in model.regressors)]
        )
    )


def _explode_terms(fits: DataFrame) -> DataFrame:
    """Explode to one row per fit and term, including groups that could not be fitted."""
    terms = fits.select("*", posexplode("terms").alias("term_no", "term"))
    return terms.withColumns(
        {
            "estimate": get("estimates", "term_no"),
            "std_error": get("std_errors", "term_no"),
        }
    )


def with_fit_period(fits: DataFrame) -> DataFrame:
    """Add ``fit_period``, the year as a string or ``pooled``, so that the fit key has no nulls."""
    return fits.withColumn(
        "fit_period", coalesce(col("year").cast("string"), lit(POOLED))
    )


def summarize_fits(fits: DataFrame) -> DataFrame:
    """Return one row of sample size and goodness-of-fit statistics per yearly or pooled fit."""
    metrics = (
        "n_obs",
        "n_terms",
        "fittable",
        "deviance",
        "null_deviance",
        "dispersion",
        "n_rounds",
        "converged",
    )
    return with_fit_period(fits).select(*FIT_KEY, *metrics)


def compare_fits(
    old_fits: DataFrame,
    new_fits: DataFrame,
    changed_keys: DataFrame,
    all_affected: bool,
) -> DataFrame:
    """Join each term of ``new_fits`` to its previous estimate.

    A group is ``affected`` if it is new, covers a year and product in ``changed_keys``, or ``all_affected`` is set.
    """
    periods = explode(array(col("year").cast("string"), lit(POOLED))).alias(
        "fit_period"
    )
    changed_groups = changed_keys.select(
        "product", periods, lit(True).alias("touched")
    ).distinct()
    old_terms = _explode_terms(old_fits).select(
        *FIT_KEY, "term", struct("estimate").alias("old")
    )
    terms = (
        _explode_terms(new_fits)
        .join(old_terms, [*FIT_KEY, "term"], "left")
        .join(changed_groups, ["product", "fit_period"], "left")
    )
    affected = (
        lit(all_affected) | col("old").isNull() | col("touched").isNotNull()
    ).alias("affected")
    output_cols = {
        "old_estimate": "old.estimate",
        "new_estimate": "estimate",
        "new_std_error": "std_error",
    }
    return terms.select(
        *FIT_KEY,
        "term",
        affected,
        *(col(source).alias(name) for name, source in output_cols.items()),
    )


def tidy_coefficients(fits: DataFrame, model: Specification) -> DataFrame:
    """Return one row per group and term, with its estimate, standard error, t statistic and p-value."""
    statistic = try_divide("estimate", "std_error")
    p_value = two_sided_p_value(statistic, col("n_obs") - col("n_terms"))
    output_cols = (
        "estimate",
        "std_error",
        statistic.alias("statistic"),
        p_value.alias("p_value"),
    )
    return _explode_terms(model.fits_in(fits)).select(*model.by, "term", *output_cols)


def pair_clustered_errors(
    df: DataFrame, fits: DataFrame, model: Specification
) -> DataFrame:
    """Return the estimates of stored fits with sandwich standard errors clustered by country pair.

    Quasi-Poisson errors assume independent rows with variance proportional to the mean. Trade data violates both
    assumptions, and ``inflation`` is the factor by which those errors are understated. Scores are summed per pair,
    and then squared per term.
    """
    residual = col("gap")
    joined = filter_usable_rows(df, model.regressors).join(
        _pivot_coefficients(fits, model), model.by
    )
    cluster_scores = (
        joined.withColumn("gap", col("value") - exp(_linear_predictor(model)))
        .groupBy(*model.by, *undirected_pair_key("geo_from", "geo_to"))
        .agg(
            array(
                F.sum(residual),
                *(F.sum(residual * col(name)) for name in model.regressors),
            ).alias("score")
        )
    )
    terms = _explode_terms(model.fits_in(fits)).where(col("estimate").isNotNull())
    covariance_row = get("covariance", "term_no").alias("row")
    terms = broadcast_if_small(
        terms.select(
            *model.by, "term", "estimate", "std_error", "dispersion", covariance_row
        )
    )
    dot_product = aggregate(
        zip_with("row", "score", lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
    influence = try_divide(dot_product, "dispersion")
    n_clusters = count("*")
    clustered_error = sqrt(
        try_divide(F.sum(F.pow(influence, 2)) * n_clusters, n_clusters - 1)
    )
    errors = (
        cluster_scores.join(terms, model.by)
        .groupBy(*model.by, "term", "estimate", "std_error")
        .agg(n_clusters.alias("n_pairs"), clustered_error.alias("clustered_error"))
    )
    p_value = two_sided_p_value(
        try_divide("estimate", "clustered_error"), col("n_pairs") - 1
    )
    return errors.withColumns(
        {"inflation": try_divide("clustered_error", "std_error"), "p_value": p_value}
    )


def get_yearly_coefficients(fits: DataFrame, product: str) -> DataFrame:
    """Return the estimates of one product's yearly fits, by model, term and year."""
    return _explode_terms(fits.where(col("product") == product)).select(
        "model", "term", "year", "estimate"
    )


def compare_coefficients(
    coefficients: DataFrame, labels: DataFrame, level: float = 0.95
) -> DataFrame:
    """Return the slopes of pooled fits with product labels and normal-approximation confidence intervals."""
    estimate = col("estimate")
    margin = round(NormalDist().inv_cdf((1 + level) / 2), 6) * col("std_error")
    slopes = label_product_numbers(
        coefficients.where((col("term") != INTERCEPT) & estimate.isNotNull()), labels
    )
    bounds = (
        (estimate - margin).alias("conf_low"),
        (estimate + margin).alias("conf_high"),
    )
    return slopes.select("product", "term", "product_no", "label", "estimate", *bounds)


def predict(df: DataFrame, fits: DataFrame, model: Specification) -> DataFrame:
    """Return the fitted mean of each usable row as ``predicted``, or null if its group has no fit."""
    joined = filter_usable_rows(df, model.regressors).join(
        _pivot_coefficients(fits, model), model.by, "left"
    )
    return joined.select(
        *FLOW_KEY, "value", exp(_linear_predictor(model)).alias("predicted")
    )


def compute_forecast_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the predicted-to-actual ratio, relative absolute error and deviance explained per year and product.

    The baseline for ``deviance_explained`` is a null model that predicts that year's mean flow for every pair.
    """
    value = col("value")
    predicted = col("predicted")
    actual_total = F.sum("value")
    null_deviance = 2 * (F.sum(value * F.log(value)) - actual_total * F.log(avg(value)))
    unexplained = try_divide(
        F.sum(unit_deviance(value, predicted)),
        when(F.max(value) > F.min(value), null_deviance),
    )
    return (
        predictions.where(predicted.isNotNull())
        .groupBy(*NETWORK_KEY)
        .agg(
            count("*").alias("n_pairs"),
            try_divide(F.sum(predicted), actual_total).alias("total_ratio"),
            try_divide(F.sum(F.abs(predicted - value)), actual_total).alias(
                "relative_error"
            ),
            (1 - unexplained).alias("deviance_explained"),
        )
    )


def augment_residuals(scored: DataFrame) -> DataFrame:
    """Compute deviance residuals and the derived influence measures for the scored rows of a fit."""
    value, mean = col("value"), col("mean")
    df = scored.withColumn("mean", exp("fitted_log"))
    df = df.withColumn("misfit", greatest(unit_deviance(value, mean), lit(0.0)))

    leverage, row_deviance, dispersion, rank = map(
        col, ("leverage", "misfit", "dispersion", "n_terms")
    )
    one_minus_leverage = when(leverage <= MAX_LEVERAGE, 1 - leverage)
    resid = signum(value - mean) * sqrt(row_deviance)
    leave_one_out_var = try_divide(
        col("deviance") - row_deviance / one_minus_leverage, col("n_obs") - rank - 1
    )
    cooks_d = try_divide(
        F.pow(value - mean, 2) * leverage,
        mean * dispersion * rank * one_minus_leverage * one_minus_leverage,
    )
    return df.select(
        *FLOW_KEY,
        "value",
        "fitted_log",
        resid.alias("resid"),
        "leverage",
        try_divide(resid, sqrt(dispersion * one_minus_leverage)).alias("std_resid"),
        finite_or_null(sqrt(leave_one_out_var)).alias("sigma"),
        cooks_d.alias("cooks_d"),
    )


def select_extreme_residuals(residuals: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` highest and ``n`` lowest standardised residuals per product, including ties.

    Both sides are ranked in one window, and Spark applies the top-``n`` limit within each task before the shuffle.
    """
    stacked = residuals.selectExpr(
        *FLOW_KEY,
        "std_resid",
        f"stack(2, '{TOP}', -std_resid, '{BOTTOM}', std_resid) AS (side, rank_by)",
    )
    rank = F.rank().over(Window.partitionBy("product", "side").orderBy("rank_by"))
    ranked = (
        stacked.where(col("rank_by").isNotNull())
        .withColumn("place", rank)
        .where(col("place") <= n)
    )
    return ranked.select(
        "product", "side", "year", "geo_from", "geo_to", "place", "std_resid"
    )


def format_residual_pairs(extremes: DataFrame, labels: DataFrame) -> DataFrame:
    """Format each product's top and bottom pairs as comma-separated strings in rank order, and add its label."""

    def concat_pairs(side: str) -> Column:
        pair = when(col("side") == side, concat("geo_from", lit("-"), "geo_to"))
        return concat_ordered(pair, ", ", "place", "year", "geo_from", "geo_to").alias(
            f"{side}_pairs"
        )

    pair_lists = extremes.groupBy("product").agg(
        concat_pairs(TOP), concat_pairs(BOTTOM)
    )
    return label_products(pair_lists, labels).select(
        "product", "label", "top_pairs", "bottom_pairs"
    )


def compare_actual_to_expected(scored: DataFrame) -> DataFrame:
    """Compare actual and expected trade per product and directed pair, summed over all years."""
    actual = F.sum("value")
    expected = F.sum(exp("fitted_log"))
    return scored.groupBy("product", "geo_from", "geo_to").agg(
        count("*").alias("n_years"),
        actual.alias("actual"),
        expected.alias("expected"),
        try_divide(actual, expected).alias("ratio"),
    )


def profile_regressors(df: DataFrame, model: Specification) -> DataFrame:
    """Compute each regressor's range and typical value per group, over the rows used in the fit.

    The typical value is the exact median for numeric regressors and the mode for flags. The exact median collects
    all of a group's values, one per country pair and year.
    """

    def build_profile(position: int, name: str) -> Column:
        is_flag = name in AGREEMENTS
        term = col(name).cast("double")
        typical = (
            (avg(term) > 0.5).cast("double") if is_flag else small_group_median(term)
        )
        metadata = (
            lit(name).alias("term"),
            lit(position).alias("place"),
            lit(is_flag).alias("is_flag"),
        )
        return struct(
            *metadata,
            F.min(term).alias("low"),
            F.max(term).alias("high"),
            typical.alias("typical"),
        )

    profiles = array(
        *(
            build_profile(position, name)
            for position, name in enumerate(model.regressors, start=1)
        )
    )
    return (
        filter_usable_rows(df, model.regressors)
        .groupBy(*model.by)
        .agg(profiles.alias("profiles"))
    )


def sweep_regressors(
    profiles: DataFrame,
    fits: DataFrame,
    model: Specification,
    n_points: int = 50,
    log: bool = False,
) -> DataFrame:
    """Compute response curves by varying each regressor over its range, holding the others at their typical values."""
    typical_values = {
        name: expr(f"profiles[{position}].typical")
        for position, name in enumerate(model.regressors)
    }
    groups = profiles.join(_pivot_coefficients(fits, model), model.by).withColumns(
        typical_values
    )
    terms = groups.select(
        "model",
        *model.by,
        "estimates",
        _linear_predictor(model).alias("rest"),
        "profiles",
    )
    terms = terms.select("*", inline("profiles")).withColumns(
        {
            "slope": get("estimates", "place"),
            "points": when(col("is_flag"), 2).otherwise(n_points),
        }
    )
    term_value = col("low") + (col("high") - col("low")) * (col("point_no") - 1) / (
        col("points") - 1
    )
    log_mean = col("rest") + col("slope") * (term_value - col("typical"))
    output_cols = (
        term_value.alias("term_value"),
        (log_mean if log else exp(log_mean)).alias("prediction"),
    )
    grid = terms.where(col("slope").isNotNull()).withColumn(
        "point_no", explode(sequence(lit(1), "points"))
    )
    return grid.select("model", *model.by, "term", "point_no", *output_cols)
