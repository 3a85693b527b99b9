"""Product space kernels over the country-commodity specialisation matrix, computed one tile of commodities at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MARKET_FIELDS = {"year": pa.int32(), "code_length": pa.int32()}
_PAIR_FIELDS = _MARKET_FIELDS | {
    "ubiquity": pa.int32(),
    "geo": pa.string(),
    "partner": pa.string(),
}
OVERLAPS_SCHEMA = pa.schema(_PAIR_FIELDS | {"in_common": pa.int64()})
PROXIMITY_SCHEMA = pa.schema(_PAIR_FIELDS | {"closeness": pa.float64()})
SCORES_SCHEMA = pa.schema(
    _MARKET_FIELDS
    | {"geo": pa.string(), "n_links": pa.int64(), "complexity": pa.float64()}
)
CANDIDATES_SCHEMA = pa.schema(
    _MARKET_FIELDS
    | {
        "geo": pa.string(),
        "cmd_code": pa.string(),
        "density": pa.float64(),
        "rounded": pa.int64(),
    }
)

# Eigenvalues closer than this are treated as repeated, so their eigenvector is not unique.
EIGENVALUE_GAP = 1e-6


def _build_market_table(
    source: pa.Table, schema: pa.Schema, *columns: pa.Array | np.ndarray
) -> pa.Table:
    market_columns = (
        pa.repeat(source[name][0], len(columns[0])) for name in _MARKET_FIELDS
    )
    return pa.table([*market_columns, *columns], schema.names).cast(schema)


def _country_indices(codes: pa.Array, countries: pa.Array) -> np.ndarray:
    return pc.index_in(codes, countries).to_numpy()


def _incidence_matrix(tile: pa.Table, countries: pa.Array) -> np.ndarray:
    """Build a commodity-by-country matrix with 1 where the country specialises in the commodity."""
    specialists = tile["specialists"].combine_chunks()
    matrix = np.zeros((len(tile), len(countries)))
    matrix[
        specialists.value_parent_indices().to_numpy(),
        _country_indices(specialists.flatten(), countries),
    ] = 1
    return matrix


def _pairs_to_matrix(pairs: pa.Table, value_col: str) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted countries and ``value_col`` pivoted into a ``geo``-by-``partner`` matrix."""
    countries = pairs["partner"].unique().sort()
    matrix = np.zeros((len(countries), len(countries)))
    matrix[
        _country_indices(pairs["geo"], countries),
        _country_indices(pairs["partner"], countries),
    ] = pairs[value_col].to_numpy()
    return countries, matrix


def count_overlaps(tile: pa.Table) -> pa.Table:
    """Count the commodities in a tile that each pair of countries shares, omitting pairs that share none."""
    countries = pc.list_flatten(tile["specialists"]).unique()
    incidence = _incidence_matrix(tile, countries)
    counts = incidence.T @ incidence
    rows, cols = np.nonzero(counts)
    ubiquity = pa.repeat(tile["ubiquity"][0], len(rows))
    return _build_market_table(
        tile,
        OVERLAPS_SCHEMA,
        ubiquity,
        countries.take(rows),
        countries.take(cols),
        counts[rows, cols],
    )


def score_countries(steps: pa.Table) -> pa.Table:
    """Compute the complexity of each country in a market. The transition matrix is symmetrised, so its eigenvectors are real."""
    (countries, weights), diversity = (
        _pairs_to_matrix(steps, "weight"),
        _pairs_to_matrix(steps, "n_links")[1].diagonal(),
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        weights / np.sqrt(np.outer(diversity, diversity))
    )
    if len(eigenvalues) < 2 or np.diff(eigenvalues[-3:]).min() <= EIGENVALUE_GAP:
        return _build_market_table(
            steps, SCORES_SCHEMA, countries, diversity, pa.nulls(len(diversity))
        )
    raw_scores = eigenvectors[:, -2] / np.sqrt(diversity)
    scores = (raw_scores - raw_scores.mean()) / raw_scores.std()
    return _build_market_table(
        steps,
        SCORES_SCHEMA,
        countries,
        diversity,
        scores if scores @ diversity >= 0 else -scores,
    )


def weigh_overlaps(overlaps: pa.Table) -> pa.Table:
    """Compute, per ubiquity, one specialist country's contribution to a commodity's proximity to each partner's specialisations."""
    partners = overlaps["partner"].unique().sort()
    ubiquities, ubiquity_indices = np.unique(
        overlaps["ubiquity"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(ubiquities), len(partners)))
    counts[ubiquity_indices, _country_indices(overlaps["partner"], partners)] = (
        overlaps["in_common"].to_numpy()
    )
    proximity = (1 / np.maximum.outer(ubiquities, ubiquities)) @ counts
    rows, cols = np.nonzero(proximity)
    geo = pa.repeat(overlaps["geo"][0], len(rows))
    return _build_market_table(
        overlaps,
        PROXIMITY_SCHEMA,
        ubiquities[rows],
        geo,
        partners.take(cols),
        proximity[rows, cols],
    )


def top_candidates_by_density(tile: pa.Table, proximity: pa.Table, n: int) -> pa.Table:
    """Return each country's top ``n`` candidates in a tile by density. ``rounded`` is the density in integer billionths."""
    tile = tile.sort_by("cmd_code")
    countries, contributions = _pairs_to_matrix(proximity, "closeness")
    incidence = _incidence_matrix(tile, countries)
    # Subtract the commodity's proximity to itself, which sums to 1 over the countries that specialise in it.
    proximity_sums = incidence @ contributions
    totals = incidence @ contributions.diagonal() - 1
    is_candidate = (proximity_sums > 0) & (incidence == 0)
    density = np.divide(
        proximity_sums,
        totals[:, None],
        out=np.zeros_like(proximity_sums),
        where=is_candidate,
    ).clip(max=1)
    rounded = np.where(is_candidate, np.floor(np.round(density * 1e9, 3) + 0.5), -1)
    top_rows = np.argsort(-rounded, axis=0, kind="stable")[:n]
    ranks, cols = np.nonzero(np.take_along_axis(is_candidate, top_rows, axis=0))
    rows = top_rows[ranks, cols]
    key_columns = countries.take(cols), tile["cmd_code"].take(rows)
    return _build_market_table(
        tile, CANDIDATES_SCHEMA, *key_columns, density[rows, cols], rounded[rows, cols]
    )
