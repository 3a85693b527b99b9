"""Attribution of one network's re-exports to their countries of origin."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ORIGIN_FLOWS_SCHEMA = pa.schema(
    {"year": pa.int32()}
    | dict.fromkeys(("product", "geo_origin", "geo_to"), pa.string())
    | dict.fromkeys(("direct_value", "routed_value", "origin_share"), pa.float64())
)


def compute_origin_shares(direct: np.ndarray, re_exports: np.ndarray) -> np.ndarray:
    """Compute the share of each origin (row) in the supply of each country (column).

    Hubs are eliminated one at a time by reassigning their supply to their importers (Grassmann, Taksar and Heyman,
    1985). The method is subtraction-free, so shares stay accurate even if a cycle carries a trillion times its inflow.
    """
    n_countries = len(direct)
    # Rows are the sources of supply: origins, then hubs, then one row for untraceable supply.
    supply = np.vstack([direct, re_exports, np.zeros(n_countries)])
    for hub in np.flatnonzero(re_exports.any(axis=1)):
        outflows, supply[n_countries + hub] = supply[n_countries + hub].copy(), 0
        if not supply[:, hub].any():
            supply[-1, hub] = 1
        importers = np.flatnonzero(outflows)
        supply[:, importers] += np.outer(
            supply[:, hub] / supply[:, hub].sum(), outflows[importers]
        )
    totals = supply.sum(axis=0)
    return np.divide(
        supply[:n_countries], totals, out=np.zeros_like(direct), where=totals > 0
    )


def trace(links: pa.Table) -> pa.Table:
    """Compute the flows routed through hubs from each edge's ``direct`` and re-exported (``passed_on``) values."""
    countries = (
        pa.chunked_array([*links["geo_from"].chunks, *links["geo_to"].chunks])
        .unique()
        .sort()
    )
    edge_indices = tuple(
        pc.index_in(links[name], countries).to_numpy()
        for name in ("geo_from", "geo_to")
    )
    direct, re_exports = np.zeros((2, len(countries), len(countries)))
    np.add.at(direct, edge_indices, links["direct"].to_numpy())
    np.add.at(re_exports, edge_indices, links["passed_on"].to_numpy())

    reachable = np.sign(re_exports)
    while not np.array_equal(
        next_reachable := np.sign(reachable + reachable @ reachable), reachable
    ):
        reachable = next_reachable
    origin, importer = pair_indices = np.nonzero(np.sign(direct) @ reachable)
    shares = compute_origin_shares(direct, re_exports)
    key_columns = (
        pa.repeat(links[name][0], len(origin)) for name in ("year", "product")
    )
    value_columns = (
        direct[pair_indices],
        (shares @ re_exports)[pair_indices],
        shares[pair_indices],
    )
    return pa.table(
        [
            *key_columns,
            countries.take(origin),
            countries.take(importer),
            *value_columns,
        ],
        schema=ORIGIN_FLOWS_SCHEMA,
    )
