"""Counterfactual trade scenarios: removing trade agreements and simulating export stops."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, when, zeroifnull

from flowgravity.kernels.effects import balance_flows
from flowgravity.kernels.network import Network
from flowgravity.operators.indicators import trade_links
from flowgravity.operators.networks import COUNTRY, map_networks
from flowgravity.operators.newton import extend_schema
from flowgravity.operators.panel import Panel
from flowgravity.runtime import broadcast_if_small, checkpoint
from flowgravity.settings import FLOW_KEY, NETWORK_KEY


def remove_agreement_effects(
    links: DataFrame, flags: DataFrame, effects: DataFrame, agreements: Sequence[str]
) -> DataFrame:
    """Add ``direct_value``: each link's value with the estimated ``effects`` of its applicable agreements removed."""
    estimate_cols = (
        F.max(when(col("term") == name, col("estimate"))).alias(f"of_{name}")
        for name in agreements
    )
    effects_by_product = broadcast_if_small(
        checkpoint(effects.groupBy("product").agg(*estimate_cols))
    )
    joined = links.join(flags, ["year", "geo_from", "geo_to"], "left").join(
        effects_by_product, "product", "left"
    )
    total_effect = sum(
        zeroifnull(when(col(name), col(f"of_{name}"))) for name in agreements
    )
    return joined.select(
        *FLOW_KEY, "value", (col("value") * exp(-total_effect)).alias("direct_value")
    )


def rescale_to_marginals(links: DataFrame) -> DataFrame:
    """Add ``diverted_value``: ``direct_value`` rescaled to match each country's original export and import totals.

    The column is null for networks whose effects are so extreme that floating-point error prevents convergence.
    """

    def rescale_network(network: pa.Table) -> pa.Table:
        endpoints = (
            network[endpoint].combine_chunks().dictionary_encode()
            for endpoint in ("geo_from", "geo_to")
        )
        (row_idx, col_idx), values = (
            endpoint.indices.to_numpy() for endpoint in endpoints
        ), network["value"].to_numpy()
        exports = np.bincount(row_idx, values)
        imports = np.bincount(col_idx, values)
        seed_matrix = np.zeros((len(exports), len(imports)))
        seed_matrix[row_idx, col_idx] = network["direct_value"].to_numpy()
        with np.errstate(all="ignore"):
            flows, _ = balance_flows(
                seed_matrix, exports, imports, np.ones(len(imports))
            )
        return network.append_column(
            "diverted_value", pa.array(flows[row_idx, col_idx], from_pandas=True)
        )

    return links.groupBy(*NETWORK_KEY).applyInArrow(
        rescale_network, extend_schema(links, links.columns, "diverted_value double")
    )


def simulate_export_stop_cascades(panel: Panel) -> DataFrame:
    """Simulate the cascade from each exporter's stop: a country that loses over half its imports also stops exporting."""

    def simulate_network(network: Network, nodes: np.ndarray) -> dict:
        flows = network.flows
        exports = network.flows.sum(axis=1)
        origins = nodes[exports[network.place[nodes]] > 0]
        stopped = newly_stopped = network.place[origins, None] == np.arange(len(flows))
        direct_loss = stopped @ exports
        n_rounds = np.full(len(origins), -1)
        while newly_stopped.any():
            n_rounds += newly_stopped.any(axis=1)
            newly_stopped = (stopped @ flows > ~stopped @ flows) & ~stopped
            stopped = stopped | newly_stopped
        shares = {
            "direct_share": direct_loss / exports.sum(),
            "lost_share": (stopped @ exports / exports.sum()).clip(max=1),
        }
        return {
            "geo_origin": origins,
            "n_stopped": stopped.sum(axis=1) - 1,
            "n_rounds": n_rounds,
            **shares,
        }

    cascade_columns = {"geo_origin": COUNTRY, "n_stopped": "bigint", "n_rounds": "int"}
    output_columns = cascade_columns | {
        "direct_share": "double",
        "lost_share": "double",
    }
    return map_networks(
        replace(panel, flows=trade_links(panel.flows)), simulate_network, output_columns
    )
