"""Import-share networks per year and product, and leave-one-out analysis of their countries.

Entry (i, j) of a network's adjacency matrix is the share of importer j's purchases that comes from exporter i.
Spark groups the flows by network and distributes the networks across the cluster. A matrix is materialized only
inside a task, and only for the countries that have links in its network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    get,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowgravity.functions.names import to_schema_ddl
from flowgravity.kernels import batches, communities, spectra
from flowgravity.kernels.network import NUM_PLACEHOLDER_NODES, Network
from flowgravity.operators.indicators import trade_links
from flowgravity.operators.panel import Panel, build_dense_cells
from flowgravity.operators.reshape import nest_groups, with_distributed_row_number
from flowgravity.runtime import checkpoint
from flowgravity.settings import NETWORK_KEY, YEARS

# A network with more linked countries than this is split across multiple tasks.
COUNTRIES_PER_TASK = 256
SORTED_ROWS_PER_TASK = 2_000_000
SCREENING_TOLERANCE = 1e-4
# Round scores to this many decimals before ranking, so floating-point noise does not affect the order.
RANKED_DECIMALS = 6
# Marker type for result columns that a solver fills with node IDs, which are then decoded to country codes.
COUNTRY = "country"

Solver = Callable[[Network, np.ndarray], dict[str, np.ndarray]]


def with_import_share(
    flows: DataFrame, within: Sequence[str] = NETWORK_KEY
) -> DataFrame:
    """Add each flow's ``share`` of its importer's total, or 0 if that total is zero.

    A window partition has one row per supplier and year, regardless of the importer's trade volume.
    """
    total = F.sum("value").over(Window.partitionBy(*within, "geo_to"))
    return flows.withColumn("share", coalesce(try_divide("value", total), lit(0.0)))


def with_pooled_import_share(flows: DataFrame) -> DataFrame:
    """Add each flow's ``share`` of its importer's total for the product over all years."""
    return with_import_share(flows, within=["product"])


def _pack_networks(panel: Panel, pooled: bool) -> DataFrame:
    """Pack each network, even if empty, into one row: the flat indices of its non-zero ``cells`` and their ``values``.

    For pooled shares, the importers' totals over all years are appended as an extra matrix row.
    """
    num_nodes = panel.side
    packed = (
        panel.numbered(panel.flows)
        .selectExpr(
            *NETWORK_KEY, f"origin * {num_nodes}L + destination AS cell", "value"
        )
        .unionByName(panel.networks.where(lit(num_nodes > 0)), allowMissingColumns=True)
        .repartition(panel.partitions, *NETWORK_KEY)
        .groupBy(*NETWORK_KEY)
        .agg(
            collect_list(when(col("cell").isNotNull(), struct("cell", "value"))).alias(
                "entries"
            )
        )
    )
    entries = col("entries")
    if pooled:
        totals = panel.flows.groupBy("product", "geo_to").agg(
            F.sum("value").alias("value")
        )
        totals_row = panel.numbered(totals, node="geo_to").selectExpr(
            "product", f"{num_nodes**2}L + node AS cell", "value"
        )
        packed = packed.join(
            nest_groups(totals_row, ["product"], "totals"), "product", "left"
        )
        entries = concat(entries, coalesce("totals", array()))
    return packed.select(
        *NETWORK_KEY, entries["cell"].alias("cells"), entries["value"].alias("values")
    )


def map_networks(
    panel: Panel,
    solve: Solver,
    columns: Mapping[str, str],
    pooled: bool = False,
    countries_per_task: int | None = COUNTRIES_PER_TASK,
    stand_ins: int = NUM_PLACEHOLDER_NODES,
) -> DataFrame:
    """Apply ``solve(network, nodes)`` to every network. ``columns`` maps the result column names to their types.

    ``nodes`` holds the node IDs to compute in one call: at most ``countries_per_task``, or all of them if that is None.
    """
    num_nodes = panel.side
    chunk_size = countries_per_task or max(panel.side, 1)
    column_types = {
        name: "int" if dtype == COUNTRY else dtype for name, dtype in columns.items()
    }
    schema = StructType.fromDDL(
        to_schema_ddl({"year": "int", "product": "string", **column_types})
    )
    arrow_schema = to_arrow_schema(schema)

    def solve_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in input_batches:
            for year, product, cells, values, num_blocks, block in zip(
                *batch.columns, strict=True
            ):
                network = Network(
                    num_nodes,
                    cells.values.to_numpy(),
                    values.values.to_numpy(),
                    pooled,
                    stand_ins,
                )
                nodes = np.argsort(~network.linked, kind="stable")[
                    block.as_py() :: num_blocks.as_py()
                ]
                for start in range(0, len(nodes), chunk_size):
                    result = solve(network, nodes[start : start + chunk_size])
                    yield batches.build_batch_from_columns(
                        (year, product), result, arrow_schema
                    )

    blocks = _pack_networks(panel, pooled).withColumns(
        {"blocks": lit(1), "block": lit(0)}
    )
    if num_nodes > chunk_size:
        linked_nodes = f"array_union(transform(cells, cell -> cell div {num_nodes}), transform(cells, cell -> cell % {num_nodes}))"
        blocks = blocks.withColumn(
            "blocks", expr(f"greatest(ceil(size({linked_nodes}) / {chunk_size}), 1)")
        )
        blocks = blocks.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        blocks = blocks.repartition(panel.partitions, *NETWORK_KEY, "block")
    country_columns = (name for name, dtype in columns.items() if dtype == COUNTRY)
    return panel.coded(blocks.mapInArrow(solve_partition, schema), *country_columns)


def build_adjacency_rows(panel: Panel) -> DataFrame:
    """Return each adjacency matrix as one array of shares per exporter, with both axes ordered by country code."""
    shares = (
        with_import_share(panel.flows).withColumn("value", col("share")).drop("share")
    )
    rows = nest_groups(
        build_dense_cells(replace(panel, flows=shares)),
        [*NETWORK_KEY, "origin"],
        "cells",
    )
    adjacency = rows.selectExpr(
        *NETWORK_KEY, "origin AS geo_from", "origin AS node_no", "cells.value AS shares"
    )
    return panel.coded(adjacency, "geo_from")


def leave_one_out_summary(panel: Panel) -> DataFrame:
    """Summarize each network without each country by subtracting the country's links from the network totals."""
    links = with_import_share(panel.flows).where(col("share") != 0)
    supplier_count = count("*").over(Window.partitionBy(*NETWORK_KEY, "geo_to"))
    endpoints = links.withColumn("suppliers", supplier_count).selectExpr(
        *NETWORK_KEY,
        "share",
        """stack(2, geo_from, share, suppliers = 1 AND geo_from != geo_to,
                    nullif(geo_to, geo_from), NULL, false) AS (geo_omit, outward, sole_supplier)""",
    )
    node_stats = (
        endpoints.where(col("geo_omit").isNotNull())
        .unionByName(panel.nodes("geo_omit"), allowMissingColumns=True)
        .groupBy(*NETWORK_KEY, "geo_omit")
        .agg(
            count("share").alias("links"),
            coalesce(F.sum("share"), lit(0.0)).alias("weight"),
            count("outward").alias("outward_links"),
            F.sum("outward").alias("outward_weight"),
            count_if("sole_supplier").alias("n_cut_off"),
        )
    )
    network_window = Window.partitionBy(*NETWORK_KEY)
    n_links = F.sum("outward_links").over(network_window) - col("links")
    weight = when(
        n_links > 0, F.sum("outward_weight").over(network_window) - col("weight")
    ).otherwise(0.0)
    return node_stats.select(
        *NETWORK_KEY,
        "geo_omit",
        n_links.alias("n_links"),
        weight.alias("share_left"),
        "n_cut_off",
    )


def leave_one_out_eigenvalue(
    panel: Panel, countries_per_task: int = COUNTRIES_PER_TASK
) -> DataFrame:
    """Compute ``ei``, the leading eigenvalue of each network without each country. Lower means more important."""

    def solve(network: Network, nodes: np.ndarray) -> dict:
        return {
            "geo_omit": nodes,
            "ei": spectra.rightmost_eigenvalues(network.shares, network.place[nodes]),
        }

    return map_networks(
        panel,
        solve,
        {"geo_omit": COUNTRY, "ei": "double"},
        countries_per_task=countries_per_task,
    )


def screen_leave_one_out(
    panel: Panel, tolerance: float = SCREENING_TOLERANCE
) -> DataFrame:
    """Approximate ``leave_one_out_eigenvalue`` to about ``tolerance``, using a third of the iterations."""

    def solve(network: Network, nodes: np.ndarray) -> dict:
        scores = spectra.rightmost_eigenvalues(
            network.shares, network.place[nodes], tolerance
        )
        has_negative = np.full(len(nodes), (network.shares < 0).any())
        return {
            "geo_omit": nodes,
            "ei_approx": np.where(has_negative, scores, scores.clip(0, 1)),
            "has_negative": has_negative,
        }

    return map_networks(
        panel,
        solve,
        {"geo_omit": COUNTRY, "ei_approx": "double", "has_negative": "boolean"},
    )


def rank_critical_countries(panel: Panel, n: int = 5) -> DataFrame:
    """Return the ``n`` countries whose removal most weakens each non-empty network, with their prior-year rank."""

    def solve(network: Network, nodes: np.ndarray) -> dict:
        candidates = nodes if network.shares.any() else nodes[:0]
        return {
            "geo": candidates,
            "ei": spectra.rightmost_eigenvalues(
                network.shares, network.place[candidates]
            ),
        }

    rank_window = Window.partitionBy(*NETWORK_KEY).orderBy(
        F.round("ei", RANKED_DECIMALS), "geo"
    )
    year_window = Window.partitionBy("product", "geo").orderBy("year")
    previous_rank = when(
        lag("year").over(year_window) == col("year") - 1, lag("place").over(year_window)
    )
    return (
        map_networks(panel, solve, {"geo": COUNTRY, "ei": "double"})
        .withColumn("place", row_number().over(rank_window))
        .select(
            *NETWORK_KEY, "place", "geo", "ei", previous_rank.alias("previous_place")
        )
        .where(col("place") <= n)
    )


def remove_successively(panel: Panel, removals: int = 3) -> DataFrame:
    """Greedily remove the most important country from each non-empty network, rescoring after every removal."""

    def solve(network: Network, _: np.ndarray) -> dict:
        matrix = network.shares
        remaining = np.arange(len(network.members))
        num_steps = min(removals, len(matrix) - 1) if matrix.any() else 0
        removed = np.zeros(num_steps, dtype=int)
        eigenvalues = np.zeros(num_steps)
        for step in range(num_steps):
            scores = spectra.rightmost_eigenvalues(
                matrix[np.ix_(remaining, remaining)], np.arange(len(remaining))
            )
            min_index = np.argmin(scores.round(RANKED_DECIMALS))
            removed[step], eigenvalues[step] = remaining[min_index], scores[min_index]
            remaining = np.delete(remaining, min_index)
        return {
            "round_no": np.arange(num_steps) + 1,
            "geo_removed": network.members[removed],
            "ei": eigenvalues,
        }

    columns = {"round_no": "int", "geo_removed": COUNTRY, "ei": "double"}
    return map_networks(
        panel, solve, columns, countries_per_task=None, stand_ins=removals + 1
    )


def supplier_centrality(panel: Panel, pooled: bool = True) -> DataFrame:
    """Compute ``ei_full``, each country's eigenvector centrality; null if the leading eigenvector is not unique."""

    def solve(network: Network, nodes: np.ndarray) -> dict:
        (vector,) = spectra.leading_eigenvectors(
            network.shares, np.array([spectra.NO_NODE])
        )
        return {"geo": nodes, "ei_full": vector[network.place[nodes]]}

    return map_networks(
        panel,
        solve,
        {"geo": COUNTRY, "ei_full": "double"},
        pooled,
        countries_per_task=None,
    )


def _product_fits_in_task(panel: Panel) -> bool:
    """Return whether one task can sort a product's rows, one per year and pair. All products have the same row count."""
    return len(YEARS) * panel.side**2 <= SORTED_ROWS_PER_TASK


def _leave_one_out_eigenvectors(network: Network, nodes: np.ndarray) -> np.ndarray:
    """Return the leading eigenvector with each node removed, followed by that of the full network."""
    return spectra.leading_eigenvectors(
        network.shares, np.append(network.place[nodes], spectra.NO_NODE)
    )


def leave_one_out_centrality(panel: Panel, pooled: bool = True) -> DataFrame:
    """Compare each country's centrality in the full network with its centrality when each other country is removed."""

    def solve(network: Network, nodes: np.ndarray) -> dict:
        vectors = network.on_axis(_leave_one_out_eigenvectors(network, nodes))
        return {
            "geo_omit": nodes,
            "whole": np.tile(vectors[-1], (len(nodes), 1)),
            "reduced": vectors[:-1],
        }

    columns = {
        "geo_omit": COUNTRY,
        "whole": "array<double>",
        "reduced": "array<double>",
    }
    vectors = map_networks(panel, solve, columns, pooled)
    if _product_fits_in_task(panel):
        # Repartition before exploding the vectors, so ranking within a product needs no second shuffle.
        vectors = vectors.repartition(panel.partitions, "product")
    entries = vectors.select("*", posexplode("reduced").alias("node", "entry"))
    baseline = get("whole", "node")
    reduced = col("entry")
    shifts = entries.select(
        *NETWORK_KEY,
        "geo_omit",
        col("node").alias("geo"),
        baseline.alias("ei_full"),
        reduced.alias("ei_omitted"),
        (reduced - baseline).alias("abs_ei_diff"),
        try_divide(reduced, baseline).alias("rel_ei_diff"),
    )
    return panel.coded(shifts, "geo").where(col("geo") != col("geo_omit"))


def rank_centrality_shift(panel: Panel) -> DataFrame:
    """Return ``leave_one_out_centrality`` with ``place``, the rank by descending relative shift within each product."""
    shifts = leave_one_out_centrality(panel)
    order = [desc_nulls_last("rel_ei_diff"), "year", "geo_omit", "geo"]
    if not _product_fits_in_task(panel):
        return with_distributed_row_number(
            checkpoint(shifts), ["product"], order, panel.partitions
        )
    return shifts.withColumn(
        "place",
        row_number().over(Window.partitionBy("product").orderBy(*order)).cast("long"),
    )


def centrality_spillovers(panel: Panel, pooled: bool = False) -> DataFrame:
    """Find the largest centrality gain and loss when each country is removed. Tasks emit only these summary rows."""

    def solve(network: Network, nodes: np.ndarray) -> dict:
        vectors = _leave_one_out_eigenvectors(network, nodes)
        shifts = vectors[:-1] - vectors[-1]
        is_defined = ~np.isnan(shifts).all(axis=1)
        shifts, rows = shifts[is_defined], np.arange(is_defined.sum())
        gainer, loser = (
            arg_fn(shifts.round(RANKED_DECIMALS), axis=1)
            for arg_fn in (np.nanargmax, np.nanargmin)
        )
        extremes = {"top_gainer": network.members[gainer], "gain": shifts[rows, gainer]}
        extremes |= {"top_loser": network.members[loser], "loss": shifts[rows, loser]}
        return {
            "geo_omit": nodes[is_defined],
            **extremes,
            "total_shift": np.nansum(np.abs(shifts), axis=1),
        }

    extreme_columns = {
        "top_gainer": COUNTRY,
        "gain": "double",
        "top_loser": COUNTRY,
        "loss": "double",
    }
    return map_networks(
        panel,
        solve,
        {"geo_omit": COUNTRY, **extreme_columns, "total_shift": "double"},
        pooled,
    )


def find_strong_components(panel: Panel) -> DataFrame:
    """Find each network's strongly connected components, labelled by their smallest country code."""

    def solve(network: Network, nodes: np.ndarray) -> dict:
        reachable = spectra.transitive_closure(network.flows > 0)
        same_component = reachable & reachable.T
        sizes = same_component.sum(axis=1)
        is_self_supplied = (sizes > 1) & (reachable.sum(axis=0) == sizes)
        indices = network.place[nodes]
        component = np.where(
            sizes[indices] > 1,
            network.members[same_component.argmax(axis=1)[indices]],
            nodes,
        )
        return {
            "geo": nodes,
            "component": component,
            "n_members": sizes[indices],
            "self_supplied": is_self_supplied[indices],
        }

    columns = {
        "geo": COUNTRY,
        "component": COUNTRY,
        "n_members": "bigint",
        "self_supplied": "boolean",
    }
    positive_panel = replace(panel, flows=panel.flows.where(col("value") > 0))
    return map_networks(positive_panel, solve, columns, countries_per_task=None)


def modular_communities(panel: Panel) -> DataFrame:
    """Detect each network's trade communities, labelled by their smallest country code.

    The result is a local optimum: neither moving one country nor merging two communities increases ``modularity``.
    """

    def solve(network: Network, _: np.ndarray) -> dict:
        nodes = np.flatnonzero(network.linked)
        if not len(nodes):
            return dict.fromkeys(columns, nodes)
        same_community, modularity = communities.detect_communities(
            network.flows[np.ix_(network.place[nodes], network.place[nodes])]
        )
        stats = {
            "n_members": same_community.sum(axis=1),
            "modularity": np.full(len(nodes), modularity),
        }
        return {
            "geo": nodes,
            "community": nodes[same_community.argmax(axis=1)],
            **stats,
        }

    columns = {
        "geo": COUNTRY,
        "community": COUNTRY,
        "n_members": "bigint",
        "modularity": "double",
    }
    return map_networks(
        replace(panel, flows=trade_links(panel.flows)),
        solve,
        columns,
        countries_per_task=None,
    )
