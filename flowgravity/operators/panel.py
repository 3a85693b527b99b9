"""The flow panel: a value for every year, product, exporter and importer.

The panel is sparse, so it is stored as its non-zero cells and its axes. Zeros are generated after the
last shuffle, and only for outputs that need dense rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from flowgravity.functions.geography import undirected_pair_key
from flowgravity.operators.mirror import drop_world
from flowgravity.operators.reshape import explode_values, with_distributed_row_number
from flowgravity.runtime import MAX_BROADCAST_ROWS, checkpoint, filter_by_keys
from flowgravity.settings import FLOW_KEY, LOOKUP_ORDER, NETWORK_KEY, WORLD, YEARS

# Collect up to this many country and product labels to the driver, saving several jobs; larger axes stay distributed.
MAX_COLLECTED_LABELS = 20_000
CELLS_PER_TASK = 4_000_000

_NODE_TO_GEO_COLUMN = {"origin": "geo_from", "destination": "geo_to"}
_CELLS_PER_ARRAY = 1 << 16


def filter_non_zero_cells(flows: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return the non-zero reconciled flows in the given years, excluding world totals."""
    return (
        drop_world(flows)
        .where(col("year").isin(*years) & (col("value") != 0))
        .select(*FLOW_KEY, "value")
    )


def extract_axis_labels(flows: DataFrame) -> DataFrame:
    """Return an (axis, label) row for each distinct ``product`` and country (``geo``) in the flows."""
    labels = flows.selectExpr(
        "stack(3, 'product', product, 'geo', geo_from, 'geo', geo_to) AS (axis, label)"
    ).dropna()
    return labels.where((col("axis") == "product") | (col("label") != WORLD)).distinct()


class Axes(NamedTuple):
    """The country and product axes. ``countries`` has ``side`` (geo, node) rows, indexed from 0 in code order."""

    countries: DataFrame
    side: int
    products: DataFrame
    n_products: int

    @classmethod
    def of(cls, labels: DataFrame) -> Axes:
        """Build the axes from the output of ``extract_axis_labels`` in a single pass."""
        spark = labels.sparkSession
        axes = ("product", "geo")
        if len(head := labels.take(MAX_COLLECTED_LABELS + 1)) <= MAX_COLLECTED_LABELS:
            products, geos = (
                pa.array([r.label for r in head if r.axis == axis], pa.string()).sort()
                for axis in axes
            )
            countries = spark.createDataFrame(
                pa.table({"geo": geos, "node": pa.array(range(len(geos)), pa.int32())})
            )
            return cls(
                countries,
                len(geos),
                spark.createDataFrame(pa.table({"product": products})),
                len(products),
            )
        labels = checkpoint(labels)
        products, geos = (
            labels.where(col("axis") == axis).select(col("label").alias(axis))
            for axis in axes
        )
        indexed_geos = with_distributed_row_number(
            geos, [], ["geo"], spark.sparkContext.defaultParallelism
        )
        countries = checkpoint(indexed_geos.selectExpr("geo", "int(place - 1) AS node"))
        return cls(countries, countries.count(), products, products.count())


@dataclass(frozen=True)
class Panel:
    """A sparse panel: the non-zero cells and the axes needed to densify them.

    ``countries`` has ``side`` (geo, node) rows, and ``networks`` has about ``n_networks`` (year, product) rows.
    """

    flows: DataFrame
    networks: DataFrame
    countries: DataFrame
    side: int
    n_networks: int
    years: Sequence[int] = YEARS

    @classmethod
    def from_flows(cls, flows: DataFrame, years: Sequence[int] = YEARS) -> Panel:
        """Build a panel over every product and country in the reconciled flows, including rows without a value.

        Expects one row per flow. The input is scanned more than once, so it should be materialized.
        """
        return cls.on_axes(
            filter_non_zero_cells(flows, years), extract_axis_labels(flows), years
        )

    @classmethod
    def on_axes(
        cls, cells: DataFrame, labels: DataFrame, years: Sequence[int] = YEARS
    ) -> Panel:
        """Build a panel from sparse or dense cells and their axis labels. Only the labels are evaluated eagerly."""
        countries, n_countries, products, n_products = Axes.of(labels)
        flows = cells.where(col("value") != 0).select(*FLOW_KEY, "value")
        networks = explode_values(products, "year", years, "int").select(*NETWORK_KEY)
        return cls(
            flows, networks, countries, n_countries, n_products * len(years), years
        )

    def where(self, condition: Column) -> Panel:
        """Filter the panel by a condition on year and product, leaving the country axis unchanged."""
        return replace(
            self,
            flows=self.flows.where(condition),
            networks=self.networks.where(condition),
        )

    def only(self, networks: DataFrame) -> Panel:
        """Restrict the panel to ``networks``, which should be materialized and have one row per network."""
        flows = filter_by_keys(self.flows, networks, NETWORK_KEY)
        return replace(
            self, flows=flows, networks=networks, n_networks=networks.count()
        )

    def nodes(self, name: str = "geo") -> DataFrame:
        """Return one row per year, product and country, repartitioning the small network table before exploding it."""
        networks = self.networks.repartition(self.partitions, *NETWORK_KEY)
        return self.coded(
            networks.withColumn(name, explode(sequence(lit(0), lit(self.side - 1)))),
            name,
        )

    def _translated(
        self, rows: DataFrame, column: str, source_col: str, target_col: str
    ) -> DataFrame:
        lookup = self.countries.select(
            col(source_col).alias(column), col(target_col).alias("translated")
        )
        joined = rows.join(
            broadcast(lookup) if self.side <= MAX_BROADCAST_ROWS else lookup, column
        )
        return joined.withColumn(column, col("translated")).select(*rows.columns)

    def numbered(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Replace columns of codes by node numbers, which Spark joins much faster, keeping the panel's countries only.

        Each keyword names a new column after the one that it replaces. By default ``origin`` and ``destination``
        replace ``geo_from`` and ``geo_to``.
        """
        for node_col, geo_col in (columns or _NODE_TO_GEO_COLUMN).items():
            rows = self._translated(rows, geo_col, "geo", "node").withColumnRenamed(
                geo_col, node_col
            )
        return rows

    def coded(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Map node IDs in ``columns`` back to country codes. With no columns, invert the default of ``numbered``."""
        for column in columns or _NODE_TO_GEO_COLUMN:
            rows = self._translated(rows, column, "node", "geo")
        return rows if columns else rows.withColumnsRenamed(_NODE_TO_GEO_COLUMN)

    @property
    def partitions(self) -> int:
        """The number of partitions for operations on whole networks.

        These process far more data than they shuffle, so adaptive query execution would choose too few partitions.
        """
        n_required = min(
            self.n_networks, math.ceil(self.n_networks * self.side**2 / CELLS_PER_TASK)
        )
        return max(self.flows.sparkSession.sparkContext.defaultParallelism, n_required)


def _densify_cells(
    sparse_cells: DataFrame, panel: Panel, n_cells: int, in_order: bool = False
) -> DataFrame:
    """Expand each network to ``n_cells`` cells, indexed by ``cell``, filling missing cells with 0 in every measure.

    A cell may appear once per measure, with 0 in the other measures. Each input cell emits itself and the zeros up
    to the next one, so only sparse cells are shuffled and the output is sorted and partitioned by network.
    ``in_order`` also range-partitions by product, so lookups on the stored output can skip most files. Any extra
    columns in ``panel.networks`` are propagated to every cell of the network.
    """
    measures = [
        name for name in sparse_cells.columns if name not in (*NETWORK_KEY, "cell")
    ]
    sentinels = panel.networks.withColumn("known", lit(-1))
    extra_cols = panel.networks.drop(*NETWORK_KEY).columns
    run_starts = sparse_cells.withColumnRenamed("cell", "known").unionByName(
        sentinels, allowMissingColumns=True
    )
    keys = LOOKUP_ORDER if in_order else NETWORK_KEY
    run_starts = (
        run_starts.repartitionByRange if in_order else run_starts.repartition
    )(panel.partitions, *keys)
    if len(measures) > 1:
        extra_aggs = (
            F.first(name, ignorenulls=True).alias(name) for name in extra_cols
        )
        run_starts = run_starts.groupBy(*keys, "known").agg(
            *(F.sum(name).alias(name) for name in measures), *extra_aggs
        )

    window = Window.partitionBy(*keys).orderBy("known")
    next_start = lead("known", default=n_cells).over(window)
    propagated = {
        name: F.first(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
        for name in extra_cols
    }
    runs = run_starts.withColumns({"last": next_start - 1, **propagated})
    first = col("known")
    last = col("last")
    if n_cells > _CELLS_PER_ARRAY:
        runs = runs.withColumn(
            "first", explode(sequence(first, last, lit(_CELLS_PER_ARRAY)))
        )
        first = col("first")
        last = least(col("first") + _CELLS_PER_ARRAY - 1, last)
    cells = runs.withColumn("cell", explode(sequence(first, last))).where("cell >= 0")
    zero_filled = (f"if(cell = known, {name}, 0D) AS {name}" for name in measures)
    return cells.selectExpr(*NETWORK_KEY, "cell", *zero_filled, *extra_cols)


def _densify_pairs(pairs: DataFrame, panel: Panel, in_order: bool) -> DataFrame:
    """Apply ``_densify_cells`` to all (``origin``, ``destination``) pairs, indexed in row-major order."""
    n_nodes = panel.side
    measures = pairs.drop(*NETWORK_KEY, *_NODE_TO_GEO_COLUMN).columns
    sparse_cells = pairs.selectExpr(
        *NETWORK_KEY, f"origin * {n_nodes}L + destination AS cell", *measures
    )
    endpoints = (
        f"int(cell div {n_nodes}) AS origin",
        f"int(cell % {n_nodes}) AS destination",
    )
    return _densify_cells(sparse_cells, panel, n_nodes * n_nodes, in_order).selectExpr(
        *NETWORK_KEY, *endpoints, *measures
    )


def build_dense_cells(panel: Panel, in_order: bool = False) -> DataFrame:
    """Return every cell of the panel keyed by node IDs, including zeros and self pairs."""
    return _densify_pairs(panel.numbered(panel.flows), panel, in_order)


def build_dominant_cells(panel: Panel, in_order: bool = False) -> DataFrame:
    """Return the larger flow of each pair of distinct countries by node ID. On a tie, the lower ID is the origin.

    Only one triangle of the matrix is generated: pair (``low``, ``high``) has cell index high * (high - 1) / 2 + low.
    """
    pairs = panel.numbered(panel.flows).where("origin != destination")
    sparse_cells = pairs.withColumn(
        "high", greatest(*_NODE_TO_GEO_COLUMN).cast("long")
    ).selectExpr(
        *NETWORK_KEY,
        "high * (high - 1) div 2 + least(origin, destination) AS cell",
        "if(origin < destination, value, 0D) AS upward",
        "if(origin > destination, value, 0D) AS downward",
    )
    return (
        _densify_cells(sparse_cells, panel, math.comb(panel.side, 2), in_order)
        .withColumn("high", expr("floor((1 + sqrt(1 + 8 * cell)) / 2)"))
        .withColumn("low", expr("cell - high * (high - 1) div 2"))
        .selectExpr(
            *NETWORK_KEY,
            "int(if(upward >= downward, low, high)) AS origin",
            "int(if(upward >= downward, high, low)) AS destination",
            "greatest(upward, downward) AS value",
            *panel.networks.drop(*NETWORK_KEY).columns,
        )
    )


def complete_panel(panel: Panel, in_order: bool = False) -> DataFrame:
    """Return the dense panel, with a value for every year, product, exporter and importer."""
    return panel.coded(build_dense_cells(panel, in_order))


def bilateral_balance(panel: Panel, in_order: bool = False) -> DataFrame:
    """Compute each country's exports, imports and trade balance with every partner."""
    bidirectional_flows = panel.numbered(panel.flows).selectExpr(
        *NETWORK_KEY,
        """stack(2, origin, destination, value, 0D,
                    destination, origin, 0D, value) AS (origin, destination, export_value, import_value)""",
    )
    cells = panel.coded(_densify_pairs(bidirectional_flows, panel, in_order))
    return cells.withColumn("net_export", col("export_value") - col("import_value"))


def dominant_flows(panel: Panel) -> DataFrame:
    """Return the larger directed flow for each year, product and unordered pair of distinct countries."""
    geo_cols = ("geo_from", "geo_to")
    return panel.coded(build_dominant_cells(panel)).select(
        *NETWORK_KEY, *undirected_pair_key(*geo_cols), *geo_cols, "value"
    )
