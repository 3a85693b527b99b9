"""The trade network of one product and year, as an adjacency matrix restricted to the countries that trade."""

from __future__ import annotations

import numpy as np

# Countries without trade are interchangeable. The first few are kept as placeholders because they can still win a tie.
NUM_PLACEHOLDER_NODES = 4


class Network:
    """Exporter-by-importer matrices of ``flows`` and import ``shares`` for the node indices in ``members``.

    ``place`` maps every node index to its matrix row. Non-members map to the row of the last placeholder node.
    """

    def __init__(
        self,
        side: int,
        flat_indices: np.ndarray,
        values: np.ndarray,
        pooled: bool,
        stand_ins: int = NUM_PLACEHOLDER_NODES,
    ):
        """``flat_indices`` are row-major. If ``pooled``, an extra row holds the denominators of the shares."""
        origins, destinations = np.divmod(flat_indices, side)
        is_flow = origins < side
        self.linked = np.zeros(side, bool)
        self.linked[origins[is_flow]] = self.linked[destinations[is_flow]] = True
        placeholders = np.flatnonzero(~self.linked)[:stand_ins]
        self.members = np.union1d(np.flatnonzero(self.linked), placeholders)
        self.place = np.full(
            side, np.searchsorted(self.members, placeholders.max(initial=0))
        )
        self.place[self.members] = np.arange(len(self.members))

        self.flows = np.zeros((len(self.members), len(self.members)))
        self.flows[self.place[origins[is_flow]], self.place[destinations[is_flow]]] = (
            values[is_flow]
        )
        pooled_totals = np.bincount(destinations[~is_flow], values[~is_flow], side)[
            self.members
        ]
        totals = pooled_totals if pooled else self.flows.sum(axis=0)
        self.shares = np.divide(
            self.flows, totals, out=np.zeros_like(self.flows), where=totals != 0
        )

    def on_axis(self, eigenvectors: np.ndarray) -> np.ndarray:
        """Expand eigenvectors from the members to all nodes, filling in 0 for countries without trade."""
        fill_values = np.where(
            np.isnan(eigenvectors).all(axis=1, keepdims=True), np.nan, 0.0
        )
        return np.where(self.linked, eigenvectors[:, self.place], fill_values)
