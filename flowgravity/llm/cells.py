"""Similarity search within cells, split into tasks of bounded size.

A similarity operator assigns each distinct item to a few *cells* (buckets), so that items that should link share at
least one. Each cell is then searched with the operator's own index. An oversized cell is split into blocks, and each
task searches one *tile* (a pair of blocks). Tasks return a spanning forest and link counts, one row per item, and
never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flowgravity.llm.batches import unnest
from flowgravity.llm.components import label_components
from flowgravity.runtime import broadcast_if_small, checkpoint, count_rows

# Takes a task's items, the indices of the query items and of the target items, and a boolean mask of candidate
# pairs. Returns a boolean matrix of the pairs that link.
SearchFn = Callable[[pa.ListArray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Approximate number of items per block. An item with more than VALUES_PER_LOAD_UNIT values counts proportionally more.
MAX_BLOCK_LOAD = 512
VALUES_PER_LOAD_UNIT = 2_048

_COLUMN_BATCH_SIZE = 4_096


def overlap_counts(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set. Counts for self-pairs are not meaningful."""
    set_indices = np.union1d(left, right)
    rows, elements = unnest(sets.take(set_indices))
    order = np.argsort(elements)
    rows = rows[order]
    is_repeat = np.diff(elements[order]) == 0
    equals_prev = np.append(False, is_repeat)[: len(order)]
    equals_next = np.append(is_repeat, False)[: len(order)]
    rows = rows[equals_prev | equals_next]
    cols = np.cumsum(equals_next & ~equals_prev)[equals_prev | equals_next] - 1

    left = np.searchsorted(set_indices, left)
    right = np.searchsorted(set_indices, right)
    counts = np.zeros((len(left), len(right)), np.int64)
    for col_offset in range(0, cols.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        start, stop = np.searchsorted(
            cols, [col_offset, col_offset + _COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(set_indices), cols[stop - 1] - col_offset + 1), np.float32
        )
        incidence[rows[start:stop], cols[start:stop] - col_offset] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _search_tiles(
    assignments: DataFrame, search_fn: SearchFn, excluded_cells: Column
) -> DataFrame:
    """Search each tile (cell, low, high), skipping pairs that share one of the ``excluded_cells``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, copies, block = (
            tile[name].to_numpy() for name in ("id", "copies", "block")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        candidates = (
            overlap_counts(tile["elsewhere"].combine_chunks(), left, right) == 0
        )
        if low == high:
            candidates = np.triu(candidates, 1)
        linked = (
            search_fn(tile["item"].combine_chunks(), left, right, candidates)
            if candidates.any()
            else candidates
        )

        n_links = np.zeros(len(ids), np.int64)
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        rows, cols = np.nonzero(linked)
        roots = ids[label_components(len(ids), left[rows], right[cols])]
        result = {
            "cell": tile["cell"],
            "low": tile["low"],
            "id": ids,
            "root": roots,
            "n_links": n_links,
        }
        return pa.table(result).filter(n_links > 0)

    tiles = assignments.select(
        "cell",
        "low",
        "high",
        "block",
        "id",
        "copies",
        "item",
        excluded_cells.alias("elsewhere"),
    )
    schema = "cell long, low long, id long, root long, n_links long"
    return tiles.groupBy("cell", "low", "high").applyInArrow(search_tile, schema)


def _num_blocks(load: Column, block_seats: int) -> Column:
    return zeroifnull(ceil(F.sum(load) / block_seats))


def _search_all_blocks(
    assignments: DataFrame, search_fn: SearchFn, block_seats: int
) -> DataFrame:
    """Compare each pair in the first cell it shares, unless both items are marked ``settled`` in that cell."""
    settled, load = col("settled"), col("load")
    block_counts = assignments.groupBy("cell").agg(
        _num_blocks(when(~settled, load), block_seats).alias("open"),
        _num_blocks(when(settled, load), block_seats).alias("done"),
    )
    split_cells = broadcast_if_small(
        checkpoint(block_counts.where("open > 1 OR done > 0"))
    )
    with_counts = (
        assignments.join(split_cells, "cell", "left")
        .fillna({"open": 1, "done": 0})
        .where("open > 0")
    )

    salt, n_open = xxhash64("id"), col("open")
    block = when(settled, n_open + pmod(salt, col("done"))).otherwise(
        pmod(salt, n_open)
    )
    partner_blocks = sequence(
        lit(0), when(settled, n_open).otherwise(n_open + col("done")) - 1
    )
    tiled = with_counts.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    tiled = tiled.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return _search_tiles(
        tiled, search_fn, F.filter("cells", lambda other_cell: other_cell < col("cell"))
    )


def _search_until_connected(
    assignments: DataFrame, search_fn: SearchFn, block_seats: int
) -> DataFrame:
    """Find enough links to determine the connected components.

    Each block of an oversized cell is first searched on its own, together with the cell's most central item (the
    anchor). Items connected to the anchor are in the same component and need not be compared with each other, so a
    dense cluster of near-duplicates takes linear work.
    """
    anchor = F.max(struct(size("cells"), "id"))["id"].alias("anchor")
    block_counts = assignments.groupBy("cell").agg(
        _num_blocks(col("load"), block_seats).alias("blocks"), anchor
    )
    oversized_cells = broadcast_if_small(
        checkpointed := checkpoint(block_counts.where("blocks > 1"))
    )

    with_counts = assignments.join(oversized_cells, "cell", "left").fillna(
        {"blocks": 1}
    )
    hashed_block = array(pmod(xxhash64("id"), col("blocks")))
    blocks = when(
        col("id") == col("anchor"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(hashed_block)
    diagonal_tiles = with_counts.withColumn("block", explode(blocks)).withColumns(
        {"low": col("block"), "high": col("block")}
    )
    block_links = checkpoint(
        _search_tiles(diagonal_tiles, search_fn, array().cast("array<long>"))
    )
    if not count_rows(checkpointed):
        return block_links

    anchor_roots = (
        block_links.join(oversized_cells, "cell")
        .where("id = anchor")
        .select("cell", "low", "root")
    )
    settled_items = block_links.join(anchor_roots, ["cell", "low", "root"]).select(
        "cell", "id", lit(True).alias("settled")
    )
    second_pass = assignments.join(oversized_cells, "cell", "left_semi").join(
        settled_items.distinct(), ["cell", "id"], "left"
    )
    return block_links.union(
        _search_all_blocks(
            second_pass.fillna({"settled": False}), search_fn, block_seats
        )
    )


def materialize_members(members: DataFrame) -> DataFrame:
    """Add each member's block ``load`` and checkpoint the result. Searches reuse it without checkpointing it again."""
    return checkpoint(
        members.withColumn(
            "load", greatest(size("item") / VALUES_PER_LOAD_UNIT, lit(1.0))
        )
    )


def _explode_cells(members: DataFrame) -> DataFrame:
    materialized = (
        members if "load" in members.columns else materialize_members(members)
    )
    return materialized.withColumn("cell", explode("cells"))


def prune_cells(
    members: DataFrame, prefilter_fn: SearchFn, block_seats: int = MAX_BLOCK_LOAD
) -> DataFrame:
    """Return (id, cells) rows, keeping only the first shared cell of each pair that passes ``prefilter_fn``.

    ``members`` has the same schema as in ``find_links_in_cells``, but its items can be compact sketches. If the
    prefilter has no false negatives, searching the pruned cells finds the same links as searching all cells.
    """
    matches = _search_all_blocks(
        _explode_cells(members).withColumn("settled", lit(False)),
        prefilter_fn,
        block_seats,
    )
    return checkpoint(matches.groupBy("id").agg(collect_set("cell").alias("cells")))


def find_links_in_cells(
    members: DataFrame,
    search_fn: SearchFn,
    every_link: bool,
    block_seats: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Return (id, root, n_links) rows that connect each linked item to others in its connected component.

    ``members`` has one (id, copies, cells, item) row per distinct item, where ``item`` is a numeric array. If
    ``every_link`` is true, an item's ``n_links`` values sum to the total ``copies`` of the items it links to. Otherwise,
    links within an already connected component may be skipped, and ``n_links`` is not meaningful.
    """
    assignments = _explode_cells(members)
    if every_link:
        links = _search_all_blocks(
            assignments.withColumn("settled", lit(False)), search_fn, block_seats
        )
    else:
        links = _search_until_connected(assignments, search_fn, block_seats)
    return checkpoint(links.select("id", "root", "n_links"))
