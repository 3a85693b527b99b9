"""Distributed Jaccard self-join using prefix filtering, with no false negatives.

When all sets are sorted in the same global order, any two that meet the threshold share some of their prefix
elements. Only these *probes* are shuffled. Sets that share a probe are routed to the same cell, keyed by the smallest
id with that probe, and each cell is searched with the calling operator's index. Three optimizations keep unrelated
sets out of the cells:

- Elements are ordered rarest first, using approximate frequencies from a fixed-size counter table. Boilerplate is
  therefore not used as a probe unless a set contains little else.
- Each prefix is extended with spare probes, so matching sets share several. Once exact probe frequencies are known,
  each set can drop that many of its most frequent probes, which are the ones that produce spurious candidates.
- A large corpus saturates the counters, so a shared passage may be misclassified as rare. Sets with a hot probe are
  therefore rerouted among themselves using exact frequencies of all their elements. They keep a first-pass cell only
  if it also contains a set with no hot probe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flowgravity.llm.batches import (
    iter_slices,
    list_lengths,
    map_texts,
    to_list_array,
    sanitize_text,
)
from flowgravity.llm.cells import (
    MAX_BLOCK_LOAD,
    SearchFn,
    find_links_in_cells,
    overlap_counts,
    materialize_members,
)
from flowgravity.llm.copies import ExactDuplicates, content_digest
from flowgravity.llm.joins import skew_join
from flowgravity.runtime import broadcast_if_small, checkpoint

# Converts texts to sets, represented as sorted lists of distinct, uniformly distributed 64-bit hashes.
SetExtractor = Callable[[pa.Array], pa.ListArray]

# A probe shared by more than this many sets is treated as a hot key.
MAX_PROBE_FREQUENCY = 32

_NUM_COUNTERS = 1 << 20
_COUNTER_STRIPES = 64
# Each set gets _LEAST_SPARE spare probes, plus one per _ELEMENTS_PER_SPARE elements.
_LEAST_SPARE, _ELEMENTS_PER_SPARE = 3, 32


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as a fraction to avoid rounding errors for pairs exactly at the threshold."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of the given sizes meet the threshold when they share ``overlap`` elements."""
        return (
            overlap * self.denominator >= (size + other_size - overlap) * self.numerator
        )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of this size needs to match, which is also the minimum size of a match."""
        return -(-size * self.numerator // self.denominator)

    def verify(
        self,
        sets: pa.ListArray,
        left: np.ndarray,
        right: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Filter a ``left`` by ``right`` candidate matrix to the pairs whose exact overlap meets the threshold."""
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        matches = candidates.copy()
        left = left[rows]
        right = right[columns]
        sizes = list_lengths(sets)
        matches[np.ix_(rows, columns)] &= self.is_met(
            overlap_counts(sets, left, right), sizes[left, None], sizes[right]
        )
        return matches


def _num_spare_probes(size: np.ndarray) -> np.ndarray:
    return _LEAST_SPARE + size // _ELEMENTS_PER_SPARE


def _frequency_ranks(texts: DataFrame, extract_sets: SetExtractor) -> np.ndarray:
    """Rank the counters by the number of set elements that hash to each, least frequent first."""
    schema = "stripe long, counts array<long>"

    def nonzero_stripes(counters: np.ndarray) -> pa.RecordBatch:
        stripes = np.flatnonzero(counters.any(axis=1))
        return pa.record_batch(
            {"stripe": stripes, "counts": to_list_array(counters[stripes], np.int64)}
        )

    def count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                np.add.at(
                    counters,
                    extract_sets(chunk).flatten().to_numpy() % _NUM_COUNTERS,
                    1,
                )
        yield nonzero_stripes(counters.reshape(_COUNTER_STRIPES, -1))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(_NUM_COUNTERS, np.int64).reshape(_COUNTER_STRIPES, -1)
        for batch in batches:
            for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                counters[stripe] += counts.values.to_numpy()
        return counters

    partial_counts = texts.select(sanitize_text("text").alias("text")).mapInArrow(
        count_elements, schema
    )
    totals = partial_counts.repartition("stripe").mapInArrow(
        lambda batches: iter([nonzero_stripes(merge_counts(batches))]), schema
    )
    return np.argsort(
        np.argsort(merge_counts(totals.toArrow().to_batches()).ravel(), kind="stable")
    ).astype(np.int32)


def _profile_sets(
    extract_sets: SetExtractor, threshold: JaccardThreshold, ranks: np.ndarray
) -> Column:
    """Compute each text's set size, its probes, and how many probes it can drop without missing any match."""

    def profile_batch(texts: pa.Array) -> pa.Array:
        sets = extract_sets(texts)
        sizes = list_lengths(sets)
        elements = sets.flatten().to_numpy()
        min_overlaps = threshold.least_overlap(sizes)
        element_ranks = ranks[elements % _NUM_COUNTERS]
        probes = [
            elements[start:stop][
                np.argsort(element_ranks[start:stop], kind="stable")[:prefix_length]
            ]
            for (start, stop), prefix_length in zip(
                pairwise(sets.offsets.to_numpy()),
                sizes - min_overlaps + 1 + _num_spare_probes(sizes),
            )
        ]
        num_droppable = np.minimum(_num_spare_probes(min_overlaps), min_overlaps - 1)
        return pa.StructArray.from_arrays(
            [sizes, num_droppable, to_list_array(probes, np.int64)],
            ["size", "spare", "probes"],
        )

    return map_texts(
        "text", profile_batch, "struct<size: long, spare: long, probes: array<long>>"
    )


def _select_probes(profiles: DataFrame, partitions: Column) -> DataFrame:
    """Return an (id, uses, cell) row for each shared probe of the (id, size, spare, probes) profiles.

    Each set's ``spare`` most frequent probes are dropped. The ``crowded`` column flags sets that have any hot probe.
    """
    postings = profiles.withColumn("part", explode(partitions)).withColumn(
        "probe", explode("probes")
    )
    postings = postings.select(
        xxhash64("part", "probe").alias("probe"), "id", "part", "spare"
    )
    probe_counts = postings.groupBy("probe").agg(
        count("*").alias("uses"), F.min("id").alias("cell")
    )
    shared_probes = skew_join(
        postings, checkpoint(probe_counts.where("uses > 1")), "probe", "uses", "inner"
    )

    most_frequent_first = sort_array(
        collect_set(struct("uses", "probe", "cell")), asc=False
    )
    ranked = shared_probes.groupBy("id", "part", "spare").agg(
        most_frequent_first.alias("probes")
    )
    has_hot_probe = (col("probes")[0]["uses"] > MAX_PROBE_FREQUENCY).alias("crowded")
    return ranked.select(
        "id",
        has_hot_probe,
        inline(F.slice("probes", col("spare").cast("int") + 1, F.size("probes"))),
    )


def _assign_cells(
    profiles: DataFrame, duplicates: ExactDuplicates, partitions: Column
) -> DataFrame:
    """Return (id, copies, cells, crowded) rows for the deduplicated sets that may have a match."""
    duplicate_keys = profiles.select("id", "digest").join(
        duplicates.originals, ["id", "digest"], "left_anti"
    )
    originals = profiles.join(
        broadcast_if_small(checkpoint(duplicate_keys)), ["id", "digest"], "left_anti"
    )
    cell = when(col("uses") <= MAX_PROBE_FREQUENCY, col("cell"))
    all_hot = bool_and("crowded").over(Window.partitionBy(coalesce(cell, "id")))
    assignments = _select_probes(originals, partitions).withColumn(
        "cell", when(~all_hot, cell)
    )
    routes = assignments.groupBy("id").agg(
        collect_set("cell").alias("cells"), bool_or("crowded").alias("crowded")
    )
    return checkpoint(routes.join(duplicates.originals.select("id", "copies"), "id"))


def _reassign_hot_members(
    members: DataFrame, threshold: JaccardThreshold, partitions: Column
) -> DataFrame:
    """Assign additional cells to members that have a hot probe.

    Every element is used as a probe, and the number of spare probes is the minimum overlap minus one.
    """
    hot_members = members.where("crowded").selectExpr(
        "id", "bigint(size(item)) AS size", "item AS probes"
    )
    if hot_members.select("id").isEmpty():
        return members
    num_spare = expr(f"(size * {threshold.numerator} - 1) div {threshold.denominator}")
    required_probes = _select_probes(
        hot_members.withColumn("spare", num_spare), partitions
    )
    extra_cells = checkpoint(
        required_probes.groupBy("id").agg(collect_set("cell").alias("more"))
    )
    return members.join(extra_cells, "id", "left").withColumn(
        "cells", array_union("cells", coalesce("more", array()))
    )


def link_similar_sets(
    texts: DataFrame,
    extract_sets: SetExtractor,
    threshold: JaccardThreshold,
    search_fn: SearchFn,
    *,
    every_link: bool,
    partitions: Callable[[Column], Column] = lambda size: array(lit(0)),
    block_seats: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Return (id, size, n_links, component_id) rows for ``texts`` (id, text), with ``ExactDuplicates`` semantics.

    ``partitions`` maps a set's size to the index partitions it is listed in; any two sets that can match must share
    a partition. The input is scanned three times. Only texts assigned to a cell are shuffled in full, provided their
    ids are small enough to broadcast.
    """
    texts = texts.where("id IS NOT NULL")
    profile = _profile_sets(
        extract_sets, threshold, _frequency_ranks(texts, extract_sets)
    )
    profiled_texts = texts.select(
        "id", content_digest("text").alias("digest"), profile.alias("set")
    )
    digest = when(col("set.size") > 0, col("digest")).otherwise(content_digest("id"))
    profiles = checkpoint(profiled_texts.select("id", digest.alias("digest"), "set.*"))
    duplicates = ExactDuplicates.of(profiles)

    routes = _assign_cells(profiles, duplicates, partitions(col("size")))
    routed_texts = texts.join(
        broadcast_if_small(routes.select("id")), "id", "left_semi"
    )
    deduplicated = (
        routed_texts.groupBy("id")
        .agg(min_by("text", content_digest("text")).alias("text"))
        .join(routes, "id")
    )
    sets = deduplicated.select(
        "id",
        "copies",
        "cells",
        "crowded",
        map_texts("text", extract_sets, "array<long>").alias("item"),
    )
    members = _reassign_hot_members(
        materialize_members(sets), threshold, partitions(col("size"))
    )
    return duplicates.classes(
        find_links_in_cells(members, search_fn, every_link, block_seats)
    )
