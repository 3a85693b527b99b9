"""Mix sources to target weights and split the result into shards that are each a representative sample.

Each source is a stream of its documents, reshuffled every epoch, and its target is a whole number of equal-sized
blocks of that stream. A tree recursively splits these exact block quotas between halves of the shard range using
multivariate hypergeometric sampling. This is equivalent to a global shuffle of all blocks, but each node only needs
its own counts. Each shard then takes the documents in its disjoint blocks and shuffles them locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowgravity.llm.neighbours import with_duplicate_index
from flowgravity.llm.prefix_sums import with_prefix_sums
from flowgravity.runtime import MAX_BROADCAST_ROWS, broadcast_if_small, checkpoint

# Maximum number of source quotas per tree node. Additional sources are spread over multiple trees.
TREE_SOURCES = 16_384
# Each shard is one partition. Above this limit, the shard size grows instead of the shard count.
MAX_SHARDS = 100_000

# NumPy's hypergeometric sampler requires fewer than a billion items, so the block size grows to cap the block count.
_MAX_BLOCKS = 500_000_000
# Maximum number of nodes that each tree node is split into per stage.
_FAN_OUT = 64

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("tree", "low", "high"), pa.int64())
    | dict.fromkeys(("sources", "first", "quota"), pa.list_(pa.int64()))
)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(_WORD_PATTERN))).cast("long")


def with_capped_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add ``target`` by allocating ``budget`` in proportion to ``weight`` and redistributing any excess over ``cap``."""
    weight, cap = col("weight"), col("cap")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= scale * weight
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, scale * weight))
        scale = max(scale, (budget - capped_total) / uncapped_weight)
        prev_n_capped = n_capped


class _ShardRange(NamedTuple):
    """A tree node that assigns ``quota`` blocks per source, starting at ``first``, to shards [``low``, ``high``)."""

    tree: int
    low: int
    high: int
    sources: np.ndarray
    first: np.ndarray
    quota: np.ndarray

    def split(self, width: int, seed: int) -> Iterator[_ShardRange]:
        """Recursively split this node, yielding the non-empty descendants that span at most ``width`` shards."""
        tree, low, high, sources, first, quota = self
        if high - low <= width:
            yield self
            return
        rng = np.random.default_rng([seed, tree, low, high])
        middle = (low + high) // 2
        n_left = (
            int(quota.sum()) * (middle - low) + int(rng.integers(high - low))
        ) // (high - low)
        left = rng.multivariate_hypergeometric(quota, n_left)
        for bounds, starts, counts in (
            ((low, middle), first, left),
            ((middle, high), first + left, quota - left),
        ):
            if (mask := counts > 0).any():
                yield from _ShardRange(
                    tree, *bounds, sources[mask], starts[mask], counts[mask]
                ).split(width, seed)


def _split_nodes(
    batches: Iterator[pa.RecordBatch], width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, low, high, *arrays in zip(*batch.columns):
            parent = _ShardRange(
                tree.as_py(),
                low.as_py(),
                high.as_py(),
                *(np.array(arr.values) for arr in arrays),
            )
            yield pa.RecordBatch.from_pylist(
                [node._asdict() for node in parent.split(width, seed)], _NODE_SCHEMA
            )


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Expand ``quotas`` (source_no, quota) into exactly one (source_no, block, shard) row per block of each source.

    Shard sizes differ by at most one block for every ``TREE_SOURCES`` sources.
    """
    by_tree = quotas.where("quota > 0").groupBy(
        expr(f"source_no div {TREE_SOURCES}").alias("tree")
    )
    nodes = by_tree.agg(
        sort_array(collect_list(struct("source_no", "quota"))).alias("own")
    ).selectExpr(
        "tree",
        "0L AS low",
        f"{shards}L AS high",
        "own.source_no",
        "array_repeat(0L, size(own)) AS first",
        "own.quota",
    )
    width = shards
    while width > 1:
        width = math.ceil(width / _FAN_OUT)
        split_fn = partial(_split_nodes, width=width, seed=seed)
        nodes = nodes.mapInArrow(split_fn, from_arrow_schema(_NODE_SCHEMA)).repartition(
            "tree", "low"
        )
    ranges = nodes.toDF(*_NODE_SCHEMA.names).selectExpr(
        "int(low) AS shard", "inline(arrays_zip(sources, first, quota))"
    )
    return ranges.selectExpr(
        "sources AS source_no",
        "explode(sequence(first, first + quota - 1)) AS block",
        "shard",
    )


def _join_source_plan(rows: DataFrame, source_plan: DataFrame) -> DataFrame:
    return rows.join(source_plan, col("key.source").eqNullSafe(col("name"))).drop(
        "name"
    )


def _stream(rows: DataFrame, source_plan: DataFrame, seed: int) -> DataFrame:
    """Repeat each row per full or partial epoch of its source, adding ``turn``, a key hash that orders the epoch."""
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    repeated = (
        _join_source_plan(rows, source_plan)
        .where("target > 0")
        .withColumn("epoch", explode(epochs))
    )
    return repeated.withColumn("turn", xxhash64(lit(seed), "epoch", "key")).drop(
        "source_size"
    )


def _shuffled_position() -> Column:
    """Return the zero-based position of a sampled row within its shuffled shard."""
    shard_window = Window.partitionBy("shard").orderBy(xxhash64("turn", "shard"), "key")
    return (row_number().over(shard_window) - 1).cast("long").alias("position")


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. ``draws`` has one (key, source_no, epoch, turn, block, shard) row per sampled occurrence.

    ``recipe`` has one (name, source_no, source_size, target, quota) row per source.
    """

    docs: DataFrame
    sizes: DataFrame
    recipe: DataFrame
    draws: DataFrame
    shards: int
    seed: int

    def ledger(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are id, source, size, source_size, target (of the source), repeats, taken (size times repeats) and
        ``places``, which lists the (shard, position) of each occurrence of the row, ordered by epoch.
        """
        positions = self.draws.select(
            "key", struct("epoch", "shard", _shuffled_position()).alias("place")
        )
        by_key = positions.groupBy("key").agg(
            sort_array(collect_list("place")).alias("places")
        )
        places = transform(
            coalesce("places", array()), lambda place: place.dropFields("epoch")
        )
        joined = (
            _join_source_plan(self.sizes, self.recipe)
            .join(by_key, "key", "left")
            .withColumn("places", places)
        )
        repeats = F.size("places").alias("repeats")
        sampled_size = (col("size") * repeats).alias("taken")
        return joined.select(
            "key.id",
            "key.source",
            "size",
            "source_size",
            "target",
            repeats,
            sampled_size,
            "places",
        )

    def rows(
        self,
        shard_col: str | None = None,
        position_col: str | None = None,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> DataFrame:
        """Return each input row as many times as it is sampled, one partition per shard, ordered as in ``ledger``.

        All input columns are preserved. ``shard_col`` and ``position_col``, if given, are added or replaced. If they
        are omitted, ``with_shard_positions`` can still recover both from the written output.

        A shard holds one contiguous range of each source's stream, so rows are assigned to shards by a range join.
        There are a few ranges per source and shard. Up to ``max_broadcast_rows`` of them are broadcast, and the texts
        are shuffled once. Above that, the join adds a shuffle of the texts with the same result; larger shards avoid it.
        """
        # ``turn`` is a uniform hash, so each band of values overlaps only a few ranges and no source is a hot key.
        band = shiftright("turn", 64 - max(self.shards.bit_length() - 2, 1)).alias(
            "band"
        )
        sort_key = struct("turn", "key.id", "key.copy").alias("at")
        join_keys = ["source_no", "epoch", "band"]
        grouped = self.draws.select("*", band, sort_key).groupBy(*join_keys, "shard")
        ranges = checkpoint(
            grouped.agg(F.min("at").alias("first"), F.max("at").alias("last"))
        )
        lookup = broadcast_if_small(ranges.hint("shuffle_hash"), max_broadcast_rows)

        stream = _stream(self.docs, self.recipe, self.seed)
        sampled = (
            stream.select("*", band, sort_key)
            .join(lookup, join_keys)
            .where(col("at").between(col("first"), col("last")))
        )
        sharded = sampled.select("shard", "turn", "key", "row").repartitionById(
            self.shards, "shard"
        )
        positioned = (
            sharded.select("*", _shuffled_position()) if position_col else sharded
        )
        row = col("row")
        for output_col, internal_col in (
            (shard_col, "shard"),
            (position_col, "position"),
        ):
            row = row.withField(output_col, col(internal_col)) if output_col else row
        sorted_df = positioned.sortWithinPartitions(
            "shard", xxhash64("turn", "shard"), "key"
        )
        return sorted_df.select(row.alias("row")).select("row.*")


def with_shard_positions(df: DataFrame) -> DataFrame:
    """Add or replace ``shard`` and ``position`` in a mixture, based on the physical location of each row.

    Spark writes each partition to one Parquet file named after its partition id, so this also works on written output.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        shard = zeroifnull(
            regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast("int")
        )
        return df.withColumns({"shard": shard, "position": metadata["row_index"]})
    except AnalysisException:
        # Not read from Parquet files. The low 33 bits of this id are the row index within the partition.
        return df.withColumns(
            {
                "shard": spark_partition_id(),
                "position": monotonically_increasing_id() % 2**33,
            }
        )


def _build_source_plan(
    sizes: DataFrame, weights: Mapping | Column, total_share: float, max_epochs: float
) -> DataFrame:
    """Return each source's name, index (in code point order of the names, nulls last), size and target."""
    totals = sizes.groupBy(col("key.source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    ranked = with_prefix_sums(
        totals.withColumn("unnamed", isnull("name")), ["unnamed", "name"], "source_size"
    )
    indexed = ranked.select("name", col("rank").alias("source_no"), "source_size")
    if isinstance(weights, Mapping):
        lookup = pa.table(
            {
                "listed": pa.array([*weights], pa.string()),
                "weight": np.array([*weights.values()], float),
            }
        )
        indexed = indexed.join(
            sizes.sparkSession.createDataFrame(lookup), expr("name <=> listed"), "left"
        )
        weights = col("weight")
    new_cols = {
        "weight": zeroifnull(weights.cast("double")),
        "cap": col("source_size") * float(max_epochs),
    }
    sources = checkpoint(indexed.withColumns(new_cols))
    is_invalid = (col("weight") < 0) | (col("weight") >= math.inf)
    size, n_invalid = sources.agg(F.sum("source_size"), count_if(is_invalid)).first()
    if n_invalid:
        raise ValueError("weights must be finite and not negative")
    return with_capped_targets(sources, total_share * (size or 0)).select(
        "name", "source_no", "source_size", "target"
    )


def plan_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_size: int = 2_048,
    shard_size: int = 2_000_000,
    least_shards: int = 16,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> Mixture:
    """Plan a mixture of ``total_share`` times the corpus size, with at most ``max_epochs`` epochs of any source.

    ``weights`` maps sources to weights, defaulting to 0. It may also be a column expression over a source's ``name``
    and ``source_no``, its zero-based index in name order. Sources stay in a DataFrame, so there can be any number.
    ``size`` is the document size, by default the word count of ``text``; ``block_size`` and ``shard_size`` use the same
    unit. Each document is assigned whole to the block containing its midpoint, so a source misses its target by at most
    half its longest document. No document is repeated until its whole source has been sampled. Planning shuffles only
    ids and sizes.

    Null is treated as a separate source. Zero-size documents, such as null texts, are never sampled. Rows with the same
    id, null or not, are separate documents, even if they are identical. An empty input produces an empty mixture.
    """
    doc_key = struct(
        col(id_col).alias("id"), col(source_col).cast("string").alias("source")
    ).alias("key")
    doc_size = greatest(
        word_count("text") if size is None else size.cast("long"), lit(0)
    ).alias("size")
    has_size = (
        col("text").rlike(_WORD_PATTERN) if size is None else doc_size > 0
    ).alias("has_size")
    keyed = with_duplicate_index(
        docs.select(doc_key, doc_size, has_size, struct("*").alias("row")), "key"
    )
    keyed = keyed.withColumn("key", col("key").withField("copy", col("copy")))
    sizes = checkpoint(keyed.select("key", "size"))

    sources = _build_source_plan(sizes, weights, total_share, max_epochs)
    total_size = sources.agg(zeroifnull(F.sum(ceil("target")))).first()[0]
    shards = min(max(math.ceil(total_size / shard_size), least_shards), MAX_SHARDS)
    quotas = sources.withColumn(
        "quota", ceil(col("target") / max(block_size, total_size / _MAX_BLOCKS))
    )
    source_plan = broadcast_if_small(quotas)

    stream = _stream(sizes.where("size > 0"), source_plan, seed)
    offsets = with_prefix_sums(
        stream, ["epoch", "turn", "key"], "size", within=["source_no"]
    )
    # Force a sort-merge join: the tree expands from one row, so the planner would underestimate and broadcast it.
    blocks = assign_blocks_to_shards(quotas, shards, seed).hint("merge")
    doc_blocks = offsets.withColumn(
        "block", expr("floor((offset + size / 2) / target * quota)")
    )
    draws = doc_blocks.join(blocks, ["source_no", "block"]).select(
        "key", "source_no", "epoch", "turn", "block", "shard"
    )
    return Mixture(
        keyed.where("has_size").select("key", "row"),
        sizes,
        source_plan,
        draws,
        shards,
        seed,
    )
