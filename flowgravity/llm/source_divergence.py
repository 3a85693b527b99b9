"""Measure how term distributions diverge between the sources of a language, and find each source's distinctive terms.

Each (language, source) group is a sparse vector of term counts. Terms are hash-partitioned into blocks, and each block
is packed as sorted arrays of term ids and counts. For each block, every unordered pair of groups is compared in exactly
one cogroup, where ``sparse_merge`` computes the divergence in both directions. No dense group-by-term matrix is built.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowgravity.llm.batches import (
    split_by_column,
    coalesce_batches,
    list_lengths,
    sanitize_text,
)
from flowgravity.llm.sparse_merge import (
    PROBABILITY_SCALE,
    SparseCounts,
    chi_square_divergences,
)
from flowgravity.runtime import broadcast_if_small, checkpoint

# Approximate cogroup size: each cogroup holds one block of terms for two panels (hash buckets) of sources.
TERMS_PER_BLOCK = 65_536
SOURCES_PER_PANEL = 12

_TEXT_BLOCK_BYTES = 12 * 1024 * 1024
# A term is a run of ASCII letters and non-ASCII characters.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
).lower()
_TERM_COUNTS_SCHEMA = "lang string, term string, documents long, uses array<struct<source: string, count: long>>"
_DIVERGENCE_SCHEMA = pa.schema(
    dict.fromkeys(("lang", "source", "item"), pa.string()) | {"value": pa.int64()}
)


def _count_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return each term's document frequency and per-source counts for a single-language batch."""
    normalized = pa.array(
        [
            text.translate(_TERM_TRANSLATION_TABLE)
            for text in docs["text"].cast(pa.large_binary()).to_pylist()
        ]
    )
    tokens = pc.ascii_split_whitespace(normalized.view(pa.string()))
    terms = tokens.flatten().dictionary_encode()
    sources = docs["source"].dictionary_encode()
    token_doc_idx = np.repeat(
        np.arange(len(docs), dtype=np.int32), list_lengths(tokens)
    )
    keys, term_freqs = np.unique(
        terms.indices.to_numpy() * np.int64(len(docs)) + token_doc_idx,
        return_counts=True,
    )
    term_idx, doc_idx = np.divmod(keys, len(docs))

    n_sources = len(sources.dictionary)
    keys, key_idx = np.unique(
        term_idx * n_sources + sources.indices.to_numpy()[doc_idx], return_inverse=True
    )
    fields = [
        sources.dictionary.take(keys % n_sources),
        np.bincount(key_idx, term_freqs).astype(np.int64),
    ]
    offsets = np.searchsorted(
        keys, np.arange(len(terms.dictionary) + 1) * n_sources
    ).astype(np.int32)
    columns = {
        "lang": pa.repeat(docs["lang"][0], len(terms.dictionary)),
        "term": terms.dictionary,
        "documents": np.bincount(term_idx),
        "uses": pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["source", "count"])
        ),
    }
    return pa.record_batch(columns).filter(pc.not_equal(terms.dictionary, ""))


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _TEXT_BLOCK_BYTES):
        yield from map(_count_terms, split_by_column(batch, "lang"))


def _compute_pair_divergences(
    tile: tuple[pa.Scalar, ...], low: pa.Table, high: pa.Table
) -> pa.Table:
    """Compute both divergences over one term block for each source pair across two panels, or within one panel."""

    def iter_vectors(panel: pa.Table) -> Iterator[tuple[str, SparseCounts]]:
        for source, ids, counts, mass in zip(
            *panel.select(["source", "ids", "counts", "mass"]).columns
        ):
            yield source.as_py(), SparseCounts(
                ids.values.to_numpy(), counts.values.to_numpy(), mass.as_py()
            )

    lang, _, low_panel, high_panel = (field.as_py() for field in tile)
    pairs = (
        combinations(iter_vectors(low), 2)
        if low_panel == high_panel
        else product(iter_vectors(low), iter_vectors(high))
    )
    rows = []
    for (left_source, left_counts), (right_source, right_counts) in pairs:
        forward, backward = chi_square_divergences(
            left_counts, right_counts, low["n_terms"][0].as_py()
        )
        rows += [
            (lang, left_source, right_source, forward),
            (lang, right_source, left_source, backward),
        ]
    return pa.Table.from_pylist(
        [dict(zip(_DIVERGENCE_SCHEMA.names, row)) for row in rows], _DIVERGENCE_SCHEMA
    )


def _smoothed_probability(count_col: str, mass_col: str) -> Column:
    """Compute ``sparse_merge.smoothed_probabilities`` as a column expression.

    Decimal arithmetic is slow, so it is used only when the product would overflow a long.
    """
    long_expr, decimal_expr = (
        f"(cast({count_col} + 1 AS {dtype}) * {PROBABILITY_SCALE}) div {mass_col}"
        for dtype in ("long", "decimal(20, 0)")
    )
    return expr(
        f"1 + if({count_col} < {2**63 // PROBABILITY_SCALE}, {long_expr}, {decimal_expr})"
    )


def _rank_values(df: DataFrame) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    return df.select(
        "lang", "source", "item", "value", row_number().over(window).alias("rank")
    )


@dataclass(frozen=True)
class TermCounts:
    """Checkpointed corpus term counts, used to compute source divergences and distinctive terms.

    ``terms`` has (lang, term, term_id, total, uses) for each vocabulary term, with per-source counts in ``uses``.
    ``groups`` has (lang, source, mass, lang_mass, lang_terms, lang_sources), where a mass is the sum of add-one
    smoothed counts over the language's vocabulary. A term's probability, in parts per billion, is
    1 + floor(10^9 * (count + 1) / mass), and its contribution to the chi-squared divergence of p from q is
    floor((p - q)^2 / q). All arithmetic is exact.
    """

    terms: DataFrame
    groups: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        least_documents: int = 3,
        text_col: str = "text",
        lang_col: str = "lang",
        source_col: str = "source",
    ) -> TermCounts:
        """Count terms in the full texts, keeping those in at least ``least_documents`` documents of their language.

        A term is a run of ASCII letters and non-ASCII characters, with only A-Z lowercased. Counts are pre-aggregated
        within each task and then shuffled by term, so neither a large source nor a frequent word becomes a hot key.

        Null text, language and source values are treated as empty strings. Groups with no terms are retained.
        Duplicate rows are counted separately. Empty input produces no groups. Other columns are ignored.
        """
        column_mapping = {"lang": lang_col, "source": source_col, "text": text_col}
        sanitized = docs.select(
            *(
                sanitize_text(col(column).cast("string")).alias(name)
                for name, column in column_mapping.items()
            )
        )
        # Take the document frequency from only the first exploded row (pos = 0) to avoid double counting.
        partial_counts = (
            sanitized.mapInArrow(_count_terms_in_batches, _TERM_COUNTS_SCHEMA)
            .repartition("lang", "term")
            .select("*", posexplode("uses"))
        )
        by_source = partial_counts.groupBy("lang", "term", "col.source").agg(
            F.sum("col.count").alias("count"),
            F.sum(when(col("pos") == 0, col("documents"))).alias("documents"),
        )
        by_term = by_source.groupBy("lang", "term").agg(
            F.sum("count").alias("total"),
            F.sum("documents").alias("documents"),
            collect_list(struct("source", "count")).alias("uses"),
        )
        vocabulary = by_term.where(col("documents") >= least_documents).drop(
            "documents"
        )
        terms = checkpoint(
            vocabulary.withColumn("term_id", monotonically_increasing_id())
        )

        source_counts = terms.select("lang", posexplode("uses")).selectExpr(
            "lang", "col.*", "int(pos = 0) AS new_terms"
        )
        all_source_counts = source_counts.unionByName(
            sanitized.select("lang", "source"), allowMissingColumns=True
        ).fillna(0)
        group_totals = all_source_counts.groupBy("lang", "source").agg(
            *(F.sum(name).alias(name) for name in ("count", "new_terms"))
        )
        lang_window = Window.partitionBy("lang")
        lang_terms = F.sum("new_terms").over(lang_window)
        groups = group_totals.select(
            "lang",
            "source",
            (col("count") + lang_terms).alias("mass"),
            (F.sum("count").over(lang_window) + lang_terms).alias("lang_mass"),
            lang_terms.alias("lang_terms"),
            count("*").over(lang_window).alias("lang_sources"),
        )
        return cls(terms, checkpoint(groups))

    def _uses(self) -> DataFrame:
        source_counts = self.terms.select(
            "lang", "term", "term_id", "total", inline("uses")
        )
        return source_counts.join(broadcast_if_small(self.groups), ["lang", "source"])

    def _packed(self, block_terms: int) -> DataFrame:
        """Return one row per group and term block, with ``ids`` and ``counts`` arrays and the block's ``n_terms``."""
        n_blocks = greatest(ceil(col("lang_terms") / block_terms), lit(1))
        block = pmod(xxhash64("term_id"), n_blocks)
        group_cols = ["lang", "source", "mass", "lang_sources"]
        entries = self._uses().select(
            *group_cols, block.alias("block"), struct("term_id", "count").alias("entry")
        )
        all_blocks = self.groups.select(
            *group_cols, explode(sequence(lit(0), n_blocks - 1)).alias("block")
        )
        grouped = entries.unionByName(all_blocks, allowMissingColumns=True).groupBy(
            *group_cols, "block"
        )
        packed = grouped.agg(sort_array(collect_list("entry")).alias("entries"))

        vocab_sizes = broadcast_if_small(
            self.groups.select("lang", "lang_terms").distinct()
        )
        block_sizes = (
            self.terms.join(vocab_sizes, "lang")
            .groupBy("lang", block.alias("block"))
            .count()
        )
        return packed.join(
            broadcast_if_small(checkpoint(block_sizes)), ["lang", "block"], "left"
        ).select(
            *group_cols,
            "block",
            zeroifnull("count").alias("n_terms"),
            col("entries.term_id").alias("ids"),
            col("entries.count").alias("counts"),
        )

    def source_divergences(
        self, block_terms: int = TERMS_PER_BLOCK, panel_sources: int = SOURCES_PER_PANEL
    ) -> DataFrame:
        """Return (lang, source, item, value, rank) rows with each source's divergence from every other source (``item``).

        The chi-squared divergence is summed over the language's vocabulary, and is 0 if the vocabulary is empty. Rows
        are ranked by descending value, then by item. Sources are bucketed into panels, so each array is shuffled once
        per panel rather than once per source it is compared with.
        """
        n_panels = ceil(col("lang_sources") / panel_sources)
        bucketed = checkpoint(self._packed(block_terms)).withColumn(
            "panel", pmod(xxhash64("source"), n_panels)
        )

        def replicate_to_tiles(
            partner_panels: Column, low: str, high: str
        ) -> GroupedData:
            replicated = bucketed.withColumn(
                "partner", explode(partner_panels)
            ).withColumnsRenamed({low: "low", high: "high"})
            # Both sides of the cogroup derive from the same DataFrame, so re-alias the columns to avoid ambiguity.
            return replicated.toDF(*replicated.columns).groupBy(
                "lang", "block", "low", "high"
            )

        low_side = replicate_to_tiles(
            sequence("panel", n_panels - 1), "panel", "partner"
        )
        high_side = replicate_to_tiles(
            array_remove(sequence(lit(0), "panel"), col("panel")), "partner", "panel"
        )
        block_divergences = low_side.cogroup(high_side).applyInArrow(
            _compute_pair_divergences, from_arrow_schema(_DIVERGENCE_SCHEMA)
        )
        return _rank_values(
            block_divergences.groupBy("lang", "source", "item").agg(
                F.sum("value").alias("value")
            )
        )

    def distinctive_terms(self, top_k: int = 200) -> DataFrame:
        """Return (lang, source, item, value, rank) rows for the ``top_k`` most overrepresented terms of each source.

        ``value`` is the chi-squared contribution of the term's probability in the source relative to the language.
        Rows are ranked by descending value, then by term. Each task computes a local top-k before the shuffle.
        """
        probabilities = {
            "p": _smoothed_probability("count", "mass"),
            "q": _smoothed_probability("total", "lang_mass"),
        }
        overrepresented = self._uses().withColumns(probabilities).where("p > q")
        scored = overrepresented.selectExpr(
            "lang", "source", "term AS item", "(p - q) * (p - q) div q AS value"
        )
        return _rank_values(scored).where(col("rank") <= top_k)
