"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a stop word, called the anchor, plus the next few content words. Anchors are frequent in prose but rare
in menus, tables and ads, so the signature set captures a page's main content and ignores its boilerplate. As a
fallback, every word in a long run without anchors starts a signature, so no large section of a text is skipped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    sequence,
    size,
    transform,
    when,
)

from flowgravity.llm.batches import list_lengths, map_texts, to_list_array
from flowgravity.llm.cells import MAX_BLOCK_LOAD
from flowgravity.llm.set_join import JaccardThreshold, link_similar_sets
from flowgravity.llm.words import distinct, hash_words, mix64

# Articles and the most common auxiliary verbs in English, German, French and Spanish, one language per line.
ANCHORS = tuple("""
    a an the is are was were be been has have had
    der die das den dem des ein eine ist sind war hat
    le la les un une du est sont
    el los las una del es son
    """.split())
# Conjunctions, prepositions and pronouns in the same languages. Like anchors, these are skipped when building a chain.
FUNCTION_WORDS = tuple("""
    and or but of to in on at by for from with as that this it not
    und oder aber von zu im auf mit für sich nicht
    et ou mais de à en dans sur par pour avec au que qui pas
    y o pero por para con al se su no
    """.split())

_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def _tokenize_and_hash(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric tokens and hash them with ``hash_words``."""
    normalized = (
        text if text.isascii() else _NON_ASCII_PUNCTUATION.sub(" ", text)
        for text in texts
    )
    return hash_words(
        [text.lower().encode().translate(_PUNCTUATION_TO_SPACE) for text in normalized]
    )


@dataclass(frozen=True)
class SpotSignatures:
    """Signature extractor that takes ``chain`` content words after each anchor, with a stride of ``distance``.

    In a run of at least ``long_stretch`` words without an anchor (longer than most sentences), every word is treated
    as an anchor.
    """

    anchors: tuple[str, ...] = ANCHORS
    skipped: tuple[str, ...] = FUNCTION_WORDS
    chain: int = 2
    distance: int = 1
    long_stretch: int = 24

    def of_batch(self, texts: pa.Array) -> pa.ListArray:
        """Compute the signatures of each text in an Arrow array, which must not contain nulls."""
        words, offsets = _tokenize_and_hash(texts.to_pylist())
        doc_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        is_anchor = np.isin(words, _tokenize_and_hash(self.anchors)[0])
        is_stop_word = is_anchor | np.isin(words, _tokenize_and_hash(self.skipped)[0])
        content_positions = np.append(np.flatnonzero(~is_stop_word), len(words))
        content_cumsum = np.cumsum(~is_stop_word)

        def locate_chain_word(
            spots: np.ndarray, step: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the position of each chain's ``step``-th word and whether it lies within the same text."""
            positions = content_positions[
                np.minimum(
                    content_cumsum[spots] + step * self.distance, len(content_positions)
                )
                - 1
            ]
            return positions, positions < offsets[doc_idx[spots] + 1]

        is_spot = is_anchor.copy()
        is_spot[is_anchor] = locate_chain_word(np.flatnonzero(is_anchor), 1)[1]
        is_unanchored = np.bincount(doc_idx[is_spot], minlength=len(texts)) == 0
        run_ids = np.cumsum(is_spot) + doc_idx
        is_long_run = np.bincount(run_ids, ~is_spot) >= self.long_stretch
        spots = np.flatnonzero(is_spot | is_long_run[run_ids] | is_unanchored[doc_idx])
        hashes = mix64(words[spots])
        for step in range(1, self.chain + 1):
            positions, in_bounds = locate_chain_word(spots, step)
            hashes[in_bounds] = mix64(hashes[in_bounds] + words[positions[in_bounds]])
        hashes_by_doc = np.split(
            hashes.view(np.int64), np.searchsorted(spots, offsets[1:])
        )[:-1]
        return to_list_array(
            [distinct(signatures) for signatures in hashes_by_doc], np.int64
        )

    def of(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text: its distinct signature hashes as a sorted ``array<long>``.

        Words are case-insensitive alphanumeric runs. A chain truncated by the end of the text is kept if it has at
        least one word. If a text or long run contains no such chain, every word in it is treated as an anchor, so
        short texts, lists and other languages can still be distinguished. Null text or text without words has an
        empty fingerprint. This is a column expression, so rows and other columns are unaffected.
        """
        return map_texts(text, self.of_batch, "array<long>")


def jaccard_similarity(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 if both are empty, and 0 if it is below ``at_least``.

    The set comparison is skipped when the lengths alone show that ``at_least`` cannot be reached.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    union_size = size(array_union(left, right))
    similarity = (min_size + max_size - union_size) / union_size
    pruned = when(max_size == 0, 1.0).when(
        (min_size == 0) | (min_size / max_size < at_least), 0.0
    )
    return (pruned.when(similarity < at_least, 0.0) if at_least else pruned).otherwise(
        similarity
    )


def _to_hex(fingerprint_col: str) -> Column:
    return lower(
        array_join(
            transform(
                fingerprint_col, lambda signature: lpad(F.hex(signature), 16, "0")
            ),
            "",
        )
    )


def compare_versions(
    docs: DataFrame,
    version_cols: Sequence[str],
    signatures: SpotSignatures = SpotSignatures(),
    *,
    at_least: float = 0.0,
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint ``text_col`` and each of ``version_cols``, and score each version's similarity to ``text_col``.

    Adds ``fingerprint`` and ``n_signatures``, plus ``<name>_fingerprint`` and ``near_<name>`` (the
    ``jaccard_similarity``) for each version. Fingerprints are encoded with 16 hex digits per signature, so equal sets
    produce equal strings.

    Null text is treated as empty. All rows, including duplicates, are kept along with their other columns; existing
    columns with an output column's name are overwritten. Empty input returns no rows. No shuffle is required.
    """
    fingerprint_cols = {"fingerprint": text_col} | {
        f"{name}_fingerprint": name for name in version_cols
    }
    reference = col("fingerprint")
    return (
        docs.withColumns(
            {name: signatures.of(text) for name, text in fingerprint_cols.items()}
        )
        .withColumn("n_signatures", size(reference))
        .withColumns(
            {
                f"near_{name}": jaccard_similarity(
                    reference, col(f"{name}_fingerprint"), at_least
                )
                for name in version_cols
            }
        )
        .withColumns({name: _to_hex(name) for name in fingerprint_cols})
    )


def length_partition(length: Column, threshold: float) -> Column:
    """Return the index partition for a fingerprint length. Possible matches are in the same or an adjacent partition."""
    return floor(log(greatest(length, lit(1))) / math.log(2 / threshold)).cast("int")


def _verify_candidates(
    sets: pa.ListArray,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
    threshold: JaccardThreshold,
) -> np.ndarray:
    lengths = list_lengths(sets)
    left_lengths = lengths[left, None]
    right_lengths = lengths[right]
    return threshold.verify(
        sets,
        left,
        right,
        wanted
        & threshold.is_met(
            np.minimum(left_lengths, right_lengths), left_lengths, right_lengths
        ),
    )


def match_fingerprints(
    docs: DataFrame,
    signatures: SpotSignatures = SpotSignatures(),
    *,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_seats: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Cluster documents whose fingerprints have a Jaccard similarity of at least ``threshold``.

    Returns one (``id_col``, n_signatures, component_id) row per document, where ``component_id`` is the smallest id in
    its connected component. The inverted index is partitioned by fingerprint length, and each fingerprint is listed in
    its own partition and that of its shortest possible match. Candidate pairs are pruned by their rarest signatures
    and their lengths before the similarity is computed, with no false negatives.

    Empty fingerprints never match. Ids must be integers. Rows with a null id are dropped, and rows that share an id
    are deduplicated deterministically. Empty input returns no rows. Other columns are ignored.
    """
    jaccard_threshold = JaccardThreshold.of(threshold)

    def index_partitions(length: Column) -> Column:
        return sequence(
            length_partition(floor(length * threshold), threshold),
            length_partition(length, threshold),
        )

    components = link_similar_sets(
        docs.select(col(id_col).cast("long").alias("id"), col(text_col).alias("text")),
        signatures.of_batch,
        jaccard_threshold,
        partial(_verify_candidates, threshold=jaccard_threshold),
        every_link=False,
        partitions=index_partitions,
        block_seats=block_seats,
    )
    return components.select(
        col("id").alias(id_col), col("size").alias("n_signatures"), "component_id"
    )
