"""Detect and redact credentials in text.

Three regular expressions match known secret formats. Keys in unknown formats are detected with two character-level
Markov chains, one trained on random strings and one on ordinary identifiers: a long token is classified as a secret
if it is much more likely under the first model than under the second.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, regexp_extract_all, when

from flowgravity.llm.batches import map_texts

# Maps each kind of secret to (regex, capture group of the secret value, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"

# Key characters, grouped into classes with similar statistics: vowels and consonants by case, digits and symbols.
_CHARACTER_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "_-/",
    "+",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_KEY_CHARACTER_PATTERN = f"[{re.escape(_ALPHABET)}]"
_UUID_PATTERN = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")

_SPANS_DDL = "array<struct<kind: string, start: int, end: int, value_start: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string()}
        | dict.fromkeys(("start", "end", "value_start"), pa.int32())
    )
)


class Span(NamedTuple):
    """A match as zero-based, end-exclusive code point offsets. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def _log_transition_matrix(counts: np.ndarray) -> np.ndarray:
    """Estimate log transition probabilities from character bigram counts.

    The estimate is interpolated equally with a character-class model to smooth unseen bigrams.
    """
    membership = np.array(
        [
            [character in members for members in _CHARACTER_CLASSES]
            for character in _ALPHABET
        ],
        float,
    )
    class_counts = membership.T @ counts @ membership + 1
    class_probs = (
        membership
        @ (
            class_counts
            / class_counts.sum(axis=1, keepdims=True)
            / membership.sum(axis=0)
        )
        @ membership.T
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.log((char_probs + class_probs) / 2)


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector based on per-bigram log-likelihood ratios of random versus ordinary strings.

    A token of at least ``min_length`` key characters is a secret if its ratio reaches ``min_ratio`` nats in total
    and ``min_ratio_per_character`` on average. UUIDs are identifiers rather than credentials, so they are not scored.
    """

    pair_ratios: dict[tuple[str, str], float]
    min_length: int = 16
    min_ratio: float = 10.0
    min_ratio_per_character: float = 0.35

    @classmethod
    def train(cls, samples: DataFrame, **thresholds: float) -> SecretScanner:
        """Fit both Markov chains to (sample, is_secret) rows, ignoring rows that contain a null.

        Bigrams are counted in Spark, so at most 2 * alphabet_size^2 rows are collected to the driver. With no
        samples the two chains are identical and only the regex patterns produce matches.
        """
        bigrams = regexp_extract_all(
            "sample", lit(f"(?=({_KEY_CHARACTER_PATTERN}{{2}}))"), 1
        )
        labelled = samples.where(col("is_secret").isNotNull()).select(
            "is_secret", explode(bigrams).alias("pair")
        )
        counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
        for is_secret, (first, second), count in (
            labelled.groupBy("is_secret", "pair").count().collect()
        ):
            counts[int(is_secret), _ALPHABET.index(first), _ALPHABET.index(second)] = (
                count
            )
        ratios = _log_transition_matrix(counts[1]) - _log_transition_matrix(counts[0])
        pair_ratios = {
            (_ALPHABET[i], _ALPHABET[j]): float(ratio)
            for (i, j), ratio in np.ndenumerate(ratios)
        }
        return cls(pair_ratios, **thresholds)

    def looks_random(self, candidate: str) -> bool:
        """Return whether a token of key characters is much more likely under the random-string model.

        Bigrams are deduplicated so that repetition, such as a long run of dashes, does not inflate the score.
        """
        bigrams = dict.fromkeys(pairwise(_UUID_PATTERN.sub("", candidate)))
        ratio = sum(map(self.pair_ratios.__getitem__, bigrams))
        return ratio >= max(self.min_ratio, self.min_ratio_per_character * len(bigrams))

    def _find(self, text: str) -> list[Span]:
        spans = [
            Span(kind, *match.span(), match.start(group))
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for match in re.finditer(
            f"({_KEY_CHARACTER_PATTERN}{{{self.min_length},}})={{0,2}}", text
        ):
            if 0 in covered[match.start() : match.end(1)] and self.looks_random(
                match[1]
            ):
                spans.append(Span(RANDOM_KIND, *match.span(), match.start()))
        return sorted(spans, key=lambda span: span.start)

    def _masked_parts(self, text: str, mask: str) -> Iterator[str]:
        cursor = 0
        for start, end in sorted(
            (span.value_start, span.end) for span in self._find(text)
        ):
            if start >= cursor:
                yield text[cursor:start] + mask
            cursor = max(cursor, end)
        yield text[cursor:]

    def spans(self, text: Column | str) -> Column:
        """Return all matches in the text as an array of ``Span`` structs, ordered by start and then kind.

        Each of the ``SECRET_PATTERNS`` yields its leftmost non-overlapping matches that meet its minimum length;
        matches of different kinds may overlap. The Markov model adds tokens not already fully covered, with kind
        ``random``. Null or empty text has no matches. This is a column expression, so rows and other columns are
        unaffected.
        """
        return map_texts(
            text,
            lambda texts: pa.array(
                map(self._find, texts.to_pylist()), _SPANS_ARROW_TYPE
            ),
            _SPANS_DDL,
        )

    def redact(self, text: Column | str, mask: str = "[SECRET]") -> Column:
        """Replace each secret value with ``mask``, merging overlapping matches. Key names and nulls are preserved."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    "".join(self._masked_parts(value, mask))
                    for value in texts.to_pylist()
                ],
                pa.string(),
            )

        return when(isnotnull(text), map_texts(text, redact_batch, "string"))
