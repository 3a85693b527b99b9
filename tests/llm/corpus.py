"""Small synthetic corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally and that may also appear in their input.
CONFLICTING_COLUMN_NAMES = "id size key rank offset shard cell cells item digest language score host doc row group position".split()

# Each synthetic language has its own syllables, plus a few shared with the others.
SYLLABLES = {
    "aa": "ka ke ki ko ku ta te ti to na ne ma".split(),
    "bb": "brü schö gä lich ung ver ein ber st na ne".split(),
    "cc": "eau oi qué ment è ça elle ou ier ma te".split(),
}


def table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose column name collisions."""
    spark_schema = StructType.fromDDL(schema)
    data = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    extra_cols = [
        f"'x' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in spark_schema.names
    ]
    return (
        spark.createDataFrame(data, spark_schema)
        .repartition(3)
        .selectExpr("*", *extra_cols)
    )


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2), "bb"
        ).split()
    return " ".join(words)


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def jaccard_at_least(threshold: str) -> Callable[[set, set], bool]:
    min_similarity = Fraction(threshold)
    return lambda left, right: bool(left) and len(left & right) >= min_similarity * len(
        left | right
    )


def brute_force_components(
    items: Mapping[int, object], has_edge: Callable
) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and the smallest id in its connected component."""
    neighbours = {key: set() for key in items}
    for left, right in combinations(items, 2):
        if has_edge(items[left], items[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component = {}
    for start in sorted(items):
        frontier = [start]
        while frontier:
            if (key := frontier.pop()) not in component:
                component[key] = start
                frontier += neighbours[key]
    return {key: (len(neighbours[key]), component[key]) for key in items}
