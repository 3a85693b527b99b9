"""Extract the main text of web pages by removing boilerplate that repeats across a host.

The visible tokens of a host's pages are concatenated, and a suffix array finds long token runs (n-grams) that occur on
several distinct pages. Text covered by those runs is removed. The remaining text is then filtered by its markup, which
catches non-repeating boilerplate such as a one-off ad.

Each host is split into shards, each with its own suffix array, and per-run page counts are aggregated across shards in
two exchanges. The first sends about one byte per run and tells each shard which of its runs may be frequent. The second
sends full hashes and page fingerprints for those candidates only. Both are keyed by stripe, a hash partition of the
host's runs, so no task receives more than a few shards' worth of data.
"""

from __future__ import annotations

import marshal
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowgravity.llm.batches import iter_slices, sanitize_text
from flowgravity.llm.html_blocks import FRAME, Block, main_blocks, visible_blocks
from flowgravity.llm.repeated_runs import ZONE_MASK, TokenStream
from flowgravity.llm.words import segment_positions
from flowgravity.runtime import broadcast_if_small, checkpoint

BLOCK_SEPARATOR = "\n\n"
# Approximate per-shard limits on page count and HTML bytes. A host's pages are assigned to shards at random.
SHARD_PAGES = 4_096
SHARD_BYTES = 4 * 1024 * 1024

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_SHARDS_PER_STRIPE = 4
# The first exchange buckets runs by these hash bits, which leaves about a dozen empty buckets per occupied one.
_COUNTER_MASK = (1 << 28) - 1
_MESSAGE_SCHEMA = pa.schema(
    {"host": pa.string()}
    | dict.fromkeys(("shard", "stripe", "host_pages"), pa.int64())
    | {"content": pa.binary()}
)


def _packed(*arrays: np.ndarray) -> bytes:
    """Serialize and compress integer arrays, byte-shuffled so that bytes of equal significance are adjacent."""
    planes = [
        array.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
        for array in arrays
    ]
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return compressor.compress(marshal.dumps(planes)) + compressor.flush()


def _unpack_arrays(content: pa.Scalar) -> list[np.ndarray]:
    planes = marshal.loads(zlib.decompress(content.as_py()))
    return [
        np.frombuffer(array, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
        for array in planes
    ]


def _build_message(source: pa.Table, row_idx: int, **fields: object) -> dict:
    """Build a message from ``fields`` and the host and shard columns of a row in ``source``."""
    return {
        name: source[name][row_idx].as_py() for name in ("host", "shard", "host_pages")
    } | fields


def _assign_stripes(shard: pa.Table, runs: np.ndarray) -> np.ndarray:
    return (runs >> 32) % -(-shard["shards"][0].as_py() // _SHARDS_PER_STRIPE)


def _route_to_stripes(
    shard: pa.Table, runs: np.ndarray, content: Callable[[np.ndarray], bytes]
) -> Iterator[dict]:
    """Partition ``runs`` by stripe and yield one message per non-empty stripe, calling ``content`` on its run indices."""
    stripes = _assign_stripes(shard, runs)
    host_pages = shard["host_pages"][0].as_py() or len(shard)
    order = np.argsort(stripes << 32 | runs & _COUNTER_MASK)
    for indices in (
        np.split(order, np.flatnonzero(np.diff(stripes[order])) + 1)
        if len(runs)
        else ()
    ):
        yield _build_message(
            shard,
            0,
            stripe=stripes[indices[0]],
            host_pages=host_pages,
            content=content(indices),
        )


def _isin(values: np.ndarray, lookup_arrays: list[np.ndarray]) -> np.ndarray:
    return pd.Index(values).isin(np.concatenate(lookup_arrays))


def _count_words(texts: Iterable[str]) -> int:
    return sum(text.count(" ") + 1 for text in texts if text)


@dataclass(frozen=True)
class BoilerplateDetector:
    """Detect runs of ``run_length`` tokens that repeat in the same zone on enough of a host's pages to be boilerplate.

    The threshold is two pages in the ``FRAME`` zone and ``least_pages`` in ``DOUBTED``. Elsewhere it is
    ``template_pages`` regardless of host size or, for a small host, at least ``least_pages`` and ``least_share`` of its
    pages. Because articles quote each other, ``ARTICLE`` requires at least ``article_pages`` and ``article_share`` of
    the host's pages, and ``STORY`` (the paragraphs after the title of an unmarked article) at least ``story_share``.

    Duplicate copies of an article do not count as a template. Outside ``FRAME``, the required number of pages, capped
    at ``template_pages``, must each have distinct page-specific text that makes up at least half of their prose.
    """

    run_length: int = 8
    least_pages: int = 3
    least_share: float = 0.5
    article_pages: int = 5
    article_share: float = 0.8
    template_pages: int = 10
    story_share: float = 0.2

    def pages_needed(self, host_pages: int) -> np.ndarray:
        """Return the page count thresholds, indexed by zone."""
        plain_min = min(
            self.template_pages, max(self.least_pages, self.least_share * host_pages)
        )
        story_min = max(plain_min, self.story_share * host_pages)
        return np.array(
            [
                2,
                self.least_pages,
                plain_min,
                story_min,
                max(self.article_pages, self.article_share * host_pages),
            ]
        )

    def _stream(self, shard: pa.Table) -> TokenStream:
        return TokenStream(_deserialize_pages(shard), self.run_length)

    def _tally(self, shard: pa.Table) -> Iterator[dict]:
        """Yield the hash bucket and page count of every run in a shard."""
        if shard["host"][0].is_valid and (
            len(shard) > 1 or shard["host_pages"][0].is_valid
        ):
            runs, page_counts, _ = self._stream(shard).sightings()
            buckets = runs & _COUNTER_MASK
            yield from _route_to_stripes(
                shard,
                runs,
                lambda idx: _packed(np.diff(buckets[idx], prepend=0), page_counts[idx]),
            )

    def _suspects(self, partial_counts: pa.Table) -> Iterator[dict]:
        """Sum the page counts within a stripe and yield, for each shard, its buckets that meet the threshold."""
        deltas, page_counts = zip(*map(_unpack_arrays, partial_counts["content"]))
        buckets = [np.cumsum(shard_deltas) for shard_deltas in deltas]
        codes, unique_buckets = pd.factorize(np.concatenate(buckets))
        thresholds = self.pages_needed(partial_counts["host_pages"][0].as_py())[
            unique_buckets & ZONE_MASK
        ]
        is_frequent = (np.bincount(codes, np.concatenate(page_counts)) >= thresholds)[
            codes
        ]
        for i, shard_buckets in enumerate(buckets):
            selected = shard_buckets[is_frequent[: len(shard_buckets)]]
            is_frequent = is_frequent[len(shard_buckets) :]
            if len(selected):
                content = _packed(np.diff(selected, prepend=0))
                yield _build_message(
                    partial_counts,
                    i,
                    stripe=partial_counts["stripe"][0].as_py(),
                    content=content,
                )

    def _evidence(self, shard: pa.Table, candidates: pa.Table) -> Iterator[dict]:
        """Yield a shard's candidate runs, each with its page count and the distinct fingerprints of those pages."""
        if not len(candidates):
            return
        stripes = candidates["stripe"].to_numpy()
        stream = self._stream(shard)
        buckets = [
            stripe << 32 | np.cumsum(*_unpack_arrays(deltas))
            for stripe, deltas in zip(stripes, candidates["content"])
        ]

        def is_candidate(runs: np.ndarray) -> np.ndarray:
            return _isin(
                _assign_stripes(shard, runs) << 32 | runs & _COUNTER_MASK, buckets
            )

        runs, page_counts, page_idx = stream.sightings()
        mask = is_candidate(runs)
        runs, page_counts, page_idx = (
            runs[mask],
            page_counts[mask],
            page_idx[np.repeat(mask, page_counts)],
        )
        run_idx = np.repeat(np.arange(len(runs)), page_counts)
        page_fingerprints = stream.own_marks(stream.covered(is_candidate(stream.runs)))[
            page_idx
        ].astype(np.uint32)
        pairs = np.unique(
            (run_idx << 32 | page_fingerprints)[
                (page_fingerprints != 0) & (runs[run_idx] & ZONE_MASK != FRAME)
            ]
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(runs) + 1))
        n_fingerprints = np.minimum(np.diff(offsets), self.template_pages)

        def encode_payload(idx: np.ndarray) -> bytes:
            fingerprints = pairs[
                np.repeat(offsets[idx], n_fingerprints[idx])
                + segment_positions(n_fingerprints[idx])
            ].astype(np.uint32)
            # Dictionary-encode the fingerprints, since the runs of a long passage share the same few values.
            return _packed(
                runs[idx],
                page_counts[idx],
                n_fingerprints[idx],
                *pd.factorize(fingerprints),
            )

        yield from _route_to_stripes(shard, runs, encode_payload)

    def _confirmed(self, run_stats: pa.Table) -> Iterator[dict]:
        """Verify the candidates within a stripe and yield, for each shard, its runs that are boilerplate."""
        runs, page_counts, n_fingerprints, fingerprint_codes, dictionaries = zip(
            *map(_unpack_arrays, run_stats["content"])
        )
        run_codes, unique_runs = pd.factorize(np.concatenate(runs))
        fingerprints = np.concatenate(
            list(map(np.take, dictionaries, fingerprint_codes))
        )
        pairs = np.unique(
            np.repeat(run_codes, np.concatenate(n_fingerprints)) << 32 | fingerprints
        )
        zones = unique_runs & ZONE_MASK
        n_distinct = np.bincount(pairs >> 32, minlength=len(unique_runs))
        thresholds = self.pages_needed(run_stats["host_pages"][0].as_py())[zones]
        is_diverse = (zones == FRAME) | (
            n_distinct >= np.minimum(thresholds, self.template_pages)
        )
        is_boilerplate = (
            is_diverse
            & (np.bincount(run_codes, np.concatenate(page_counts)) >= thresholds)
        )[run_codes]
        for i, shard_runs in enumerate(runs):
            selected = shard_runs[is_boilerplate[: len(shard_runs)]]
            is_boilerplate = is_boilerplate[len(shard_runs) :]
            if len(selected):
                yield _build_message(run_stats, i, content=_packed(selected))

    def find(self, by_shard: GroupedData) -> GroupedData:
        """Return the boilerplate runs of each shard as messages grouped by host and shard."""
        schema = from_arrow_schema(_MESSAGE_SCHEMA)

        def to_table(messages: Iterator[dict]) -> pa.Table:
            return pa.Table.from_pylist(list(messages), _MESSAGE_SCHEMA)

        def reduce_by_stripe(
            messages_df: DataFrame, reducer: Callable[[pa.Table], Iterator[dict]]
        ) -> GroupedData:
            reduced_df = messages_df.groupBy("host", "stripe").applyInArrow(
                lambda stripe: to_table(reducer(stripe)), schema
            )
            return reduced_df.groupBy("host", "shard")

        candidates = reduce_by_stripe(
            by_shard.applyInArrow(lambda shard: to_table(self._tally(shard)), schema),
            self._suspects,
        )
        stats_df = by_shard.cogroup(candidates).applyInArrow(
            lambda shard, buckets: to_table(self._evidence(shard, buckets)), schema
        )
        return reduce_by_stripe(stats_df, self._confirmed)

    def remove(self, shard: pa.Table, boilerplate_runs: pa.Table) -> pa.Table:
        """Return the main text of each page in a shard, with counts of the words removed as repeats and by markup."""
        pages = cleaned_pages = _deserialize_pages(shard)
        if len(boilerplate_runs):
            stream = TokenStream(pages, self.run_length)
            runs = [
                _unpack_arrays(content)[0] for content in boilerplate_runs["content"]
            ]
            cleaned_pages = stream.without(stream.covered(_isin(stream.runs, runs)))
        texts = list(map(main_blocks, cleaned_pages))
        n_visible, n_unique = (
            np.array([_count_words(block.text for block in page) for page in page_list])
            for page_list in (pages, cleaned_pages)
        )
        removed_counts = {
            "repeated_words": n_visible - n_unique,
            "framing_words": n_unique - list(map(_count_words, texts)),
        }
        return pa.table(
            {
                "id": shard["id"],
                "url": shard["url"],
                "text": list(map(BLOCK_SEPARATOR.join, texts)),
            }
            | removed_counts
        )


def _deserialize_pages(shard: pa.Table) -> list[list[Block]]:
    return [
        list(map(Block._make, marshal.loads(zlib.decompress(page))))
        for page in shard["blocks"].to_pylist()
    ]


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's HTML with its compressed blocks, and its row hash (``lot``) with a shard number.

    Duplicate rows are distributed across shards round-robin.
    """
    hash_counts = Counter()
    partition_salt = zlib.crc32(str(TaskContext.get().partitionId()).encode())
    for batch in batches:
        for markup in iter_slices(batch["html"]):
            rows = batch[: len(markup)]
            batch = batch[len(markup) :]
            shard_ids = []
            for row_hash, n_shards in zip(
                rows["lot"].to_pylist(), rows["shards"].to_pylist()
            ):
                hash_counts[row_hash] += 1
                shard_ids.append(
                    (row_hash + partition_salt + hash_counts[row_hash]) % n_shards
                )
            blocks = (
                marshal.dumps(list(map(tuple, visible_blocks(page))))
                for page in markup.to_pylist()
            )
            sharded = rows.drop_columns(["html", "lot"]).append_column(
                "shard", pa.array(shard_ids, pa.int64())
            )
            yield sharded.append_column(
                "blocks", pa.array(map(zlib.compress, blocks), pa.binary())
            )


def extract_main_text(
    pages: DataFrame,
    boilerplate: BoilerplateDetector = BoilerplateDetector(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Extract the main text from each page's full HTML.

    Returns one row (``id_col``, ``url_col``, text, repeated_words, framing_words) per page.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    by a blank line. ``repeated_words`` counts the visible words removed because they repeat across the host, and
    ``framing_words`` counts the non-repeating words removed based on markup or position. The HTML is parsed once and
    is not shuffled unless more than a million hosts need sharding; the parsed text is shuffled once, compressed.

    Null or empty HTML produces an empty text, and malformed HTML is parsed on a best-effort basis. A page whose URL is
    null or has no host is cleaned using its markup only. Every row is returned, including those with null or duplicate
    ids. Empty input produces no rows. Other columns are ignored.
    """
    host = nullif(lower(regexp_extract(url_col, _HOST_PATTERN, 1)), lit(""))
    input_df = pages.select(
        col(id_col).alias("id"),
        col(url_col).cast("string").alias("url"),
        when(octet_length(html_col) > 0, host).alias("host"),
        sanitize_text(html_col).alias("html"),
    )
    n_shards = ceil(
        greatest(count("*") / shard_pages, F.sum(octet_length("html")) / SHARD_BYTES)
    )
    host_sizes_df = input_df.groupBy(col("host").alias("large")).agg(
        count("*").alias("host_pages"), n_shards.alias("shards")
    )
    large_hosts_df = broadcast_if_small(checkpoint(host_sizes_df.where("shards > 1")))
    joined_df = (
        input_df.join(large_hosts_df, col("host").eqNullSafe(col("large")), "left")
        .drop("large")
        .fillna({"shards": 1})
    )
    hashed_df = joined_df.withColumn("lot", xxhash64("id", "url", "html"))

    parsed_df = hashed_df.mapInArrow(
        _parse_pages,
        f"{joined_df.drop('html').schema.toDDL()}, shard long, blocks binary",
    )
    by_shard = parsed_df.groupBy("host", "shard")
    cleaned_df = by_shard.cogroup(boilerplate.find(by_shard)).applyInArrow(
        lambda shard, runs: boilerplate.remove(shard, runs),
        f"{input_df.select('id', 'url').schema.toDDL()}, text string, repeated_words long, framing_words long",
    )
    return cleaned_df.toDF(id_col, url_col, *cleaned_df.columns[2:])
