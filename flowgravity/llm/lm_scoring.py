"""Text scoring with a neural language model trained on the corpus itself.

Every word is counted in a table that grows with the corpus. The most frequent words get their own symbols in a
``LogBilinear`` network. Every other word maps to the symbol of its suffix bucket and takes a share of that symbol's
probability in proportion to its smoothed count. Every word therefore has a probability, and these sum to one.

Training runs for one epoch. Texts are randomly assigned to shards; each round trains one replica of the network per
shard on a subset of the shards, then averages the replicas' parameters (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from flowgravity.llm.batches import coalesce_batches, iter_slices, sanitize_text
from flowgravity.llm.log_bilinear import END, LogBilinear
from flowgravity.llm.neighbours import with_duplicate_index
from flowgravity.llm.words import normalize_ascii, hash_words, hash_word_suffixes
from flowgravity.runtime import checkpoint, run_concurrently

SMOOTHING = 0.1

_TEXT_BLOCK_BYTES = 16 * 1024 * 1024
_REDUCE_FAN_IN = 32


@dataclass(frozen=True)
class ScorerConfig:
    """Network size and training hyperparameters.

    The network has symbols for the ``shortlist`` most frequent words and for ``endings`` suffix buckets. Each round
    uses as many shards of about ``shard_tokens`` tokens as needed, and at least ``least_shards``. Words with a relative
    frequency of at least 1 / ``lexicon_size``, of which there are at most ``lexicon_size``, are sent to every task.
    Counts for the remaining words are looked up with a join, which is therefore free of hot keys.
    """

    context: int = 3
    dimensions: int = 16
    shortlist: int = 3_583
    endings: int = 512
    rate: float = 0.15
    rounds: int = 4
    least_shards: int = 6
    shard_tokens: int = 2_000_000
    lexicon_size: int = 1 << 21
    seed: int = 0


def _hash_words(
    texts: pa.Array, endings: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and suffix bucket of every word, and the offsets of the texts in those arrays."""
    normalized = normalize_ascii(texts)
    hashes, offsets = hash_words(normalized)
    return (
        hashes.view(np.int64),
        (hash_word_suffixes(normalized) % endings).astype(np.int16),
        offsets,
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], endings: int
) -> Iterator[pa.RecordBatch]:
    for block in coalesce_batches(batches, _TEXT_BLOCK_BYTES):
        hashed_slices = [
            _hash_words(texts, endings) for texts in iter_slices(block["text"])
        ]
        words, suffixes, lengths = map(
            np.concatenate,
            zip(
                *(
                    (hashes, buckets, np.diff(offsets))
                    for hashes, buckets, offsets in hashed_slices
                )
            ),
        )
        train_mask = np.repeat(block["learn"].to_numpy(zero_copy_only=False), lengths)
        word_ids, unique_words = pd.factorize(words)
        suffix_by_word = np.empty(len(unique_words), np.int16)
        suffix_by_word[word_ids] = suffixes
        train_counts, total_counts = (
            np.bincount(ids, minlength=len(unique_words))
            for ids in (word_ids[train_mask], word_ids)
        )
        yield pa.record_batch(
            {
                "word": unique_words,
                "ending": suffix_by_word,
                "count": train_counts,
                "uses": total_counts,
            }
        )


@dataclass(frozen=True)
class Lexicon:
    """Word counts and the mapping from words to network symbols.

    Common words are held in the ``words`` and ``counts`` arrays, and the first ``shortlist`` of them have their own
    symbols. ``table`` holds the training ``count`` of every other ``word``. ``masses`` holds the smoothed counts of
    ``END``, the shortlisted words and the suffix buckets, and ``symbols`` their IDs in the network. Each suffix bucket
    reserves probability mass for one out-of-vocabulary word.
    """

    table: DataFrame
    words: np.ndarray
    counts: np.ndarray
    shortlist: int
    masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, texts_df: DataFrame, config: ScorerConfig) -> Lexicon:
        """Build a lexicon from (text, learn) rows. Non-training rows only affect which words are treated as common."""
        count_words = partial(_count_words, endings=config.endings)
        partial_counts_df = texts_df.mapInArrow(
            count_words, "word long, ending short, count long, uses long"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("count", "uses"))
        counts_df = checkpoint(
            partial_counts_df.groupBy("word").agg(
                F.min("ending").alias("ending"), *sum_exprs
            )
        )
        by_suffix_df = counts_df.groupBy("ending").agg(
            F.sum("count"), count_if(col("count") > 0), F.sum("uses")
        )
        n_texts, suffix_rows = run_concurrently(
            texts_df.sparkSession, texts_df.where("learn").count, by_suffix_df.collect
        )
        train_counts, distinct_counts, total_counts = suffix_stats = np.zeros(
            (3, config.endings), np.int64
        )
        for suffix, *stats in suffix_rows:
            suffix_stats[:, suffix] = stats

        min_train_count, min_total_count = (
            max(math.ceil(values.sum() / config.lexicon_size), 1)
            for values in (train_counts, total_counts)
        )
        is_common = (col("count") >= min_train_count) | (col("uses") >= min_total_count)
        common_words = (
            counts_df.where(is_common)
            .drop("uses")
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )
        words, suffixes, counts = (
            common_words[name].to_numpy() for name in ("word", "ending", "count")
        )
        shortlist = min(
            config.shortlist, int(np.count_nonzero(counts >= min_train_count))
        )
        n_tokens = int(train_counts.sum()) + n_texts
        n_distinct = int(distinct_counts.sum()) + (n_texts > 0)
        np.subtract.at(train_counts, suffixes[:shortlist], counts[:shortlist])
        np.subtract.at(distinct_counts, suffixes[:shortlist], 1)
        masses = (
            np.concatenate(
                [
                    [n_texts],
                    counts[:shortlist],
                    train_counts + SMOOTHING * distinct_counts,
                ]
            )
            + SMOOTHING
        )
        rare_df = counts_df.where(~is_common & (col("count") > 0)).select(
            "word", "count"
        )
        return cls(
            rare_df, words, counts, shortlist, masses, n_texts, n_tokens, n_distinct
        )

    @cached_property
    def symbols(self) -> np.ndarray:
        """The symbol ID of each entry in ``masses``. ``END`` keeps its ID; the rest are ranked by descending mass."""
        ranks = np.argsort(np.argsort(-self.masses[1:], kind="stable"))
        return np.concatenate([[END], ranks + 1]).astype(np.uint16)

    def encode(self, texts_df: DataFrame) -> DataFrame:
        """Encode (kept, learn, text) rows as ``symbols`` with partial sums from the common words, and checkpoint them.

        ``rare`` lists the remaining words, whose counts are joined in later. ``key`` is a unique row ID, and
        ``content`` is a content hash shared by duplicate rows.
        """
        words = self.words
        symbols = self.symbols
        shortlist = self.shortlist
        n_texts = self.n_texts
        counts = np.append(self.counts, 0)
        log_masses = np.log10(self.masses)

        def encode_texts(
            texts: pa.Array, word_index: pd.Index, log_counts: np.ndarray
        ) -> dict[str, np.ndarray | pa.Array]:
            hashes, suffixes, offsets = _hash_words(texts, len(symbols) - shortlist - 1)
            word_ids = word_index.get_indexer(hashes)
            text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
            mass_indices = 1 + np.where(
                (word_ids >= 0) & (word_ids < shortlist),
                word_ids,
                shortlist + suffixes.astype(np.int64),
            )
            sequences = np.split(
                np.insert(symbols[mass_indices], offsets[1:], END),
                offsets[1:-1] + np.arange(1, len(texts)),
            )
            rare_positions = np.flatnonzero(word_ids < 0)

            def sum_by_text(values: np.ndarray) -> np.ndarray:
                return np.bincount(text_ids, values, len(texts))

            return {
                "symbols": pa.array(
                    [sequence.tobytes() for sequence in sequences], pa.binary()
                ),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, offsets).astype(np.int32),
                    hashes[rare_positions],
                ),
                "n_known": sum_by_text(counts[word_ids] > 0).astype(np.int64)
                + (n_texts > 0),
                "log_counts": sum_by_text(log_counts[word_ids]) + log_masses[0],
                "log_masses": sum_by_text(log_masses[mass_indices]) + log_masses[0],
            }

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            word_index = pd.Index(words)
            log_counts = np.log10(counts + SMOOTHING)
            for batch in batches:
                for texts in iter_slices(batch["text"]):
                    rows, batch = batch[: len(texts)], batch[len(texts) :]
                    yield pa.record_batch(
                        {name: rows[name] for name in passthrough_cols}
                        | encode_texts(texts, word_index, log_counts)
                    )

        passthrough_cols = ["kept", "learn"]
        encoded_schema = "symbols binary, rare array<long>, n_known long, log_counts double, log_masses double"
        encoded_df = texts_df.mapInArrow(
            encode_partition,
            f"{texts_df.select(*passthrough_cols).schema.toDDL()}, {encoded_schema}",
        )
        content_hash = struct(xxhash64(to_json("kept"), "symbols").alias("hash"))
        return checkpoint(
            encoded_df.withColumns(
                {"key": monotonically_increasing_id(), "content": content_hash}
            )
        )


def _unpack_symbols(symbols: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(symbols.to_pylist()), np.uint16)


def _sum_replicas(copies: pa.Table) -> pa.Table:
    """Sum the replicas' update vectors, in shard order so that the result is deterministic."""
    copies = copies.sort_by("shard")
    total = sum(
        np.frombuffer(update.as_buffer(), np.float32).astype(np.float64)
        for update in copies["change"]
    )
    return pa.table(
        {
            "shard": [copies["shard"][0].as_py() // _REDUCE_FAN_IN],
            "change": [np.float32(total).tobytes()],
        }
    )


def _train_round(
    network: LogBilinear, sharded_df: DataFrame, n_shards: int, config: ScorerConfig
) -> LogBilinear:
    """Train one replica per shard of (shard, symbols) rows, then take their token-weighted mean by tree reduction."""

    def flatten_state(model: LogBilinear) -> np.ndarray:
        return np.concatenate([model.weights.ravel(), model.squares])

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        symbols = _unpack_symbols(shard["symbols"].sort())
        replica = network.trained_on(
            symbols, config.rate, np.random.default_rng([config.seed, shard_id])
        )
        update = np.append(flatten_state(replica) - flatten_state(network), 1) * len(
            symbols
        )
        return pa.table(
            {"shard": [shard_id], "change": [update.astype(np.float32).tobytes()]}
        )

    schema = "shard long, change binary"
    updates_df = (
        sharded_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, schema)
    )
    while n_shards > _REDUCE_FAN_IN:
        n_shards = math.ceil(n_shards / _REDUCE_FAN_IN)
        updates_df = updates_df.groupBy(
            expr(f"shard div {_REDUCE_FAN_IN}")
        ).applyInArrow(_sum_replicas, schema)
    if not len(partial_sums := updates_df.toArrow()):
        return network
    total = np.frombuffer(_sum_replicas(partial_sums)["change"][0].as_py(), np.float32)
    weights, squares = np.split(
        flatten_state(network) + total[:-1] / total[-1], [network.weights.size]
    )
    return replace(
        network, weights=weights.reshape(network.weights.shape), squares=squares
    )


def _train(
    encoded_df: DataFrame, lexicon: Lexicon, config: ScorerConfig
) -> LogBilinear:
    unigram = lexicon.masses[np.argsort(lexicon.symbols)] / lexicon.masses.sum()
    network = LogBilinear.untrained(
        unigram, config.context, config.dimensions, config.seed
    )
    n_shards = max(
        math.ceil(lexicon.n_tokens / config.rounds / config.shard_tokens),
        config.least_shards,
    )
    train_df = with_duplicate_index(
        encoded_df.where("learn").select("content", "symbols"), "content"
    )
    bucket = pmod(
        xxhash64(lit(config.seed), "content", "copy"), config.rounds * n_shards
    ).alias("lot")
    for round_index in range(config.rounds):
        round_df = train_df.select(bucket, "symbols").where(
            f"lot div {n_shards} = {round_index}"
        )
        network = _train_round(
            network,
            round_df.selectExpr(f"int(lot % {n_shards}) AS shard", "symbols"),
            n_shards,
            config,
        )
    return network


def _texts(
    docs: DataFrame, train_filter: Column, keep: Sequence[str], text_col: str
) -> DataFrame:
    is_train = coalesce(train_filter, lit(False)).alias("learn")
    return docs.select(
        struct(*keep).alias("kept"), is_train, sanitize_text(text_col).alias("text")
    )


@dataclass(frozen=True)
class TextScorer:
    """A trained model. Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end token."""

    lexicon: Lexicon
    network: LogBilinear

    @classmethod
    def train_and_score(
        cls,
        docs: DataFrame,
        train_filter: Column,
        config: ScorerConfig = ScorerConfig(),
        *,
        keep: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> tuple[TextScorer, DataFrame]:
        """Train on the documents matching ``train_filter``, then ``score`` all documents. Scans the texts twice.

        Duplicate rows are trained on each time. With no training rows, all suffix buckets are equally likely. Words
        are identified by 64-bit hashes. The model is independent of row order and partitioning.
        """
        if config.shortlist + config.endings >= 2**15:
            raise ValueError("the network has room for 32,767 words and endings")
        texts_df = _texts(docs, train_filter, keep, text_col)
        lexicon = Lexicon.of(texts_df.drop("kept"), config)
        encoded_df = lexicon.encode(texts_df)
        scorer = cls(lexicon, _train(encoded_df, lexicon, config))
        return scorer, scorer._scores(encoded_df)

    def score(
        self,
        docs: DataFrame,
        *,
        keep: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Return one row per document, with the ``keep`` columns and four metrics computed over its full text.

        ``n_tokens`` is the token count, and ``n_known`` counts the tokens seen in training. ``score`` is the log10
        probability of the text. ``base_score`` is the same under a unigram baseline, which gives a token the probability
        (c + 0.1) / (N + 0.1 (V + 1)), where c is its count among N training tokens, of which V are distinct.

        A null or empty text consists of just the end token. All rows are returned, including duplicates and rows with
        null IDs. Empty input produces empty output. Other columns are ignored.
        """
        return self._scores(
            self.lexicon.encode(_texts(docs, lit(False), keep, text_col))
        )

    def _scores(self, encoded_df: DataFrame) -> DataFrame:
        network, lexicon = self.network, self.lexicon

        def score_sequences(sequences: pa.Array) -> pa.Array:
            text_ids = np.repeat(
                np.arange(len(sequences)), pc.binary_length(sequences).to_numpy() // 2
            )
            log_probs = network.log_probabilities(_unpack_symbols(sequences))
            return pa.array(
                np.bincount(text_ids, log_probs, len(sequences)) / math.log(10),
                pa.float64(),
            )

        rare_df = encoded_df.select("key", explode("rare").alias("word")).join(
            lexicon.table, "word"
        )
        log_count_gain = F.sum(log10(col("count") / SMOOTHING + 1))
        rare_stats_df = rare_df.groupBy("key").agg(
            count("*").alias("n_rare"), log_count_gain.alias("gain")
        )
        scored_df = encoded_df.drop("rare").withColumns(
            {
                "n_tokens": expr("octet_length(symbols) div 2"),
                "of_symbols": arrow_udf(score_sequences, "double")("symbols"),
            }
        )
        log_counts = col("log_counts") + zeroifnull("gain")
        log_normalizer = math.log10(
            lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + 1)
        )
        return scored_df.join(rare_stats_df, "key", "left").select(
            "kept.*",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
            (log_counts - col("n_tokens") * log_normalizer).alias("base_score"),
            (col("of_symbols") + log_counts - col("log_masses")).alias("score"),
        )
