"""Language identification for texts that may mix several languages.

Each language is a distribution over hashed character n-grams, which gives every word a likelihood. A text is modelled
as words drawn from a mixture of languages: expectation-maximisation estimates the proportions, and a language
is selected only if it raises the log-likelihood by more than a penalty (Lui, Lau and Baldwin, 2014).

The model is a table with one row per language. Texts are scored against one block of languages at a time, and each
text's top candidates are carried over to the next block, so neither the driver nor a task holds more than one block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    log,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from flowgravity.llm.batches import (
    split_by_column,
    coalesce_batches,
    iter_slices,
    sanitize_text,
)
from flowgravity.llm.words import distinct, segment_positions, runs
from flowgravity.runtime import checkpoint, with_pushdown_barrier, release

UNDETERMINED = "und"
# A model block is a NUM_FEATURES x LANGUAGES_PER_BLOCK float32 matrix (32 MB).
NUM_FEATURES = 1 << 17
LANGUAGES_PER_BLOCK = 64
# Longer texts are split into sections of this many characters to bound the size of the word-by-language matrix.
SECTION_LENGTH = 1 << 17

_MAX_NGRAM_ORDER = 4
# Longer runs of letters, as in scripts without spaces, are split into several words.
_MAX_WORD_LENGTH = 16
# Random multipliers for word hashing: one per letter position, plus three for the surrounding letters.
_POSITION_HASH_WEIGHTS = np.random.default_rng(0).integers(
    2**64, size=_MAX_WORD_LENGTH + 3, dtype=np.uint64
)
_WORD_BATCH_SIZE = 512
_TEXT_BLOCK_BYTES = 16 * 1024 * 1024
# Cap, in nats, on a single word's evidence against a language, since the word may be a name or a typo.
_MAX_EVIDENCE = 10.0
_TOLERANCE = 1e-3

_RESULT_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "mixture": pa.map_(pa.string(), pa.float64()),
    }
)
_CANDIDATES_TYPE = pa.list_(
    pa.struct({"languages": pa.list_(pa.string()), "logs": pa.binary()})
)


class LogProbMatrix(NamedTuple):
    """A matrix of log-probabilities with one column per language."""

    languages: tuple[str, ...]
    logs: np.ndarray


class _SectionResult(NamedTuple):
    """A section's classification, with its distinct words' log-likelihoods in the selected and top two languages."""

    lang: str
    score: float
    mixture: dict[str, float]
    n_words: int
    candidates: LogProbMatrix


@dataclass(frozen=True)
class LanguageModel:
    """One checkpointed row (lang, features, logs, unseen) per language, with seen and unseen n-gram log-probabilities."""

    table: DataFrame

    def blocks(
        self, size: int = LANGUAGES_PER_BLOCK
    ) -> Iterator[tuple[LogProbMatrix, bool]]:
        """Yield (feature log-probabilities, has_more) for ``size`` languages at a time, ordered by language name."""
        remaining_df, has_more = self.table, True
        while has_more:
            names = [
                row.lang
                for row in remaining_df.select("lang").orderBy("lang").take(size + 1)
            ]
            names, has_more = names[:size], len(names) > size
            log_probs = np.empty((NUM_FEATURES, len(names)), np.float32)
            for lang, features, seen, unseen in zip(
                *remaining_df.where(col("lang").isin(names)).toArrow().columns
            ):
                column = log_probs[:, names.index(lang.as_py())]
                column[:] = unseen.as_py()
                column[features.values.to_numpy()] = seen.values.to_numpy()
            yield LogProbMatrix(tuple(names), log_probs), has_more
            remaining_df = (
                self.table.where(col("lang") > names[-1]) if has_more else None
            )


def _normalize_letter(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _encode_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one array of lowercase code points, with 0 for non-letters and around each text, and the text offsets."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    alphabet = np.append(np.arange(128), distinct(code_points[code_points >= 128]))
    symbol_lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    symbol_lookup[alphabet] = [
        _normalize_letter(chr(code_point)) for code_point in alphabet.tolist()
    ]
    return symbol_lookup.take(code_points), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


def _ngram_features(symbols: np.ndarray, positions: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashed 1- to 4-grams around ``positions``. N-grams include word boundaries but never cross them."""
    previous = symbols[positions - 1]
    hashes = np.zeros(len(positions), np.uint32)
    for letters in (
        symbols[positions],
        previous,
        symbols[positions + 1],
        symbols[positions - 2] * (previous != 0),
    ):
        hashes = ((hashes ^ (hashes >> 15)) + letters + 1) * np.uint32(0x9E3779B1)
        yield hashes // np.uint32(2**32 // NUM_FEATURES)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in coalesce_batches(batches, _TEXT_BLOCK_BYTES):
        for docs in split_by_column(block, "lang"):
            counts = np.zeros(NUM_FEATURES, np.int64)
            for texts in iter_slices(docs["text"]):
                symbols, _ = _encode_letters(texts.to_pylist())
                for features in _ngram_features(symbols, np.flatnonzero(symbols)):
                    counts += np.bincount(features, minlength=NUM_FEATURES)
            seen_features = np.flatnonzero(counts).astype(np.int32)
            lang = pa.repeat(docs["lang"][0], len(seen_features))
            yield pa.record_batch(
                {"lang": lang, "feature": seen_features, "count": counts[seen_features]}
            )


def train_language_model(
    labelled_df: DataFrame, *, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Count n-grams per language and apply Witten-Bell smoothing.

    Rows with a null label or no letters are ignored; duplicate rows are counted each time. If no rows remain, the
    model is empty. Counts are aggregated on the executors, so there is no limit on the number of languages.
    """
    train_df = labelled_df.where(col(lang_col).isNotNull())
    train_df = train_df.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    partial_counts_df = train_df.mapInArrow(
        _count_features, "lang string, feature int, count long"
    )
    counts_df = partial_counts_df.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )
    by_lang_df = counts_df.groupBy("lang").agg(
        collect_list(struct("feature", "count")).alias("seen"),
        (F.count("*") / NUM_FEATURES).alias("prior"),
        (F.sum("count") + F.count("*")).alias("total"),
    )

    def smoothed_log_prob(count: Column) -> Column:
        return log((count + col("prior")) / col("total")).cast("float")

    log_probs = transform("seen.count", smoothed_log_prob).alias("logs")
    unseen = smoothed_log_prob(lit(0)).alias("unseen")
    return LanguageModel(
        checkpoint(
            by_lang_df.select(
                "lang", col("seen.feature").alias("features"), log_probs, unseen
            )
        )
    )


def _factorize_words(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an ID per word, shared by words with the same n-grams, and the index of one representative word per ID."""
    positions = segment_positions(lengths)
    previous = symbols[starts - 1]
    letter_hashes = (
        symbols[np.repeat(starts, lengths) + positions]
        * _POSITION_HASH_WEIGHTS[positions]
    )
    # Hash the surrounding letters too: when a long run is split, a chunk's n-grams overlap the adjacent chunks.
    context_hashes = _POSITION_HASH_WEIGHTS[_MAX_WORD_LENGTH:] @ [
        symbols[starts - 2] * (previous != 0),
        previous,
        symbols[starts + lengths],
    ]
    word_ids, unique_hashes = pd.factorize(
        np.add.reduceat(letter_hashes, np.cumsum(lengths) - lengths) + context_hashes
    )
    representatives = np.empty(len(unique_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    return word_ids, representatives


def _log_likelihoods(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    feature_log_probs: np.ndarray,
) -> np.ndarray:
    """Return each word's log-likelihood per language, plus a final column for a uniform distribution over features."""
    word_log_probs = np.empty((len(starts), feature_log_probs.shape[1] + 1), np.float32)
    word_log_probs[:, -1] = -math.log(NUM_FEATURES) * lengths
    for offset in range(0, len(starts), _WORD_BATCH_SIZE):
        batch = slice(offset, offset + _WORD_BATCH_SIZE)
        positions = np.repeat(starts[batch], lengths[batch]) + segment_positions(
            lengths[batch]
        )
        letter_log_probs = sum(
            feature_log_probs.take(features, axis=0)
            for features in _ngram_features(symbols, positions)
        )
        # All n-gram orders cover the same letters, so average them instead of summing.
        word_log_probs[batch, :-1] = (
            np.add.reduceat(
                letter_log_probs, np.cumsum(lengths[batch]) - lengths[batch]
            )
            / _MAX_NGRAM_ORDER
        )
    return word_log_probs


def iter_word_likelihoods(
    texts: list[str], feature_log_probs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the counts and ``_log_likelihoods`` of each text's distinct words, in order of first occurrence.

    Words are deduplicated across texts before lookup, so the cost depends mainly on vocabulary size, not token count.
    """
    symbols, offsets = _encode_letters(texts)
    starts, ends = runs(symbols != 0)
    n_chunks = -((starts - ends) // _MAX_WORD_LENGTH)
    starts = np.repeat(starts, n_chunks) + _MAX_WORD_LENGTH * segment_positions(
        n_chunks
    )
    lengths = np.minimum(np.repeat(ends, n_chunks) - starts, _MAX_WORD_LENGTH)
    word_ids, representatives = _factorize_words(symbols, starts, lengths)
    word_log_probs = _log_likelihoods(
        symbols, starts[representatives], lengths[representatives], feature_log_probs
    )

    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    pair_ids, pairs = pd.factorize(text_ids << 32 | word_ids)
    splits = np.searchsorted(pairs >> 32, np.arange(1, len(texts)))
    counts = np.bincount(pair_ids).astype(np.float64)
    return zip(
        np.split(counts, splits),
        np.split(word_log_probs.take(pairs.astype(np.int32), axis=0), splits),
    )


def estimate_proportions(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit mixture weights to word-by-language likelihoods and word counts by EM; return them with the log-likelihood."""
    frequencies = counts / counts.sum()
    n_languages = likelihoods.shape[1]
    weights = np.full(n_languages, 1 / n_languages)
    delta = 1.0
    while delta > _TOLERANCE:
        new_weights = weights * (frequencies / likelihoods.dot(weights)).dot(
            likelihoods
        )
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    return weights, counts.dot(np.log(likelihoods.dot(weights)))


def select_languages(
    evidence: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a text's language proportions, with 0 for languages whose log-likelihood gain does not exceed the penalty.

    Languages are added greedily by their weight in the full mixture, whose likelihood is an upper bound for any subset.
    """
    likelihoods = np.exp(evidence)
    full_weights, upper_bound = estimate_proportions(likelihoods, counts)
    best, *candidates = np.argsort(-full_weights, kind="stable")
    min_gain = penalty * math.log(counts.sum() + 1)
    selected = [best]
    weights = 1.0
    log_likelihood = counts.dot(evidence[:, best])
    for candidate in candidates:
        if upper_bound - log_likelihood <= min_gain:
            break
        new_weights, new_log_likelihood = estimate_proportions(
            likelihoods[:, [*selected, candidate]], counts
        )
        if new_log_likelihood - log_likelihood > min_gain:
            selected = [*selected, candidate]
            weights = new_weights
            log_likelihood = new_log_likelihood
    proportions = np.zeros(len(full_weights))
    proportions[selected] = weights
    return proportions


def _classify_section(
    word_matrix: LogProbMatrix, counts: np.ndarray, penalty: float
) -> _SectionResult:
    """Classify a section from its word log-likelihoods. The final, unnamed column represents unknown scripts."""
    languages, log_probs = word_matrix
    if not len(log_probs) or not languages:
        return _SectionResult(
            UNDETERMINED, 0.0, {}, 0, LogProbMatrix((), log_probs[:, :0])
        )
    evidence = np.maximum(
        log_probs - log_probs.max(axis=1, keepdims=True),
        -_MAX_EVIDENCE,
        dtype=np.float64,
    )
    proportions = select_languages(evidence, counts, penalty)
    total_evidence = np.einsum("i,ij->j", counts, evidence)
    primary = np.argmax(
        proportions[:-1] if proportions[:-1].any() else total_evidence[:-1]
    )
    unselected_odds = np.exp(
        np.minimum(total_evidence[proportions == 0] - total_evidence[primary], 0)
    ).sum()
    mixture = {
        lang: proportion
        for lang, proportion in zip(languages, proportions.tolist())
        if proportion
    }
    candidate_ids = sorted(
        {
            *np.flatnonzero(proportions[:-1]).tolist(),
            *np.argsort(-total_evidence[:-1], kind="stable")[:2].tolist(),
        }
    )
    candidates = LogProbMatrix(
        tuple(languages[i] for i in candidate_ids), log_probs[:, candidate_ids]
    )
    return _SectionResult(
        languages[primary],
        min(proportions[primary] / (1 + unselected_odds), 1.0),
        mixture,
        int(counts.sum()),
        candidates,
    )


def _classify_with_block(
    sections: list[str],
    prev_candidates: Iterator[dict],
    block: LogProbMatrix,
    penalty: float,
) -> Iterator[_SectionResult]:
    """Classify each section against the languages in ``block`` and any candidates from previous blocks."""
    for batch in iter_slices(pa.array(sections, pa.string())):
        for counts, log_probs in iter_word_likelihoods(batch.to_pylist(), block.logs):
            prev = next(prev_candidates, {"languages": [], "logs": b""})
            prev_log_probs = np.frombuffer(prev["logs"], np.float32).reshape(
                len(log_probs), len(prev["languages"])
            )
            yield _classify_section(
                LogProbMatrix(
                    (*prev["languages"], *block.languages),
                    np.hstack([prev_log_probs, log_probs]),
                ),
                counts,
                penalty,
            )


def _serialize_candidates(sections: list[_SectionResult]) -> list[tuple]:
    return [
        (section.candidates.languages, section.candidates.logs.tobytes())
        for section in sections
    ]


def _aggregate_sections(sections: list[_SectionResult]) -> tuple[str, float, list]:
    """Combine a text's section results into one, weighting each section by its word count."""
    word_counts = [section.n_words for section in sections]
    mixture = Counter()
    scores = Counter()
    for primary_lang, score, proportions, n_words, _ in sections:
        for lang, proportion in proportions.items():
            mixture[lang] += proportion * n_words
            scores[lang] += (score if lang == primary_lang else proportion) * n_words
    lang = max(
        sorted(mixture),
        key=mixture.get,
        default=sections[word_counts.index(max(word_counts))].lang,
    )
    total = sum(word_counts) or 1
    return (
        lang,
        min(scores[lang] / total, 1.0),
        [(name, weight / total) for name, weight in sorted(mixture.items())],
    )


def _score_language_block(
    text: Column,
    prev_candidates: Column,
    block: LogProbMatrix,
    has_more: bool,
    penalty: float,
) -> Column:
    """Score texts against one block, returning per-section candidates if ``has_more`` and the final result otherwise."""
    finalize, return_type = (
        (_serialize_candidates, _CANDIDATES_TYPE)
        if has_more
        else (_aggregate_sections, _RESULT_TYPE)
    )

    def score_batch(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        sections_by_text = [
            [
                full_text[start : start + SECTION_LENGTH]
                for start in range(0, len(full_text) or 1, SECTION_LENGTH)
            ]
            for full_text in texts.to_pylist()
        ]
        results = _classify_with_block(
            list(chain(*sections_by_text)),
            (entry.as_py() for entry in candidates.flatten()),
            block,
            penalty,
        )
        return pa.array(
            [
                finalize(list(islice(results, len(sections))))
                for sections in sections_by_text
            ],
            return_type,
        )

    return arrow_udf(score_batch, from_arrow_type(return_type))(
        sanitize_text(text), prev_candidates
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 2.0,
    text_col: str = "text",
    output_col: str = "language",
    block_languages: int = LANGUAGES_PER_BLOCK,
) -> DataFrame:
    """Add ``output_col``, a struct (lang, score, mixture) computed from each row's full text, independently of other rows.

    ``mixture`` maps each selected language to its proportion of the words; any remainder up to 1 is in scripts the
    model has not seen. A language is selected if it raises the log-likelihood by more than ``penalty`` times the log
    of the word count. ``lang`` is the known language with the largest proportion, with ties broken by name.
    ``score``, from 0 to 1, is that proportion, discounted when an unselected language fits the text comparably well.

    Null texts, texts without letters, and all texts under an empty model get ``und`` and 0. Very long texts are
    classified in sections without truncation, and the results are averaged by word count. All rows, including
    duplicates, and all other columns are preserved; an existing ``output_col`` is replaced. With more than
    ``block_languages`` languages, rows are checkpointed between blocks, with up to two copies stored at a time.
    """
    state_df = docs.select(
        struct("*").alias("row"),
        lit(None).cast(from_arrow_type(_CANDIDATES_TYPE)).alias("found"),
    )
    for block, has_more in model.blocks(block_languages):
        block_result = _score_language_block(
            col(f"row.{text_col}"), col("found"), block, has_more, penalty
        )
        if has_more:
            prev_df = state_df
            state_df = checkpoint(state_df.withColumn("found", block_result))
            release(prev_df)
    classified_df = with_pushdown_barrier(state_df, "found", block_result)
    return classified_df.select(
        col("row").withField(output_col, col("found")).alias("row")
    ).select("row.*")
