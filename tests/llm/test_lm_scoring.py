"""Tests for the neural language model scorer: gradients, normalisation, token counts and training."""

from __future__ import annotations

import math
import random
import zlib
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import crc32, expr, lit

from flowgravity.llm.lm_scoring import SMOOTHING, ScorerConfig, TextScorer
from flowgravity.llm.log_bilinear import END, LogBilinear, symbol_classes
from flowgravity.llm.queries import document_likelihoods
from flowgravity.llm.statements import UNIGRAM_SCORES_SQL
from flowgravity.llm.words import hash_words, hash_word_suffixes
from tests.llm.corpus import generate_text, table
from tests.support import assert_frames_equal, frame, rows

SYMBOLS, WIDTH = 11, 4
SMALL_SETTINGS = ScorerConfig(
    shortlist=20, endings=8, rounds=2, least_shards=2, lexicon_size=2_000
)


def run_reference_sql(documents: pa.Table):
    ids = documents["doc_id"].unique().to_pylist()
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(str(key).encode()) % 10 == 0 for key in ids],
        }
    )
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        conn.register("folds", folds)
        return conn.sql(UNIGRAM_SCORES_SQL).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def network() -> LogBilinear:
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(rng.dirichlet(np.ones(SYMBOLS)), 2, WIDTH, 0)
    return replace(untrained, weights=rng.normal(0, 0.5, untrained.weights.shape))


def predicted(model: LogBilinear, history: list[int]) -> np.ndarray:
    width = model.weights.shape[1]
    matrices = model.weights[-model.context * width :].reshape(-1, width, width)
    context = [*history[::-1], *[END] * model.context]
    return np.append(
        sum(
            model.weights[symbol] @ matrix for symbol, matrix in zip(context, matrices)
        )[:-1],
        1,
    )


def next_symbol_probabilities(model: LogBilinear, history: list[int]) -> np.ndarray:
    """Return the next-symbol distribution, factored as P(class) * P(symbol | class)."""
    n = len(model.unigram)
    vector = predicted(model, history)
    classes = symbol_classes(np.arange(n))
    symbol_scores = model.unigram * np.exp(model.weights[n : 2 * n] @ vector)
    class_scores = np.bincount(classes, model.unigram) * np.exp(
        model.weights[2 * n : 2 * n + classes[-1] + 1] @ vector
    )
    return (class_scores / class_scores.sum() / np.bincount(classes, symbol_scores))[
        classes
    ] * symbol_scores


def test_batched_probabilities_match_per_token_reference_and_sum_to_one(network):
    texts = [[3, 10, 1, 1, 7, END], [END], [9, END]]
    expected = [
        next_symbol_probabilities(network, text[:i])[text[i]]
        for text in texts
        for i in range(len(text))
    ]
    assert np.exp(network.log_probabilities(np.concatenate(texts))) == pytest.approx(
        expected
    )
    next_log_probs = [
        network.log_probabilities(np.array([3, 10, symbol]))[-1]
        for symbol in range(SYMBOLS)
    ]
    assert np.exp(next_log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences_of_noise_contrastive_loss(network):
    text = [END, END, 3, 10, 1, 1, 7, 4]
    group_size = 3

    def loss(weights: np.ndarray) -> float:
        total = 0.0
        for i in range(2, len(text)):
            vector = predicted(replace(network, weights=weights), text[:i])
            group_start = 2 + (i - 2) // group_size * group_size
            for j in range(group_start, group_start + group_size):
                for row in (SYMBOLS + text[j], 2 * SYMBOLS + symbol_classes(text[j])):
                    odds = math.exp(weights[row] @ vector) / (group_size - 1)
                    total += math.log1p(1 / odds if j == i else odds)
        return total

    perturbations = 1e-6 * np.eye(network.weights.size).reshape(
        -1, *network.weights.shape
    )
    numerical_gradient = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in perturbations
    ]
    assert network.gradient(
        np.array(text), np.arange(2, 8), group_size
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-5)


def test_sample_counts_match_reference_sql_and_model_beats_unigrams_on_held_out_texts(
    spark, sample_dir
):
    result = frame(document_likelihoods(spark, sample_dir))
    assert_frames_equal(
        result.drop(columns="score"),
        run_reference_sql(pq.read_table(f"{sample_dir}/documents.parquet")),
    )
    held_out = result[result.held_out]
    assert (result.score < 0).all()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Return texts built from fixed bigrams and random filler words, plus edge-case rows."""
    rng = random.Random(3)
    bigrams = [f"first{i} second{i}" for i in range(8)]
    generated = [
        (
            key,
            " ".join(
                f"{rng.choice(bigrams)} {generate_text(rng, 1)}" for _ in range(40)
            ),
        )
        for key in range(120)
    ]
    edge_cases = [
        (120, None),
        (121, ""),
        (122, " \t\n"),
        (123, "FIRST1\x0bÉé\xa0x"),
        (124, generate_text(rng, 20_000)),
    ]
    return generated + edge_cases


@pytest.fixture(scope="module")
def trained(spark, texts) -> tuple[TextScorer, dict]:
    scorer, scores_df = TextScorer.train_and_score(
        table(spark, texts), crc32(expr("string(doc_id)")) % 10 != 0, SMALL_SETTINGS
    )
    return scorer, frame(scores_df)


def test_counts_for_words_outside_lexicon_come_from_join(spark, texts, trained):
    scorer, result = trained
    assert scorer.lexicon.table.count() > 10 * len(scorer.lexicon.words)
    expected = run_reference_sql(table(spark, texts).toArrow()).drop(
        columns=["held_out", "train_tokens"]
    )
    assert_frames_equal(result.drop(columns="score"), expected)


def test_text_score_is_sum_of_word_log_probabilities(spark, texts, trained):
    lexicon = trained[0].lexicon
    model = trained[0].network
    counts = dict(zip(lexicon.words.tolist(), lexicon.counts)) | dict(
        rows(lexicon.table)
    )
    text = f"first2 second2 {texts[124][1][:200]} neverseen".encode()
    history, expected = [], 0.0
    for word, suffix_bucket in zip(
        hash_words([text])[0].view(np.int64).tolist(),
        hash_word_suffixes([text]) % SMALL_SETTINGS.endings,
    ):
        shortlist = lexicon.words[: lexicon.shortlist].tolist()
        token_type = 1 + (
            shortlist.index(word)
            if word in shortlist
            else lexicon.shortlist + int(suffix_bucket)
        )
        emission_prob = (counts.get(word, 0) + SMOOTHING) / lexicon.masses[token_type]
        expected += math.log10(
            next_symbol_probabilities(model, history)[lexicon.symbols[token_type]]
            * emission_prob
        )
        history.append(lexicon.symbols[token_type])
    expected += math.log10(next_symbol_probabilities(model, history)[END])
    ordered = "first3 second3 " * 5
    swapped = "second3 first3 first3 second3 second3 first3 " + "first3 second3 " * 2
    scores_df = trained[0].score(
        table(spark, [(None, text.decode())] * 2 + [(1, ordered), (2, swapped)])
    )
    text_row, duplicate_row, ordered_row, swapped_row = rows(
        scores_df.select("doc_id", "score", "base_score")
    )
    assert text_row[1] == pytest.approx(
        expected, rel=1e-5
    ) and duplicate_row == pytest.approx(text_row)
    assert (
        ordered_row[2] == pytest.approx(swapped_row[2])
        and ordered_row[1] > swapped_row[1] + 1
    )


def test_sharded_training_with_duplicates_is_independent_of_row_order_and_partitioning(
    spark, texts
):
    config, texts = (
        replace(SMALL_SETTINGS, rounds=1, least_shards=40),
        texts + texts[:1] * 60,
    )
    weights, reordered_weights = (
        TextScorer.train_and_score(docs_df, lit(True), config)[0].network.weights
        for docs_df in (table(spark, texts), table(spark, texts[::-1]).coalesce(1))
    )
    assert (
        np.array_equal(weights, reordered_weights)
        and np.abs(weights[SMALL_SETTINGS.shortlist + SMALL_SETTINGS.endings + 1]).max()
        > 0
    )


def test_handles_empty_training_set_and_empty_input(spark, tmp_path):
    _, scores_df = TextScorer.train_and_score(
        table(spark, [(1, "two words")]), lit(None), replace(SMALL_SETTINGS, rounds=1)
    )
    assert rows(scores_df) == [
        (
            1,
            3,
            0,
            pytest.approx(0),
            pytest.approx(-3 * math.log10(SMALL_SETTINGS.endings + 1)),
        )
    ]
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(document_likelihoods(spark, str(tmp_path))) == []
