"""Tests for language identification on held-out texts, mixed-language texts and edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from flowgravity.llm.language_id import (
    NUM_FEATURES,
    iter_word_likelihoods,
    estimate_proportions,
    identify_languages,
    train_language_model,
)
from flowgravity.llm.queries import document_languages, read_table
from tests.llm.corpus import SYLLABLES, generate_text, table

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    train_rows = [
        (generate_text(rng, 40, lang), lang)
        for lang, num_texts in zip(SYLLABLES, (60, 8, 8))
        for _ in range(num_texts)
    ]
    return train_language_model(
        table(
            spark,
            [*train_rows, (None, "dd"), ("123", "dd"), ("zzz", None)],
            LABELLED_SCHEMA,
        )
    )


def predict_languages(spark, model, texts: list, **options) -> list:
    result_df = identify_languages(
        table(spark, list(enumerate(texts))), model, **options
    )
    return [row.language for row in result_df.orderBy("doc_id").collect()]


def test_identifies_short_held_out_texts(spark, model):
    rng = random.Random(1)
    labels = list(SYLLABLES) * 100
    predictions = predict_languages(
        spark, model, [generate_text(rng, 4, lang).title() for lang in labels]
    )
    assert [block.languages for block, _ in model.blocks()] == [tuple(SYLLABLES)]
    assert (
        np.mean([pred.lang == lang for pred, lang in zip(predictions, labels)]) >= 0.99
    )


def test_estimates_proportions_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(2)
    mixed = " ".join(
        [
            generate_text(rng, 60, "aa"),
            generate_text(rng, 100, "bb"),
            generate_text(rng, 40, "cc"),
        ]
    )
    late_majority = (
        f"{generate_text(rng, 40_000, 'aa')} {generate_text(rng, 60_000, 'cc')}"
    )
    mixed_pred, noisy_pred, long_pred = predict_languages(
        spark, model, [mixed, f"{generate_text(rng, 300)} schöungver", late_majority]
    )
    assert mixed_pred.lang == "bb" and mixed_pred.mixture == pytest.approx(
        {"aa": 0.3, "bb": 0.5, "cc": 0.2}, abs=0.02
    )
    assert (noisy_pred.lang, noisy_pred.score, noisy_pred.mixture) == (
        "aa",
        1,
        {"aa": 1},
    )
    assert (long_pred.lang, long_pred.score) == ("cc", pytest.approx(0.6, abs=0.01))


@pytest.mark.parametrize("counts", [np.ones(200), np.tile([1.0, 2.0], 100)])
def test_estimated_proportions_maximise_likelihood(counts):
    likelihoods = np.random.default_rng(0).uniform(0.01, 1, (200, 2)) ** 4
    max_log_likelihood = max(
        counts @ np.log(likelihoods @ (proportion, 1 - proportion))
        for proportion in np.linspace(0, 1, 1_001)
    )
    assert estimate_proportions(likelihoods, counts)[1] == pytest.approx(
        max_log_likelihood, abs=0.01
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "ab", "Ba", "é", "a" * 15, " ", "1"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_deduplication_preserves_counts_and_keeps_texts_separate(texts):
    log_probs = (
        np.random.default_rng(0)
        .integers(-1_000, 0, (NUM_FEATURES, 2))
        .astype(np.float32)
    )

    def to_counter(counts: np.ndarray, likelihoods: np.ndarray) -> Counter:
        return Counter(
            map(tuple, np.repeat(likelihoods, counts.astype(int), axis=0).tolist())
        )

    for text, (counts, likelihoods) in zip(
        texts, iter_word_likelihoods(texts, log_probs), strict=True
    ):
        per_word = [
            to_counter(*next(iter_word_likelihoods([word], log_probs)))
            for word in text.replace("1", " ").split()
        ]
        assert to_counter(counts, likelihoods) == sum(per_word, Counter())
        assert (
            likelihoods.tolist()
            == next(iter_word_likelihoods([text], log_probs))[1].tolist()
        )


def brute_force_language_mixture(
    train_rows: list[tuple[str, str]], text: str
) -> dict[str, float]:
    """Return the mixture with the best penalised likelihood, using unhashed n-grams and a grid search over all language subsets."""

    def char_ngrams(word: str) -> list[str]:
        padded = f"  {word} "
        windows = ((0, 1), (1, 1), (1, 2), (2, 2))
        return [
            padded[i - left : i + right]
            for i in range(2, len(word) + 2)
            for left, right in windows
        ]

    def log_likelihood(word: str, counts: Counter) -> float:
        total = counts.total() + len(counts)
        prior = len(counts) / NUM_FEATURES
        return (
            sum(
                math.log((counts[ngram] + prior) / total) for ngram in char_ngrams(word)
            )
            / 4
        )

    ngram_counts = {
        lang: Counter(
            ngram for word in train_text.split() for ngram in char_ngrams(word)
        )
        for train_text, lang in train_rows
    }
    log_probs = np.array(
        [
            [log_likelihood(word, counts) for counts in ngram_counts.values()]
            for word in text.split()
        ]
    )
    likelihoods = np.exp(
        np.maximum(log_probs - log_probs.max(axis=1, keepdims=True), -10)
    )
    grid = (
        np.array([(i, j, 100 - i - j) for i in range(101) for j in range(101 - i)])
        / 100
    )
    scores = np.log(likelihoods @ grid.T).sum(axis=0) - 2 * math.log(
        len(log_probs) + 1
    ) * np.count_nonzero(grid, axis=1)
    return {
        lang: proportion
        for lang, proportion in zip(ngram_counts, grid[scores.argmax()])
        if proportion
    }


@pytest.mark.parametrize("block_languages", [64, 1])
def test_mixtures_match_brute_force(spark, block_languages):
    rng = random.Random(3)
    train_rows = [(generate_text(rng, 300, lang), lang) for lang in SYLLABLES]
    _, *lengths = product((0, 7, 30), repeat=3)
    texts = [
        " ".join(generate_text(rng, n, lang) for n, lang in zip(word_counts, SYLLABLES))
        for word_counts in lengths
    ]
    model = train_language_model(table(spark, train_rows, LABELLED_SCHEMA))
    null_pred, *predictions = predict_languages(
        spark, model, [None, *texts], block_languages=block_languages
    )
    assert tuple(null_pred) == ("und", 0, {})
    assert [pred.mixture for pred in predictions] == [
        pytest.approx(brute_force_language_mixture(train_rows, text), abs=0.015)
        for text in texts
    ]


def test_scales_to_600_languages_and_10mb_mixed_text(spark):
    rng = random.Random(4)
    alphabets = {
        f"l{i:03d}": [chr(0x4E00 + 3 * i + offset) for offset in range(3)]
        for i in range(600)
    }

    def make_text(lang: str, num_words: int) -> str:
        return " ".join(
            "".join(rng.choices(alphabets[lang], k=3)) for _ in range(num_words)
        )

    model = train_language_model(
        table(
            spark, [(make_text(lang, 30), lang) for lang in alphabets], LABELLED_SCHEMA
        )
    )
    long_text = f"{make_text('l000', 375_000)} {make_text('l599', 625_000)}"
    *short_preds, mixed_pred = predict_languages(
        spark,
        model,
        [*(make_text(lang, 6) for lang in list(alphabets)[::13]), long_text],
    )
    assert [pred.lang for pred in short_preds] == list(alphabets)[::13]
    assert mixed_pred.mixture == pytest.approx({"l000": 0.375, "l599": 0.625}, abs=0.01)


def test_handles_edge_case_texts(spark, model):
    *no_letter_preds, unseen_script_pred, long_word_pred = predict_languages(
        spark, model, [None, "", "12 + 3!", "это не наш язык", "kato" * 5_000]
    )
    assert [tuple(pred) for pred in no_letter_preds] == [("und", 0, {})] * 3
    assert unseen_script_pred.lang in SYLLABLES and unseen_script_pred.score == 0
    assert long_word_pred.lang == "aa"


def test_preserves_rows_and_columns_and_handles_empty_tables(spark, model):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    docs_df = table(spark, [(None, "kato"), (None, "kato")])
    result_df = identify_languages(docs_df, train_language_model(empty_df))
    assert result_df.columns == docs_df.columns and [
        row.language.lang for row in result_df.collect()
    ] == ["und", "und"]
    assert identify_languages(empty_df, model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    result_df = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert result_df.where("held_out").agg(avg(is_correct)).first()[0] >= 0.95
    assert result_df.where("NOT score BETWEEN 0 AND 1").isEmpty()
