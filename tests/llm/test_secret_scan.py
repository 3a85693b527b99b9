"""Tests for the secret scanner. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import string

import numpy as np
import pytest

from flowgravity.llm.queries import document_secrets, read_table
from flowgravity.llm.secret_samples import KEY_ALPHABETS, generate_labelled_samples
from flowgravity.llm.secret_scan import SecretScanner
from tests.llm.corpus import generate_text, table
from tests.support import rows

# Fake credentials, for testing only.
ACCESS = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef01234567"
RANDOM = "q8Zr4TbX1mKw9VdL2yHs7NcE"

IDENTIFIERS = """
AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS internationalization
org/apache/commons/lang3/StringUtils kubernetes-dashboard-v2 quarterly_revenue_2023_final XMLHttpRequestUpload
Donaudampfschifffahrtsgesellschaft componentWillUnmount 4111-1111-1111-1111 ----------------------
sha256WithRSAEncryption com/questions/12345678/how-to-merge-two-dictionaries ERR_CONNECTION_REFUSED
123e4567-e89b-12d3-a456-426614174000
""".split()


@pytest.fixture(scope="module")
def scanner(spark, sample_dir) -> SecretScanner:
    return SecretScanner.train(
        generate_labelled_samples(read_table(spark, sample_dir, "documents"))
    )


@pytest.mark.parametrize("alphabet", KEY_ALPHABETS)
def test_held_out_keys_are_detected(scanner, alphabet):
    rng = random.Random(0)
    assert (
        np.mean(
            [
                scanner.looks_random("".join(rng.choices(alphabet, k=32)))
                for _ in range(500)
            ]
        )
        >= 0.95
    )


def test_held_out_identifiers_are_not_flagged(scanner):
    assert [name for name in IDENTIFIERS if scanner.looks_random(name)] == []


def test_predictions_follow_training_labels(spark):
    samples = [(IDENTIFIERS[0], True), (RANDOM, False), (None, True), ("xy", None)] * 20
    scanner = SecretScanner.train(
        table(spark, samples, "sample string, is_secret boolean")
    )
    assert scanner.looks_random(IDENTIFIERS[0]) and not scanner.looks_random(RANDOM)


def test_finds_and_redacts_secret_spans(spark, scanner):
    filler = generate_text(random.Random(1), 100_000)
    cases = {
        None: ([], None),
        "": ([], ""),
        '😀 API_KEY\' : "abc.de"': ([("assign", 2, 20)], '😀 API_KEY\' : "[SECRET]"'),
        "token=short toKen\t=abcdefg ſecret=abcdefg": (
            [],
            "token=short toKen\t=abcdefg ſecret=abcdefg",
        ),
        "secret:token:abcdefg": ([], "secret:token:abcdefg"),
        f"token = {HEX}!": ([("assign", 0, 32), ("hex", 8, 32)], "token = [SECRET]!"),
        f"{ACCESS} {'a' * 23} {'a' * 24}": (
            [("access", 0, 20), ("hex", 45, 69)],
            f"[SECRET] {'a' * 23} [SECRET]",
        ),
        f"{filler} {RANDOM}==.": (
            [("random", len(filler) + 1, len(filler) + 27)],
            f"{filler} [SECRET].",
        ),
    }
    docs = table(spark, list(enumerate(cases)) * 2)
    result = docs.select(
        "doc_id", scanner.spans("text"), scanner.redact("text")
    ).collect()
    assert len(result) == 2 * len(cases)
    for doc_id, spans, redacted in result:
        assert ([span[:3] for span in spans], redacted) == list(cases.values())[doc_id]


def brute_force_scan(text: str, scanner: SecretScanner) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) spans by scanning character by character, without regular expressions."""

    def skip_chars(pos: int, allowed: str, max_chars: int = 10**9) -> int:
        return next(
            (
                end
                for end in range(pos, len(text))
                if text[end] not in allowed or end - pos == max_chars
            ),
            len(text),
        )

    def match_assignment(pos: int) -> tuple[int, bool] | None:
        for keyword in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            operator_pos = skip_chars(skip_chars(pos + len(keyword), "\"'", 1), " ")
            if text[pos:].lower().startswith(keyword) and text[
                operator_pos : operator_pos + 1
            ] in (":", "="):
                value_start = skip_chars(skip_chars(operator_pos + 1, " "), "\"'", 1)
                if (
                    end := skip_chars(
                        value_start, f"{string.ascii_letters}{string.digits}+/_.=-"
                    )
                ) > value_start:
                    return end, end - value_start >= 6

    def match_access_key(pos: int) -> tuple[int, bool] | None:
        if (
            text.startswith("AKIA", pos)
            and (end := skip_chars(pos + 4, string.ascii_uppercase + string.digits))
            > pos + 4
        ):
            return end, end - pos >= 20

    def match_hex(pos: int) -> tuple[int, bool] | None:
        if (end := skip_chars(pos, "0123456789abcdef")) > pos:
            return end, end - pos >= 24

    def match_random_key(pos: int) -> tuple[int, bool] | None:
        if (
            end := skip_chars(pos, f"{string.ascii_letters}{string.digits}+/_-")
        ) - pos >= 16:
            bigrams = {(text[i], text[i + 1]) for i in range(pos, end - 1)}
            has_uncovered_char = any(
                not any(start <= i < stop for _, start, stop in spans)
                for i in range(pos, end)
            )
            return skip_chars(end, "=", 2), has_uncovered_char and sum(
                map(scanner.pair_ratios.get, bigrams)
            ) >= max(10, 0.35 * len(bigrams))

    spans = []
    for kind, matcher in {
        "assign": match_assignment,
        "access": match_access_key,
        "hex": match_hex,
        "random": match_random_key,
    }.items():
        pos = 0
        while pos < len(text):
            end, is_secret = matcher(pos) or (pos + 1, False)
            spans += [(kind, pos, end)] * is_secret
            pos = end
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_brute_force_scan_on_random_texts(spark, scanner):
    rng = random.Random(2)
    fragments = [
        "Token",
        "api_key",
        "secret=",
        "passwd :",
        *" '\"=:é",
        "abc",
        ACCESS,
        ACCESS[:9],
        HEX,
        HEX[:12],
        RANDOM,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(600)]
    result = rows(
        table(spark, list(enumerate(texts))).select("doc_id", scanner.spans("text"))
    )
    assert [[span[:3] for span in spans] for _, spans in result] == [
        brute_force_scan(text, scanner) for text in texts
    ]


def test_report_counts_and_hashes_pattern_matches(spark, tmp_path):
    docs = table(spark, [(1, None), (2, f"{RANDOM} passwd:{HEX} {ACCESS}")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:25:56,hex:32:56,access:57:77"
    assert rows(document_secrets(spark, str(tmp_path))) == [
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (
            2,
            1,
            1,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"random:0:24,{pattern_spans}",
        ),
    ]


def test_scanner_trains_on_empty_corpus(spark):
    empty_df = table(spark, [])
    scanner = SecretScanner.train(generate_labelled_samples(empty_df))
    assert (
        scanner.looks_random(RANDOM)
        and rows(empty_df.select(scanner.spans("text"))) == []
    )
