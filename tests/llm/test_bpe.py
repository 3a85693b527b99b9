"""Tests that the backtracking BPE encoder matches tiktoken and round-trips losslessly."""

from __future__ import annotations

import hashlib
import random
import struct
import time

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flowgravity.llm.bpe import SPLIT_PATTERN, BytePairCodec
from flowgravity.llm.queries import document_tokens, load_codec
from tests.llm.corpus import generate_text, table
from tests.support import rows, read_source_rows


def reference_encoder(codec: BytePairCodec):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_texts(codec: BytePairCodec, *texts: str) -> list[list[int]]:
    return codec.encode_batch(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return load_codec(spark)


@pytest.fixture(scope="module")
def merge(codec):
    return reference_encoder(codec)


@given(
    st.lists(
        st.text() | st.text("ae'stll 1\n\r\x1c\x85\xa0é語!"), min_size=1, max_size=4
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, merge, texts):
    ids = codec.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [merge(text) for text in texts]
    assert codec.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_assigned_code_points(codec, merge):
    assigned = regex.findall(r"[^\p{Cn}\p{Cs}]", "".join(map(chr, range(0xF0000))))
    texts = [
        "".join(f"{char}'s" for char in assigned[i : i + 64])
        for i in range(0, len(assigned), 64)
    ]
    assert [
        text[0]
        for text, ids in zip(texts, encode_texts(codec, *texts))
        if ids != merge(text)
    ] == []


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_vocabularies_with_unreachable_and_misordered_tokens(spark, tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    codec = BytePairCodec(spark, {token: rank for rank, token in enumerate(vocabulary)})
    assert encode_texts(codec, text) == [reference_encoder(codec)(text)]


def test_encodes_long_piece_in_linear_time(codec, merge):
    def time_encoding(text: str) -> float:
        start = time.process_time()
        encode_texts(codec, text)
        return time.process_time() - start

    piece = generate_text(random.Random(0), 3_000).replace(" ", "") + "a" * 5_000
    assert encode_texts(codec, piece) == [merge(piece)]
    assert time_encoding(piece * 20) < 80 * time_encoding(piece)


def test_column_round_trip_handles_edge_cases(spark, codec, merge):
    data = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|> é"),
        (3, "<|endoftext|> é"),
        (4, generate_text(random.Random(1), 60_000)),
    ]
    encoded_df = table(spark, data).withColumn("id", codec.encode("text"))
    expected = [
        (doc_id, merge(text or ""), (text or "").encode()) for doc_id, text in data
    ]
    assert rows(encoded_df.select("doc_id", "id", codec.decode("id"))) == expected
    assert rows(table(spark, []).select(codec.encode("text"))) == []


def test_unknown_ids_decode_to_null(spark, codec):
    ids_df = table(
        spark,
        [(None,), ([64, None],), ([-1],), ([10**6],), ([64, 65],)],
        "ids array<int>",
    )
    assert rows(ids_df.select(codec.decode(col("ids")))) == [(None,)] * 4 + [(b"ab",)]
    with pytest.raises(ValueError):
        BytePairCodec(spark, {b"a": 0})


def test_sample_digests_match_reference(spark, sample_dir, merge):
    def compute_digests(text: str) -> tuple:
        ids = merge(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc["doc_id"], *compute_digests(doc["text"]))
        for doc in read_source_rows(sample_dir, "documents")
    ]
    assert rows(document_tokens(spark, sample_dir)) == sorted(expected)
