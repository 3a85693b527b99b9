"""Byte-level BPE using longest-prefix matching with backtracking.

A token sequence equals the standard BPE output if and only if every adjacent pair is *compatible*: applying the merges
to their concatenated bytes yields the same two tokens. The encoder takes the longest token at each position, falls back
to shorter ones while they are incompatible with the previous token, and backtracks when none fits. Every prefix has only
one valid encoding, so a dead-end position is never retried and the running time is linear in the length of the text.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Mapping
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from flowgravity.llm.batches import map_texts, to_list_array
from flowgravity.runtime import read_file

# Pre-tokenization pattern of the common 50,000-token vocabularies: contractions, words, numbers, punctuation, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of the letters and digits added after Unicode 16.0. The regex library recognises them but tiktoken
# does not, so they are split as symbols to match tiktoken.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    + "]"
)

# These limits keep each Python worker's caches below about 200 MB.
_MAX_CACHE_ENTRIES = 690_000
_MAX_CACHED_LENGTH = 48


class _BoundedCache(dict):
    """Memoization cache that evicts the newer half of its entries when full, since frequent keys tend to appear early."""

    def __init__(
        self,
        function: Callable,
        capacity: int,
        should_cache: Callable = lambda key: True,
    ):
        self._function = function
        self._capacity = capacity
        self._worth_keeping = should_cache

    def __missing__(self, key):
        result = self._function(key)
        if len(self) >= self._capacity:
            for _ in range(len(self) // 2):
                self.popitem()
        if self._worth_keeping(key):
            self[key] = result
        return result


class _BacktrackingEncoder:
    """Encoder for single pre-tokenized pieces. Bytes are stored as Latin-1 strings so the automaton can search them."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        # The first id past the vocabulary is the sentinel for "no token".
        self._none = max(ranks.values()) + 1
        self._texts = [""] * (self._none + 1)
        self._automaton = ahocorasick.Automaton()
        for text, rank in self._ranks.items():
            self._texts[rank] = text
            self._automaton.add_word(text, rank)
        self._lengths = list(map(len, self._texts))
        self._reach = max(self._lengths)
        # A prefix matched by the automaton may not be a token, so map each prefix to the longest token it starts with.
        self._longest_on = {"": self._none}
        for text in self._ranks:
            for prefix in accumulate(text):
                self._longest_on[prefix] = self._ranks.get(
                    prefix, self._longest_on[prefix[:-1]]
                )
        self._shorter = [self._longest_on[text[:-1]] for text in self._texts]
        self._compatible = _BoundedCache(self._survive_merging, _MAX_CACHE_ENTRIES)

    def _survive_merging(self, pair_key: int) -> bool:
        """Check whether merging the bytes of two tokens, lowest rank and leftmost first, yields the same two tokens."""
        left, right = (
            self._texts[token] for token in divmod(pair_key, len(self._texts))
        )
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, self._none)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == self._none:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])

    def _split(self, data: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._shorter
        compatible = self._compatible
        no_token = self._none
        match_length = self._automaton.longest_prefix
        longest_token = self._longest_on
        max_token_length = self._reach
        tokens, dead_ends, position = [no_token], set(), 0
        while lookahead := data[position : position + max_token_length]:
            token = longest_token[lookahead[: match_length(lookahead)]]
            while (
                not compatible[tokens[-1] * (no_token + 1) + token]
                or position + lengths[token] in dead_ends
            ):
                while next_shorter[token] == no_token:
                    dead_ends.add(position)
                    token = tokens.pop()
                    position -= lengths[token]
                token = next_shorter[token]
            tokens.append(token)
            position += lengths[token]
        return tokens[1:]

    def encode(self, piece: str) -> bytes:
        """Encode a piece as packed 32-bit token ids. A piece that is in the vocabulary maps directly to its token."""
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        return array(
            "i", [self._ranks[data]] if data in self._ranks else self._split(data)
        ).tobytes()


class BytePairCodec:
    """BPE tokenizer over a vocabulary of ranked byte strings, which must include all 256 bytes. A token's rank is its id.

    The vocabulary is broadcast along with an empty dict that serves as a per-worker cache. A Python worker reuses its
    copies of both across tasks, so it builds the automaton only once and its memoized results stay warm.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._shelf = spark.sparkContext.broadcast({})
        self.pattern = pattern

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a vocabulary file with a base64 token and its rank per line, from any storage the driver can access."""
        lines = (
            line.rpartition(b" ")
            for line in read_file(spark, path).splitlines()
            if line.strip()
        )
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, _, rank in lines},
            pattern,
        )

    @property
    def ranks(self) -> dict[bytes, int]:
        return self._ranks.value

    def _pieces(self) -> _BoundedCache:
        if "pieces" not in (worker_cache := self._shelf.value):
            encode = _BacktrackingEncoder(self.ranks).encode
            worker_cache["pieces"] = _BoundedCache(
                encode,
                _MAX_CACHE_ENTRIES,
                lambda piece: len(piece) <= _MAX_CACHED_LENGTH,
            )
        return worker_cache["pieces"]

    def _tokens(self) -> pa.Array:
        if "tokens" not in (worker_cache := self._shelf.value):
            tokens_by_id = {rank: token for token, rank in self.ranks.items()}
            worker_cache["tokens"] = pa.array(
                [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
                pa.binary(),
            )
        return worker_cache["tokens"]

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in an Arrow array as a list of token ids. The array must not contain nulls."""
        pattern = regex.compile(self.pattern)
        encode_piece = self._pieces().__getitem__

        def pretokenize(text: str, has_post_unicode_16: bool) -> list[str]:
            if not has_post_unicode_16:
                return pattern.findall(text, concurrent=False)
            matches = pattern.finditer(
                regex.sub(_POST_UNICODE_16_PATTERN, "\N{REPLACEMENT CHARACTER}", text)
            )
            return [text[match.start() : match.end()] for match in matches]

        post_unicode_16_mask = pc.match_substring_regex(texts, _POST_UNICODE_16_PATTERN)
        encoded = (
            b"".join(map(encode_piece, pieces))
            for pieces in map(
                pretokenize, texts.to_pylist(), post_unicode_16_mask.to_pylist()
            )
        )
        return to_list_array(
            [np.frombuffer(ids, np.int32) for ids in encoded], np.int32
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids in an Arrow array to bytes."""
        flat_ids = ids.flatten()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens()))
        )
        offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
        tokens = self._tokens().take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as an ``array<int>`` of token ids.

        Each match of the split pattern is encoded independently; letters and digits follow Unicode 16.0. Special
        tokens are not recognised and are encoded as ordinary text. A null or empty text yields an empty array. The
        result is a column expression, so it does not affect rows or other columns.
        """
        return map_texts(text, self.encode_batch, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return arrow_udf(decode_ids, "binary")(ids)
