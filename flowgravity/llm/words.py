"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flowgravity.llm.batches import to_list_array

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each n in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def normalize_ascii(texts: pa.Array) -> list[bytes]:
    """Lowercase ASCII letters and replace each ASCII whitespace character with a space."""
    return [
        text.translate(_ASCII_NORMALIZATION_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every space-separated word, in order, and the offsets of each text into those hashes.

    A word's hash is the sum of the hashes of its 8-byte chunks, each salted with the remaining length.
    """
    joined = b" ".join([*texts, b" " * 8])
    starts, ends = runs(np.frombuffer(joined, np.uint8) != ord(" "))
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] << (8 * np.maximum(8 - remaining, 0)).view(
            np.uint64
        )
        return mix64(chunks + remaining.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    chunk_offsets = 8 * segment_positions(n_extra_chunks) + 8
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def hash_word_suffixes(texts: Sequence[bytes]) -> np.ndarray:
    """Hash the last three bytes of each word, or the whole word if shorter. Words are split as in ``hash_words``."""
    joined = b" ".join([b"  ", *texts, b""])
    starts, ends = runs(np.frombuffer(joined, np.uint8) != ord(" "))
    last_four_bytes = np.ndarray(len(joined) - 3, "<u4", joined, strides=1)[
        ends - 4
    ].astype(np.uint64)
    return mix64(
        last_four_bytes >> (32 - 8 * np.minimum(ends - starts, 3)).view(np.uint64)
    )


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash of each full sliding window of ``width`` words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + word_hashes[shift : shift + n_windows])
    return hashes.view(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On short arrays this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_new = sorted_values[1:] != sorted_values[:-1]
    return (
        sorted_values
        if is_new.all()
        else np.concatenate([sorted_values[:1], sorted_values[1:][is_new]])
    )


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text without words yields none.
    """
    word_hashes, offsets = hash_words(normalize_ascii(texts))
    window_hashes = hash_windows(word_hashes, width)

    def get_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            return hash_windows(word_hashes[start:stop], max(stop - start, 1))
        return distinct(window_hashes[start : stop - width + 1])

    return to_list_array(
        [get_shingles(start, stop) for start, stop in pairwise(offsets.tolist())],
        np.int64,
    )
