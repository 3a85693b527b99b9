"""Find word n-grams (runs) that repeat across pages using a suffix array, and remove them from the pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from flowgravity.llm.html_blocks import ARTICLE, FRAME, Block
from flowgravity.llm.words import hash_windows, hash_words, runs

# Each n-gram is identified by a hash whose lowest bits encode its zone.
ZONE_MASK = 7

# Blocks are padded with two boundary tokens on each side, so a short block repeated in full still forms a long match.
_EDGE, _EDGE_TOKENS = " \n \n ", 2


def _stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the non-negative ``keys``, and the sorted keys.

    When a key and its index fit into one integer, sorting the packed values is several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the corresponding ranks, built by prefix doubling (Manber and Myers, 1993).

    Only the first ``depth`` tokens of each suffix are compared. Ties share a rank and remain in position order.
    """
    keys = pd.factorize(tokens, sort=True)[0]
    prefix_len = 1
    base = len(tokens) + 1
    while True:
        order, sorted_keys = _stable_argsort(keys)
        sorted_ranks = np.cumsum(np.diff(sorted_keys, prepend=-1) != 0)
        if prefix_len >= depth:
            return order, sorted_ranks
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = sorted_ranks
        step = min(prefix_len, depth - prefix_len)
        keys, prefix_len = ranks * base, prefix_len + step
        keys[:-step] += ranks[step:]


def remove_covered_words(text: str, covered: np.ndarray, length: int) -> str:
    """Remove the words flagged in the ``covered`` mask from a block's text.

    If at least half the words or ``length`` consecutive words are covered, keep only uncovered spans of at least
    ``length`` words, since shorter ones are template fields such as names and dates. Otherwise keep the whole text.
    """
    if covered.all():
        return ""
    starts, ends = runs(covered)
    if 2 * covered.sum() < len(covered) and (ends - starts < length).all():
        return text
    words = text.split(" ")
    return " ".join(
        " ".join(words[start:end])
        for start, end in zip(*runs(~covered))
        if end - start >= length
    )


class TokenStream:
    """The concatenated visible tokens of multiple pages, with one passage per page and zone.

    A run is an n-gram of ``length`` tokens within one passage. The same word maps to different tokens in different
    zones, so teasers in other pages' sidebars do not cause the original article to be flagged as repeated.
    """

    def __init__(self, pages: Sequence[Sequence[Block]], length: int):
        self.pages, self.length = pages, length
        self._passages: dict[tuple[int, int], list[int]] = {}
        for page_idx, page in enumerate(pages):
            for block_idx, block in enumerate(page):
                self._passages.setdefault((page_idx, block.zone), []).append(block_idx)
        texts = (
            ["", *(pages[page][i].text for i in indices), ""]
            for (page, _), indices in self._passages.items()
        )
        word_hashes, self._bounds = hash_words(
            [_EDGE.join(blocks).encode() for blocks in texts]
        )

        sizes = np.diff(self._bounds)
        self._page, self._zone = np.repeat(
            np.array(list(self._passages), np.int32).reshape(-1, 2).T, sizes, axis=1
        )
        self._tokens = word_hashes + self._zone.astype(np.uint64)
        self._fits = np.arange(len(word_hashes)) + length <= np.repeat(
            self._bounds[1:], sizes
        )
        ngram_hashes = hash_windows(self._tokens, length)
        self._names = ngram_hashes & ~ZONE_MASK | self._zone[: len(ngram_hashes)]
        self.starts = np.flatnonzero(self._fits)
        self.runs = self._names[self.starts]

    def sightings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes, the page count of each, and the page indices concatenated by n-gram."""
        positions, ranks = build_suffix_array(self._tokens, self.length)
        in_bounds = self._fits[positions]
        positions = positions[in_bounds]
        is_new_ngram = np.diff(ranks[in_bounds], prepend=0) != 0
        pages = self._page[positions]
        is_new_page = is_new_ngram | (np.diff(pages, prepend=-1) != 0)
        page_counts = np.diff(
            np.flatnonzero(is_new_ngram[is_new_page]), append=is_new_page.sum()
        )
        return self._names[positions[is_new_ngram]], page_counts, pages[is_new_page]

    def covered(self, selected: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens covered by the ``selected`` entries of ``runs``."""
        covered = np.zeros(len(self._tokens), bool)
        starts = self.starts[selected]
        for offset in range(self.length):
            covered[starts + offset] = True
        return covered

    def own_marks(self, covered: np.ndarray) -> np.ndarray:
        """Return a fingerprint of each page's uncovered prose, or 0 if less than half of its prose is uncovered.

        The fingerprint is derived from the minimum n-gram hash (MinHash), which near-duplicates usually share.
        """
        prose = self._zone != FRAME
        unique = (self._zone != FRAME) & ~covered
        starts = self.starts[
            unique[self.starts] & unique[self.starts + self.length - 1]
        ]
        minhash = np.full(len(self.pages), np.iinfo(np.int64).max)
        np.minimum.at(minhash, self._page[starts], self._names[starts])
        n_ngrams, n_unique, n_prose = (
            np.bincount(self._page[idx], minlength=len(minhash))
            for idx in (starts, unique, prose)
        )
        return np.where(
            (n_ngrams > 0) & (2 * n_unique >= n_prose), minhash.astype(np.int32) | 1, 0
        )

    def without(self, covered: np.ndarray) -> list[list[Block]]:
        """Return the pages with ``remove_covered_words`` applied to each block.

        An ``ARTICLE`` passage that would be removed entirely is left unchanged.
        """
        result = [list(page) for page in self.pages]
        for ((page, zone), indices), start, stop in zip(
            self._passages.items(), self._bounds, self._bounds[1:]
        ):
            if not covered[start:stop].any():
                continue
            cleaned = {}
            for i in indices:
                text = result[page][i].text
                start = start + _EDGE_TOKENS
                mask = covered[start : start + text.count(" ") + 1]
                cleaned[i], start = (
                    remove_covered_words(text, mask, self.length)
                    if mask.any()
                    else text
                ), start + len(mask)
            if zone != ARTICLE or any(cleaned.values()):
                for i, text in cleaned.items():
                    result[page][i] = Block(text, zone, result[page][i].distance)
        return result
