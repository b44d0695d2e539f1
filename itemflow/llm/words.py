"""Vectorised 64-bit hashing of the words, word prefixes and shingles in a batch of texts."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np

from itemflow.llm.tasks import SLICE_BYTES, sizes_to_offsets, positions_in_segments

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class Words:
    """The words in a batch of texts, in order. A word is a case-insensitive run of letters, digits and marks.

    ``counts`` holds the number of words per text and ``lengths`` the number of characters per word. Substrings use a
    polynomial rolling hash: the difference of two prefix sums, rescaled to be independent of the start offset.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32
        )
        char_hashes = _char_hash_table()[code_points]
        is_word_char = char_hashes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        powers, inverse_powers = _power_tables(
            max(len(code_points), SLICE_BYTES * 9 // 8)
        )
        self._before = boundaries[::2].copy()
        self._sums = np.cumsum(char_hashes * powers[: len(code_points)])
        self._scales = inverse_powers[self._before]
        self.lengths = boundaries[1::2] - self._before
        self.counts = np.diff(
            np.searchsorted(
                self._before, sizes_to_offsets([len(text) + 1 for text in texts])
            )
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return mix64(
            (self._sums[self._before + self.lengths] - self._sums[self._before])
            * self._scales
        )

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length`` and the hashes of their prefixes of that length.

        Prefix hashes are salted to distinguish them from whole-word hashes.
        """
        idx = np.flatnonzero(self.lengths > length)
        offsets = self._before[idx]
        return idx, mix64(
            (self._sums[offsets + length] - self._sums[offsets]) * self._scales[idx]
            + GOLDEN_RATIO_64
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ``size``-word shingles per text and their hashes in order, including duplicates.

        A text with fewer than ``size`` words yields one shingle, and a text with no words yields none.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - size + 1, 1), 0)
        # Zero-pad each text so that shingles do not cross into the next one.
        offsets = sizes_to_offsets(self.counts + size)
        padded = np.zeros(offsets[-1] + size, np.uint64)
        padded[np.arange(len(self.lengths)) + size * self.text_numbers()] = (
            self.hashes()
        )
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64 + padded[shift : shift + offsets[-1]]
            )
        return counts, mix64(
            rolling_hashes[
                np.repeat(offsets[:-1], counts) + positions_in_segments(counts)
            ]
        )


@cache
def _char_hash_table() -> np.ndarray:
    """Build a lookup table from code point to case-insensitive hash. Word separators map to zero."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.upper().lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in characters
    )
    return mix64(np.fromiter(folded, np.uint64))


@lru_cache(maxsize=1)
def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash base and of its modular inverse.

    Normal-sized slices share one cached pair of tables. Tables for an oversized text are evicted on the next slice.
    """
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_RATIO_64)), np.cumprod(
        np.full(count, inverse)
    )
