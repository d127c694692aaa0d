"""Vectorised word tokenization and n-gram hashing for batches of texts, using NumPy."""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa

from haulscope.llm.corpus import WHITESPACE

SPACE = ord(" ")

# SplitMix64 constants (all odd): the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def _build_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables that map every separator to a space and optionally lowercase A-Z.
VERBATIM_TABLE = _build_separator_table(WHITESPACE.encode())
LOWERCASE_TABLE = VERBATIM_TABLE.lower()
ALPHANUMERIC_TABLE = _build_separator_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def digest(content: bytes) -> bytes:
    """Return SHA-256 truncated to 128 bits, as a compact key for text too large to shuffle."""
    return sha256(content).digest()[:16]


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and zero-based position in its group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, starting at index ``first[i]``. Hashes depend only on the
    words themselves, so they are consistent across tasks.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        buffer = np.frombuffer(
            b" ".join([*encoded, b""]).translate(translation_table), np.uint8
        )
        in_word = buffer != SPACE
        prev_in_word = np.roll(in_word, 1)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        bounds = np.searchsorted(np.flatnonzero(prev_in_word & ~in_word), text_starts)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)
        # Keep one space after each word, and pad so that an 8-byte read is safe at any offset.
        self._spaced = buffer[in_word | prev_in_word].tobytes() + bytes(8)
        space_offsets = np.flatnonzero(np.frombuffer(self._spaced, np.uint8) == SPACE)
        self._offsets = np.concatenate([[0], space_offsets + 1])

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return each word span ``[start, end)`` as UTF-8 bytes, joined by single spaces."""
        byte_starts = self._offsets[starts]
        byte_ends = np.maximum(self._offsets[ends] - 1, byte_starts)
        return [
            self._spaced[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]

    def windows(self, width: int, or_whole: bool = False) -> tuple[np.ndarray, ...]:
        """Return the text index, start and end of every ``width``-word window within a text.

        With ``or_whole``, a non-empty text shorter than ``width`` yields a single window.
        """
        widths = np.clip(self.counts, 1 if or_whole else width, width)
        text_indices, positions = expand_group_indices(
            np.maximum(self.counts - widths + 1, 0)
        )
        starts = self.first[text_indices] + positions
        return text_indices, starts, starts + widths[text_indices]

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a polynomial rolling hash of each word span, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def hashes(self) -> np.ndarray:
        """One hash per word, computed as the sum of the hashes of its 8-byte chunks."""
        starts = self._offsets[:-1]
        lengths = np.diff(self._offsets) - 1
        hashes = self._chunk_hashes(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = expand_group_indices(
            (lengths[long_words] - 1) // 8
        )
        word_indices = long_words[word_indices]
        chunk_offsets = 8 * (chunk_indices + 1)
        tail_hashes = self._chunk_hashes(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        )
        np.add.at(hashes, word_indices, tail_hashes)
        return hashes

    def _chunk_hashes(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self._spaced) - 7, "<u8", self._spaced, strides=(1,))
        excess_bits = (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64)
        return mix64(
            (unaligned[starts] << excess_bits)
            + bytes_left.astype(np.uint64) * GOLDEN_GAMMA
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        n_words = len(self.hashes)
        powers = np.cumprod(np.full(n_words, GOLDEN_GAMMA))
        inverse_powers = np.cumprod(
            np.full(n_words, np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64)))
        )
        return np.append(np.uint64(0), np.cumsum(self.hashes * powers)), inverse_powers
