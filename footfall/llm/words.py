"""Vectorised word splitting, shingling and hashing for a batch of texts."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    ends = np.cumsum(sizes)
    return np.repeat(starts + sizes - ends, sizes) + np.arange(sizes.sum())


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def isin_bytes(data: bytes, members: bytes) -> np.ndarray:
    """Return a mask marking the bytes of ``data`` that are in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at ``text_starts[t]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Self:
        """Split on ASCII ``separators``, which must include a space. Null texts have no words."""
        encoded_texts = encode_utf8(texts)
        # Prefix each text with a space. Trailing padding allows 8-byte reads of the last word.
        data = b" ".join([b"", *encoded_texts, b" " * 8])
        is_separator = isin_bytes(data, separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded_texts)])
        return cls(data, text_starts, boundaries[0::2], boundaries[1::2])

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return replace(self, data=self.data.lower())

    def cut_at(self, positions: np.ndarray) -> Self:
        """Split words before each of the given byte offsets, which must fall inside words."""
        starts, ends = (
            np.sort(np.concatenate([boundaries, positions]), kind="stable")
            for boundaries in (self.starts, self.ends)
        )
        return replace(self, starts=starts, ends=ends)

    @cached_property
    def firsts(self) -> np.ndarray:
        """Word offsets per text: text ``t`` contains words ``firsts[t]:firsts[t + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self.starts))

    @property
    def eights(self) -> np.ndarray:
        """A sliding view of ``data`` with one little-endian uint64 at each byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, covering all of its bytes."""
        blocks = self.eights
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        mask = LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        tail_hashes = mix64(blocks[self.starts[word_idx] + offsets] & mask)
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_hashes + offsets.view(np.uint64) * _GOLDEN_GAMMA),
        )
        return mix64(hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA)

    def shingles(self, width: int) -> np.ndarray:
        """Return a signed hash of the ``width``-word shingle starting at each word.

        Shingles are truncated at the end of a text. The hash depends only on the words in the
        shingle, not on ``width``.
        """
        factors = mix64(np.arange(1, width + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | 1
        total = self.hashes * factors[0]
        for shift in range(1, width):
            total[:-shift] += (
                self.hashes[shift:] * factors[shift] * (self.room[:-shift] > shift)
            )
        return total.view(np.int64)

    def rolling(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and unsigned rolling hash of every full window.

        The cost is independent of ``width``.
        """
        powers, inverses = (
            np.cumprod(np.full(len(self.starts), factor, np.uint64))
            for factor in (_GOLDEN_GAMMA, pow(int(_GOLDEN_GAMMA), -1, 2**64))
        )
        prefix_sums = np.insert(np.cumsum(self.hashes * powers), 0, 0)
        starts = np.flatnonzero(self.room >= width)
        return starts, mix64(
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]
        )

    def shingle_lists(self, width: int) -> list[np.ndarray]:
        """Return each text's shingle hashes in order.

        A text with at least one but fewer than ``width`` words yields a single shingle.
        """
        shingles = self.shingles(width)
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        return [
            shingles[start : start + size] for start, size in zip(self.firsts, sizes)
        ]

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (default: all) as an Arrow string array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        gaps_and_words = pa.StringArray.from_buffers(
            len(offsets) - 1,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        )
        indices = np.arange(len(self.starts)) if indices is None else indices
        return gaps_and_words.take(2 * indices + 1)
