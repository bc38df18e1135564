"""Vectorised words of many texts: byte positions, Rabin-Karp hashes and window hashes.

Texts are handled as UTF-8 bytes in blocks of about ``BLOCK_BYTES``, so memory per task
depends on the block and on the longest single text, not on the size of a partition.
Separators are ASCII bytes, which never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20
_SPAN_BYTES = 1 << 18
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240901).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column; null counts as an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive slices of the texts with about ``limit`` bytes each (one text at least)."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
    both = []
    for base in (_BYTE_BASE, inverse):
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _SPAN_BYTES, side="right")))
        origin = starts[low]
        part = data[origin : ends[high - 1]]
        power, inverse = _powers(max(_SPAN_BYTES, 1 << int(len(part)).bit_length()) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * power[: len(part)], out=sums[1:])
        first = starts[low:high] - origin
        out[low:high] = (sums[ends[low:high] - origin] - sums[first]) * inverse[first]
        low = high
    return mix(out)


@dataclass
class Words:
    """Words of several texts, in order. ``first[d]`` is the index of the first word of text ``d``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


@lru_cache(maxsize=8)
def _separator_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, np.int8)
    table[list(separators)] = 0
    return table


def split_words(texts: list[bytes], separators: bytes = WHITESPACE) -> Words:
    """Find the maximal runs of bytes that are not separators; a line break stands between texts."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = _separator_table(separators)[data]
    steps = np.diff(inside, prepend=np.int8(0))
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    text_starts = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])]).astype(np.int64)
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``size`` consecutive values (empty if there are fewer).

    Windows of a doubled size come from two neighbouring ones, so the work per window grows with
    the logarithm of its size.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)
    found, width, block, span, left = None, 0, words, 1, size
    while left:
        if left & 1:
            if found is None:
                found, width = block, span
            else:
                count = len(words) - width - span + 1
                found = found[:count] * _word_power(span) + block[width : width + count]
                width += span
        left >>= 1
        if left:
            count = len(words) - 2 * span + 1
            block = block[:count] * _word_power(span) + block[span : span + count]
            span *= 2
    return mix(found[: len(words) - size + 1])


def _word_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_WORD_BASE), exponent, 1 << 64))


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Indexes where a run of equal neighbouring keys begins."""
    if not len(keys):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
