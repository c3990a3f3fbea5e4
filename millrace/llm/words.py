"""Words of Arrow text columns as numpy arrays, with 64-bit hashes.

A word is a run of bytes other than space and 0x09-0x0D. Everything works on
the UTF-8 bytes of a slice of texts at once, so there is no Python loop over
words and memory follows the slice, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes that words consist of: all but white space; and letters, digits and non-ASCII only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of consecutive texts.

    `data` holds the texts' bytes and `offsets` the byte where each text starts
    (one more entry than texts); `start` and `end` bound the words; the words of
    text i are `first[i]` to `first[i + 1]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most `limit` bytes of text each, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield at, to
        at, done = to, int(sizes[to - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[begins] = inside[begins]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[ends] = inside[ends]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i up to `size`."""
    table = _powers.get(base)
    if table is None or len(table) <= size:
        factors = np.full(max(size, SLICE_BYTES) + 1, base, np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if size <= SLICE_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(29))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; equal bytes hash alike anywhere."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    spans = (sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(data))[start]
    return mix(spans + (end - start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive word hashes, across texts as well."""
    count = max(0, len(hashes) - size + 1)
    windows = np.zeros(count, np.uint64)
    for shift in range(size if count else 0):
        windows *= _STEP
        windows += hashes[shift:shift + count]
    return mix(windows)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values from `first[i]` to `first[i + 1]`, for each i."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def window_starts(words: Words, size: int) -> np.ndarray:
    """The words at which a window of `size` words of one text starts."""
    text = words.text
    return np.flatnonzero(text[:len(text) - size + 1] == text[size - 1:]) if len(text) >= size else np.zeros(0, np.int64)
