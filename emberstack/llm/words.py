"""Words and word n-grams of Arrow text columns, hashed with NumPy.

Texts are handled in slices of about a megabyte, so memory stays bounded by the
longest single text and not by the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)

#: True for every byte that belongs to a word: all but space and the controls 9 to 13.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


class Words(NamedTuple):
    """Words of a run of documents: document i has words ``first[i]:first[i + 1]``."""

    rows: slice
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def text_slices(offsets: np.ndarray) -> Iterator[slice]:
    """Runs of documents of about ``SLICE_BYTES`` together, or one longer document."""
    low = 0
    while low < len(offsets) - 1:
        high = int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1
        high = min(max(high, low + 1), len(offsets) - 1)
        yield slice(low, high)
        low = high


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordScanner:
    """Splits texts into words and hashes each word's bytes (64 bits)."""

    def __init__(self, lower: bool, word_byte: np.ndarray = NOT_SPACE):
        self.word_byte = word_byte
        self.codes = _CODES.copy()
        if lower:
            self.codes[65:91] = _CODES[97:123]
        self.up, self.down = _powers(_BASE, SLICE_BYTES + 1), _powers(_BASE_INVERSE, SLICE_BYTES + 1)

    def scan(self, texts: pa.Array) -> Iterator[Words]:
        data, offsets = text_bytes(texts)
        for rows in text_slices(offsets):
            starts, ends, first = self.spans(data, offsets, rows)
            part = data[offsets[rows.start]:offsets[rows.stop]]
            yield Words(rows, self.span_hashes(self.running_hash(part), starts, ends), first)

    def spans(self, data: np.ndarray, offsets: np.ndarray, rows: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words start and end in the slice's bytes, and each document's first word."""
        low, high = offsets[rows.start], offsets[rows.stop]
        inside = np.zeros(high - low + 2, np.int8)
        inside[1:-1] = self.word_byte[data[low:high]]
        edge = np.diff(inside)
        starts, ends = edge[:-1] == 1, edge[1:] == -1
        cuts = offsets[rows.start + 1:rows.stop] - low
        cuts = cuts[(cuts > 0) & (cuts < high - low)]
        both = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        starts[both] = True
        ends[both - 1] = True
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets[rows.start:rows.stop + 1] - low)

    def running_hash(self, part: np.ndarray) -> np.ndarray:
        """Running sums from which ``span_hashes`` takes the hash of any span of ``part``."""
        if len(part) >= len(self.up):
            self.up, self.down = _powers(_BASE, len(part) + 1), _powers(_BASE_INVERSE, len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(self.codes[part] * self.up[:len(part)], out=total[1:])
        return total

    def span_hashes(self, total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((total[ends] - total[starts]) * self.down[starts])


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each position; ``n - 1`` fewer than words."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * _GRAM + hashes[k:k + size]
    return mix(out)
