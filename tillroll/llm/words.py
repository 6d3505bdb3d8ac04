"""Words of whole texts and hashes of word sequences, computed with numpy on Arrow batches.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  These are single bytes in UTF-8, so words are found on the raw bytes.
Words are hashed to 64 bits; equal words always get equal hashes, on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

#: Bytes that end a word: white space, or everything in ASCII but letters and digits.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0xD6E8FEB86659FD93
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers[name][:n]


@dataclass
class Words:
    """Words of some consecutive texts: the text each belongs to and its place in ``data``."""

    first_row: int
    rows: int
    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def hashes(self) -> np.ndarray:
        n = len(self.data)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _power_table("up", _BASE, n), out=total[1:])
        down = _power_table("down", pow(_BASE, -1, 1 << 64), n + 1)
        h = (total[self.end] - total[self.start]) * down[self.start]
        return mix(h + (self.end - self.start).astype(np.uint64) * _STEP)

    def bounds(self) -> np.ndarray:
        """Position of each text's first word, then the number of words."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def split_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = WHITE) -> Iterator[Words]:
    """Words of every text, a few megabytes of text at a time; a text is never divided.

    ``gaps`` marks the bytes that separate words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, "right")) - 1)
        part = data[offsets[i]:offsets[j]]
        part = _LOWER[part] if lower else part
        own = offsets[i:j + 1] - offsets[i]
        inside = ~gaps[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[own] = True
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[:1], after[-1:] = False, False
        before[1:], after[:-1] = inside[:-1], inside[1:]
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        yield Words(i, j - i, part, np.searchsorted(own, start, "right") - 1, start, end)
        i = j


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the place of its first word."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        total = total * _STEP + hashes[k:k + n]
    return mix(total)
