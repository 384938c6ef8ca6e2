"""Words of many texts at once: positions and 64-bit hashes from an Arrow text column.

A word is a maximal run of bytes other than space and tab to carriage return, which
in UTF-8 equals the runs of such characters.  Everything is computed with NumPy over
the column's bytes, so no Python object is made per word, but for long ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_CODES[list(SPACES)] = 0
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 20
LONG = 128  # bytes; sums of powers modulo 2**64 can be equal for longer words that differ
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        table = np.full(max(n, _STEP), base, np.uint64)
        table[0] = 1
        have = np.multiply.accumulate(table)
        if n <= 4 * _STEP:
            _powers[base] = have
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def text_slices(batch: pa.RecordBatch, size: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text each; a longer text is a run of its own."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy().astype(np.int64))
    at = 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


@dataclass
class Words:
    """Words in text order: byte range, row of the text they stand in, and hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # of each row: index of its first word; one more entry for the end

    def __len__(self) -> int:
        return len(self.start)


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """All words of the texts; ``lower`` hashes A-Z like a-z."""
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][(offsets[:-1] < len(data))]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    codes = _LOWER_CODES if lower else _BYTE_CODES
    hashes = np.empty(len(start), np.uint64)
    inverse = pow(_BASE, -1, 2**64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + _STEP)))
        at, stop = start[i], end[j - 1]
        part = codes[data[at:stop]] * _power_table(_BASE, stop - at)[:stop - at]
        place = start[i:j] - at
        hashes[i:j] = np.add.reduceat(part, place) * _power_table(inverse, stop - at)[place]
        i = j
    hashes = mix(hashes)
    for i in np.flatnonzero(end - start >= LONG):
        word = data[start[i]:end[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
    return Words(start, end, row, hashes, first)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive values, by where it starts; none for ``n`` = 0."""
    count = max(0, len(hashes) - n + 1) if n else 0
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + count]
    return mix(out)


def same_row(row: np.ndarray, n: int) -> np.ndarray:
    """Whether the run of ``n`` words from each start lies in one text."""
    count = max(0, len(row) - n + 1)
    return row[:count] == row[n - 1:n - 1 + count]
