"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Arrow hands a batch of texts to Python as one block of bytes.  Splitting and
hashing that block with array operations costs a few nanoseconds a byte, where a
loop over words would cost far more.  Blocks are cut between texts at about
`BLOCK_BYTES`, which bounds memory; a longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Bytes that belong to a word: all but the ASCII blanks.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to a word: ASCII letters and digits and all non-ASCII characters.
LETTERS = np.zeros(256, bool)
LETTERS[0x80:] = True
for first, last in ("09", "AZ", "az"):
    LETTERS[ord(first):ord(last) + 1] = True

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32

_CODES = np.random.default_rng(20240607).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)
_WINDOW = np.random.default_rng(715).integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        size = max(size, 2 * BLOCK_BYTES)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some consecutive texts of a batch: their bytes, and where each begins and the last ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row]:self.bounds[row + 1]].tobytes()

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of each maximal run of the bytes marked in `inside`; no run crosses texts."""
        if not len(self.data):
            return (np.zeros(0, np.int64),) * 3
        marked = inside[self.data]
        begins = marked.copy()
        begins[1:] &= ~marked[:-1]
        ends = marked.copy()
        ends[:-1] &= ~marked[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        at = self.bounds[:-1][filled]
        begins[at] = marked[at]
        at = self.bounds[1:][filled] - 1
        ends[at] = marked[at]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(self.bounds, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, A-Z read as a-z."""
        size = len(self.data) + 1
        sums = np.zeros(size, np.uint64)
        np.cumsum(_CODES[FOLD[self.data]] * _power_table(_BASE, size)[:size - 1], out=sums[1:])
        back = _power_table(_BASE_INVERSE, size)[starts]
        return mix((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array) -> Iterator[Block]:
    """The texts of an Arrow array in blocks; a NULL counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield Block(row, data[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row])
        row = last


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each window of `size` consecutive words of one text."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(rows[:count] == rows[size - 1:])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total += hashes[at + k] * _WINDOW[k]
    return at, mix(total)
