"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. All
operators that compare word sequences share these helpers: texts of a block
stay in one byte buffer, and word positions and 64-bit word hashes are computed
for the whole block with a few vector operations, so no Python code runs per
word. Hashes depend only on the bytes, so they agree between executors and
runs. Two different words share a hash with a chance of about 2**-64.

Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
"""Texts are taken in blocks of about this many bytes, which keeps the
working arrays in the processor cache; a longer text forms a block of its own."""

SPACES = b" \t\n\v\f\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """``base**0 .. base**(size-1)`` modulo 2**64, kept between blocks."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(table)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per range ``[start, end)`` of a sequence of 64-bit values.

    Prefix sums of a polynomial give any range in constant time; dividing by
    the base's power at the start makes equal ranges equal wherever they lie.
    """
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(values) + 1)[starts])


@dataclass
class Block:
    """Some whole texts in one buffer: text ``i`` is ``data[offsets[i]:offsets[i+1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks; ``first`` is the row of a block's first text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Word positions of a block: word ``j`` is ``data[starts[j]:ends[j]]``,
    and text ``i`` holds words ``first[i]`` up to ``first[i+1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: Block) -> Words:
    inside = ~_IS_SPACE[block.data]
    size = len(inside)
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]  # a word never runs into the next text
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets))


def word_hashes(block: Block, found: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash per word; ``fold_case`` treats A-Z as a-z."""
    return range_hashes((FOLDED_VALUES if fold_case else BYTE_VALUES)[block.data], found.starts, found.ends)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """The items at which a window of ``size`` items fits inside one text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first[:-1] - before, counts)
