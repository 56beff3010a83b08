"""Encode the distinct pieces of text once and reuse their token ids.

Text repeats its words. A tokenizer that never joins characters across certain
points can be given each distinct stretch between two such points (a unit) once
per Python worker; all other occurrences take the remembered ids in a few vector
operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from marquee.llm.texts import BYTE_VALUES, range_hashes

MEMO_BYTES = 48 << 20
"""A worker that remembers units of this many bytes in all starts afresh."""
LONGEST_UNIT = 64
"""Units of more bytes are encoded each time: they hardly ever come again, and
text without blanks is one long unit."""


def take_ranges(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[starts[0]:starts[0]+counts[0]]`` and so on, joined."""
    before = np.cumsum(counts) - counts
    return values[np.arange(counts.sum()) + np.repeat(starts - before, counts)]


def joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some lists, and how many each has."""
    return np.array([i for x in lists for i in x], dtype=np.uint32), np.array([len(x) for x in lists], dtype=np.int64)


def interleaved(chosen: np.ndarray, ours: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of a row of units, of which those ``chosen`` are ``ours`` and the rest ``others``."""
    counts = np.zeros(len(chosen), dtype=np.int64)
    counts[chosen], counts[~chosen] = ours[1], others[1]
    ids = np.zeros(counts.sum(), dtype=np.uint32)
    place = np.repeat(chosen, counts)
    ids[place], ids[~place] = ours[0], others[0]
    return ids, counts


class UnitMemo:
    """Token ids by unit. ``encode`` gives all ids of a list of UTF-8 units, and how many each has."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = MEMO_BYTES):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, dtype=np.uint64)  # sorted unit hashes, and the slot of each
        self._slots = np.zeros(0, dtype=np.int32)
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1 << 14, dtype=np.int64)  # unit k has ids ends[k] .. ends[k+1]

    @property
    def size(self) -> int:
        """Bytes held, without room kept for growth."""
        known = len(self._keys)
        return 20 * known + 4 * int(self._ends[known])

    def _remember(self, keys: np.ndarray, place: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Add the ids of new units; ``place`` says where their sorted keys belong."""
        known = len(self._keys)
        ends = self._ends[known] + np.cumsum(counts)
        while len(self._ends) <= known + len(keys):
            self._ends = np.resize(self._ends, 2 * len(self._ends))
        while len(self._ids) < ends[-1]:
            self._ids = np.resize(self._ids, 2 * len(self._ids))
        self._ids[self._ends[known]:ends[-1]] = ids
        self._ends[known + 1:known + 1 + len(keys)] = ends
        self._keys = np.insert(self._keys, place, keys)
        self._slots = np.insert(self._slots, place, np.arange(known, known + len(keys), dtype=np.int32))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the units ``data[bounds[k]:bounds[k+1]]``, and where each unit's ids start."""
        raw = data.tobytes()
        long = np.flatnonzero(np.diff(bounds) > LONGEST_UNIT)
        if len(long):
            return self._encode_with_long(data, raw, bounds, long)
        return self._encode_short(data, raw, bounds[:-1], bounds[1:])

    def _encode_short(self, data: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        keys, first, unit = np.unique(range_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True)
        if self.size > self._limit:
            self._forget()
        place = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = place < len(self._keys)
        new[inside] = self._keys[place[inside]] != keys[inside]
        if new.any():
            units = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            self._remember(keys[new], place[new], *self._encode(units))
            place = np.searchsorted(self._keys, keys)
        slots = self._slots[place][unit]
        counts = self._ends[slots + 1] - self._ends[slots]
        return take_ranges(self._ids, self._ends[slots], counts), np.concatenate(([0], np.cumsum(counts)))

    def _encode_with_long(self, data: np.ndarray, raw: bytes, bounds: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, where the units at ``long`` are encoded but not remembered."""
        short = np.ones(len(bounds) - 1, dtype=bool)
        short[long] = False
        known, starts = self._encode_short(data, raw, bounds[:-1][short], bounds[1:][short])
        ids, counts = interleaved(short, (known, np.diff(starts)), self._encode([raw[bounds[k]:bounds[k + 1]] for k in long.tolist()]))
        return ids, np.concatenate(([0], np.cumsum(counts)))
