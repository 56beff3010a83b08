"""Find benchmark items inside documents, also where some words were changed.

Comparing every document window with every item by edit distance is out of
reach. So texts are embedded by random walks: at each step a walk notes the word
it stands on, and a random bit drawn for that word and step decides whether it
moves on. Two walks that an edit put out of step soon fall into step again, so
texts that differ by few edits agree in most of what their walks note.

1. Some steps of each walk are sampled, and what they note is hashed into a key.
   This is repeated with other bits and other steps.
2. A walk over an item-sized window may stand on any word when a sampled step
   comes, so keys are taken from every word of the item and of the text. An edit
   at the start of a window then costs no more than one at its end.
3. Where a text and an item share a key, the item-sized window around it is first
   compared as a set of words, which rules out nearly all chance finds, and then by
   exact edit distance.

Items with the most edits allowed share a key with their copy in over 99.9% of
cases, wherever the edits are. Documents are read once per ``PASS_BYTES`` of
items, which bounds what is broadcast, and nothing is shuffled.

Words are compared without regard to A-Z case and to punctuation at their end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.texts import FOLDED_VALUES, blocks, range_hashes, window_starts, words

MAX_EDITS = 0.2
"""Edited words allowed, as a share of the item's words."""
MIN_EDITED_WORDS = 8
"""Shorter items are only found unedited: with an edit, common phrases would pass for them."""
PASS_BYTES = 1 << 26
"""Items searched in one pass over the documents take about this much memory."""

ROUNDS = 8
STEPS = 6
SAMPLED_STEPS = 4
KEY_WORDS = 3
"""A key of an item must cover so many of its words: fewer are found in any text."""

PAIRS_AT_ONCE = 1 << 16
"""About so many places are compared with items in one step, which bounds memory."""

_VALUES = FOLDED_VALUES.copy()
_VALUES[list(b".,;:!?\"')]}")] = 0  # zero at the end of a word leaves its hash as it is

_draw = np.random.default_rng(11)
_WEIGHTS = np.zeros((ROUNDS, STEPS), np.uint64)  # zero where a step is not sampled
for _weights in _WEIGHTS:
    _weights[_draw.choice(STEPS, SAMPLED_STEPS, replace=False)] = _draw.integers(1, 2**63, SAMPLED_STEPS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def allowed_edits(size: int, shortest: int = MIN_EDITED_WORDS) -> int:
    """How many words of an item of ``size`` words may be edited."""
    return int(MAX_EDITS * size) if size >= shortest else 0


def _moves(hashes: np.ndarray, number: int, step: int) -> np.ndarray:
    """Whether a walk of a round moves on from each word at a step: a bit of the word's hash."""
    return (hashes & np.uint64(1 << (number * STEPS + step))) != 0


def walk_keys(hashes: np.ndarray, number: int) -> np.ndarray:
    """The key of the walk that starts at each word, in one round. All walks are followed at
    once from their last step back: each goes on as the walk from its own or the next word does."""
    keys = np.zeros(len(hashes) + 1, np.uint64)
    for step in reversed(range(STEPS)):
        keys[:-1] = np.where(_moves(hashes, number, step), keys[1:], keys[:-1])
        if _WEIGHTS[number, step]:
            keys[:-1] += hashes * _WEIGHTS[number, step]
    return keys[:-1]


def walk_places(hashes: np.ndarray, number: int) -> np.ndarray:
    """The words each walk's key covers, as bits counted from the word where it starts."""
    places = np.zeros(len(hashes) + 1, np.uint8)
    for step in reversed(range(STEPS)):
        places[:-1] = np.where(_moves(hashes, number, step), places[1:] << 1, places[:-1]) | bool(_WEIGHTS[number, step])
    return places[:-1]


class KeyTable:
    """Finds the item words that stand behind a key."""

    def __init__(self, keys: np.ndarray, words: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.words = keys[order], words[order].astype(np.int32)
        self.shift = np.uint64(64 - 5 - len(keys).bit_length())
        self.seen = np.zeros(1 << (64 - int(self.shift)), dtype=bool)  # tells most other keys apart at a glance
        self.seen[keys >> self.shift] = True

    def matches(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``keys`` and the item words that share their key, some at a time."""
        hits = np.flatnonzero(self.seen[keys >> self.shift])
        low, high = (np.searchsorted(self.keys, keys[hits], side) for side in ("left", "right"))
        known = high > low
        hits, low, counts = hits[known], low[known], (high - low)[known]
        steps = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_AT_ONCE)) + 1
        for begin, end in pairwise([0, *steps.tolist(), len(hits)]):
            if begin < end:
                n = counts[begin:end]
                yield np.repeat(hits[begin:end], n), self.words[np.arange(n.sum()) + np.repeat(low[begin:end] - np.cumsum(n) + n, n)]


def edit_distance(item: list[int], text: list[int], anywhere: bool = False) -> tuple[int, int]:
    """The fewest word edits between ``item`` and a beginning of ``text``, and the
    length of the shortest such beginning. With ``anywhere``, the stretch may begin
    at any word, and the last place where one ends is given. One column of the
    distance table is kept as two bit sets."""
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    up, down, distance = full, 0, size
    best = (size, 0)
    for column, word in enumerate(text, 1):
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up = (right_up << 1 | (not anywhere)) & full
        right_down = right_down << 1 & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
        if distance < best[0] + anywhere:
            best = (distance, column)
    return best


class ItemIndex:
    """Some items and the keys by which texts are searched for them."""

    def __init__(self, items: list[tuple[int, str]], shortest: int = MIN_EDITED_WORDS):
        texts = pa.array([text for _, text in items], pa.string())
        self.items: list[tuple[int, list[int]]] = []
        for block in blocks(texts):
            found = words(block)
            hashes = range_hashes(_VALUES[block.data], found.starts, found.ends).tolist()
            for i in range(len(block)):
                own = hashes[found.first[i]:found.first[i + 1]]
                if any(own):  # not only punctuation
                    self.items.append((items[block.first + i][0], own))
        self.sizes = np.array([len(own) for _, own in self.items], np.int64)
        self.allowed = np.array([allowed_edits(len(own), shortest) for _, own in self.items], np.int64)
        self.holds = np.zeros((len(self.items), 1 << 10), dtype=bool)  # words of each item, by ten bits of their hash
        for number, (_, own) in enumerate(self.items):
            self.holds[number, np.array(own, np.uint64) >> np.uint64(54)] = True
        self.first = np.cumsum(self.sizes) - self.sizes
        self.owners = np.repeat(np.arange(len(self.items)), self.sizes)
        hashes = np.array([word for _, own in self.items for word in own], np.uint64)
        self.whole = self._whole_tables(hashes)
        self.walks = self._walk_tables(hashes)

    def _whole_tables(self, hashes: np.ndarray) -> dict[int, KeyTable]:
        """Items that allow no edits, by their length."""
        exact = self.first[self.allowed == 0]
        lengths = self.sizes[self.allowed == 0]
        keys = range_hashes(hashes, exact, exact + lengths)
        return {n: KeyTable(keys[lengths == n], exact[lengths == n]) for n in np.unique(lengths).tolist()}

    def _walk_tables(self, hashes: np.ndarray) -> list[KeyTable]:
        """The keys of all other items, by round; walks that leave their item are left out."""
        room = self.sizes[self.owners] - np.arange(len(hashes)) + self.first[self.owners]
        edited = self.allowed[self.owners] > 0
        tables = []
        for number in range(ROUNDS if edited.any() else 0):
            places = walk_places(hashes, number)
            usable = np.flatnonzero(edited & (np.bitwise_count(places) >= KEY_WORDS) & (places < 1 << np.minimum(room, STEPS)))
            tables.append(KeyTable(walk_keys(hashes, number)[usable], usable))
        return tables

    def _alike(self, hashes: np.ndarray, starts: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Whether the window at each start has enough of the item's words. All but the edited
        ones are in it, as words that insertions push out of it count as edits themselves."""
        sizes = self.sizes[items]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
        inside = (at >= 0) & (at < len(hashes))
        known = self.holds[np.repeat(items, sizes), hashes[np.where(inside, at, 0)] >> np.uint64(54)] & inside
        return np.add.reduceat(known, first, dtype=np.int64) >= sizes - self.allowed[items]

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
        """Text, item and start of each window that shares a key with the item, in its place, and most
        of its words, in order. A window may reach beyond its text, where the item's ends are missing."""
        out = set()
        for at, item_words in self._shared_keys(hashes, first):
            items = self.owners[item_words]
            starts = at - item_words + self.first[items]
            alike = self._alike(hashes, starts, items)
            owners = np.searchsorted(first, at[alike], "right") - 1
            out.update(zip(owners.tolist(), items[alike].tolist(), starts[alike].tolist()))
        return sorted(out)

    def _shared_keys(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for length, table in self.whole.items():
            starts = window_starts(first, length)
            for at, item_words in table.matches(range_hashes(hashes, starts, starts + length)):
                yield starts[at], item_words
        for number, table in enumerate(self.walks):
            yield from table.matches(walk_keys(hashes, number))


def passes(rows: Iterator[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    """Items in parts that fill ``PASS_BYTES`` once they are indexed."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += (1 << 10) + 25 * len(row[1].encode())
        if size >= PASS_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", min_edited_words: int = MIN_EDITED_WORDS) -> DataFrame:
    """Per document and item found in it: both ids, ``edits`` (words changed, of the
    best match), ``first_word`` and ``n_words`` (where it lies).

    Up to a fifth of an item's words may be edited, from ``min_edited_words`` words on; shorter
    items are only found as they are. Null texts hold nothing; null items and those without words are left out. Repeated items are
    found once for each id. Other columns are ignored. Without items the result is empty.
    """
    spark = docs.sparkSession
    types = [t.schema[c].dataType.simpleString() for t, c in ((docs, id_column), (items, item_id))]
    schema = f"`{id_column}` {types[0]}, `{item_id}` {types[1]}, edits int, first_word bigint, n_words int"
    rows = ((r[0], r[1]) for r in items.select(item_id, item_text).dropna().distinct().toLocalIterator())
    out = spark.createDataFrame([], schema)
    for part in passes(rows):
        index = ItemIndex(part, min_edited_words)
        if not index.items:
            continue
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                ids, found_rows = batch.column(0), []
                for block in blocks(batch.column(1)):
                    found = words(block)
                    hashes = range_hashes(_VALUES[block.data], found.starts, found.ends)
                    best: dict[tuple[int, int], tuple[int, int, int]] = {}
                    for owner, number, start in index.candidates(hashes, found.first):
                        if best.get((owner, number), (1,))[0] == 0:
                            continue  # an unedited one further ahead
                        item, allowed = index.items[number][1], int(index.allowed[number])
                        begin, end = int(found.first[owner]), int(found.first[owner + 1])
                        near = hashes[max(start - allowed, begin):min(start + len(item) + allowed, end)].tolist()
                        edits, back = edit_distance(item[::-1], near[::-1], anywhere=True)
                        if edits <= allowed:
                            _, size = edit_distance(item, near[len(near) - back:])
                            match = (edits, max(start - allowed, begin) + len(near) - back - begin, size)
                            best[owner, number] = min(best.get((owner, number), match), match)
                    found_rows += [(block.first + owner, index.items[number][0], *match) for (owner, number), match in best.items()]
                if found_rows:
                    at, item_ids, edits, starts, sizes = zip(*found_rows)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(at)), pa.array(item_ids), pa.array(edits, pa.int32()), pa.array(starts, pa.int64()),
                         pa.array(sizes, pa.int32())], [id_column, item_id, "edits", "first_word", "n_words"])

        out = out.unionByName(docs.select(id_column, text).mapInArrow(search, schema))
    return out


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds; up to a fifth of the words of longer ones may be edited."""
    return find_leaks(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
