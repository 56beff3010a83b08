"""Shared steps of the two operators that remove repeated stretches of text.

Both look for windows of a fixed number of units (words or bytes) that occur
again elsewhere. Comparing all windows would shuffle one row per unit. Instead,
the lowest-hashed short gram in each window is its anchor. Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so a text becomes
one row per run of windows around an anchor: its segment. Windows only need to
be compared with windows of the same anchor.

1. Anchors that occur once are dropped.
2. Equal segments collapse into one with its number of occurrences.
3. Only different segments around one anchor are compared window by window.

Ids must be whole numbers and identify a text; repeated equal rows are fine. Rows
without an id are compared with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hot_keys import join_counted, stored
from marquee.llm.texts import BYTE_VALUES, Block, blocks, range_hashes, window_starts, word_hashes, words

SEGMENTS = "anchor bigint, segment bigint, id bigint, start bigint, n bigint"


STRETCH = 1 << 19
"""A long text is worked on in overlapping stretches with so many windows each."""
_PLACE = np.uint64((1 << 20) - 1)  # room for every place in a stretch and the window after it


def units(block: Block, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value per word or byte of a block, and where each text's units start."""
    if by_word:
        found = words(block)
        return word_hashes(block, found), found.first
    return BYTE_VALUES[block.data], block.offsets


def sliding_minimum(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours, by doubling."""
    done = 1
    while 2 * done <= size:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:len(x) - (size - done)], x[size - done:]) if size > done else x


def segments(values: np.ndarray, first: np.ndarray, size: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, segment hash, first window and number of windows of each segment,
    stretch by stretch. ``values`` are 64-bit units or plain bytes."""
    for begin in range(0, max(len(values), 1), STRETCH):
        part = values[begin:begin + STRETCH + size - 1]
        if part.dtype == np.uint8:
            part = BYTE_VALUES[part]
        found = _stretch_segments(part, np.clip(first - begin, 0, len(part)), size, gram)
        yield (*found[:2], found[2] + begin, found[3])


def _stretch_segments(values: np.ndarray, first: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, ...]:
    starts = window_starts(first, size)
    if not len(starts):
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), starts, starts)
    at = np.arange(len(values) - gram + 1)
    grams = range_hashes(values, at, at + gram)
    # The place in the low bits lets the leftmost of equal grams win and tells where it is.
    anchor = (sliding_minimum(grams & ~_PLACE | at.astype(np.uint64), size - gram + 1)[starts] & _PLACE).astype(np.int64)
    begin = np.flatnonzero(np.diff(anchor, prepend=-1))
    counts = np.diff(begin, append=len(starts))
    begins = starts[begin]
    return grams[anchor[begin]], range_hashes(values, begins, begins + counts + size - 1), begins, counts


def text_segments(docs: DataFrame, id_column: str, text: str, size: int, gram: int, by_word: bool) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                values, first = units(block, True) if by_word else (block.data, block.offsets)
                for anchor, segment, start, n in segments(values, first, size, gram):
                    owner = np.searchsorted(first, start, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.astype(np.int64)) for x in (anchor.view(np.int64), segment.view(np.int64), ids[block.first + owner], start - first[owner], n)],
                        ["anchor", "segment", "id", "start", "n"])

    return docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), text).mapInArrow(cut, SEGMENTS)


def shared_segments(docs: DataFrame, id_column: str, text: str, size: int, gram: int, by_word: bool,
                    across: bool) -> tuple[DataFrame, DataFrame]:
    """All segments whose anchor occurs again (in another text, if ``across``),
    and the distinct ones among them: ``anchor``, ``segment``, ``count``, their
    ``first`` place (id, start, n), and ``variants``, the distinct segments of the anchor."""
    rows = text_segments(docs, id_column, text, size, gram, by_word)
    again = F.min("id") < F.max("id") if across else F.count("*") > 1
    anchors = stored(rows.groupBy("anchor").agg(F.count("*").alias("count"), again.alias("again")).where("again").drop("again"), "anchors")
    held = stored(join_counted(rows, anchors, "anchor").drop("count"), "segments")
    distinct = stored(held.groupBy("anchor", "segment").agg(F.count("*").alias("count"), F.min(F.struct("id", "start", "n")).alias("first")), "variants")
    variants = stored(distinct.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1"), "anchor-variants")
    return held, join_counted(distinct, variants, "anchor", "variants")


def with_places(docs: DataFrame, places: DataFrame, id_column: str, text: str, how: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``id``, text, the sorted ``places`` (a struct column) noted for each text, and ``rest``, the carried columns."""
    noted = places.groupBy("id").agg(F.sort_array(F.collect_list("place")).alias("places"))
    rest = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("rest")] if carry else []
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"), *rest).join(
        noted.hint("shuffle_hash"), "id", how).select("id", "text", "places", *(["rest"] if carry else []))


def window_rows(docs: DataFrame, open_segments: DataFrame, id_column: str, text: str, size: int, by_word: bool) -> DataFrame:
    """One row per window of the given segments: its hash, ``id`` and ``start``."""
    places = open_segments.select("first.id", F.struct("first.start", "first.n").alias("place"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2)
            bounds, flat = lists.offsets.to_numpy(), lists.values
            start, n = (flat.field(i).to_numpy() for i in (0, 1))
            for block in blocks(batch.column(1)):
                values, first = units(block, by_word)
                own = slice(bounds[block.first], bounds[block.first + len(block)])
                counts = n[own]
                text_of = np.repeat(np.arange(len(block)), np.diff(bounds[block.first:block.first + len(block) + 1]))
                inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                begins = np.repeat(start[own], counts) + inner
                text_of = np.repeat(text_of, counts)
                at = first[text_of] + begins
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range_hashes(values, at, at + size).view(np.int64)), pa.array(ids[block.first + text_of]), pa.array(begins)],
                    ["window", "id", "start"])

    return with_places(docs, places, id_column, text, "inner").mapInArrow(spread, "window bigint, id bigint, start bigint")


def covered(places: list[dict], size: int, length: int) -> list[tuple[int, int]]:
    """Runs of units that lie in a repeated window, as ``[from, to)``; ``places`` are sorted."""
    runs: list[tuple[int, int]] = []
    for p in places:
        begin, end = p["start"], min(p["start"] + p["n"] + size - 1, length)
        if runs and begin <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((begin, end))
    return runs
