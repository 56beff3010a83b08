"""Remove byte strings that occur more than once in a corpus, with suffix arrays.

No single suffix array can hold a corpus. Texts are cut into segments around
anchors (see ``repeats``), so that equal strings meet in the same shard. Each
shard's segments are joined and sorted by their suffixes; a string of the wanted
length repeats if its suffix has that much in common with a neighbour in the order.
Equal segments enter a shard once, with their number.

A shard takes whole anchors up to ``SHARD_BYTES``. Should one anchor have more
than ``MOST_VARIANTS`` different segments, its windows are grouped by their hash
instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.hot_keys import join_counted, stored
from marquee.llm.repeats import covered, shared_segments, window_rows, with_places
from marquee.llm.suffix_array import common_prefixes, suffix_array
from marquee.llm.texts import blocks

REPEAT_BYTES = 200
ANCHOR_BYTES = 64
SHARD_BYTES = 1 << 19
MOST_VARIANTS = 2000

_SEGMENT = "anchor bigint, id bigint, start bigint, n bigint, count bigint, data binary"


def _segment_bytes(docs: DataFrame, distinct: DataFrame, id_column: str, text: str, size: int) -> DataFrame:
    """The bytes of each distinct segment, read from the text that has it first."""
    places = distinct.select("first.id", F.struct("first.start", "first.n", "anchor", "count").alias("place"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for i, noted in enumerate(batch.column(2).to_pylist()):
                whole = texts[i].as_py() or b""
                yield pa.RecordBatch.from_pylist(
                    [{"anchor": p["anchor"], "id": batch.column(0)[i].as_py(), "start": p["start"], "n": p["n"], "count": p["count"],
                      "data": whole[p["start"]:p["start"] + p["n"] + size - 1]} for p in noted], shard_schema)

    shard_schema = pa.schema([(n, pa.int64()) for n in ("anchor", "id", "start", "n", "count")] + [("data", pa.binary())])
    return with_places(docs, places, id_column, text, "inner").mapInArrow(read, _SEGMENT)


def repeated_starts(texts: list[bytes], size: int) -> np.ndarray:
    """The places in the joined ``texts`` (each followed by one separator) where a
    string of ``size`` bytes starts that also starts elsewhere within a text."""
    joined = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.int64) + 2, 1) for t in texts] + [np.zeros(1, np.int64)])
    common, before = common_prefixes(joined, suffix_array(joined), size)
    again = common >= size
    found = np.zeros(len(joined), dtype=bool)
    found[again] = True
    found[before[again]] = True
    # A string that runs over a separator is not within a text.
    to_separator = np.searchsorted(np.flatnonzero(joined <= 1), np.arange(len(joined)))
    inside = np.flatnonzero(joined <= 1)[to_separator] - np.arange(len(joined)) >= size
    return np.flatnonzero(found & inside)


def _compare_shards(rows: DataFrame, size: int) -> DataFrame:
    """The windows of segments that occur once whose bytes also occur in another segment."""

    def shard(part: list[dict]) -> pa.RecordBatch:
        ends = np.cumsum([len(r["data"]) + 1 for r in part])
        starts = repeated_starts([r["data"] for r in part], size)
        number = np.searchsorted(ends, starts, "right")
        once = np.array([r["count"] == 1 for r in part])
        number, starts = number[once[number]], starts[once[number]]
        at, ids = (np.array([r[c] for r in part], np.int64) for c in ("start", "id"))
        begins = np.array([0, *ends[:-1]])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[number]), pa.array(at[number] + starts - begins[number])], ["id", "start"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if held >= SHARD_BYTES and row["anchor"] != last:
                    yield shard(part)
                    part, held = [], 0
                part.append(row)
                held, last = held + len(row["data"]), row["anchor"]
        if part:
            yield shard(part)

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "id bigint, start bigint")


def remove_repeats(docs: DataFrame, size: int = REPEAT_BYTES, anchor: int = ANCHOR_BYTES, id_column: str = "doc_id",
                   text: str = "text", carry: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """Per row: its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_bytes`` and,
    if any columns are to be carried along, ``rest`` with them. With ``as_text``,
    ``kept_text`` takes the place of ``kept_bytes``: characters of which a cut left
    only some bytes are gone from it.

    Every byte covered by a string of ``size`` bytes that also starts anywhere
    else, in the same text or another, is removed, so no copy remains. Null
    texts are empty; texts shorter than ``size`` are kept whole. Other columns are ignored.
    """
    held, distinct = shared_segments(docs, id_column, text, size, anchor, by_word=False, across=False)
    distinct = stored(distinct, "distinct-segments")
    again = stored(held.groupBy("segment").agg(F.count("*").alias("count")).where("count > 1"), "repeated-segments")
    one = F.lit(1).cast("long").alias("n")
    copied = join_counted(held, again, "segment").select("id", "start", "n")
    sorted_out = _compare_shards(
        _segment_bytes(docs, distinct.where(F.col("variants") <= MOST_VARIANTS), id_column, text, size), size).select("id", "start", one)
    windows = stored(window_rows(docs, distinct.where(F.col("variants") > MOST_VARIANTS), id_column, text, size, by_word=False), "windows")
    counts = stored(windows.groupBy("window").agg(F.count("*").alias("count")).where("count > 1"), "window-counts")
    grouped = join_counted(windows, counts, "window").select("id", "start", one)
    places = copied.unionByName(sorted_out).unionByName(grouped).select("id", F.struct("start", "n").alias("place"))

    kept_name = "kept_text" if as_text else "kept_bytes"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows = []
                for i, places in enumerate(batch.column(2).slice(block.first, len(block)).to_pylist()):
                    whole = block.text(i)
                    runs = covered(places or [], size, len(whole))
                    ends = [0, *(end for _, end in runs)]
                    kept = b"".join([whole[a:b] for a, b in zip(ends, [*(begin for begin, _ in runs), len(whole)])])
                    rows.append((len(whole), len(whole) - len(kept), len(runs), kept))
                n_bytes, removed, spans, kept = zip(*rows)
                if as_text:
                    kept = [k.decode("utf-8", "ignore") for k in kept]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.int64()), pa.array(kept, pa.string() if as_text else pa.binary()),
                     *(c.slice(block.first, len(block)) for c in batch.columns[3:])],
                    ["id", "n_bytes", "n_removed", "n_spans", kept_name, *batch.schema.names[3:]])

    placed = with_places(docs, places, id_column, text, "left", carry)
    schema = T.StructType.fromDDL(f"id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, {kept_name} {'string' if as_text else 'binary'}")
    return placed.mapInArrow(cut, T.StructType(schema.fields + placed.schema.fields[3:])).withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document occur elsewhere too, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
