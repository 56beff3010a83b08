"""Remove passages that an earlier document already holds, by shared anchors.

Anchors are winnowed: short word sequences picked so that any two equal passages
of at least ``size`` words share one. Documents are joined on them. Equal segments
around an anchor are repeats as a whole; where the segments differ, their windows
of ``size`` words are compared by hash. Repeated windows that touch or overlap join
into maximal repeats. A passage stays in the document with the smallest id that has it.

Equal surroundings of an anchor are compared once, whatever the number of copies,
so thousands of copies of a page cost one comparison and no pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hot_keys import join_counted, stored
from marquee.llm.repeats import shared_segments, window_rows, with_places
from marquee.llm.texts import blocks, range_hashes, window_starts, word_hashes, words

PASSAGE_WORDS = 13
SEED_WORDS = 7


def remove_passages(docs: DataFrame, size: int = PASSAGE_WORDS, seed: int = SEED_WORDS, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``n_removed`` and ``kept_text``, the words
    that no repeated window of ``size`` words covers, joined by one blank.

    Words are compared as they are. Null texts have no words; texts of fewer than
    ``size`` words are kept whole. Other columns are ignored.
    """
    held, distinct = shared_segments(docs, id_column, text, size, seed, by_word=True, across=True)
    firsts = stored(held.groupBy("segment").agg(F.count("*").alias("count"), F.min("id").alias("owner")).where("count > 1"), "owners")
    later = join_counted(held, firsts, "segment").where(F.col("id") > F.col("owner")).select("id", "start", "n")
    windows = stored(window_rows(docs, distinct, id_column, text, size, by_word=True), "windows")
    owners = stored(windows.groupBy("window").agg(F.count("*").alias("count"), F.min("id").alias("owner")).where("count > 1"), "window-owners")
    extended = join_counted(windows, owners, "window").where(F.col("id") > F.col("owner")).select("id", "start", F.lit(1).cast("long").alias("n"))
    places = later.unionByName(extended).select("id", F.struct("start", "n").alias("place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found, data = words(block), block.data.tobytes()
                counts, removed, kept = np.diff(found.first), [], []
                at = window_starts(found.first, size)
                hashes = range_hashes(word_hashes(block, found), at, at + size)
                bounds = np.searchsorted(at, found.first)
                for i, places in enumerate(batch.column(2).slice(block.first, len(block)).to_pylist()):
                    keep = np.ones(counts[i], dtype=bool)
                    if places:
                        inner = hashes[bounds[i]:bounds[i + 1]]
                        gone = np.zeros(len(inner), dtype=bool)
                        for p in places:
                            gone[p["start"]:p["start"] + p["n"]] = True
                        if not gone.all():  # equal segments of a text are compared at one place only
                            gone |= np.isin(inner, inner[gone])
                        begins = np.flatnonzero(gone)
                        edges = np.bincount(begins, minlength=counts[i] + 1) - np.bincount(begins + size, minlength=counts[i] + 1)
                        keep = np.cumsum(edges)[:-1] == 0
                    own = slice(found.first[i], found.first[i + 1])
                    kept.append(b" ".join([data[a:b] for a, b in zip(found.starts[own][keep].tolist(), found.ends[own][keep].tolist())]))
                    removed.append(int(len(keep) - keep.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(counts), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])

    return with_places(docs, places, id_column, text, "left").mapInArrow(
        cut, "id bigint, n_words bigint, n_removed bigint, kept_text string").withColumnRenamed("id", id_column)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already hold, and a digest of the rest."""
    return remove_passages(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
