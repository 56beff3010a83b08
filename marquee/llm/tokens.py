"""Token ids of whole texts by a byte-level BPE tokenizer file, and their counts.

Two ways to avoid encoding everything in one long call, both exact:

* **Units.** The split pattern of byte-level BPE never joins a blank with what
  stands before it, so a text can be cut before any single blank that precedes
  a visible character. Text repeats its words, so each distinct unit is given
  to the library once per Python worker and its ids are reused.
* **Overlapping chunks.** A huge text is encoded in chunks that overlap. Where
  both chunks start a word at the same character, everything after that point
  is the same in either, so the ids are spliced there. If the overlap holds no
  such boundary it is widened until it does.

Nulls count as empty texts. No begin, end or other tokens are added; special
strings inside a text become their token, as is the library's default.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marquee.llm.texts import Block, blocks
from marquee.llm.units import UnitMemo, interleaved, joined

CHUNK_CHARS = 1 << 16
"""Texts with more characters than this are encoded in overlapping chunks."""
OVERLAP_CHARS = 256
JOINED_UNITS = 4096
"""Units given to the library in one call."""

_BLANK, _BREAK = 0x20, 0x0A
# First bytes of visible characters: no ASCII blank or control, and no lead byte
# of a character range that also holds Unicode spaces.
_VISIBLE = np.ones(256, dtype=bool)
_VISIBLE[:0x21] = False
_VISIBLE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def unit_bounds(block: Block) -> np.ndarray:
    """Where the texts of a block can be cut without changing their tokens,
    with the bounds of every text."""
    data = block.data
    before_visible = np.zeros(len(data), dtype=bool)
    before_visible[:-1] = _VISIBLE[data[1:]]
    before_visible[block.offsets[1:-1][block.offsets[1:-1] > 0] - 1] = False
    cut = (data == _BLANK) & before_visible
    # A lone line break after an ASCII character is a token of its own.
    lone = np.flatnonzero((data == _BREAK) & before_visible)
    lone = lone[lone > 0]
    lone = lone[_VISIBLE[data[lone - 1]] & (data[lone - 1] < 0x80)]
    cut[lone] = True
    cut[lone + 1] = True
    cut[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    return np.append(np.flatnonzero(cut), len(data))


class UnitEncoder:
    """A tokenizer that encodes blocks of texts unit by unit."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        special = {i: len(t.content.encode()) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        spelled = self.tokenizer.get_vocab(with_added_tokens=False)  # one character stands for one byte
        self.id_bytes = np.zeros(1 + max([*spelled.values(), *special]), dtype=np.int64)
        for token, i in spelled.items():
            self.id_bytes[i] = len(token)
        for i, size in special.items():
            self.id_bytes[i] = size
        self.memo = UnitMemo(self.encode_units)

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some units, and how many each has. Units that begin with a blank before
        a visible ASCII character never join what stands before them, so many of them are
        encoded as one text and their ids told apart by the bytes they spell."""
        apart = np.array([u[:1] == b" " and b"!" <= u[1:2] <= b"~" for u in units], dtype=bool)
        rows = [units[k] for k in np.flatnonzero(apart)]
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(rows), JOINED_UNITS):
            part = rows[at:at + JOINED_UNITS]
            (whole,) = self.tokenizer.encode_batch_fast([b"".join(part).decode("utf-8", "replace")], add_special_tokens=False)
            found = np.array(whole.ids, dtype=np.uint32)
            ends, spelled = np.cumsum([len(u) for u in part]), np.cumsum(self.id_bytes[found])
            stops = np.searchsorted(spelled, ends) + 1
            if not np.array_equal(spelled[stops - 1], ends):
                raise ValueError("tokens cross a word start; the tokenizer is not byte-level BPE")
            ids.append(found)
            counts.append(np.diff(stops, prepend=0))
        others = [units[k].decode("utf-8", "replace") for k in np.flatnonzero(~apart)]
        return interleaved(apart, (np.concatenate(ids), np.concatenate(counts)),
                           joined([e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]))

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and where those of each text start and end."""
        bounds = unit_bounds(block)
        ids, ends = self.memo.encode(block.data, bounds)
        return ids, ends[np.searchsorted(bounds[:-1], block.offsets)]


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> UnitEncoder:
    """One encoder per tokenizer file and Python worker."""
    return UnitEncoder(path)


def encode_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """The ids of one text, from overlapping chunks spliced at common word starts.

    The split pattern scans to the right and never looks back. A word start of
    the left chunk is final unless it belongs to the chunk's last word or lies
    within a special string that the cut may have broken. From a final start that the
    right chunk shares, both scans read the same characters, so the right
    chunk's ids continue the left chunk's.
    """
    guard = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)

    def scan(start: int, size: int) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids of a chunk, the character each begins at, and where words start."""
        e = tokenizer.encode(text[start:start + size], add_special_tokens=False)
        begins = np.array([o[0] for o in e.offsets], dtype=np.int64) + start
        word = np.array([-1 if w is None else w for w in e.word_ids], dtype=np.int64)
        return e.ids, begins, begins[np.flatnonzero(np.diff(word, prepend=-2))]

    out: list[int] = []
    at, size, spliced = 0, chunk, 0
    ids, begins, starts = scan(at, size)
    while at + size < len(text):
        end, wide, shared = at + size, overlap, []
        final = starts[:-1][(starts[:-1] > spliced) & (starts[:-1] < end - guard)]
        while not len(shared) and wide < size:
            right_at, right_size = end - wide, max(chunk, 2 * wide)
            right = scan(right_at, right_size)
            shared = np.intersect1d(final, right[2])
            wide *= 4  # if there is no common boundary
        if not len(shared):  # a word as long as the chunk
            size *= 2
            ids, begins, starts = scan(at, size)
            continue
        cut = shared[-1]
        out += ids[np.searchsorted(begins, spliced):np.searchsorted(begins, cut)]
        at, size, spliced = right_at, right_size, cut
        ids, begins, starts = right
    return out + ids[np.searchsorted(begins, spliced):]


def encode_texts(column: pa.Array, path: str, chunk: int = CHUNK_CHARS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ids of an Arrow string column, block by block: the row of the first
    text, the ids of all texts of the block, and where each text's ids start."""
    coder = encoder(path)
    sizes = pc.fill_null(pc.binary_length(column), 0)
    long_rows = np.flatnonzero(pc.greater(sizes, chunk).to_numpy(zero_copy_only=False))
    row = 0
    for stop in [*long_rows, len(column)]:
        for block in blocks(column.slice(row, stop - row)):
            yield row + block.first, *coder.encode(block)
        if stop < len(column):
            ids = encode_in_chunks(coder.tokenizer, column[int(stop)].as_py(), chunk)
            yield int(stop), np.array(ids, dtype=np.uint32), np.array([0, len(ids)])
        row = int(stop) + 1


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_column: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). Other columns are ignored. There is no
    shuffle; each task holds one block of texts at a time."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            n_tokens = np.zeros(len(batch), dtype=np.int64)
            for first, _, bounds in encode_texts(batch.column(1), tokenizer_path):
                n_tokens[first:first + len(bounds) - 1] = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n_bytes, pa.array(n_tokens), pa.array(n_tokens > limit)],
                [id_column, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(id_column, text).mapInArrow(
        count, f"`{id_column}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and which exceed a context of 1,024 tokens."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
