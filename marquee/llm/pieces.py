"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks over a text and keeps, for every position of the last few
characters, the last piece of the best path that ends there. No piece is longer
than the model's longest, so older positions can't start a new piece: once the
paths of all kept positions pass through one common boundary, everything before
it is settled, its ids are given out and its pointers dropped. Memory therefore
depends on the longest piece and not on the text.

For a BPE model, a path is legal if each two neighbouring pieces are what the
model's own merges make of their joined text. Each position then has exactly
one legal path, the one the merges give, so the ids equal those of the
sentencepiece library.

Decoding looks up the bytes of each id and drops the blank that encoding puts
before a text. It gives back every text, except that U+2581, which the model
uses for a blank, comes back as one. Nulls are encoded as empty texts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from marquee.llm.texts import Block, blocks
from marquee.llm.tokens import tokenizer_file
from marquee.llm.units import UnitMemo, joined, take_ranges

BLANK = "▁"
MOST_PAIRS = 1 << 17
"""Pairs of neighbouring pieces that a worker remembers before it starts afresh."""


class PieceModel:
    """The pieces of a BPE model with byte fallback, and the search over them."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = len(model)
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in range(size)]
        self.ids = {names[i]: i for i in range(size) if plain[i]}
        self.scores = {names[i]: model.get_score(i) for i in range(size) if plain[i]}
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.byte_ids) != 256 or any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError(f"{path}: needs byte fallback, and blanks only where pieces start")
        self.longest = max(map(len, self.ids))
        self._legal: dict[tuple[str, str], bool] = {}
        # Characters below 128 that no piece holds: they never join a neighbour.
        used = {c for p in self.ids for c in p}
        self.lone = np.array([b < 128 and b != 0x20 and chr(b) not in used for b in range(256)])
        spelled = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(BLANK, " ").encode() if plain[i] else b""
                   for i, n in enumerate(names)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelling_size = np.array([len(s) for s in spelled])
        self.spelling_start = np.cumsum(self.spelling_size) - self.spelling_size
        self.memo = UnitMemo(lambda units: joined([self.encode(u.decode("utf-8", "replace").replace(" ", BLANK)) for u in units]))

    def _merged(self, text: str) -> list[str]:
        """What the model's merges make of a short text."""
        parts = list(text)
        score, never = self.scores.get, -np.inf
        joined = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > never:
            k = joined.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del joined[k]
            if k:
                joined[k - 1] = score(parts[k - 1] + parts[k], never)
            if k < len(joined):
                joined[k] = score(parts[k] + parts[k + 1], never)
        return parts

    def _neighbours(self, left: str, right: str) -> bool:
        legal = self._legal.get((left, right))
        if legal is None:
            if len(self._legal) > MOST_PAIRS:
                self._legal.clear()
            legal = self._legal[left, right] = self._merged(left + right) == [left, right]
        return legal

    def _spell(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [self.byte_ids[b] for b in piece.encode()] if known is None else [known]

    def encode(self, text: str) -> list[int]:
        """The ids of a text in which blanks are already U+2581."""
        out: list[int] = []
        last = {0: ""}  # the last piece of the path to each kept position
        settled = 0
        for end in range(1, len(text) + 1):
            for start in range(max(settled, end - self.longest), end):
                piece = text[start:end]
                if (end - start == 1 or piece in self.ids) and (start == 0 or self._neighbours(last[start], piece)):
                    last[end] = piece
                    break
            if end - settled >= 4 * self.longest:
                settled = self._settle(last, settled, end, out)
        return out + self._path(last, settled, len(text))

    def _path(self, last: dict[int, str], start: int, end: int) -> list[int]:
        pieces = []
        while end > start:
            pieces.append(last[end])
            end -= len(last[end])
        return [i for p in reversed(pieces) for i in self._spell(p)]

    def _settle(self, last: dict[int, str], settled: int, end: int, out: list[int]) -> int:
        """Give out the ids before the last boundary that all open paths share."""
        paths = set(range(end - self.longest + 1, end + 1))
        while len(paths) > 1:  # step back from the furthest until all paths meet
            far = max(paths)
            paths.remove(far)
            paths.add(far - len(last[far]))
        (meet,) = paths
        if meet <= settled:
            return settled
        out += self._path(last, settled, meet)
        for position in range(settled, meet):
            last.pop(position, None)
        return meet

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and where those of each text start and end."""
        filled = np.diff(block.offsets) > 0
        data = np.insert(block.data, block.offsets[:-1][filled], 0x20)
        offsets = block.offsets + np.concatenate(([0], np.cumsum(filled)))
        blank, lone = data == 0x20, self.lone[data]
        cut = lone | blank
        cut[1:] &= lone[1:] | ~blank[:-1]  # a run of blanks stays together
        cut[1:] |= lone[:-1]
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ids, ends = self.memo.encode(data, np.append(starts, len(data)))
        return ids, ends[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The UTF-8 bytes of texts whose ids are ``ids[bounds[i]:bounds[i+1]]``."""
        sizes = self.spelling_size[ids]
        data = take_ranges(self.spelling, self.spelling_start[ids], sizes).tobytes()
        ends = np.concatenate(([0], np.cumsum(sizes)))[bounds]
        return [data[a + 1:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@functools.lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model per file and Python worker."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id and ``ids``, the piece ids of its whole text without begin
    or end ids. Other columns are ignored; repeated rows stay repeated."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, bounds = model.encode_block(block)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), lists], [id_column, "ids"])

    return docs.select(id_column, text).mapInArrow(encode, f"`{id_column}` {id_type}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """The way back: per row its id and ``text``. Null ``ids`` give an empty text."""
    id_type = encoded.schema[id_column].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                lists = part.column(1)
                counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                bounds = np.concatenate(([0], np.cumsum(counts)))
                texts = model.decode(lists.flatten().to_numpy(), bounds)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary()).cast(pa.string())], [id_column, "text"])

    return encoded.select(id_column, "ids").mapInArrow(decode, f"`{id_column}` {id_type}, text string")


def encode_and_decode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``ids``, and ``decoded_sha256``, a digest of the text that
    these ids give back, which tells whether encoding has kept the text. Both ways
    run in one worker, so ids do not travel between them."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, bounds = model.encode_block(block)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                digests = [hashlib.sha256(t).hexdigest() for t in model.decode(ids, bounds)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), lists, pa.array(digests, pa.string())], [id_column, "ids", "decoded_sha256"])

    return docs.select(id_column, text).mapInArrow(there_and_back, f"`{id_column}` {id_type}, ids array<int>, decoded_sha256 string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and a digest of the text decoded from them."""
    return encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
