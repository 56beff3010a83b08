"""Token ids of a corpus as binary files that give access to single documents.

Documents are written in ascending id order. Each one is compressed on its own
with a zstandard dictionary that all files share: short documents compress
nearly as well as if they were one stream, and any of them can be read without
its neighbours.

A folder holds ``dictionary``, the files, and ``manifest``, a Parquet table with
one row per file that counts. A file is

    frames      one zstandard frame per document: its ids as little-endian uint32
    index       little-endian int64 arrays: document ids, frame ends, id counts
    footer      8 bytes number of documents, 32 bytes SHA-256 of the dictionary

A task that is run again writes a new file and a new manifest row; files without
a manifest row are leftovers and are never read. The folder's path must open
with ``pyarrow.fs`` (local or shared file system, S3, GCS, HDFS).
"""

from __future__ import annotations

import functools
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import encode_texts, tokenizer_file
from marquee.session import fresh_folder

SAMPLE_DOCS = 1000
"""About how many documents' ids train the dictionary, picked by a hash of their id."""
SAMPLE_BYTES = 32 << 10
"""What of a document's ids goes into the sample."""
DICTIONARY_BYTES = 32 << 10
LEVEL = 1

_FOOTER = 40


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _put(folder: str, name: str, data: bytes) -> None:
    system, path = _open(folder)
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(data)


def _with_end(ids: np.ndarray, end_id: int) -> bytes:
    return np.append(ids, end_id).astype("<u4").tobytes()


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str, text: str) -> bytes:
    """A dictionary from a bounded sample; empty if there is too little to learn from."""
    one_in = max(1, docs.select(id_column).count() // SAMPLE_DOCS)
    picked = docs.where(F.pmod(F.xxhash64(id_column), F.lit(one_in)) == 0).select(id_column, text)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, bounds in encode_texts(batch.column(1), tokenizer_path):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_with_end(ids[a:b], end_id)[:SAMPLE_BYTES] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["ids"])

    samples = sorted(bytes(r.ids) for r in picked.mapInArrow(serialize, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_column: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the files.

    ``folder`` must exist and be empty. Null texts are empty; rows with a null id
    are an error. Other columns are ignored. One task writes one file and holds
    one compressed file's index in memory.
    """
    spark = docs.sparkSession
    learnt = train_dictionary(docs, tokenizer_path, end_id, id_column, text)
    _put(folder, "dictionary", learnt)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(learnt))
        name, out = f"{uuid.uuid4().hex}.ids", None
        system, path = _open(folder)
        docs_in, ends, counts, end = [], [], [], 0
        for batch in batches:
            for first, ids, bounds in encode_texts(batch.column(1), tokenizer_path):
                frames = [packer.compress(_with_end(ids[a:b], end_id)) for a, b in zip(bounds[:-1], bounds[1:])]
                out = out or system.open_output_stream(f"{path}/{name}")
                out.write(b"".join(frames))
                sizes = np.cumsum([len(f) for f in frames])
                docs_in.append(batch.column(0).slice(first, len(frames)).to_numpy().astype("<i8"))
                ends.append(end + sizes)
                counts.append(np.diff(bounds) + 1)
                end += int(sizes[-1])
        if out is None:
            return
        index = [np.concatenate(x).astype("<i8") for x in (docs_in, ends, counts)]
        out.write(b"".join(x.tobytes() for x in index))
        out.write(len(index[0]).to_bytes(8, "little") + hashlib.sha256(learnt).digest())
        out.close()
        yield pa.RecordBatch.from_pylist([{
            "file": name, "first_doc": int(index[0][0]), "last_doc": int(index[0][-1]), "n_docs": len(index[0]), "n_ids": int(index[2].sum())}])

    (docs.select(F.col(id_column).cast("long").alias("id"), text)
     .repartitionByRange("id").sortWithinPartitions("id", text)
     .mapInArrow(write, "file string, first_doc bigint, last_doc bigint, n_docs bigint, n_ids bigint")
     .write.parquet(f"{folder}/manifest"))


class TokenFile:
    """One file, opened by its footer and index; documents are read one by one."""

    def __init__(self, folder: str, name: str):
        system, path = _open(folder)
        self._file = system.open_input_file(f"{path}/{name}")
        size = self._file.size()
        footer = self._file.read_at(_FOOTER, size - _FOOTER)
        count = int.from_bytes(footer[:8], "little")
        index = np.frombuffer(self._file.read_at(24 * count, size - _FOOTER - 24 * count), "<i8")
        self.docs, self.ends, self.counts = index[:count], index[count:2 * count], index[2 * count:]
        with system.open_input_stream(f"{path}/dictionary") as stream:
            learnt = stream.read()
        if hashlib.sha256(learnt).digest() != footer[8:]:
            raise ValueError(f"{name} was written with another dictionary")
        self._unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(learnt))

    def raw(self, start: int, stop: int) -> Iterator[bytes]:
        """The serialized ids of documents ``start`` to ``stop``, read at once."""
        begin = int(self.ends[start - 1]) if start else 0
        data = self._file.read_at(int(self.ends[stop - 1]) - begin, begin)
        at = 0
        for end in (self.ends[start:stop] - begin).tolist():
            yield self._unpacker.decompress(data[at:end])
            at = end


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document; None if there is none of that id. Of repeated ids, the first."""
    row = (spark.read.parquet(f"{folder}/manifest").where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
           .orderBy("first_doc").first())
    if row is None:
        return None
    file = TokenFile(folder, row.file)
    at = int(np.searchsorted(file.docs, doc_id))
    return np.frombuffer(next(file.raw(at, at + 1)), "<u4") if file.docs[at] == doc_id else None


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32``, from the files themselves."""
    files = spark.read.parquet(f"{folder}/manifest")
    # One row per file: the only step that looks at all files together.
    before = Window.orderBy("first_doc", "last_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("long").alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                starts = row["start"] + np.cumsum(file.counts) - file.counts
                for at in range(0, len(file.docs), 256):
                    stop = min(at + 256, len(file.docs))
                    sums = [zlib.crc32(raw) for raw in file.raw(at, stop)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.docs[at:stop]), pa.array(starts[at:stop]), pa.array(file.counts[at:stop]), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files and list what the files hold."""
    target = fresh_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, tokenizer_file("byte_bpe_50k.json"))
    return read_token_index(spark, target)
