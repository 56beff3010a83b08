"""Records of large CSV files whose quoted fields may hold line breaks.

Spark reads such a file in one task, as a line break alone doesn't tell where a
record ends. Here lines are read in blocks of a file. A first pass finds whether
each block begins inside quotes; lines are then joined to records block by block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import shared_root

_IN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_IN_QUOTES}"[^,]*+|[^",][^,]*+)?+'
_OPENS = re.compile(rf'(?:{_FIELD},)*+"{_IN_QUOTES}')
_STAYS_OPEN = re.compile(rf'{_IN_QUOTES}(?:"[^,]*+,(?:{_FIELD},)*+"{_IN_QUOTES})?+')


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a line ends inside quotes, given whether it begins there."""
    if '"' not in line:
        return quoted
    return (_STAYS_OPEN if quoted else _OPENS).fullmatch(line) is not None


def join_lines(lines: Iterable[str], quoted: bool) -> Iterator[tuple[str, bool]]:
    """Records with whether they are complete; only the last can lack its end."""
    record = []
    for line in lines:
        record.append(line)
        quoted = ends_quoted(line, quoted)
        if not quoted:
            yield "\n".join(record), True
            record = []
    if record:
        yield "\n".join(record), False


def _blocks(batches) -> Iterator[tuple[tuple[str, str, int], Iterator[str]]]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for block, group in groupby(rows, key=lambda row: row[:3]):
        yield block, (row[3] for row in group)


def _to_arrow(rows: Iterable[tuple], names: list[str]):
    import pyarrow as pa

    for part in batched(rows, 4096):
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*part)))))


def _block_ends(batches):
    """Per block: how its first line ends, and whether the block ends inside quotes if it begins outside or inside."""
    def rows():
        for (path, _, start), lines in _blocks(batches):
            first, outside, inside = None, False, True
            for line in lines:
                first = line if first is None else first
                outside, inside = ends_quoted(line, outside), ends_quoted(line, inside)
            yield path, start, first.endswith("\r"), "\r" in first[:-1], outside, inside
    return _to_arrow(rows(), ["path", "start", "crlf", "cr", "outside", "inside"])


def csv_records(spark: SparkSession, path: str, file_column: str, row_column: str) -> DataFrame | None:
    """``(file name, position, record)`` of every record below the header lines. Positions ascend within a file.
    None where lines end with a carriage return alone, or where folder names hold columns.

    The lines are checkpointed: Spark cuts files by the number of cores it has at the time, and every pass
    needs the same blocks.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    if text.columns != ["value"]:
        return None
    shared_root(spark)
    lines = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_block_start").alias("start"), F.make_valid_utf8("value").alias("value")).checkpoint()
    ends = lines.mapInArrow(_block_ends, "path string, start long, crlf boolean, cr boolean, outside boolean, inside boolean").collect()
    ends.sort(key=lambda e: (e.path, e.start))
    if any(e.cr for e in ends if e.start == 0):
        return None
    crlf = {e.path for e in ends if e.start == 0 and e.crlf}
    begin_quoted = set()
    for _, blocks in groupby(ends, key=lambda e: e.path):
        quoted = False
        for e in blocks:
            if quoted:
                begin_quoted.add((e.path, e.start))
            quoted = e.inside if quoted else e.outside

    def first_pieces(batches):
        return _to_arrow(((path, start, *next(join_lines(block, True))) for (path, _, start), block in _blocks(batches)
                          if (path, start) in begin_quoted), ["path", "start", "text", "complete"])

    pieces = {}
    if begin_quoted:
        cut = lines.where(F.col("start").isin(sorted({start for _, start in begin_quoted})))
        pieces = {(p.path, p.start): p for p in cut.mapInArrow(first_pieces, "path string, start long, text string, complete boolean").collect()}
    missing, later = {}, None
    for e in reversed(ends):
        missing[e.path, e.start] = later
        piece = pieces.get((e.path, e.start))
        later = piece and (piece.text if piece.complete or later is None else f"{piece.text}\n{later}")
    missing = {block: text for block, text in missing.items() if text is not None}

    def records(batches):
        def rows():
            for (path, name, start), block in _blocks(batches):
                joined = join_lines(block, (path, start) in begin_quoted)
                if (path, start) in begin_quoted:
                    next(joined)
                header = start == 0
                for i, (text, complete) in enumerate(joined):
                    if not complete and (path, start) in missing:
                        text = f"{text}\n{missing[path, start]}"
                    if path in crlf:
                        text = text.removesuffix("\r").replace("\r\n", "\n")
                    if text and not header:
                        yield name, start + i, text
                    header = header and not text
        return _to_arrow(rows(), ["file", "row", "record"])

    return lines.mapInArrow(records, "file string, row long, record string").toDF(file_column, row_column, "record")
