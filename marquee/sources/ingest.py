"""Ingest: raw text tables of the four title sources → typed processed tables.

Each ``clean_*`` function is lazy and maps one raw row to one processed row.
Raw input may come from Parquet that holds the landed text, from headed CSV or
from gzip TSV; ``read_raw`` picks the reader by the path's suffix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import (
    PLAIN_DECIMAL,
    lenient_double,
    lenient_long,
    null_if_marker_sql,
    strip_separators,
)
from marquee.operators.profiling import first_values_filters, leading_files, with_order
from marquee.sources.files import (
    ORDER_FILE,
    ORDER_ROW,
    scan_csv,
    scan_parquet_ordered,
    scan_tsv,
    write_parquet,
)

# Metadata columns holding formatted money or counts, repaired before parsing.
METADATA_FORMATTED_NUMERIC = ("runtime", "runtimeMinutes", "budget", "revenue", "vote_count", "vote_average")
# Metadata columns of words or dates, which the automatic numeric conversion leaves alone.
METADATA_WORDS = ("title", "original_title", "original_language", "status", "genres", "release_date", "overview", "adult")
# Basics columns parsed as doubles, and as a truncated long.
BASICS_DOUBLE = ("runtimeMinutes", "startYear", "endYear")
BASICS_LONG = ("isAdult",)

# Automatic numeric conversion: first this many non-null values in table
# order are inspected, and a column converts when strictly more than this
# share of them look like plain decimals.
NUMERIC_SAMPLE = 5000
NUMERIC_THRESHOLD = 0.8

_HIDDEN = (ORDER_FILE, ORDER_ROW)


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in _HIDDEN]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def mark_nulls(df: DataFrame) -> DataFrame:
    """Turn whole-field null markers into nulls in every text column."""
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.selectExpr(*[
        f"{null_if_marker_sql(_quoted(c))} AS {_quoted(c)}" if c in text and c not in _HIDDEN else _quoted(c)
        for c in df.columns
    ])


def _convert(df: DataFrame, conversions: dict) -> DataFrame:
    """Apply column conversions in place, keeping column order; absent names are ignored."""
    return df.select(*[
        conversions[c](F.col(_quoted(c))).alias(c) if c in conversions else F.col(_quoted(c))
        for c in df.columns
    ])


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Catalog titles: null markers become null, release_year becomes a long."""
    return _convert(mark_nulls(raw), {"release_year": lenient_long})


def clean_basics(raw: DataFrame) -> DataFrame:
    """Title basics: null markers become null, years and runtime doubles, isAdult a long."""
    conv = {c: lenient_double for c in BASICS_DOUBLE}
    conv.update({c: lenient_long for c in BASICS_LONG})
    return _convert(mark_nulls(raw), conv)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Ratings: the average becomes a double and the vote count a long."""
    return _convert(mark_nulls(raw), {"averageRating": lenient_double, "numVotes": lenient_long})


def repair_formatted_numbers(df: DataFrame, cols=METADATA_FORMATTED_NUMERIC) -> DataFrame:
    """Delete commas and white space anywhere, then parse as double."""
    return _convert(df, {c: (lambda x: lenient_double(strip_separators(x))) for c in cols})


def numeric_share(df: DataFrame, cols, sample: int | None = NUMERIC_SAMPLE) -> DataFrame:
    """Per column, the share of its first ``sample`` non-null values (stored
    row order) that look like plain decimals.

    Returns ``(column_name, n_sampled, n_numeric, share, converted)``. The
    samples are found from per-file counts (see ``first_values_filters``) and
    counted in one aggregation; ``sample=None`` profiles every value.
    """
    spark = df.sparkSession
    cols = list(cols)
    if not cols:
        return spark.createDataFrame([], "column_name string, n_sampled bigint, n_numeric bigint, share double, converted boolean")
    if sample is None:
        aggs = []
        for c in cols:
            x = F.col(_quoted(c)).cast("string")
            aggs += [F.count(x).alias(f"n{len(aggs)}"), F.count_if(x.rlike(PLAIN_DECIMAL)).alias(f"n{len(aggs) + 1}")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', n{2 * i}, n{2 * i + 1}" for i, c in enumerate(cols))
        counts = wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n_sampled, n_numeric)")
    else:
        counts = _first_values_counts(df, cols, int(sample))
    share = F.try_divide(F.col("n_numeric").cast("double"), F.col("n_sampled").cast("double"))
    return counts.select(
        "column_name",
        F.col("n_sampled").cast("long").alias("n_sampled"),
        F.col("n_numeric").cast("long").alias("n_numeric"),
        share.alias("share"),
        F.coalesce(share > F.lit(NUMERIC_THRESHOLD), F.lit(False)).alias("converted"),
    )


def _first_values_counts(df: DataFrame, cols: list[str], sample: int) -> DataFrame:
    """``(column_name, n_sampled, n_numeric)`` over each column's first
    ``sample`` non-null values in stored row order, as one aggregation over
    the rows ``first_values_filters`` selects."""
    df = leading_files(with_order(df), cols, sample)
    preds = first_values_filters(df, cols, sample)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(_quoted(c)).cast("string")
        aggs += [F.count_if(preds[c]).alias(f"n{2 * i}"), F.count_if(preds[c] & x.rlike(PLAIN_DECIMAL)).alias(f"n{2 * i + 1}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', n{2 * i}, n{2 * i + 1}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n_sampled, n_numeric)")


def clean_metadata(raw: DataFrame, sample: int | None = NUMERIC_SAMPLE):
    """Film metadata: null markers, repaired money columns, and automatic
    conversion of mostly-numeric text columns.

    Returns ``(processed, profile)`` where ``profile`` lists each remaining
    text column with its numeric share and whether it was converted. Deciding
    which columns convert needs one small job over the sampled values.
    """
    return convert_mostly_numeric(metadata_text(raw), sample)


def metadata_text(raw: DataFrame) -> DataFrame:
    """The row-by-row part of metadata cleaning: null markers and repaired
    money columns; the automatic conversion needs the whole table."""
    return repair_formatted_numbers(mark_nulls(raw))


def convert_mostly_numeric(df: DataFrame, sample: int | None = NUMERIC_SAMPLE):
    """Convert the text columns of ``df`` whose sampled numeric share is above
    the threshold; returns ``(converted frame, profile rows)``."""
    text_cols = [f.name for f in df.schema.fields
                 if f.dataType.typeName() == "string" and f.name not in _HIDDEN]
    profile = numeric_share(df, text_cols, sample).collect()
    chosen = {r["column_name"] for r in profile if r["converted"]}
    processed = _convert(df, {c: lenient_double for c in chosen})
    return processed, profile


@dataclass(frozen=True)
class Source:
    name: str          # report name: catalog, metadata, basics, ratings
    table: str         # stored table name
    kind: str          # raw file kind: csv or tsv


SOURCES = (
    Source("catalog", "catalog_titles", "csv"),
    Source("metadata", "title_metadata", "csv"),
    Source("basics", "title_basics", "tsv"),
    Source("ratings", "title_ratings", "tsv"),
)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw source as text, choosing the reader by the path's suffix.

    ``.csv`` is headed CSV with quoting; ``.tsv`` and ``.tsv.gz`` are headed
    tab-separated text without quoting; anything else is Parquet holding the
    landed text. Hidden columns keep the stored row order: by file name, then
    by position in the file.
    """
    p = path.rstrip("/").lower()
    if p.endswith(".csv") or p.endswith(".csv.gz"):
        return scan_csv(spark, path, ordered=True)
    if p.endswith(".tsv") or p.endswith(".tsv.gz"):
        return scan_tsv(spark, path).select("*", F.col("_metadata.file_name").alias(ORDER_FILE), F.monotonically_increasing_id().alias(ORDER_ROW))
    return scan_parquet_ordered(spark, path)


def drop_hidden(df: DataFrame) -> DataFrame:
    return df.drop(*_HIDDEN)


def clean(name: str, raw: DataFrame) -> DataFrame:
    """Processed table of source ``name`` from its raw text, hidden order kept."""
    if name == "catalog":
        return clean_catalog(raw)
    if name == "metadata":
        return clean_metadata(raw)[0]
    if name == "basics":
        return clean_basics(raw)
    if name == "ratings":
        return clean_ratings(raw)
    raise ValueError(f"unknown source {name!r}")


def ingest(spark: SparkSession, name: str, src: str, dst: str) -> int:
    """Read raw source ``name`` at ``src``, clean it and replace the processed
    Parquet table at ``dst``. Returns the rows written."""
    return write_parquet(drop_hidden(clean(name, read_raw(spark, src))), dst)


def ingest_metadata_with_profile(spark: SparkSession, src: str, dst: str):
    """Ingest film metadata; returns ``(rows written, numeric-share profile)``."""
    processed, profile = clean_metadata(read_raw(spark, src))
    return write_parquet(drop_hidden(processed), dst), profile


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def ingest_available(spark: SparkSession, raw_paths: dict, out_dir: str) -> DataFrame:
    """Convert whichever raw sources exist; report ``(source, status, n_rows)``.

    A missing file is reported as ``missing``; any other failure propagates.
    Processed tables land at ``out_dir/<source>``.
    """
    rows = []
    for s in SOURCES:
        src = raw_paths.get(s.name)
        if src is None or not path_exists(spark, src):
            rows.append((s.name, "missing", None))
            continue
        n = ingest(spark, s.name, src, f"{out_dir}/{s.name}")
        rows.append((s.name, "converted", n))
    return spark.createDataFrame(rows, "source string, status string, n_rows bigint")
