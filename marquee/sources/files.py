"""Scans and sinks: Parquet, headed CSV and gzip TSV, and table writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.sources.csv_records import csv_records

# Hidden columns carrying the stored row order of a scanned table.
ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"

# CSV files above this size are read by several tasks each.
LARGE_CSV_BYTES = 128 << 20


def text_schema(names) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_parquet_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the stored row order attached as two hidden columns.

    The order is (file name, row index inside the file); it is taken at the
    scan, so it survives any later shuffle.
    """
    df = spark.read.parquet(path)
    return df.select(
        "*",
        F.col("_metadata.file_name").alias(ORDER_FILE),
        F.col("_metadata.row_index").alias(ORDER_ROW),
    )


def table_order(df: DataFrame) -> Column:
    """A single orderable value for the stored row order of ``df``."""
    return F.struct(F.col(ORDER_FILE), F.col(ORDER_ROW))


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(ORDER_FILE, ORDER_ROW)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             corrupt_column: str | None = None, ordered: bool = False) -> DataFrame:
    """Read headed CSV where quoted fields may hold commas, doubled quotes and
    line breaks. An empty unquoted field is null.

    With ``corrupt_column`` the schema gains a text column that holds the raw
    record whenever its field count is wrong, so malformed lines stay visible.
    With ``ordered`` the stored row order is attached as two hidden columns.
    Spark reads a multi-line CSV file in one task; where a file is larger than
    ``LARGE_CSV_BYTES``, records are found in blocks of it first (see
    ``csv_records``), which takes a pass over the text. Gzip can't be divided.
    """
    options = {"multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    if schema is not None and corrupt_column:
        schema = StructType(list(schema.fields) + [StructField(corrupt_column, StringType(), True)])
        options["columnNameOfCorruptRecord"] = corrupt_column
    reader = spark.read.option("header", True).options(**options)
    df = (reader if schema is None else reader.schema(schema)).csv(path)
    records = csv_records(spark, path, ORDER_FILE, ORDER_ROW) if _has_large_file(spark, path) else None
    if records is not None:
        ddl = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema.fields)
        fields = F.from_csv("record", ddl, {**options, "lineSep": "\n"}).alias("_fields")
        df = records.select(fields, ORDER_FILE, ORDER_ROW).select("_fields.*", ORDER_FILE, ORDER_ROW)
        return df if ordered else drop_order(df)
    if not ordered:
        return df
    return df.select("*", F.col("_metadata.file_name").alias(ORDER_FILE), F.monotonically_increasing_id().alias(ORDER_ROW))


def _has_large_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.format("binaryFile").load(path).where(~F.col("path").endswith(".gz"))
    return not files.where(F.col("length") > LARGE_CSV_BYTES).select("length").isEmpty()


def scan_tsv(spark: SparkSession, path: str, schema: StructType | None = None,
             quote: str = "") -> DataFrame:
    """Read headed, tab-separated text; gzip is decompressed by file suffix.

    Quoting is off by default, so a stray double quote is ordinary text and
    cannot swallow the following tabs or lines. Values are kept as text.
    """
    reader = spark.read.option("header", True).option("sep", "\t").option("quote", quote)
    reader = reader.option("escape", "\\" if quote else "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path`` and return the rows written.

    The count is observed while writing, so the data is not read twice.
    """
    from pyspark.sql import Observation

    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return int(obs.get["n"])


def write_balanced(df: DataFrame, path: str, files: int = 8) -> int:
    """Spread rows evenly over ``files`` Parquet files and replace ``path``.

    Each input partition deals its rows out in turn, starting one file later
    than the partition before it, so small partitions don't all fill the same file.
    """
    row = F.monotonically_increasing_id()  # partition number above 33 bits of row number
    turn = (F.shiftright(row, 33) + row.bitwiseAND(F.lit((1 << 33) - 1))) % files
    return write_parquet(df.withColumn("_file", turn.cast("int")).repartitionById(files, "_file").drop("_file"), path)


def scan_csv_flag_corrupt(spark: SparkSession, path: str, columns, flag: str = "corrupt") -> DataFrame:
    """Read headed CSV under a text schema of ``columns``, keeping every
    record and adding a boolean ``flag`` that is true when the record had
    more or fewer fields than ``columns``."""
    raw_col = "_corrupt_record"
    df = scan_csv(spark, path, text_schema(columns), corrupt_column=raw_col)
    # Spark refuses a scan whose only read column is the corrupt-record one,
    # which a caller's ``where(flag).count()`` would otherwise prune down to;
    # the flag therefore also reads the first column, without changing value.
    first = F.col(f"`{columns[0]}`")
    bad = F.when(first.isNull() & F.col(raw_col).isNull(), F.lit(False)).otherwise(F.col(raw_col).isNotNull())
    return df.select(*[F.col(f"`{c}`") for c in columns], bad.alias(flag))
