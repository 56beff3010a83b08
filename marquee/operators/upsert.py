"""Keyed tables on plain Parquet: latest row per key and replace-by-key upserts.

A keyed table lies in ``buckets=B/bucket=b`` folders, where ``b = pmod(xxhash64(key), B)``.
An upsert recomputes only the buckets that hold changed keys: it reads those
buckets (partition pruning), replaces the changed keys' rows, writes the new
buckets to a staging folder and then overwrites just those bucket folders of
the table (dynamic partition overwrite). A rerun of the same upsert after a
failure reads the partly replaced table and writes the same rows again, so
upserts whose row values depend only on the key's inputs are idempotent.

The number of buckets follows the table's size. When buckets have grown too
large, the table is written once more with more of them, and is read from there
as soon as that copy is complete. The copies before it stay on disk for readers
that still use them; together they take less than half of the table's own space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "bucket"
LEAST_BUCKETS = 16
BUCKET_BYTES = 128 << 20
"""The size up to which a bucket is not split."""
COMPLETE = "_complete"


def bucket_of(key_cols, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key_cols]), F.lit(buckets)).cast("int")


def latest_per_key(df: DataFrame, keys: list[str], values: list[str], order: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``
    tuple. A partial aggregation, so a key with very many rows is reduced on
    the map side before the shuffle."""
    payload = F.struct(*[F.col(c) for c in values + order])
    best = F.max_by(payload, F.struct(*[F.col(c) for c in order]))
    g = df.groupBy(*keys).agg(best.alias("_best"))
    return g.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values + order])


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _layout(path: str, buckets: int) -> str:
    return f"{path}/buckets={buckets}"


def bucket_number(spark: SparkSession, path: str) -> int | None:
    """How many buckets the keyed table at ``path`` has; None if there is no table."""
    p, files = _path(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(p)] if files.exists(p) else []
    numbers = [int(n.removeprefix("buckets=")) for n in names if n.startswith("buckets=")]
    return max((n for n in numbers if files.exists(_path(spark, f"{_layout(path, n)}/{COMPLETE}")[0])), default=None)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same call."""
    p, files = _path(spark, path)
    files.delete(p, True)


def _write(rows: DataFrame, folder: str) -> None:
    """Write rows with their bucket, one task per bucket, so that each becomes one file."""
    rows.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(folder)


def _write_layout(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], buckets: int) -> None:
    folder = _layout(path, buckets)
    _write(rows.withColumn(BUCKET, bucket_of(keys, buckets)), folder)
    p, files = _path(spark, f"{folder}/{COMPLETE}")
    files.create(p, True).close()


def _split_large_buckets(spark: SparkSession, path: str, keys: list[str], buckets: int) -> None:
    """Store the table with more buckets once they hold over ``BUCKET_BYTES`` on average."""
    p, files = _path(spark, _layout(path, buckets))
    size = files.getContentSummary(p).getLength()
    if size > buckets * BUCKET_BYTES:
        more = 1 << (4 * size // BUCKET_BYTES).bit_length()  # room to grow by four at least
        _write_layout(spark, read_keyed(spark, path), path, keys, more)


def create_keyed(df: DataFrame, path: str, keys: list[str], buckets: int = LEAST_BUCKETS) -> None:
    """Write ``df`` (one row per key) as a keyed table to ``path``, where none may be yet.
    ``buckets`` saves a large table from being written again with more of them."""
    spark = df.sparkSession
    if bucket_number(spark, path) is not None:
        raise ValueError(f"{path} already holds a keyed table")
    _write_layout(spark, df, path, keys, buckets)
    _split_large_buckets(spark, path, keys, buckets)


def read_keyed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The keyed table at ``path``. With ``schema``, a table that nothing was
    written to yet is empty instead of an error."""
    buckets = bucket_number(spark, path)
    if buckets is None:
        if schema is None:
            raise ValueError(f"{path} holds no keyed table")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(_layout(path, buckets)).drop(BUCKET)


def upsert(spark: SparkSession, path: str, changes: DataFrame, keys: list[str], combine=None,
           buckets: int = LEAST_BUCKETS, staging_root: str | None = None) -> None:
    """Replace the rows of ``changes``' keys in the keyed table at ``path``.

    ``changes`` has one row per key and the table's columns. ``combine``,
    if given, maps ``(old, new)`` — the stored rows of the changed keys and
    the changes, both with the key columns — to the rows to store for those
    keys; by default the changes replace the stored rows. The table is
    created when absent, with ``buckets`` buckets at first.
    """
    if changes.isEmpty():
        return
    present = bucket_number(spark, path)
    if present is None:
        create_keyed(combine(None, changes) if combine else changes, path, keys, buckets)
        return
    folder = _layout(path, present)
    changes = changes.withColumn(BUCKET, bucket_of(keys, present))
    stored = spark.read.parquet(folder)
    touched = changes.select(BUCKET).distinct()
    old = stored.join(touched, BUCKET, "left_semi")
    kept = old.join(changes.select(*keys), keys, "left_anti")
    old_changed = old.join(changes.select(*keys), keys, "left_semi")
    if combine is None:
        new_rows = changes
    else:
        new_rows = combine(old_changed.drop(BUCKET), changes.drop(BUCKET)).withColumn(
            BUCKET, bucket_of(keys, present))
    cols = stored.columns
    result = kept.select(*cols).unionByName(new_rows.select(*cols))
    staging = f"{staging_root or path + '_staging'}/{uuid.uuid4().hex}"
    _write(result, staging)
    (spark.read.schema(stored.schema).parquet(staging).write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(BUCKET).parquet(folder))
    _remove_own(spark, staging)
    _split_large_buckets(spark, path, keys, present)
