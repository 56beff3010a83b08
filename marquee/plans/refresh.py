"""Incremental refresh of the merged title table as new slices of the four raw
sources land.

Each source has a landing folder where slices arrive as Parquet files whose
name order is their arrival order; a landed slice never changes. After every
run the stored merged table equals the full merge over all rows landed so far.

State lives under ``state_dir``:

- ``cleaned/<source>/batch=<n>/bucket=<b>``: the slices that one run found new,
  after the row-by-row cleaning, split by a hash bucket of their title key
  (ratings have no title key and are split by batch only). So the number of
  files follows the runs, not how many files landed;
- ``cleaned_slices/<source>``: the slices of each finished batch;
- ``merged/bucket=<b>``: the merged table, split by the bucket of its key;
- ``merged_slices/<source>``: the slices the merged table reflects;
- ``choice``: the metadata columns the stored merged table converted to numbers.

Merged rows of a title key depend only on source rows with that key (and the
ratings of those basics rows), so a run recomputes just the buckets holding a
key touched by a new slice: keys of new catalog, metadata and basics rows, and
keys of basics rows whose title id has a new rating. Those buckets are
rebuilt from all processed rows in them and written over their old
partitions. Metadata's automatic numeric conversion depends on the first
values of the whole table; if landed rows change that choice, every bucket is
rebuilt.

A run stopped anywhere is safe to repeat: an unfinished batch and merged buckets
are replaced, never appended, and the merged slices are listed only
after the merged table is complete, so a rerun finds the same new slices and
rebuilds the same buckets from the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import match_key
from marquee.plans.merge import KEY, TITLE_COLUMN, merge_frames
from marquee.plans.sources import SOURCE_ORDER
from marquee.sources.files import ORDER_FILE, ORDER_ROW
from marquee.sources.ingest import (
    clean_basics,
    clean_catalog,
    clean_ratings,
    convert_mostly_numeric,
    drop_hidden,
    metadata_text,
    path_exists,
)

BUCKET = "bucket"
SLICE = "slice"
BATCH = "batch"
DEFAULT_BUCKETS = 64

_ROW_CLEANING = {
    "catalog": clean_catalog,
    "metadata": metadata_text,
    "basics": clean_basics,
    "ratings": clean_ratings,
}


def _list_files(spark: SparkSession, folder: str) -> list[str]:
    """Parquet file names directly in ``folder``, in name order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isFile()]
    return sorted(n for n in names if n.endswith(".parquet") and not n.startswith((".", "_")))


_LISTED = f"{BATCH} int, {SLICE} string"


def _listed(spark: SparkSession, folder: str) -> dict[str, int]:
    """The slices listed under ``folder``, each with its batch."""
    if not path_exists(spark, folder):
        return {}
    return {r[SLICE]: r[BATCH] for r in spark.read.schema(_LISTED).parquet(folder).collect()}


def _list(spark: SparkSession, folder: str, batch: int, slices: list[str]) -> None:
    """Add slices to the list, as one file, so that they are listed together or not at all."""
    if slices:
        spark.createDataFrame([(batch, s) for s in slices], _LISTED).coalesce(1).write.mode("append").parquet(folder)


def key_bucket(key, buckets: int):
    """Bucket of a title key; a null key has a bucket of its own hash seed."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _process_slices(spark: SparkSession, source: str, landing: str, slices: list[str], out: str,
                    buckets: int) -> None:
    """Clean the given landed slices row by row and replace the batch at ``out``.

    The stored order (slice file name, row index) is kept in hidden columns,
    so the whole table's order is the slices' name order, then row order.
    """
    raw = spark.read.parquet(*[f"{landing.rstrip('/')}/{s}" for s in slices])
    raw = raw.select("*", F.col("_metadata.file_name").alias(ORDER_FILE),
                     F.col("_metadata.row_index").alias(ORDER_ROW))
    rows = _ROW_CLEANING[source](raw).withColumn(SLICE, F.col(ORDER_FILE))
    if source in TITLE_COLUMN:
        write_buckets(rows.withColumn(BUCKET, key_bucket(match_key(TITLE_COLUMN[source]), buckets)), out)
    else:
        rows.write.mode("overwrite").parquet(out)


def write_buckets(rows: DataFrame, out: str, dynamic: bool = False) -> None:
    """Replace the table at ``out``, or with ``dynamic`` just the buckets that ``rows`` has. Rows of a
    bucket are brought together first, a large one in several tasks, so that each has few files."""
    (rows.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").partitionBy(BUCKET)
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(out))


def cleaned_slices(spark: SparkSession, state: str) -> dict[str, DataFrame]:
    """The cleaned rows of every source, with their slice and bucket."""
    return {s: spark.read.parquet(f"{state}/cleaned/{s}").drop(BATCH) for s in SOURCE_ORDER}


def _buckets_of(spark: SparkSession, state: str, source: str, slices: list[str]) -> set[int]:
    """The buckets that the batches of the given slices have rows in, by the names of their folders."""
    batch = _listed(spark, f"{state}/cleaned_slices/{source}")
    found = set()
    for number in {batch[s] for s in slices}:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state}/cleaned/{source}/{BATCH}={number}")
        names = [f.getPath().getName() for f in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
        found |= {int(n.removeprefix(f"{BUCKET}=")) for n in names if n.startswith(f"{BUCKET}=")}
    return found


def _read_choice(spark: SparkSession, path: str) -> list[str] | None:
    if not path_exists(spark, path):
        return None
    return sorted(r["column_name"] for r in spark.read.parquet(path).collect())


def process_landed(spark: SparkSession, landing: dict[str, str], state_dir: str,
                   buckets: int = DEFAULT_BUCKETS) -> dict[str, list[str]]:
    """The first step of a run: clean every landed slice not yet processed.
    Returns the landed slice names per source; fails before any work when a
    source has none."""
    state = state_dir.rstrip("/")
    landed = {s: _list_files(spark, landing[s]) for s in SOURCE_ORDER}
    if not all(landed.values()):
        missing = [s for s in SOURCE_ORDER if not landed[s]]
        raise FileNotFoundError(f"no landed slice for source '{missing[0]}'; merge not started")
    for s in SOURCE_ORDER:
        done = _listed(spark, f"{state}/cleaned_slices/{s}")
        todo = [x for x in landed[s] if x not in done]
        if todo:
            batch = max(done.values(), default=-1) + 1
            _process_slices(spark, s, landing[s], todo, f"{state}/cleaned/{s}/{BATCH}={batch}", buckets)
            _list(spark, f"{state}/cleaned_slices/{s}", batch, todo)
    return landed


def refresh_merged(spark: SparkSession, landing: dict[str, str], state_dir: str,
                   buckets: int = DEFAULT_BUCKETS) -> dict:
    """Bring the merged table under ``state_dir/merged`` up to date with every
    slice landed in ``landing`` (source → folder). Returns what the run did:
    new slices per source, the buckets rebuilt and whether it was a full
    rebuild."""
    state = state_dir.rstrip("/")
    landed = process_landed(spark, landing, state, buckets)
    done = {s: _listed(spark, f"{state}/merged_slices/{s}") for s in SOURCE_ORDER}
    new = {s: [x for x in landed[s] if x not in done[s]] for s in SOURCE_ORDER}
    if not any(new.values()):
        return {"new_slices": new, "buckets": [], "full": False}

    proc = cleaned_slices(spark, state)
    meta_all, profile = convert_mostly_numeric(proc["metadata"].drop(SLICE))
    choice = sorted(r["column_name"] for r in profile if r["converted"])
    full = choice != _read_choice(spark, f"{state}/choice") or not path_exists(spark, f"{state}/merged")

    if full:
        affected = None
    else:
        found = {b for s in TITLE_COLUMN if new[s] for b in _buckets_of(spark, state, s, new[s])}
        if new["ratings"] and len(found) < buckets:
            ids = proc["ratings"].where(F.col(SLICE).isin(new["ratings"])).select("tconst")
            others = proc["basics"].where(~F.col(BUCKET).isin(found))
            found |= {r[BUCKET] for r in others.join(ids, "tconst", "left_semi").select(BUCKET).distinct().collect()}
        affected = sorted(found)

    def part(df: DataFrame) -> DataFrame:
        return df if affected is None else df.where(F.col(BUCKET).isin(affected))

    cat = drop_hidden(part(proc["catalog"]).drop(SLICE, BUCKET))
    meta = drop_hidden(part(meta_all).drop(BUCKET))
    bas = drop_hidden(part(proc["basics"]).drop(SLICE, BUCKET))
    merged = merge_frames(cat, meta, bas, proc["ratings"].select("tconst", "averageRating", "numVotes"), whole=True)
    write_buckets(merged.withColumn(BUCKET, key_bucket(F.col(KEY), buckets)), f"{state}/merged", dynamic=not full)

    spark.createDataFrame([(c,) for c in choice], "column_name string").write.mode("overwrite").parquet(
        f"{state}/choice")
    for s in SOURCE_ORDER:
        _list(spark, f"{state}/merged_slices/{s}", 0, new[s])
    return {"new_slices": new, "buckets": affected, "full": full}


def read_merged(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored merged table, columns as the full merge gives them."""
    return spark.read.parquet(os.path.join(state_dir, "merged")).drop(BUCKET)
