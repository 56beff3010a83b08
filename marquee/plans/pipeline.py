"""The batch job end to end: ingest → merge → reports, and its single steps
as jobs that write their tables.

Every step replaces its output folder, so a rerun after a failure part-way
yields the same tables as one uninterrupted run; nothing is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.roles import DEFAULT_COHORT_KEYWORD
from marquee.plans.merge import MERGED_FILES, merge_titles_job, merged_from_raw
from marquee.plans.reports import run_reports
from marquee.plans.sources import RAW_TABLES, raw_path
from marquee.session import fresh_folder
from marquee.sources.files import write_balanced
from marquee.sources.ingest import ingest, ingest_available, ingest_metadata_with_profile


def _ingest_one(spark: SparkSession, folder: str, source: str) -> DataFrame:
    work = fresh_folder(spark, f"ingest-{source}")
    ingest(spark, source, raw_path(folder, RAW_TABLES[source]), f"{work}/{source}")
    return spark.read.parquet(f"{work}/{source}")


def ingest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed catalog table and return it."""
    return _ingest_one(spark, folder, "catalog")


def ingest_basics(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "basics")


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "ratings")


def ingest_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed metadata table and return it; the numeric-share
    decisions are written beside it as ``<work>/metadata_profile``."""
    work = fresh_folder(spark, "ingest-metadata")
    _, profile = ingest_metadata_with_profile(spark, raw_path(folder, RAW_TABLES["metadata"]), f"{work}/metadata")
    schema = "column_name string, n_sampled bigint, n_numeric bigint, share double, converted boolean"
    spark.createDataFrame([tuple(r) for r in profile], schema).write.mode("overwrite").parquet(
        f"{work}/metadata_profile")
    return spark.read.parquet(f"{work}/metadata")


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Files of a Parquet folder with their row counts."""
    return (spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"))
            .groupBy("file").agg(F.count(F.lit(1)).alias("n")))


def balanced_write_report(spark: SparkSession, df: DataFrame, out: str, files: int = MERGED_FILES) -> DataFrame:
    """Write ``df`` as ``files`` near-equal Parquet files at ``out`` and
    report ``(n_files, n_rows, max_file_rows, min_file_rows)``."""
    write_balanced(df, out, files)
    per_file = file_row_counts(spark, out)
    return per_file.agg(F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                        F.max("n").cast("long").alias("max_file_rows"), F.min("n").cast("long").alias("min_file_rows"))


def merged_balanced_write(spark: SparkSession, folder: str, files: int = MERGED_FILES) -> DataFrame:
    work = fresh_folder(spark, "balanced")
    return balanced_write_report(spark, merged_from_raw(spark, folder), f"{work}/merged", files)


def catalog_refresh(spark: SparkSession, raw_paths: dict, out_dir: str,
                    keyword: str = DEFAULT_COHORT_KEYWORD) -> DataFrame:
    """Ingest whichever raw files exist, then merge and write the reports.

    Processed tables go to ``out_dir/processed``, the merged table to
    ``out_dir/merged`` and reports to ``out_dir/reports``. If a source is
    missing, the existing ones are still converted and the run fails before
    the merge, naming the missing source.
    """
    status = ingest_available(spark, raw_paths, f"{out_dir}/processed").collect()
    missing = [r["source"] for r in status if r["status"] == "missing"]
    if missing:
        raise FileNotFoundError(f"raw source '{missing[0]}' is missing; merge not started")
    merge_titles_job(spark, f"{out_dir}/processed", f"{out_dir}/merged", inputs={r["source"]: r["n_rows"] for r in status})
    return run_reports(spark.read.parquet(f"{out_dir}/merged"), f"{out_dir}/reports", keyword)
