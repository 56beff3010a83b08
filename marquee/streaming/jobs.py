"""Feed and stream jobs over a folder of raw tables.

Streams read their table, one file or a folder of part files, as a file stream and run with an available-now trigger: each
run consumes what has landed since the last checkpoint and stops, so calling
a job again after new files land resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.upsert import read_keyed
from marquee.plans.genres import genre_value_counts
from marquee.plans.sources import FEED_TABLE, RAW_TABLES, processed, raw_path, sql_double, sql_long, sql_null_marked
from marquee.session import fresh_folder
from marquee.sources.files import text_schema
from marquee.sources.ingest import clean_basics
from marquee.streaming.feed import (
    FEED_SCHEMA,
    FEED_WINNERS_CTE,
    apply_updates,
    create_ratings_table,
    daily_stats,
    daily_stats_stream,
    dedup_feed,
    late_update_report,
    latest_rating_stream,
    read_feed_stream,
    read_ratings_table,
    run_daily_stats_stream,
    run_hourly_counts_stream,
    run_latest_rating_stream,
    update_lag_quantiles,
    upsert_batch,
)

BASICS_COLUMNS = ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
                  "runtimeMinutes", "genres")


def stream_path(folder: str, table: str) -> str:
    """A pattern that matches just the table. Spark streams take a plain path for
    a folder; what a pattern matches may also be a single file."""
    return f"{folder}/{table}.parque[t]"


def feed_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(raw_path(folder, FEED_TABLE))


def rating_updates_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_feed(feed_table(spark, folder))


def late_update_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_update_report(feed_table(spark, folder))


def rating_update_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """How far updates lag behind their snapshots, per arrival day."""
    return update_lag_quantiles(feed_table(spark, folder))


def ratings_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the processed ratings as a keyed table, apply the whole feed as
    an upsert, and return the table."""
    work = fresh_folder(spark, "ratings-upsert")
    table = f"{work}/ratings"
    create_ratings_table(processed(spark, folder, "ratings", keep_order=True), table)
    apply_updates(spark, table, feed_table(spark, folder))
    return read_ratings_table(spark, table)


def stream_latest_ratings(spark: SparkSession, feed_folder: str, work: str, file_glob: str = "*.parquet",
                          files_per_batch: int | None = None) -> DataFrame:
    """Run (or resume) the latest-rating stream over files in ``feed_folder``;
    state and output live under ``work``."""
    stream = read_feed_stream(spark, feed_folder, file_glob, files_per_batch)
    run_latest_rating_stream(spark, stream, f"{work}/latest", f"{work}/checkpoint")
    return read_keyed(spark, f"{work}/latest", latest_rating_stream(stream).schema).select("tconst", "averageRating", "numVotes", "snapshot_at",
                                                      "n_updates")


def ratings_stream_ingest_restartable(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "ratings-stream")
    return stream_latest_ratings(spark, stream_path(folder, FEED_TABLE), work)


def stream_daily_stats(spark: SparkSession, feed_folder: str, work: str, file_glob: str = "*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    stream = read_feed_stream(spark, feed_folder, file_glob, files_per_batch)
    run_daily_stats_stream(spark, stream, f"{work}/per_day_title", f"{work}/checkpoint")
    return daily_stats(read_keyed(spark, f"{work}/per_day_title", daily_stats_stream(stream).schema))


def daily_update_stats_streaming(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "daily-stats")
    return stream_daily_stats(spark, stream_path(folder, FEED_TABLE), work)


def stream_hourly_counts(spark: SparkSession, feed_folder: str, work: str, file_glob: str = "*.parquet",
                         files_per_batch: int | None = None) -> DataFrame:
    stream = read_feed_stream(spark, feed_folder, file_glob, files_per_batch)
    run_hourly_counts_stream(stream, f"{work}/hourly", f"{work}/checkpoint")
    return spark.read.schema("window_start timestamp, window_end timestamp, n_updates bigint").parquet(
        f"{work}/hourly")


def hourly_update_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "hourly")
    return stream_hourly_counts(spark, stream_path(folder, FEED_TABLE), work)


def stream_genre_counts(spark: SparkSession, basics_folder: str, work: str, file_glob: str = "*.parquet",
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep genre piece counts of basics rows landing in ``basics_folder``
    current in the keyed table ``work/genre_counts``."""
    r = spark.readStream.schema(text_schema(BASICS_COLUMNS)).option("pathGlobFilter", file_glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    counts = genre_value_counts(clean_basics(r.parquet(basics_folder)))
    target = f"{work}/genre_counts"

    def sink(batch: DataFrame, _batch_id: int) -> None:
        upsert_batch(spark, target, batch, ["genre"])

    q = (counts.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return read_keyed(spark, target, counts.schema).select("genre", F.col("n").cast("long").alias("n"))


def streaming_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "genre-stream")
    return stream_genre_counts(spark, stream_path(folder, RAW_TABLES["basics"]), work)


# DuckDB SQL for the upsert of the feed into the processed ratings table: the
# current value of a key is its last ratings row in stored order.
RATINGS_UPSERT_LATEST_SQL = (
    "WITH rr AS (SELECT *, row_number() OVER () AS rn FROM title_ratings), "
    f"rt AS (SELECT {sql_null_marked('tconst')} AS tconst, "
    f"{sql_double(sql_null_marked('averageRating'))} AS averageRating, "
    f"{sql_long(sql_null_marked('numVotes'))} AS numVotes, rn FROM rr), "
    "cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY rn DESC) AS k FROM rt) "
    "WHERE k = 1), "
    f"{FEED_WINNERS_CTE}, win AS (SELECT * FROM fw WHERE k = 1) "
    "SELECT coalesce(w.tconst, c.tconst) AS tconst, "
    "CASE WHEN w.tconst IS NOT NULL THEN w.averageRating ELSE c.averageRating END AS averageRating, "
    "CASE WHEN w.tconst IS NOT NULL THEN w.numVotes ELSE c.numVotes END AS numVotes, "
    "w.snapshot_at AS updated_at FROM cur c FULL JOIN win w ON c.tconst = w.tconst"
)
