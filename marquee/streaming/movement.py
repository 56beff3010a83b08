"""How the ratings of catalog titles have moved since the update feed began, kept current as a stream.

The stream keeps the first and the last update of every title. Both are extremes
over the order of snapshots, so a late row revises them and no order of arrival,
size of batches or restart changes the outcome. Catalog entries are looked up when
the result is read: an entry that is new or matched anew needs no replay of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.upsert import read_keyed
from marquee.plans.matches import BEST_MATCH_CTE, catalog_best_match_job
from marquee.plans.sources import FEED_TABLE
from marquee.session import fresh_folder
from marquee.streaming.feed import WIN_ORDER, dedup_feed_stream, read_feed_stream, upsert_batch
from marquee.streaming.jobs import stream_path


def movement_stream(feed_stream: DataFrame) -> DataFrame:
    """Per title its rated updates, the first and last rating by snapshot, and when the last was taken."""
    rated = feed_stream.where(F.col("averageRating").isNotNull() & ~F.isnan("averageRating"))
    value, order = F.struct("averageRating", "snapshot_at"), F.struct(*WIN_ORDER)
    ends = dedup_feed_stream(rated).groupBy("tconst").agg(
        F.count("*").alias("n_updates"), F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"))
    return ends.select("tconst", "n_updates", F.col("first.averageRating").alias("first_rating"), F.col("last.averageRating").alias("latest_rating"),
                       F.col("last.snapshot_at").alias("latest_at"))


def stream_rating_movement(spark: SparkSession, feed_folder: str, work: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Take in what has landed in ``feed_folder`` since the last call with the same ``work`` folder,
    and return the movement of every title so far."""
    moved = movement_stream(read_feed_stream(spark, feed_folder, file_glob, files_per_batch))

    def sink(batch: DataFrame, _batch_id: int) -> None:
        upsert_batch(spark, f"{work}/movement", batch, ["tconst"])

    moved.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return read_keyed(spark, f"{work}/movement", moved.schema)


def catalog_movement(matches: DataFrame, movement: DataFrame) -> DataFrame:
    """The movement of each catalog entry's best match; entries whose match has no update are left out."""
    return matches.select("show_id", "title", "tconst").join(movement, "tconst").select(
        "show_id", "title", "tconst", "n_updates", "first_rating", "latest_rating",
        (F.col("latest_rating") - F.col("first_rating")).alias("change"), "latest_at")


def catalog_rating_movement_streaming(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "movement")
    return catalog_movement(catalog_best_match_job(spark, folder), stream_rating_movement(spark, stream_path(folder, FEED_TABLE), work))


# DuckDB SQL stating what the job returns, used to test it.
CATALOG_RATING_MOVEMENT_SQL = (
    f"WITH {BEST_MATCH_CTE}, u AS (SELECT DISTINCT * FROM rating_updates WHERE averageRating IS NOT NULL AND NOT isnan(averageRating)), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY snapshot_at, arrived_at, update_id) AS k, count(*) OVER (PARTITION BY tconst) AS n FROM u) "
    "SELECT m.show_id, m.title, m.tconst, a.n::BIGINT, a.averageRating, b.averageRating, b.averageRating - a.averageRating, b.snapshot_at "
    "FROM matches m JOIN o a ON a.tconst = m.tconst AND a.k = 1 JOIN o b ON b.tconst = m.tconst AND b.k = b.n"
)
