"""The rating update feed: batch upserts and Structured Streaming jobs.

A feed row carries ``update_id, tconst, averageRating, numVotes,
snapshot_at, arrived_at``; a redelivered row is an exact copy of an earlier
one. An update wins for its title when it has the latest ``snapshot_at``,
then the latest ``arrived_at``, then the largest ``update_id``. Because the
winner is a maximum over that order, applying the feed twice or in slices in
any order gives the same table.

Streams de-duplicate by ``update_id`` exactly (the feed promises no arrival
order, so no watermark may decide what is a copy), aggregate per key in
update mode, and upsert each micro-batch into a keyed Parquet table. The
checkpoint makes a stopped stream resume where it stopped; replaying a batch
rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marquee.operators.upsert import create_keyed, latest_per_key, read_keyed, upsert
from marquee.session import shared_root
from marquee.sources.files import table_order

FEED_SCHEMA = StructType([
    StructField("update_id", LongType(), True),
    StructField("tconst", StringType(), True),
    StructField("averageRating", DoubleType(), True),
    StructField("numVotes", LongType(), True),
    StructField("snapshot_at", TimestampType(), True),
    StructField("arrived_at", TimestampType(), True),
])
WIN_ORDER = ["snapshot_at", "arrived_at", "update_id"]
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def delay_micros(df_arrived: Column, df_snapshot: Column) -> Column:
    return F.unix_micros(df_arrived) - F.unix_micros(df_snapshot)


def is_late(arrived: Column, snapshot: Column) -> Column:
    """An update is late when it arrived more than 24 hours after its snapshot."""
    return delay_micros(arrived, snapshot) > F.lit(MICROS_PER_DAY)


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files landing in ``folder``."""
    r = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def dedup_feed(feed: DataFrame) -> DataFrame:
    """Each update once (batch); copies are equal, so any copy may stay."""
    return feed.dropDuplicates(["update_id"])


def dedup_feed_stream(feed: DataFrame) -> DataFrame:
    """Each update once in a stream, exactly, whatever order rows land in.

    The feed promises no arrival order, so a watermark could drop a first
    delivery as late; the de-duplication state instead keeps every update id,
    spread over the shuffle partitions by id hash (a disk-backed state store
    such as RocksDB keeps it off the heap at scale)."""
    return feed.dropDuplicates(["update_id"])


# Batch upsert into the ratings table ----------------------------------------------

def current_ratings(ratings_ordered: DataFrame) -> DataFrame:
    """One row per title: its last ratings row in stored order, never updated."""
    last = ratings_ordered.groupBy("tconst").agg(
        F.max_by(F.struct("averageRating", "numVotes"), table_order(ratings_ordered)).alias("_l"))
    return last.select("tconst", F.col("_l.averageRating").alias("averageRating"),
                       F.col("_l.numVotes").alias("numVotes"),
                       F.lit(None).cast("timestamp").alias("updated_at"),
                       F.lit(None).cast("timestamp").alias("win_arrived_at"),
                       F.lit(None).cast("long").alias("win_update_id"))


def winning_updates(feed: DataFrame) -> DataFrame:
    """One row per title of the feed: its winning update."""
    w = latest_per_key(feed, ["tconst"], ["averageRating", "numVotes"], WIN_ORDER)
    return w.select("tconst", "averageRating", "numVotes", F.col("snapshot_at").alias("updated_at"),
                    F.col("arrived_at").alias("win_arrived_at"), F.col("update_id").alias("win_update_id"))


def _newest(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Per title, the newer of the stored row and the incoming winner; a row
    never updated loses to any update."""
    rows = new if old is None else old.unionByName(new)
    order = F.struct("updated_at", "win_arrived_at", "win_update_id")
    best = rows.groupBy("tconst").agg(F.max_by(F.struct(*[c for c in new.columns if c != "tconst"]), order).alias("_b"))
    return best.select("tconst", *[F.col(f"_b.{c}").alias(c) for c in new.columns if c != "tconst"])


def create_ratings_table(ratings_ordered: DataFrame, path: str) -> None:
    create_keyed(current_ratings(ratings_ordered), path, ["tconst"])


def apply_updates(spark: SparkSession, path: str, feed: DataFrame) -> None:
    """Upsert the feed's winning updates into the keyed ratings table at ``path``."""
    upsert(spark, path, winning_updates(feed), ["tconst"], combine=_newest)


def read_ratings_table(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path).select("tconst", "averageRating", "numVotes", "updated_at")


# Streaming jobs -------------------------------------------------------------------

def upsert_batch(spark: SparkSession, target: str, batch: DataFrame, keys: list[str]) -> None:
    """Upsert one micro-batch, computing it once although the upsert reads it
    several times: the batch is checkpointed to the shared folder first (an
    in-memory cache of a stateful batch's plan cannot be re-planned by the
    upsert's joins)."""
    shared_root(spark)
    upsert(spark, target, batch.checkpoint(), keys)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def latest_rating_stream(feed_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per title, the winning update and the number of
    distinct updates, emitted in update mode."""
    d = dedup_feed_stream(feed_stream)
    payload = F.struct("averageRating", "numVotes", "snapshot_at")
    agg = d.groupBy("tconst").agg(
        F.max_by(payload, F.struct(*[F.col(c) for c in WIN_ORDER])).alias("_w"),
        F.count(F.lit(1)).alias("n_updates"))
    return agg.select("tconst", F.col("_w.averageRating").alias("averageRating"),
                      F.col("_w.numVotes").alias("numVotes"), F.col("_w.snapshot_at").alias("snapshot_at"),
                      "n_updates")


def run_latest_rating_stream(spark: SparkSession, feed_stream: DataFrame, target: str, checkpoint: str,
                             available_now: bool = True):
    """Consume the feed into the keyed latest-rating table at ``target``."""
    def sink(batch: DataFrame, _batch_id: int) -> None:
        upsert_batch(spark, target, batch, ["tconst"])
    return _run(latest_rating_stream(feed_stream).writeStream.outputMode("update").foreachBatch(sink),
                checkpoint, available_now)


def daily_stats_stream(feed_stream: DataFrame) -> DataFrame:
    """Streaming aggregate per (snapshot day, title); a day's row is rolled up
    from these on read, so late rows revise their day."""
    d = dedup_feed_stream(feed_stream)
    rows = d.select(utc_day(F.col("snapshot_at")).alias("day"), "tconst", "averageRating",
                    is_late(F.col("arrived_at"), F.col("snapshot_at")).alias("_late"))
    return rows.groupBy("day", "tconst").agg(
        F.count(F.lit(1)).alias("n"), F.count("averageRating").alias("n_rated"),
        F.sum("averageRating").alias("sum_rating"), F.count_if(F.col("_late")).alias("n_late"))


def run_daily_stats_stream(spark: SparkSession, feed_stream: DataFrame, target: str, checkpoint: str,
                           available_now: bool = True):
    def sink(batch: DataFrame, _batch_id: int) -> None:
        upsert_batch(spark, target, batch, ["day", "tconst"])
    return _run(daily_stats_stream(feed_stream).writeStream.outputMode("update").foreachBatch(sink),
                checkpoint, available_now)


def daily_stats(per_day_title: DataFrame) -> DataFrame:
    """Roll the (day, title) table up to one row per day."""
    return per_day_title.groupBy("day").agg(
        F.sum("n").cast("long").alias("n_updates"), F.count(F.lit(1)).alias("n_titles"),
        (F.sum("sum_rating") / F.sum("n_rated")).alias("mean_rating"),
        F.sum("n_late").cast("long").alias("late_updates"))


def hourly_counts_stream(feed_stream: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Hourly update counts by snapshot time, each update once, finalised
    once the snapshot-time watermark passes the hour's end; rows older than
    the watermark are dropped."""
    d = feed_stream.withWatermark("snapshot_at", watermark).dropDuplicatesWithinWatermark(["update_id"])
    agg = d.groupBy(F.window("snapshot_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_updates"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_updates")


def run_hourly_counts_stream(feed_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Append finalised hours to the Parquet table at ``target`` (exactly once)."""
    w = hourly_counts_stream(feed_stream).writeStream.outputMode("append").format("parquet").option("path", target)
    return _run(w, checkpoint, available_now)


def late_update_report(feed: DataFrame) -> DataFrame:
    """Per UTC arrival day: late updates, their titles and the largest delay."""
    late = feed.where(is_late(F.col("arrived_at"), F.col("snapshot_at")))
    late = dedup_feed(late)
    return late.groupBy(utc_day(F.col("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_late"), F.count_distinct("tconst").alias("n_titles"),
        F.max(delay_micros(F.col("arrived_at"), F.col("snapshot_at")) / F.lit(float(MICROS_PER_HOUR)))
        .alias("max_delay_hours"))


LAG_QUANTILES = (0.5, 0.9, 0.99)
LAG_ACCURACY = 10_000


def update_lag_quantiles(feed: DataFrame, quantiles=LAG_QUANTILES, accuracy: int = LAG_ACCURACY) -> DataFrame:
    """Per UTC arrival day: how long updates took from snapshot to arrival.

    ``(day, n_updates, n_late, lag_p50_seconds, lag_p90_seconds,
    lag_p99_seconds, max_lag_seconds)`` over each update once. Quantiles are
    approximate (``percentile_approx``: rank error at most ``n / accuracy``),
    because their sketches merge: every task sends a bounded summary per day,
    so a day holding a large share of the feed is never gathered in one task.
    Count and maximum are exact.
    """
    lag = delay_micros(F.col("arrived_at"), F.col("snapshot_at")) / F.lit(1_000_000.0)
    updates = dedup_feed(feed.select("update_id", "snapshot_at", "arrived_at"))
    per_day = updates.groupBy(utc_day(F.col("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count_if(is_late(F.col("arrived_at"), F.col("snapshot_at"))).alias("n_late"),
        F.percentile_approx(lag, list(quantiles), accuracy).alias("_q"),
        F.max(lag).alias("max_lag_seconds"))
    named = [F.col("_q")[i].alias(f"lag_p{round(q * 100)}_seconds") for i, q in enumerate(quantiles)]
    return per_day.select("day", "n_updates", "n_late", *named, "max_lag_seconds")


# DuckDB SQL stating what the feed jobs return, used to test them. The raw
# tables are registered under their stored names.

RATING_UPDATES_DEDUP_SQL = "SELECT DISTINCT * FROM rating_updates"

FEED_WINNERS_CTE = (
    "fd AS (SELECT DISTINCT * FROM rating_updates), "
    "fw AS (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY snapshot_at DESC, arrived_at DESC, "
    "update_id DESC) AS k, count(*) OVER (PARTITION BY tconst) AS n_updates FROM fd)"
)

LATEST_RATINGS_STREAM_SQL = (
    f"WITH {FEED_WINNERS_CTE} SELECT tconst, averageRating, numVotes, snapshot_at, n_updates::BIGINT AS n_updates "
    "FROM fw WHERE k = 1"
)

DAILY_UPDATE_STATS_SQL = (
    "WITH fd AS (SELECT DISTINCT * FROM rating_updates) "
    "SELECT CAST(timezone('UTC', snapshot_at) AS DATE) AS day, count(*)::BIGINT AS n_updates, "
    "count(DISTINCT tconst)::BIGINT AS n_titles, avg(averageRating) AS mean_rating, "
    "count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(snapshot_at) > 86400000000)::BIGINT AS late_updates "
    "FROM fd GROUP BY 1"
)

LATE_UPDATE_REPORT_SQL = (
    "WITH fd AS (SELECT DISTINCT * FROM rating_updates), "
    "lt AS (SELECT *, epoch_us(arrived_at) - epoch_us(snapshot_at) AS d FROM fd) "
    "SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day, count(*)::BIGINT AS n_late, "
    "count(DISTINCT tconst)::BIGINT AS n_titles, max(d) / 3600000000.0 AS max_delay_hours "
    "FROM lt WHERE d > 86400000000 GROUP BY 1"
)
