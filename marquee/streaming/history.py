"""Ratings over time from the update feed: periods of equal values, and change over a span."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.timeline import as_of_join, value_periods
from marquee.operators.upsert import latest_per_key
from marquee.streaming.feed import WIN_ORDER, dedup_feed
from marquee.streaming.jobs import feed_table

SPAN = timedelta(days=30)


def rating_history(feed: DataFrame) -> DataFrame:
    """Per title the periods during which its rating and votes stayed the same. Of updates with one
    ``snapshot_at``, the last to arrive counts; redelivered rows change nothing."""
    updates = latest_per_key(feed, ["tconst", "snapshot_at"], ["averageRating", "numVotes"], ["arrived_at", "update_id"])
    return value_periods(updates, "tconst", "snapshot_at", ["averageRating", "numVotes"]).withColumnRenamed("n_rows", "n_updates")


def rating_change(feed: DataFrame, span: timedelta = SPAN) -> DataFrame:
    """Each update beside the rating and votes that its title had one ``span`` earlier, and the
    change since. NaN counts as null. A null back then stays null; an older value doesn't replace it."""
    rating = F.when(~F.isnan("averageRating"), F.col("averageRating"))
    updates = dedup_feed(feed).withColumn("averageRating", rating)
    moment = F.timestamp_micros(F.unix_micros("snapshot_at") - F.lit(int(span / timedelta(microseconds=1))))
    asked = updates.select("update_id", "tconst", "snapshot_at", "averageRating", "numVotes", moment.alias("moment"))
    known = updates.select("tconst", "averageRating", "numVotes", *WIN_ORDER)
    then = as_of_join(asked, known, "tconst", "moment", WIN_ORDER, "then")
    return then.select("update_id", "tconst", "snapshot_at", "averageRating", "numVotes", F.col("then.snapshot_at").alias("earlier_at"),
                       F.col("then.averageRating").alias("earlier_rating"), F.col("then.numVotes").alias("earlier_votes"),
                       (F.col("averageRating") - F.col("then.averageRating")).alias("rating_change"),
                       (F.col("numVotes") - F.col("then.numVotes")).alias("votes_change"))


def rating_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_history(feed_table(spark, folder))


def rating_change_30_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_change(feed_table(spark, folder))


# DuckDB SQL stating what the jobs return, used to test them.

_ONCE = "fd AS (SELECT DISTINCT * FROM rating_updates)"

RATING_HISTORY_SQL = (
    f"WITH {_ONCE}, u AS (SELECT * FROM fd QUALIFY row_number() OVER (PARTITION BY tconst, snapshot_at ORDER BY arrived_at DESC, update_id DESC) = 1), "
    "c AS (SELECT *, lag(averageRating) OVER w IS DISTINCT FROM averageRating OR lag(numVotes) OVER w IS DISTINCT FROM numVotes "
    "OR row_number() OVER w = 1 AS new FROM u WINDOW w AS (PARTITION BY tconst ORDER BY snapshot_at)), "
    "p AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY tconst ORDER BY snapshot_at) AS period FROM c), "
    "g AS (SELECT tconst, period, min(snapshot_at) AS valid_from, any_value(averageRating) AS r, any_value(numVotes) AS v, count(*) AS n FROM p GROUP BY ALL) "
    "SELECT tconst, valid_from, lead(valid_from) OVER (PARTITION BY tconst ORDER BY period) AS valid_to, r, v, n::BIGINT FROM g"
)

RATING_CHANGE_30_DAYS_SQL = (
    f"WITH {_ONCE}, f AS (SELECT * REPLACE (CASE WHEN isnan(averageRating) THEN NULL ELSE averageRating END AS averageRating) FROM fd), "
    "k AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY tconst, snapshot_at ORDER BY arrived_at DESC, update_id DESC) = 1) "
    "SELECT f.update_id, f.tconst, f.snapshot_at, f.averageRating, f.numVotes, k.snapshot_at, k.averageRating, k.numVotes, "
    "f.averageRating - k.averageRating, f.numVotes - k.numVotes FROM f ASOF LEFT JOIN k "
    "ON f.tconst = k.tconst AND f.snapshot_at - to_hours(720) >= k.snapshot_at"
)
