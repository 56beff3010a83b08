"""Feed jobs against DuckDB SQL; streams are fed in slices and restarted from
their checkpoints between slices."""

import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.streaming import feed, jobs
from oracle import assert_same, duck

SLICES = 4


def _land_slices(spark, folder, table, columns=None):
    """Split a stored table into SLICES files by row position and return a
    function that lands the next slice in a fresh stream folder."""
    src = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    if columns:
        src = src.select(*columns)
    ordered = src.withColumn("_i", F.col("_metadata.row_index"))
    n = ordered.count()
    land = tempfile.mkdtemp(prefix="landing-")
    state = {"next": 0}

    def land_next():
        i = state["next"]
        lo, hi = i * n // SLICES, (i + 1) * n // SLICES
        part = ordered.where((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i")
        out = os.path.join(land, f"slice-{i}")
        part.coalesce(1).write.mode("overwrite").parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.link(os.path.join(out, f), os.path.join(land, f"{table}-{i:03d}.parquet"))
        state["next"] += 1

    return land, land_next


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latest_rating_stream_survives_restarts(spark, request, which):
    folder = request.getfixturevalue(which)
    land, land_next = _land_slices(spark, folder, "rating_updates")
    work = tempfile.mkdtemp(prefix="stream-")
    for _ in range(SLICES):
        land_next()
        got = jobs.stream_latest_ratings(spark, land, work, "rating_updates-*.parquet", files_per_batch=1)
    assert_same(got, duck(folder), feed.LATEST_RATINGS_STREAM_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_stats_stream_survives_restarts(spark, request, which):
    folder = request.getfixturevalue(which)
    land, land_next = _land_slices(spark, folder, "rating_updates")
    work = tempfile.mkdtemp(prefix="stream-")
    for _ in range(SLICES):
        land_next()
        got = jobs.stream_daily_stats(spark, land, work, "rating_updates-*.parquet", files_per_batch=2)
    assert_same(got, duck(folder), feed.DAILY_UPDATE_STATS_SQL)


def test_genre_count_stream_equals_batch_counts(spark, odd):
    land, land_next = _land_slices(spark, odd, "title_basics")
    work = tempfile.mkdtemp(prefix="stream-")
    for _ in range(SLICES):
        land_next()
        got = jobs.stream_genre_counts(spark, land, work, "title_basics-*.parquet", files_per_batch=1)
    want = jobs.genre_value_counts(jobs.processed(spark, odd, "basics"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.select("genre", "n").collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_batch_jobs_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    assert_same(jobs.rating_updates_dedup(spark, folder), con, feed.RATING_UPDATES_DEDUP_SQL)
    assert_same(jobs.late_update_report_job(spark, folder), con, feed.LATE_UPDATE_REPORT_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ratings_upsert_matches_sql_and_reapplying_changes_nothing(spark, request, which):
    folder = request.getfixturevalue(which)
    got = jobs.ratings_upsert_latest(spark, folder)
    assert_same(got, duck(folder), jobs.RATINGS_UPSERT_LATEST_SQL)


def test_upsert_in_slices_any_order_equals_whole_feed(spark, sf001):
    work = tempfile.mkdtemp(prefix="upsert-")
    whole, sliced = f"{work}/whole", f"{work}/sliced"
    ratings = jobs.processed(spark, sf001, "ratings", keep_order=True)
    updates = jobs.feed_table(spark, sf001)
    feed.create_ratings_table(ratings, whole)
    feed.create_ratings_table(ratings, sliced)
    feed.apply_updates(spark, whole, updates)
    parts = updates.withColumn("_s", F.pmod(F.xxhash64("update_id"), F.lit(3)))
    for s in (2, 0, 1, 0):
        feed.apply_updates(spark, sliced, parts.where(F.col("_s") == s).drop("_s"))
    a = feed.read_ratings_table(spark, whole)
    b = feed.read_ratings_table(spark, sliced)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _lag_rank_ok(values, q, got, slack):
    """``got`` is one of ``values`` and its rank is within ``slack`` of ``q``."""
    n = len(values)
    below = sum(v < got for v in values)
    at_most = sum(v <= got for v in values)
    return got in values and below <= q * n + slack and at_most >= q * n - slack


def test_update_lag_quantiles_match_brute_force(spark):
    from datetime import datetime, timedelta, timezone

    from marquee.streaming.feed import FEED_SCHEMA, update_lag_quantiles

    rng = random.Random(5)
    base = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(400):
        snap = base + timedelta(hours=rng.randrange(0, 96))
        lag = timedelta(days=rng.randrange(1, 30)) if rng.random() < 0.1 else timedelta(seconds=rng.randrange(0, 900))
        rows.append((i, f"tt{rng.randrange(5)}", rng.choice([None, 7.5]), rng.choice([None, 10]), snap, snap + lag))
    rows += rows[10:30]  # delivered twice
    got = {r["day"]: r for r in update_lag_quantiles(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}

    by_day = {}
    for i, _, _, _, snap, arr in {r[0]: r for r in rows}.values():
        by_day.setdefault(arr.date(), []).append((arr - snap).total_seconds())
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        r = got[day]
        assert r["n_updates"] == len(lags)
        assert r["n_late"] == sum(x > 86_400 for x in lags)
        assert r["max_lag_seconds"] == max(lags)
        for q, col in [(0.5, "lag_p50_seconds"), (0.9, "lag_p90_seconds"), (0.99, "lag_p99_seconds")]:
            assert _lag_rank_ok(lags, q, r[col], slack=1), (day, q, r[col])


def test_update_lag_quantiles_on_the_feed_table(spark, sf001):
    from marquee.streaming.jobs import rating_update_lag_quantiles

    got = {r["day"]: r for r in rating_update_lag_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    want = con.sql(
        "SELECT CAST(arrived_at AS DATE) AS day, count(*) AS n, max(epoch_us(arrived_at) - epoch_us(snapshot_at)) "
        "/ 1e6 AS mx, list(epoch_us(arrived_at) - epoch_us(snapshot_at) ORDER BY 1) AS lags "
        "FROM (SELECT DISTINCT * FROM rating_updates) GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for day, n, mx, lags in want:
        r = got[day]
        assert r["n_updates"] == n
        assert math.isclose(r["max_lag_seconds"], mx)
        secs = [x / 1e6 for x in lags]
        assert _lag_rank_ok(secs, 0.5, r["lag_p50_seconds"], slack=n / 10_000 + 1)
        assert _lag_rank_ok(secs, 0.99, r["lag_p99_seconds"], slack=n / 10_000 + 1)
