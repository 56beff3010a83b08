"""Similar titles, predicted ratings and rating movement against plain versions."""

import collections
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from marquee.plans import predictions, similar
from marquee.plans.sources import processed
from marquee.session import fresh_folder
from marquee.streaming import movement
from oracle import assert_same, duck


@pytest.mark.parametrize("which,rare", [("sf001", 256), ("odd", 256), ("odd", 2)])
def test_similar_titles(spark, request, which, rare):
    """With ``rare`` at 2, nearly all titles need a second round."""
    catalog = processed(spark, request.getfixturevalue(which), "catalog")
    terms = {}
    for r in catalog.dropDuplicates(["show_id"]).collect():
        own = {("d", w.lower()) for w in re.findall(r"[^\W_]+", r.description or "")}
        terms[r.show_id] = own | {(c, p.strip().lower()) for c in ("listed_in", "director", "cast_names") for p in (r[c] or "").split(",") if p.strip()}
    df = collections.Counter(t for own in terms.values() for t in own)
    weight = {t: math.log(len(terms) / n) for t, n in df.items()}
    length = {i: math.sqrt(sum(weight[t]**2 for t in own)) for i, own in terms.items()}
    exact = {i: {j: sum(weight[t]**2 for t in terms[i] & terms[j]) / (length[i] * length[j]) for j in terms if j != i and length[i] * length[j]} for i in terms}
    got = collections.defaultdict(list)
    for r in similar.similar_catalog_titles(catalog, rare=rare).orderBy("show_id", "rank").collect():
        assert r.rank == len(got[r.show_id]) + 1 and math.isclose(r.similarity, exact[r.show_id][r.similar_id], rel_tol=1e-9)
        got[r.show_id].append((r.similar_id, r.similarity))
    for i, others in exact.items():
        best = sorted((s for s in others.values() if s > 0), reverse=True)[:10]
        assert len({j for j, _ in got[i]}) == len(best) and all(math.isclose(s, b, rel_tol=1e-9) for (_, s), b in zip(got[i], best))


def test_similar_titles_whatever_the_blocks(spark, odd):
    """Every title shares a category with every other; blocks of any size find the same best ones."""
    catalog = processed(spark, odd, "catalog").withColumn("listed_in", F.lit("Dramas, Comedies"))
    titles = catalog.select("show_id").distinct().count()
    weights = similar.term_weights(similar.title_terms(catalog), titles).checkpoint()
    whole, small = (similar.most_similar(weights, titles, 3, rare, seekers, others).orderBy("show_id", "rank").collect()
                    for rare, seekers, others in ((titles, titles, titles), (4, 90, 50)))
    assert [(r.show_id, r.rank) for r in whole] == [(r.show_id, r.rank) for r in small]
    assert all(math.isclose(a.similarity, b.similarity, rel_tol=1e-9) for a, b in zip(whole, small))


def test_no_titles(spark, odd):
    assert similar.similar_catalog_titles(processed(spark, odd, "catalog").limit(0)).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_predictions_beat_the_mean(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = predictions.title_rating_predictions_job(spark, folder).collect()
    assert len(rows) == processed(spark, folder, "basics").count()
    known = [r for r in rows if r.averageRating is not None]
    low, high = min(r.averageRating for r in known), max(r.averageRating for r in known)
    assert all(low <= r.predicted_rating <= high for r in rows)
    mean = sum(r.averageRating for r in known) / len(known)
    error, plain = (math.sqrt(sum((r.averageRating - p)**2 for r, p in zip(known, ps)) / len(known)) for ps in ([r.predicted_rating for r in known], [mean] * len(known)))
    assert error <= 1.02 * plain


def test_a_rating_is_not_predicted_from_itself(spark):
    """Types decide the rating here; one title breaks the rule, and its prediction must not follow it."""
    rows = [(f"tt{i}", "movie" if i % 2 else "short", "Drama", 2000.0, None) for i in range(400)] + [("new", "movie", None, None, float("nan")), ("odd", "movie", "Drama", 2000.0, None)]
    basics = spark.createDataFrame(rows, "tconst string, titleType string, genres string, startYear double, runtimeMinutes double")
    ratings = spark.createDataFrame([(f"tt{i}", 8.0 if i % 2 else 4.0) for i in range(400)] + [("odd", 1.0), ("orphan", 9.9)], "tconst string, averageRating double")
    got = {r.tconst: r.predicted_rating for r in predictions.title_rating_predictions(basics, ratings).collect()}
    assert abs(got["tt1"] - 8) < 0.4 and abs(got["tt2"] - 4) < 0.4 and abs(got["odd"] - 8) < 0.4 and 4 < got["new"] <= 8
    two = ratings.where("tconst in ('tt1', 'tt2')")
    assert predictions.title_rating_predictions(basics, two).count() == len(rows)
    assert predictions.title_rating_predictions(basics, two.limit(1)).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_movement_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(movement.catalog_rating_movement_streaming(spark, folder), duck(folder), movement.CATALOG_RATING_MOVEMENT_SQL)


def test_movement_goes_on_after_a_stop_whatever_the_order(spark, odd):
    """The same feed lands at once, and in three parts backwards with a restart after each."""
    feed, work = spark.read.parquet(os.path.join(odd, "rating_updates.parquet")), fresh_folder(spark, "feed")
    feed.write.parquet(f"{work}/whole")
    whole = movement.stream_rating_movement(spark, f"{work}/whole", f"{work}/a")
    for part in (2, 1, 0):
        feed.where(F.pmod(F.unix_micros("snapshot_at"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{work}/parts")
        parts = movement.stream_rating_movement(spark, f"{work}/parts", f"{work}/b", files_per_batch=1)
    assert sorted(map(str, parts.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))
