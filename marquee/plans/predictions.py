"""Estimate the rating of every title from its type, genres, year and runtime.

A ridge regression needs only the sums of products of features, which tasks add
up: no title leaves the executors. The sums are kept per fold of titles, so each
fold gets weights from all sums but its own, and no rated title is estimated by
a model that has seen it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import distinct_pieces
from marquee.plans.merge import ID
from marquee.plans.sources import processed
from marquee.session import shared_root
from marquee.streaming.feed import current_ratings

FOLDS = 5
# Most title types and genres that get a weight of their own, the most frequent ones.
MOST_NAMES = 100
RIDGE = 10.0


def _frequent(rated: DataFrame, values: Column) -> list[str]:
    counts = rated.select(F.explode(values).alias("v")).where("v is not null").groupBy("v").count()
    return [r.v for r in counts.orderBy(F.desc("count"), "v").limit(MOST_NAMES).collect()]


def _features(types: list[str], genres: list[str]) -> Column:
    """The features of a title that are not zero, as structs of place ``i`` and value ``x``."""
    def number(column: str, low: float, middle: float, high: float, place: int) -> list[Column]:
        value = (F.greatest(F.lit(low), F.least(F.lit(high), F.col(column))) - F.lit(middle)) / F.lit(high - middle)
        known = F.col(column).isNotNull() & ~F.isnan(column)
        return [F.when(known, _feature(F.lit(place), value)), F.when(known, _feature(F.lit(place + 1), value * value)),
                F.when(~F.coalesce(known, F.lit(False)), _feature(F.lit(place + 2), F.lit(1.0)))]

    def named(names: list[str], values: Column, first: int) -> Column:
        places = F.transform(values, lambda v: F.array_position(F.lit(names), v).cast("int")) if names else F.array().cast("array<int>")
        return F.transform(F.filter(places, lambda p: p > 0), lambda p: _feature(p - 1 + F.lit(first), F.lit(1.0)))

    fixed = F.array(_feature(F.lit(0), F.lit(1.0)), *number("startYear", 1900, 1980, 2030, 1), *number("runtimeMinutes", 0, 60, 240, 4))
    return F.concat(F.filter(fixed, lambda f: f.isNotNull()), named(types, F.array("titleType"), 7), named(genres, distinct_pieces("genres"), 7 + len(types)))


def _feature(place: Column, value: Column) -> Column:
    return F.struct(place.cast("int").alias("i"), value.cast("double").alias("x"))


def title_rating_predictions(basics: DataFrame, ratings: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Per row of ``basics`` its ``averageRating``, if known, and ``predicted_rating``, which lies between the
    smallest and largest known rating. ``ratings`` holds one row per title. No rows with fewer than two known ratings."""
    spark = basics.sparkSession
    shared_root(spark)
    known = ratings.where(F.col("averageRating").isNotNull() & ~F.isnan("averageRating")).select(ID, "averageRating")
    titles = basics.select(ID, "titleType", "genres", "startYear", "runtimeMinutes").join(known, ID, "left").checkpoint()
    rated = titles.where(F.col("averageRating").isNotNull())
    total = rated.agg(F.count("*").alias("n"), F.min("averageRating").alias("low"), F.max("averageRating").alias("high")).first()
    if total.n < 2:
        return spark.createDataFrame([], f"{ID} string, averageRating double, predicted_rating double")
    salt = 0
    while rated.groupBy(_fold(folds, salt)).count().agg(F.max("count")).first()[0] == total.n:
        salt += 1  # with very few ratings, all may fall into one fold

    types, genres = _frequent(rated, F.array("titleType")), _frequent(rated, distinct_pieces("genres"))
    size = 7 + len(types) + len(genres)
    # The rating joins as one more feature, so its products with the others are summed along.
    target = F.array(_feature(F.lit(size), F.col("averageRating")))
    described = rated.select(_fold(folds, salt).alias("fold"), F.concat(_features(types, genres), target).alias("f"))
    products = described.select("fold", F.explode("f").alias("a"), "f").select("fold", "a", F.explode("f").alias("b")).where("a.i <= b.i")
    sums = np.zeros((folds, size + 1, size + 1))
    for r in products.groupBy("fold", "a.i", F.col("b.i").alias("j")).agg(F.sum(F.col("a.x") * F.col("b.x")).alias("s")).collect():
        sums[r.fold, r.i, r.j] = sums[r.fold, r.j, r.i] = r.s

    weights = []
    for seen in [*(sums.sum(0) - sums), sums.sum(0)]:  # the last is for titles without a rating
        penalty = RIDGE * np.eye(size)
        penalty[0, 0] = 1e-6  # the mean itself is not held back
        weights.append(np.linalg.solve(seen[:size, :size] + penalty, seen[:size, size]).tolist())
    model = F.when(F.col("averageRating").isNull(), F.lit(folds)).otherwise(_fold(folds, salt))
    chosen = F.element_at(F.array(*[F.lit(w) for w in weights]), model + 1)
    estimate = F.aggregate(_features(types, genres), F.lit(0.0), lambda s, f: s + f["x"] * F.element_at("w", f["i"] + 1))
    return titles.withColumn("w", chosen).select(
        ID, "averageRating", F.greatest(F.lit(total.low), F.least(F.lit(total.high), estimate)).alias("predicted_rating"))


def _fold(folds: int, salt: int) -> Column:
    return F.pmod(F.xxhash64(F.col(ID), F.lit(salt)), F.lit(folds)).cast("int")


def title_rating_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_rating_predictions(processed(spark, folder, "basics"), current_ratings(processed(spark, folder, "ratings", keep_order=True)))
