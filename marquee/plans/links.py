"""Find the title that a film of the metadata is, with the probability that both are the same.

Films and titles are paired if they share a name and their years don't rule it out.
Each pair is described by how far its fields agree. How much a field's agreement
counts is learnt from the pairs alone: of a film's candidates at most one is right,
and the levels that right pairs have and wrong ones don't are found by expectation
maximisation. So is how often a wrong title shares a film's name by chance: the
rarer that is, the surer is a lone candidate. Candidates of one film that agree in the same way are counted, not
kept, so a name on very many titles is a few rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import distinct_pieces, match_key
from marquee.plans.genres import RECORD_NAME
from marquee.plans.merge import ID
from marquee.plans.sources import processed
from marquee.session import fresh_folder, shared_root
from marquee.sources.files import write_parquet

FIELDS = ("name", "original_name", "year", "runtime", "genres", "type")
STEPS = 15
# Below this probability a film gets no title.
PLAUSIBLE = 0.2
MOST_TYPES = 30
_NO_YEAR, _ANY_YEAR = -1, -2


def _level(first: Column, second: Column, *levels: tuple[Column, str]) -> Column:
    """The first level whose condition holds, 'different' if none does, 'missing' if a side is null."""
    found = F.when(first.isNull() | second.isNull(), "missing")
    for condition, name in levels:
        found = found.when(condition, name)
    return found.otherwise("different")


def _films(metadata: DataFrame) -> DataFrame:
    """One row per id; of differing rows, the one with the greatest fields."""
    genres = F.array_sort(F.array_distinct(F.regexp_extract_all(F.coalesce("genres", F.lit("")), F.lit(RECORD_NAME), F.lit(1))))
    row = F.struct(match_key("title").alias("name"), match_key("original_title").alias("original_name"),
                   F.regexp_extract(F.coalesce("release_date", F.lit("")), "^([0-9]{4})-", 1).try_cast("int").alias("year"),
                   F.col("runtime"), F.when(F.size(genres) > 0, genres).alias("genres"))
    return metadata.where(F.col("id").isNotNull() & ~F.isnan("id")).groupBy("id").agg(F.max(row).alias("film"))


def candidate_pairs(metadata: DataFrame, basics: DataFrame) -> DataFrame:
    """``id``, ``tconst`` and the ``levels`` of agreement in each of ``FIELDS``, for films and titles that
    share a name in either language and are at most a year apart, as far as both years are known."""
    def names(row: str) -> Column:
        return F.filter(F.array_distinct(F.array(f"{row}.name", f"{row}.original_name")), lambda n: n.isNotNull())

    year = F.col("film.year")
    slots = F.when(year.isNull(), F.array(F.lit(_ANY_YEAR))).otherwise(F.array(year - 1, year, year + 1, F.lit(_NO_YEAR)))
    films = _films(metadata).select("id", "film", F.explode(names("film")).alias("shared"), slots.alias("slots")).select(
        "id", "film", "shared", F.explode("slots").alias("slot"))

    genres = distinct_pieces("genres")
    title = F.struct(match_key("primaryTitle").alias("name"), match_key("originalTitle").alias("original_name"), F.col("startYear").cast("int").alias("year"),
                     F.col("runtimeMinutes").alias("runtime"), F.when(F.size(genres) > 0, genres).alias("genres"), F.col("titleType").alias("type"))
    titles = basics.select(ID, title.alias("title")).select(ID, "title", F.explode(names("title")).alias("shared")).join(
        films.select("shared"), "shared", "left_semi").select(
        ID, "title", "shared", F.explode(F.array(F.coalesce("title.year", F.lit(_NO_YEAR)), F.lit(_ANY_YEAR))).alias("slot"))

    film, found = (lambda c: F.col(f"film.{c}")), (lambda c: F.col(f"title.{c}"))
    apart = {c: F.abs(film(c) - found(c)) for c in ("year", "runtime")}
    levels = [
        *[_level(film(c), found(c), (film(c) == found(c), "same"), (F.levenshtein(film(c), found(c), 3) >= 0, "close")) for c in ("name", "original_name")],
        _level(film("year"), found("year"), (apart["year"] == 0, "same"), (apart["year"] == 1, "close")),
        _level(film("runtime"), found("runtime"), (apart["runtime"] <= 1, "same"), (apart["runtime"] <= 10, "close")),
        _level(film("genres"), found("genres"), (F.arrays_overlap(film("genres"), found("genres")), "shared")),
        F.coalesce(found("type"), F.lit("missing"))]
    return films.join(titles, ["shared", "slot"]).select("id", ID, F.array(*levels).alias("levels")).distinct()


def learn_links(pairs: DataFrame, films: int, steps: int = STEPS) -> tuple[DataFrame, list[tuple]]:
    """Of ``films`` in all, per film with candidates its likeliest title with ``probability``, and what was learnt: rows of field, level,
    share of right and of wrong pairs with that level, and its weight, the logarithm of their ratio."""
    spark = pairs.sparkSession
    shared_root(spark)
    kind = F.element_at("levels", -1)
    # Finding the pairs is most of the work, so they are counted once and all else starts from the counts.
    alike = pairs.groupBy("id", "levels").agg(F.count("*").alias("n"), F.min(ID).alias(ID)).checkpoint()
    common = [r[0] for r in alike.groupBy(kind).agg(F.sum("n").alias("count")).orderBy(F.desc("count")).limit(MOST_TYPES).collect()]
    pattern = F.concat(F.slice("levels", 1, len(FIELDS) - 1), F.array(F.when(kind.isin(common), kind).otherwise("rare")))
    counted = alike.withColumn("levels", pattern).groupBy("id", "levels").agg(F.sum("n").alias("n"), F.min(ID).alias(ID)).withColumn(
        "candidates", F.sum("n").over(Window.partitionBy("id"))).checkpoint()
    patterns = [tuple(r[0]) for r in counted.select("levels").distinct().collect()]  # bounded by the levels of the fields
    several = counted.where("candidates > 1").select("id").distinct().count()
    share, chance, ratio = 0.9, 0.1, dict.fromkeys(patterns, 1.0)
    learnt: list[tuple] = []

    def judged() -> DataFrame:
        table = spark.createDataFrame([(list(p), r) for p, r in ratio.items()], "levels array<string>, ratio double")
        # Wrong candidates come at a rate of ``chance`` a film, a right one for a ``share`` of films.
        likely = F.lit(share / chance) * F.col("ratio")
        rows = counted.join(F.broadcast(table), "levels").withColumn("likely", likely)
        return rows.withColumn("probability", F.col("likely") / (F.lit(1 - share) + F.sum(F.col("likely") * F.col("n")).over(Window.partitionBy("id"))))

    for _ in range(steps if patterns else 0):
        sums = [(tuple(r.levels), r.right, r.n - r.right, r.alone) for r in judged().groupBy("levels").agg(
            F.sum(F.col("n") * F.col("probability")).alias("right"), F.sum("n").alias("n"),
            F.sum(F.when(F.col("candidates") == 1, 1 - F.col("probability")).otherwise(0.0)).alias("alone")).collect()]
        right, wrong = sum(s[1] for s in sums), sum(s[2] for s in sums)
        share = min(max(right / films, 0.01), 0.99)
        chance = -math.log(1 - min(max((several + sum(s[3] for s in sums)) / films, 0.001), 0.9))
        learnt, weight = [], {}
        for i, field in enumerate(FIELDS):
            for level in sorted({s[0][i] for s in sums}):
                own = [s for s in sums if s[0][i] == level]
                m, u = (sum(s[1] for s in own) + 0.5) / (right + 1), (sum(s[2] for s in own) + 0.5) / (wrong + 1)
                learnt.append((field, level, m, u, math.log2(m / u)))
                weight[i, level] = math.log(m / u)
        ratio = {p: math.exp(max(-60.0, min(60.0, sum(weight[i, level] for i, level in enumerate(p))))) for p in patterns}
    best = F.max_by(F.struct(ID, "probability"), F.struct(F.col("probability"), F.col(ID)))
    return judged().groupBy("id").agg(best.alias("best")).select("id", "best.*"), learnt


def metadata_title_links(metadata: DataFrame, basics: DataFrame, weights_path: str) -> DataFrame:
    """Per metadata ``id`` the ``tconst`` that is most likely the same film and its ``probability``; both null
    where none is plausible. What was learnt is written to ``weights_path``, replacing any table there."""
    spark = metadata.sparkSession
    ids = metadata.where(F.col("id").isNotNull() & ~F.isnan("id")).select("id").distinct()
    links, learnt = learn_links(candidate_pairs(metadata, basics), ids.count())
    write_parquet(spark.createDataFrame(learnt, "field string, level string, right_share double, wrong_share double, weight double"), weights_path)
    return ids.join(links.where(F.col("probability") >= PLAUSIBLE), "id", "left").select("id", ID, "probability")


def metadata_title_links_job(spark: SparkSession, folder: str, weights_path: str | None = None) -> DataFrame:
    """Links for the tables in ``folder``; the weights go to a fresh folder by default."""
    path = weights_path or f"{fresh_folder(spark, 'link-weights')}/table"
    return metadata_title_links(processed(spark, folder, "metadata"), processed(spark, folder, "basics"), path)
