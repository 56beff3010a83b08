"""One best title per catalog entry, ratings of its people, and one row per title.

The merge pairs a catalog entry with every title of the same name. The jobs here
count each title once instead, so their counts and means are not inflated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import distinct_pieces
from marquee.operators.joins import join_broadcast_small, left_join_large, left_join_split_hot
from marquee.plans.merge import ID, KEY, keyed
from marquee.plans.sources import PROCESSED_SQL, RAW_TABLES, SOURCE_ORDER, processed, raw_path
from marquee.session import fresh_folder, shared_root
from marquee.sources.files import write_parquet
from marquee.sources.ingest import path_exists
from marquee.streaming.feed import current_ratings

# Title types that each catalog type can stand for; other catalog types take any.
FITTING_TYPES = {
    "TV Show": ("tvSeries", "tvMiniSeries"),
    "Movie": ("movie", "tvMovie", "tvSpecial", "video", "short", "tvShort"),
}


def _last_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return current_ratings(processed(spark, folder, "ratings", keep_order=True)).select(ID, "averageRating", "numVotes")


def catalog_best_match(catalog: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per ``show_id`` the title of equal match key and fitting type whose year is
    closest, then the one with the most votes, then the smallest id; null columns
    without one. ``ratings`` holds one row per title."""
    shows = keyed(catalog.select("show_id", "type", "title", "release_year"), "catalog").dropDuplicates(["show_id"])
    reachable = keyed(basics.select(ID, "titleType", "primaryTitle", "startYear"), "basics").join(shows.select(KEY), KEY, "left_semi")
    titles = left_join_large(reachable, ratings, ID)
    pairs = left_join_split_hot(shows, titles, KEY, counted_on=keyed(basics.select("primaryTitle"), "basics").select(KEY), spread_by=(ID,))
    fits = F.lit(True)
    for kind, types in FITTING_TYPES.items():
        fits = F.when(F.col("type") == kind, F.col("titleType").isin(*types)).otherwise(fits)
    fits = F.col(ID).isNotNull() & F.coalesce(fits, F.lit(False))
    gap = F.abs(F.col("release_year") - F.col("startYear"))
    rank = F.struct(gap.isNull().alias("no_gap"), gap.alias("year_gap"), (-F.coalesce("numVotes", F.lit(-1))).alias("votes"), ID,
                    "primaryTitle", "averageRating", "numVotes")
    best = pairs.groupBy("show_id").agg(F.first("title").alias("title"), F.min(F.when(fits, rank)).alias("best"), F.count_if(fits).alias("n_candidates"))
    return best.select("show_id", "title", *[f"best.{c}" for c in (ID, "primaryTitle", "year_gap", "averageRating", "numVotes")], "n_candidates")


def catalog_people_ratings(catalog: DataFrame, matches: DataFrame) -> DataFrame:
    """Per role and person: the catalog entries that credit them, and how their best matches are rated."""
    def credited(role: str, column: str) -> DataFrame:
        return catalog.select("show_id", F.lit(role).alias("role"), F.explode(distinct_pieces(column)).alias("person"))

    credits = credited("director", "director").unionByName(credited("cast", "cast_names")).distinct()
    rated = F.col("averageRating").isNotNull()
    return credits.join(matches.select("show_id", "averageRating", "numVotes"), "show_id").groupBy("role", "person").agg(
        F.count("*").alias("n_titles"), F.count_if(rated).alias("n_rated"), F.avg("averageRating").alias("mean_rating"),
        F.sum(F.when(rated, F.col("numVotes"))).alias("total_votes"))


def title_master(catalog: DataFrame, metadata: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per title of ``basics`` with its rating, the largest budget and
    revenue of its films, and how many catalog entries carry its name."""
    shared_root(basics.sparkSession)
    films = metadata.where(F.col("tconst_ref").isNotNull()).groupBy(F.col("tconst_ref").alias(ID)).agg(
        F.count_distinct("id").alias("n_metadata"), *[F.max(F.when(F.col(c) > 0, F.col(c))).alias(c) for c in ("budget", "revenue")])
    # Written first, so that a large catalog meets the rows of a frequent title in several tasks.
    listings = keyed(catalog.select("show_id", "title"), "catalog").where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count_distinct("show_id").alias("n_catalog")).checkpoint()
    titles = keyed(basics.select(ID, "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres"), "basics")
    joined = join_broadcast_small(left_join_large(left_join_large(titles, ratings, ID), films, ID), listings, KEY)
    return joined.select(
        ID, "titleType", "primaryTitle", "startYear", "runtimeMinutes", "genres", "averageRating", "numVotes",
        F.coalesce("n_metadata", F.lit(0)).alias("n_metadata"), "budget", "revenue", F.coalesce("n_catalog", F.lit(0)).alias("n_catalog"))


def catalog_best_match_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_best_match(processed(spark, folder, "catalog"), processed(spark, folder, "basics"), _last_ratings(spark, folder))


def catalog_people_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_people_ratings(processed(spark, folder, "catalog"), catalog_best_match_job(spark, folder))


def title_master_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the title table to ``out`` (a fresh folder by default), replacing any
    earlier one. Fails naming the source if one is missing."""
    for source in SOURCE_ORDER:
        path = raw_path(folder, RAW_TABLES[source])
        if not path_exists(spark, path):
            raise FileNotFoundError(f"source '{source}' is missing at {path}")
    out = out or f"{fresh_folder(spark, 'title-master')}/table"
    write_parquet(title_master(*[processed(spark, folder, s) for s in ("catalog", "metadata", "basics")], _last_ratings(spark, folder)), out)
    return spark.read.parquet(out)


# DuckDB SQL stating what the jobs return, used to test them.

_LAST_RATINGS_CTE = (
    "numbered AS (SELECT *, row_number() OVER () AS place FROM ratings), "
    "last_ratings AS (SELECT tconst, averageRating, numVotes FROM numbered "
    "QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY place DESC) = 1)"
)

BEST_MATCH_CTE = (
    f"{PROCESSED_SQL}, {_LAST_RATINGS_CTE}, "
    "shows AS (SELECT DISTINCT show_id, type, title, release_year FROM catalog), "
    "candidates AS (SELECT s.show_id, b.tconst, b.primaryTitle, abs(s.release_year - b.startYear) AS year_gap, r.averageRating, r.numVotes "
    "FROM shows s JOIN basics b ON lower(trim(s.title, ' ')) = lower(trim(b.primaryTitle, ' ')) LEFT JOIN last_ratings r ON r.tconst = b.tconst "
    "WHERE CASE s.type WHEN 'TV Show' THEN b.titleType IN ('tvSeries', 'tvMiniSeries') "
    "WHEN 'Movie' THEN b.titleType IN ('movie', 'tvMovie', 'tvSpecial', 'video', 'short', 'tvShort') ELSE true END), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY year_gap NULLS LAST, numVotes DESC NULLS LAST, tconst) AS k, "
    "count(*) OVER (PARTITION BY show_id) AS n FROM candidates), "
    "matches AS (SELECT s.show_id, s.title, tconst, primaryTitle, year_gap::DOUBLE AS year_gap, averageRating, numVotes, "
    "coalesce(n, 0)::BIGINT AS n_candidates FROM shows s LEFT JOIN ranked r ON r.show_id = s.show_id AND k = 1)"
)

CATALOG_BEST_MATCH_SQL = f"WITH {BEST_MATCH_CTE} SELECT * FROM matches"

CATALOG_PEOPLE_RATINGS_SQL = (
    f"WITH {BEST_MATCH_CTE}, pieces AS (SELECT show_id, 'director' AS role, unnest(string_split(director, ',')) AS p FROM catalog "
    "UNION ALL SELECT show_id, 'cast', unnest(string_split(cast_names, ',')) FROM catalog), "
    r"credits AS (SELECT DISTINCT show_id, role, regexp_replace(p, '^[\s\x{a0}\x{3000}]+|[\s\x{a0}\x{3000}]+$', '', 'g') AS person FROM pieces) "
    "SELECT role, person, count(*)::BIGINT, count(averageRating)::BIGINT, avg(averageRating), "
    "(sum(numVotes) FILTER (WHERE averageRating IS NOT NULL))::BIGINT FROM credits JOIN matches USING (show_id) WHERE person <> '' GROUP BY ALL"
)

TITLE_MASTER_SQL = (
    f"WITH {PROCESSED_SQL}, {_LAST_RATINGS_CTE}, "
    "films AS (SELECT tconst_ref, count(DISTINCT id) AS n, max(budget) FILTER (WHERE budget > 0) AS budget, "
    "max(revenue) FILTER (WHERE revenue > 0) AS revenue FROM metadata GROUP BY 1), "
    "listings AS (SELECT lower(trim(title, ' ')) AS k, count(DISTINCT show_id) AS n FROM catalog GROUP BY 1) "
    "SELECT b.tconst, titleType, primaryTitle, startYear, runtimeMinutes, genres, averageRating, numVotes, "
    "coalesce(f.n, 0)::BIGINT, budget, revenue, coalesce(l.n, 0)::BIGINT FROM basics b LEFT JOIN last_ratings r ON r.tconst = b.tconst "
    "LEFT JOIN films f ON f.tconst_ref = b.tconst LEFT JOIN listings l ON l.k = lower(trim(b.primaryTitle, ' '))"
)
