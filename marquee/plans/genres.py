"""Genre and list-column counts over the processed sources.

Comma lists are split into trimmed, non-empty, case-kept pieces and exploded
into rows; counting is a hash aggregation with map-side partial counts, so
a very common genre never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import distinct_pieces, list_pieces
from marquee.operators.stats import box_summary
from marquee.plans.sources import PROCESSED_SQL, processed, sql_box, sql_pieces
from marquee.plans.titles import BASICS_RATINGS_CTE, basics_ratings_join

CATALOG_LIST_COLUMNS = ("listed_in", "country", "director", "cast_names")
# Genre names inside list-of-records text: 'name': 'X'
RECORD_NAME = r"'name': '([^']*)'"


def genre_value_counts(basics: DataFrame, column: str = "genres") -> DataFrame:
    """Every genre piece with its number of occurrences (repeats in a row count)."""
    pieces = basics.select(F.explode(list_pieces(F.col(f"`{column}`"))).alias("genre"))
    return pieces.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def rated_genre_rows(joined: DataFrame) -> DataFrame:
    """Rated basics-ratings rows, one per distinct genre piece they carry."""
    rated = joined.where(F.col("averageRating").isNotNull())
    return rated.select(F.explode(distinct_pieces("genres")).alias("genre"), "averageRating", "numVotes")


def mean_rating_by_genre(joined: DataFrame) -> DataFrame:
    rows = rated_genre_rows(joined)
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("averageRating").alias("mean_rating"),
        F.sum("numVotes").cast("long").alias("total_votes"),
    )


def genre_rating_box(joined: DataFrame) -> DataFrame:
    return box_summary(rated_genre_rows(joined), ["genre"], "averageRating")


def approx_top_genres(basics: DataFrame, k: int = 15, column: str = "genres") -> DataFrame:
    """The ``k`` most frequent genre pieces with their counts.

    Counts come from a hash aggregation with map-side partial counts, whose
    state is one entry per distinct piece per task; estimates are therefore
    exact, well inside any allowed count error.
    """
    counts = genre_value_counts(basics, column)
    return (counts.orderBy(F.desc("n"), F.asc("genre")).limit(k)
            .select("genre", F.col("n").cast("double").alias("n_estimate")))


def metadata_genre_names(metadata: DataFrame) -> DataFrame:
    """Films per genre name read from list-of-records text, names de-duplicated per row."""
    names = F.array_distinct(F.regexp_extract_all(F.coalesce(F.col("genres"), F.lit("")), F.lit(RECORD_NAME), 1))
    return (metadata.select(F.explode(names).alias("genre_name"))
            .groupBy("genre_name").agg(F.count(F.lit(1)).alias("n_films")))


def catalog_list_counts(catalog: DataFrame, column: str = "listed_in") -> DataFrame:
    """Catalog rows per piece of a comma-list column (a piece once per row)."""
    if column not in CATALOG_LIST_COLUMNS:
        raise ValueError(f"column must be one of {CATALOG_LIST_COLUMNS}")
    pieces = catalog.select(F.explode(distinct_pieces(F.col(column))).alias("value"))
    return pieces.groupBy("value").agg(F.count(F.lit(1)).alias("n_titles"))


# Jobs over a folder of raw tables ------------------------------------------------

def genre_value_counts_job(spark: SparkSession, folder: str, column: str = "genres") -> DataFrame:
    return genre_value_counts(processed(spark, folder, "basics"), column)


def _joined(spark, folder):
    return basics_ratings_join(processed(spark, folder, "basics"), processed(spark, folder, "ratings"))


def mean_rating_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    return mean_rating_by_genre(_joined(spark, folder))


def genre_rating_box_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_rating_box(_joined(spark, folder))


def approx_top_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_genres(processed(spark, folder, "basics"))


def metadata_genre_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return metadata_genre_names(processed(spark, folder, "metadata", columns=("genres",)))


def catalog_list_counts_job(spark: SparkSession, folder: str, column: str = "listed_in") -> DataFrame:
    return catalog_list_counts(processed(spark, folder, "catalog"), column)


# DuckDB SQL stating what the genre and list counts return, used to test them.

GENRE_VALUE_COUNTS_SQL = (
    f"WITH {PROCESSED_SQL} SELECT genre, count(*)::BIGINT AS n "
    f"FROM (SELECT unnest({sql_pieces('genres')}) AS genre FROM basics) GROUP BY genre"
)

_RATED_GENRES = (
    f"gr AS (SELECT unnest(list_distinct({sql_pieces('genres')})) AS genre, averageRating, numVotes "
    "FROM joined WHERE averageRating IS NOT NULL)"
)

MEAN_RATING_BY_GENRE_SQL = (
    f"WITH {PROCESSED_SQL}, {BASICS_RATINGS_CTE}, {_RATED_GENRES} SELECT genre, count(*)::BIGINT AS n, "
    "avg(averageRating) AS mean_rating, sum(numVotes)::BIGINT AS total_votes FROM gr GROUP BY genre"
)

GENRE_RATING_BOX_SQL = f"WITH {PROCESSED_SQL}, {BASICS_RATINGS_CTE}, {_RATED_GENRES}, " + sql_box(
    "gr", "genre", "averageRating")

CATALOG_LIST_COUNTS_SQL = (
    f"WITH {PROCESSED_SQL} SELECT value, count(*)::BIGINT AS n_titles "
    f"FROM (SELECT unnest(list_distinct({sql_pieces('listed_in')})) AS value FROM catalog) GROUP BY value"
)

METADATA_GENRE_NAMES_SQL = (
    f"WITH {PROCESSED_SQL} SELECT genre_name, count(*)::BIGINT AS n_films FROM (SELECT unnest(list_distinct("
    "regexp_extract_all(coalesce(genres, ''), '''name'': ''([^'']*)''', 1))) AS genre_name FROM metadata) "
    "GROUP BY genre_name"
)
