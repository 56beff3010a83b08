"""Joins between the sources and the checks built on them: what matches,
what is dropped, and how much each title key fans out in the merge.

Per-key counts are aggregated on each source separately (map-side partial
counts) and joined as small per-key tables, so a hot title never has its rows
paired up just to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import match_key
from marquee.operators.joins import left_join_large, left_join_split_hot
from marquee.operators.stats import box_summary, histogram, top_k
from marquee.plans.merge import ID, KEY, basics_with_ratings, keyed, rename_plan
from marquee.plans.sources import (
    METADATA_COLUMNS,
    PROCESSED_SQL,
    SOURCE_ORDER,
    processed,
    processed_all,
    raw_table,
    sql_box,
    sql_double,
    sql_histogram,
    sql_long,
    sql_null_marked,
)

RUNTIME_BINS = 30
TOP_VOTED = 10
SKEW_TOP = 20
APPROX_RSD = 0.01


def basics_ratings_join(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each basics row with every rating of equal tconst; unrated once."""
    return basics_with_ratings(basics, ratings)


def catalog_metadata_join(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each catalog row with every metadata row of equal title key."""
    names = {o: f for (s, o, f) in rename_plan({"catalog": catalog.columns, "metadata": metadata.columns,
                                                  "basics": [], "ratings": []}) if s == "metadata"}
    meta = keyed(metadata, "metadata").toDF(*[names.get(c, c) for c in metadata.columns] + [KEY])
    cat = keyed(catalog, "catalog")
    out = left_join_split_hot(cat, meta, KEY, spread_by=(names["id"],))
    return out.select(KEY, *catalog.columns, *[names[c] for c in metadata.columns])


def orphan_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings whose tconst matches no basics row (repeats kept)."""
    return ratings.join(basics.select(ID), ID, "left_anti").select(ID, "averageRating", "numVotes")


def _key_presence(metadata: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title key: whether metadata has it, basics has it, and whether a
    basics row with it has a rating after the ratings join."""
    mk = keyed(metadata, "metadata").select(KEY).where(F.col(KEY).isNotNull()).distinct() \
        .withColumn("in_meta", F.lit(True))
    rated_ids = ratings.where(F.col("averageRating").isNotNull()).select(ID).distinct() \
        .withColumn("_rated", F.lit(True))
    bk = (left_join_large(keyed(basics, "basics").select(KEY, ID).where(F.col(KEY).isNotNull()), rated_ids, ID)
          .groupBy(KEY).agg(F.lit(True).alias("in_basics"),
                            F.coalesce(F.max("_rated"), F.lit(False)).alias("has_rating")))
    return mk.join(bk, KEY, "full")


def unmatched_catalog_titles(catalog: DataFrame, metadata: DataFrame, basics: DataFrame) -> DataFrame:
    """Catalog rows whose key is null or in neither metadata nor basics."""
    known = (keyed(metadata, "metadata").select(KEY)
             .unionByName(keyed(basics, "basics").select(KEY))
             .where(F.col(KEY).isNotNull()).distinct())
    cat = keyed(catalog, "catalog")
    return cat.join(known, KEY, "left_anti").select("show_id", "title", KEY)


def catalog_match_rate_by_type(catalog: DataFrame, metadata: DataFrame, basics: DataFrame,
                               ratings: DataFrame) -> DataFrame:
    pres = _key_presence(metadata, basics, ratings)
    rows = keyed(catalog, "catalog").select("type", KEY).join(pres, KEY, "left")
    m = F.coalesce(F.col("in_meta"), F.lit(False))
    b = F.coalesce(F.col("in_basics"), F.lit(False))
    r = F.coalesce(F.col("has_rating"), F.lit(False))
    return rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(m).alias("n_metadata"), F.count_if(b).alias("n_basics"),
        F.count_if(m & b).alias("n_both"), F.count_if(r).alias("n_rated"))


def titles_per_year_by_type(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    rated_ids = ratings.where(F.col("averageRating").isNotNull()).select(ID).distinct() \
        .withColumn("_rated", F.lit(1))
    rows = left_join_large(basics.select(ID, "titleType", F.col("startYear").try_cast("int").alias("year")), rated_ids, ID)
    return rows.groupBy("titleType", "year").agg(
        F.count(F.lit(1)).alias("n_titles"), F.count("_rated").alias("n_rated"))


def rating_box_by_title_type(joined: DataFrame) -> DataFrame:
    return box_summary(joined.where(F.col("averageRating").isNotNull()), ["titleType"], "averageRating")


def runtime_histogram(basics: DataFrame, bins: int = RUNTIME_BINS) -> DataFrame:
    return histogram(basics, "runtimeMinutes", bins)


def top_voted_titles(joined: DataFrame, k: int = TOP_VOTED) -> DataFrame:
    rows = joined.where(F.col("numVotes").isNotNull()).select(
        ID, "primaryTitle", "titleType", "numVotes", "averageRating")
    return top_k(rows, [F.desc("numVotes"), F.asc(ID), F.desc_nulls_last("averageRating")], k)


def metadata_money_by_year(metadata: DataFrame) -> DataFrame:
    rd = F.col("release_date")
    year = F.when(rd.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.substring(rd, 1, 4).cast("int"))
    b, r = F.col("budget"), F.col("revenue")
    return metadata.select(year.alias("year"), b, r).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.count_if(b > 0).alias("n_budget"), F.sum(F.when(b > 0, b)).alias("sum_budget"),
        F.count_if(r > 0).alias("n_revenue"), F.sum(F.when(r > 0, r)).alias("sum_revenue"))


def title_id_crosswalk_check(metadata: DataFrame, basics: DataFrame) -> DataFrame:
    """Status of each metadata row's title id reference against basics."""
    b = basics.select(F.col(ID).alias("_ref"), match_key("primaryTitle").alias("_bkey"))
    m = metadata.select(F.col("tconst_ref").alias("_ref"), match_key("title").alias("_mkey"))
    j = m.join(b.withColumn("_found", F.lit(True)), "_ref", "left") \
        .withColumn("_found", F.coalesce(F.col("_found"), F.lit(False)))
    status = (F.when(F.col("_ref").isNull(), "no_ref")
              .when(~F.col("_found"), "missing")
              .when(F.col("_mkey").isNotNull() & F.col("_bkey").isNotNull() & (F.col("_mkey") == F.col("_bkey")),
                    "title_match")
              .otherwise("title_mismatch"))
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))


def ratings_repeated_keys(ratings_ordered: DataFrame) -> DataFrame:
    """Rating keys on more than one row: counts, distinct value pairs and the
    values of the last row in stored order (``ratings_ordered`` carries the
    hidden order columns)."""
    from marquee.sources.files import table_order

    pair = F.struct("averageRating", "numVotes")
    g = ratings_ordered.groupBy(ID).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(pair).alias("n_distinct"),
        F.max_by(pair, table_order(ratings_ordered)).alias("_last"),
    )
    return g.where(F.col("n_rows") > 1).select(
        ID, "n_rows", "n_distinct", F.col("_last.averageRating").alias("last_rating"),
        F.col("_last.numVotes").alias("last_votes"))


def key_counts(catalog: DataFrame, metadata: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalog title key: catalog rows, metadata rows and basics-ratings rows."""
    reach = keyed(catalog, "catalog").select(KEY).where(F.col(KEY).isNotNull())
    cat = reach.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_catalog"))
    meta = keyed(metadata, "metadata").groupBy(KEY).agg(F.count(F.lit(1)).alias("n_metadata"))
    bas = keyed(basics, "basics").select(KEY, ID).join(reach, KEY, "left_semi")
    br = left_join_large(bas, ratings.select(ID), ID).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_basics"))
    out = cat.join(meta, KEY, "left").join(br, KEY, "left")
    nm = F.coalesce(F.col("n_metadata"), F.lit(0)).cast("long")
    nb = F.coalesce(F.col("n_basics"), F.lit(0)).cast("long")
    return out.select(KEY, F.col("n_catalog").cast("long").alias("n_catalog"), nm.alias("n_metadata"),
                      nb.alias("n_basics"),
                      (F.col("n_catalog") * F.greatest(nm, F.lit(1)) * F.greatest(nb, F.lit(1))).alias("n_merged"))


def title_fanout_profile(catalog, metadata, basics, ratings) -> DataFrame:
    return key_counts(catalog, metadata, basics, ratings)


def title_fanout_skew_top(catalog, metadata, basics, ratings, k: int = SKEW_TOP) -> DataFrame:
    """Keys producing the most merged rows, with their share of the merge."""
    prof = key_counts(catalog, metadata, basics, ratings)
    null_rows = keyed(catalog, "catalog").where(F.col(KEY).isNull()).agg(F.count(F.lit(1)).alias("x"))
    total = prof.agg(F.coalesce(F.sum("n_merged"), F.lit(0)).alias("t")).first()["t"] + null_rows.first()["x"]
    top = top_k(prof, [F.desc("n_merged"), F.asc(KEY)], k)
    return top.select("rank", KEY, "n_catalog", "n_metadata", "n_basics", "n_merged",
                      (F.col("n_merged") / F.lit(float(total) if total else None)).alias("share"))


def merge_fanout_by_show(catalog, metadata, basics, ratings) -> DataFrame:
    prof = key_counts(catalog, metadata, basics, ratings).select(KEY, "n_metadata", "n_basics")
    shows = keyed(catalog, "catalog").groupBy("show_id").agg(
        F.count(F.lit(1)).alias("n_catalog"), F.first(KEY, ignorenulls=True).alias(KEY))
    j = shows.join(prof, KEY, "left")
    nm = F.coalesce(F.col("n_metadata"), F.lit(0)).cast("long")
    nb = F.coalesce(F.col("n_basics"), F.lit(0)).cast("long")
    return j.select("show_id", F.col("n_catalog").cast("long").alias("n_catalog"), nm.alias("n_metadata"),
                    nb.alias("n_basics"),
                    (F.col("n_catalog") * F.greatest(nm, F.lit(1)) * F.greatest(nb, F.lit(1))).alias("n_merged"))


def cohort_rating_box_both_cohorts(catalog: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated basics rows flagged by whether their title key is in the catalog."""
    ck = keyed(catalog, "catalog").select(KEY).where(F.col(KEY).isNotNull()).distinct() \
        .withColumn("_in", F.lit(1))
    rated = basics_with_ratings(keyed(basics, "basics"), ratings).where(F.col("averageRating").isNotNull())
    # Counted before the join: a title on very many rows joins as one row per rating.
    counts = rated.groupBy(KEY, "averageRating").agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.join(ck, KEY, "left").select(F.coalesce(F.col("_in"), F.lit(0)).alias("cohort"), "averageRating", "_n")
    return box_summary(rows, ["cohort"], "averageRating", weight="_n")


def approx_distinct_match_keys(catalog, metadata, basics, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null title keys per source, one pass."""
    keys = (keyed(catalog, "catalog").select(F.lit("catalog").alias("source"), KEY)
            .unionByName(keyed(metadata, "metadata").select(F.lit("metadata").alias("source"), KEY))
            .unionByName(keyed(basics, "basics").select(F.lit("basics").alias("source"), KEY)))
    return keys.groupBy("source").agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("n_keys_estimate"))


def collision_safe_rename(frames: dict) -> list[tuple[str, str, str]]:
    return rename_plan({s: frames[s].columns for s in SOURCE_ORDER})


# Jobs over a folder of raw tables ------------------------------------------------

def basics_ratings_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return basics_ratings_join(processed(spark, folder, "basics"), processed(spark, folder, "ratings"))


def catalog_metadata_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_metadata_join(processed(spark, folder, "catalog"), processed(spark, folder, "metadata"))


def orphan_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_ratings(processed(spark, folder, "basics"), processed(spark, folder, "ratings"))


def unmatched_catalog_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_catalog_titles(processed(spark, folder, "catalog"),
                                    processed(spark, folder, "metadata", columns=("title",)),
                                    processed(spark, folder, "basics"))


def catalog_match_rate_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    p = processed_all(spark, folder, metadata_columns=("title",))
    return catalog_match_rate_by_type(p["catalog"], p["metadata"], p["basics"], p["ratings"])


def titles_per_year_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return titles_per_year_by_type(processed(spark, folder, "basics"), processed(spark, folder, "ratings"))


def rating_box_by_title_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_box_by_title_type(basics_ratings_join_job(spark, folder))


def runtime_histogram_job(spark: SparkSession, folder: str, bins: int = RUNTIME_BINS) -> DataFrame:
    return runtime_histogram(processed(spark, folder, "basics"), bins)


def top_voted_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_voted_titles(basics_ratings_join_job(spark, folder))


def metadata_money_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return metadata_money_by_year(processed(spark, folder, "metadata", columns=("release_date", "budget", "revenue")))


def title_id_crosswalk_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_id_crosswalk_check(processed(spark, folder, "metadata", columns=("tconst_ref", "title")),
                                    processed(spark, folder, "basics"))


def ratings_repeated_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_repeated_keys(processed(spark, folder, "ratings", keep_order=True))


def title_fanout_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    p = processed_all(spark, folder, metadata_columns=("title",))
    return title_fanout_profile(p["catalog"], p["metadata"], p["basics"], p["ratings"])


def title_fanout_skew_top_job(spark: SparkSession, folder: str, k: int = SKEW_TOP) -> DataFrame:
    p = processed_all(spark, folder, metadata_columns=("title",))
    return title_fanout_skew_top(p["catalog"], p["metadata"], p["basics"], p["ratings"], k)


def merge_fanout_by_show_job(spark: SparkSession, folder: str) -> DataFrame:
    p = processed_all(spark, folder, metadata_columns=("title",))
    return merge_fanout_by_show(p["catalog"], p["metadata"], p["basics"], p["ratings"])


def cohort_rating_box_both_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_rating_box_both_cohorts(processed(spark, folder, "catalog"), processed(spark, folder, "basics"),
                                          processed(spark, folder, "ratings"))


def approx_distinct_match_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_match_keys(processed(spark, folder, "catalog"),
                                      processed(spark, folder, "metadata", columns=("title",)),
                                      processed(spark, folder, "basics"))


def collision_safe_rename_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final merged names of every source column; reads only the schemas."""
    frames = {s: raw_table(spark, folder, t) for s, t in
              (("catalog", "catalog_titles"), ("metadata", "title_metadata"),
               ("basics", "title_basics"), ("ratings", "title_ratings"))}
    from marquee.sources.ingest import drop_hidden
    frames = {s: drop_hidden(df) for s, df in frames.items()}
    return spark.createDataFrame(collision_safe_rename(frames), "source string, original_name string, final_name string")


# DuckDB SQL stating what the join checks and per-type summaries return, used
# to test them; the raw tables are registered under their stored names.

BASICS_RATINGS_CTE = ("joined AS (SELECT b.*, r.averageRating, r.numVotes FROM basics b "
                      "LEFT JOIN ratings r ON b.tconst = r.tconst)")

BASICS_RATINGS_JOIN_SQL = f"WITH {PROCESSED_SQL}, {BASICS_RATINGS_CTE} SELECT * FROM joined"

ORPHAN_RATINGS_SQL = (
    f"WITH {PROCESSED_SQL} SELECT tconst, averageRating, numVotes FROM ratings r "
    "WHERE NOT EXISTS (SELECT 1 FROM basics b WHERE b.tconst = r.tconst)"
)

TITLES_PER_YEAR_BY_TYPE_SQL = (
    f"WITH {PROCESSED_SQL}, rated AS (SELECT DISTINCT tconst FROM ratings WHERE averageRating IS NOT NULL) "
    "SELECT b.titleType, TRY_CAST(trunc(b.startYear) AS INTEGER) AS year, count(*)::BIGINT AS n_titles, "
    "count(rated.tconst)::BIGINT AS n_rated FROM basics b LEFT JOIN rated ON b.tconst = rated.tconst "
    "GROUP BY 1, 2"
)

RATING_BOX_BY_TITLE_TYPE_SQL = (
    f"WITH {PROCESSED_SQL}, {BASICS_RATINGS_CTE}, rj AS (SELECT * FROM joined WHERE averageRating IS NOT NULL), "
    + sql_box("rj", "titleType", "averageRating")
)

RUNTIME_HISTOGRAM_SQL = (
    f"WITH {PROCESSED_SQL}, rv AS (SELECT runtimeMinutes AS v FROM basics WHERE runtimeMinutes IS NOT NULL), "
    + sql_histogram("rv", RUNTIME_BINS)
)

TOP_VOTED_TITLES_SQL = (
    f"WITH {PROCESSED_SQL}, {BASICS_RATINGS_CTE} SELECT row_number() OVER (ORDER BY numVotes DESC, tconst ASC, "
    "averageRating DESC NULLS LAST)::INTEGER AS rank, tconst, primaryTitle, titleType, numVotes, averageRating "
    f"FROM joined WHERE numVotes IS NOT NULL ORDER BY rank LIMIT {TOP_VOTED}"
)


def _key(x: str) -> str:
    return f"lower(trim({x}, ' '))"


_META_OUT = ", ".join(f"m.{c} AS meta_title" if c == "title" else f"m.{c}" for c in METADATA_COLUMNS)

CATALOG_METADATA_JOIN_SQL = (
    f"WITH {PROCESSED_SQL} SELECT {_key('c.title')} AS title_clean, c.*, {_META_OUT} "
    f"FROM catalog c LEFT JOIN metadata m ON {_key('c.title')} = {_key('m.title')}"
)

UNMATCHED_CATALOG_TITLES_SQL = (
    f"WITH {PROCESSED_SQL} SELECT show_id, title, {_key('title')} AS title_clean FROM catalog c "
    f"WHERE {_key('c.title')} IS NULL OR (NOT EXISTS (SELECT 1 FROM metadata m WHERE {_key('m.title')} = "
    f"{_key('c.title')}) AND NOT EXISTS (SELECT 1 FROM basics b WHERE {_key('b.primaryTitle')} = {_key('c.title')}))"
)

_KEY_COUNTS = (
    f"mk AS (SELECT {_key('title')} AS k, count(*) AS n FROM metadata GROUP BY 1), "
    f"bk AS (SELECT {_key('b.primaryTitle')} AS k, count(*) AS n, bool_or(r.averageRating IS NOT NULL) AS rated "
    "FROM basics b LEFT JOIN ratings r ON b.tconst = r.tconst GROUP BY 1)"
)

CATALOG_MATCH_RATE_BY_TYPE_SQL = (
    f"WITH {PROCESSED_SQL}, {_KEY_COUNTS}, cr AS (SELECT c.type, mk.k IS NOT NULL AS m, bk.k IS NOT NULL AS b, "
    f"coalesce(bk.rated, false) AS r FROM catalog c LEFT JOIN mk ON mk.k = {_key('c.title')} "
    f"LEFT JOIN bk ON bk.k = {_key('c.title')}) "
    "SELECT type, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE m)::BIGINT AS n_metadata, "
    "count(*) FILTER (WHERE b)::BIGINT AS n_basics, count(*) FILTER (WHERE m AND b)::BIGINT AS n_both, "
    "count(*) FILTER (WHERE r)::BIGINT AS n_rated FROM cr GROUP BY type"
)

TITLE_FANOUT_PROFILE_SQL = (
    f"WITH {PROCESSED_SQL}, {_KEY_COUNTS}, ck AS (SELECT {_key('title')} AS k, count(*) AS n FROM catalog "
    f"WHERE {_key('title')} IS NOT NULL GROUP BY 1) "
    "SELECT ck.k AS title_clean, ck.n::BIGINT AS n_catalog, coalesce(mk.n, 0)::BIGINT AS n_metadata, "
    "coalesce(bk.n, 0)::BIGINT AS n_basics, "
    "(ck.n * greatest(1, coalesce(mk.n, 0)) * greatest(1, coalesce(bk.n, 0)))::BIGINT AS n_merged "
    "FROM ck LEFT JOIN mk ON mk.k = ck.k LEFT JOIN bk ON bk.k = ck.k"
)

MERGE_FANOUT_BY_SHOW_SQL = (
    f"WITH {PROCESSED_SQL}, {_KEY_COUNTS}, cs AS (SELECT show_id, count(*) AS n, any_value({_key('title')}) AS k "
    "FROM catalog GROUP BY show_id) "
    "SELECT cs.show_id, cs.n::BIGINT AS n_catalog, coalesce(mk.n, 0)::BIGINT AS n_metadata, "
    "coalesce(bk.n, 0)::BIGINT AS n_basics, "
    "(cs.n * greatest(1, coalesce(mk.n, 0)) * greatest(1, coalesce(bk.n, 0)))::BIGINT AS n_merged "
    "FROM cs LEFT JOIN mk ON mk.k = cs.k LEFT JOIN bk ON bk.k = cs.k"
)

COHORT_RATING_BOX_BOTH_COHORTS_SQL = (
    f"WITH {PROCESSED_SQL}, {BASICS_RATINGS_CTE}, cb AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM catalog c "
    f"WHERE {_key('c.title')} = {_key('j.primaryTitle')}) THEN 1 ELSE 0 END AS cohort, averageRating "
    "FROM joined j WHERE averageRating IS NOT NULL), " + sql_box("cb", "cohort", "averageRating")
)

METADATA_MONEY_BY_YEAR_SQL = (
    f"WITH {PROCESSED_SQL} SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN substr(release_date, 1, 4)::INTEGER END AS year, count(*)::BIGINT AS n_films, "
    "count(*) FILTER (WHERE budget > 0)::BIGINT AS n_budget, sum(budget) FILTER (WHERE budget > 0) AS sum_budget, "
    "count(*) FILTER (WHERE revenue > 0)::BIGINT AS n_revenue, "
    "sum(revenue) FILTER (WHERE revenue > 0) AS sum_revenue FROM metadata GROUP BY 1"
)

RATINGS_REPEATED_KEYS_SQL = (
    "WITH rr AS (SELECT *, row_number() OVER () AS rn FROM title_ratings), "
    f"rt AS (SELECT {sql_null_marked('tconst')} AS tconst, "
    f"{sql_double(sql_null_marked('averageRating'))} AS averageRating, "
    f"{sql_long(sql_null_marked('numVotes'))} AS numVotes, rn FROM rr), "
    "g AS (SELECT tconst, count(*) AS n_rows FROM rt GROUP BY tconst HAVING count(*) > 1), "
    "d AS (SELECT tconst, count(*) AS n_distinct FROM (SELECT DISTINCT tconst, averageRating, numVotes FROM rt) "
    "GROUP BY tconst), "
    "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY rn DESC) AS k FROM rt) WHERE k = 1) "
    "SELECT g.tconst, g.n_rows::BIGINT AS n_rows, d.n_distinct::BIGINT AS n_distinct, l.averageRating AS last_rating, "
    "l.numVotes AS last_votes FROM g JOIN d ON d.tconst IS NOT DISTINCT FROM g.tconst "
    "JOIN l ON l.tconst IS NOT DISTINCT FROM g.tconst"
)

TITLE_ID_CROSSWALK_CHECK_SQL = (
    f"WITH {PROCESSED_SQL} SELECT CASE WHEN m.tconst_ref IS NULL THEN 'no_ref' WHEN b.tconst IS NULL THEN 'missing' "
    f"WHEN {_key('m.title')} IS NOT NULL AND {_key('b.primaryTitle')} IS NOT NULL "
    f"AND {_key('m.title')} = {_key('b.primaryTitle')} THEN 'title_match' ELSE 'title_mismatch' END AS status, "
    "count(*)::BIGINT AS n_rows FROM metadata m LEFT JOIN basics b ON b.tconst = m.tconst_ref GROUP BY 1"
)
