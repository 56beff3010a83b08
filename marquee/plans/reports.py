"""The five reports over the merged title table, as tables of numbers.

rating_distribution (30-bin histogram plus its density curve), genre
distribution (top 15 genre pieces), titles_by_year (40-bin histogram), top
rated titles, and the catalog-cohort rating comparison (box summary). Each
takes its columns by report role, so renamed or missing columns are handled
by name, and ``run_reports`` skips a report whose roles are unbound.

A report takes the merged table itself or its ``merged_counts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import lenient_long, list_pieces, truncate_to_long
from marquee.operators.roles import DEFAULT_COHORT_KEYWORD, bind_name, bind_role, detect_cohort, role_binding, strict_double
from marquee.operators.stats import box_outliers, box_summary, histogram, kernel_density, top_k
from marquee.plans.merge import MERGED_ROWS, MERGED_SQL, ingest_all, merge_titles_job, merged_counts, merged_from_raw, merged_plan
from marquee.plans.sources import processed, sql_box, sql_histogram, sql_pieces
from marquee.session import fresh_folder, shared_root
from marquee.sources.files import write_parquet

RATING_BINS = 30
YEAR_BINS = 40
DENSITY_POINTS = 200
TOP_GENRES = 15
TOP_TITLES = 10
REPORTS = ("rating_distribution", "genre_distribution", "titles_by_year", "top_rated_titles",
           "cohort_rating_comparison")


def _unbound(role: str) -> ValueError:
    return ValueError(f"no column bound to role '{role}'")


def _stands_for(merged: DataFrame) -> Column:
    """How many merged rows each row stands for: one, unless the frame holds counts."""
    return (F.col(MERGED_ROWS) if MERGED_ROWS in merged.columns else F.lit(1)).alias(MERGED_ROWS)


def rating_values(merged: DataFrame, rating: str | None = None) -> DataFrame:
    """Non-null ratings as column ``v``; NaN is null; a text rating column
    with a non-number fails naming the column."""
    col = bind_role(merged, "rating", rating)
    if col is None:
        raise _unbound("rating")
    return merged.select(strict_double(merged, col).alias("v"), _stands_for(merged)).where(F.col("v").isNotNull())


def integer_values(df: DataFrame, column: str) -> DataFrame:
    """A column read as integers truncated toward zero, unreadable values dropped."""
    c = F.col(f"`{column}`")
    if df.schema[column].dataType.typeName() == "string":
        v = lenient_long(c)
    else:
        v = truncate_to_long(c.cast("double"))
    return df.select(v.alias("v"), _stands_for(df)).where(F.col("v").isNotNull())


def rating_histogram(merged: DataFrame, bins: int = RATING_BINS, rating: str | None = None) -> DataFrame:
    return histogram(rating_values(merged, rating), "v", bins, weight=MERGED_ROWS)


def rating_density_curve(merged: DataFrame, points: int = DENSITY_POINTS, bins: int = RATING_BINS,
                         rating: str | None = None) -> DataFrame:
    return kernel_density(rating_values(merged, rating), "v", points, bins, weight=MERGED_ROWS)


def genre_pieces(df: DataFrame, column: str) -> DataFrame:
    """One row per comma piece of ``column`` (trimmed, non-empty, case kept)."""
    return df.select(F.explode(list_pieces(F.col(f"`{column}`").cast("string"))).alias("genre"), _stands_for(df))


def top_genres(merged: DataFrame, k: int = TOP_GENRES, genres: str | None = None) -> DataFrame:
    """The ``k`` most frequent genre pieces; ties by genre in code-point order."""
    col = bind_role(merged, "genres", genres)
    if col is None:
        raise _unbound("genres")
    counts = genre_pieces(merged, col).groupBy("genre").agg(F.sum(MERGED_ROWS).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("genre")).limit(k)


def year_histogram(merged: DataFrame, bins: int = YEAR_BINS, year: str | None = None) -> DataFrame:
    col = bind_role(merged, "year", year)
    if col is None:
        raise _unbound("year")
    return histogram(integer_values(merged, col), "v", bins, weight=MERGED_ROWS)


def top_rated_titles(merged: DataFrame, k: int = TOP_TITLES, rating: str | None = None,
                     title: str | None = None) -> DataFrame:
    """The ``k`` best-rated rows: ``(rank, title, rating)``; ties by title
    ascending with null titles last; equal rows stay separate."""
    rcol = bind_role(merged, "rating", rating)
    tcol = bind_role(merged, "title", title)
    if rcol is None or tcol is None:
        raise _unbound("rating" if rcol is None else "title")
    rows = merged.select(F.col(f"`{tcol}`").cast("string").alias("title"),
                         strict_double(merged, rcol).alias("rating"), _stands_for(merged))
    order = [F.desc("rating"), F.asc_nulls_last("title")]
    best = rows.where(F.col("rating").isNotNull()).orderBy(*order).limit(k)
    each = F.explode(F.sequence(F.lit(1), F.least(MERGED_ROWS, F.lit(k)).cast("int")))
    return top_k(best.select("title", "rating", each).drop("col"), order, k)


def top_rated_titles_collapsed(merged: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """Top-``k`` rows with equal titles merged: ``(title, mean_rating, n)``."""
    top = top_rated_titles(merged, k)
    return (top.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n")))


def cohort_frame(merged: DataFrame, keyword: str = DEFAULT_COHORT_KEYWORD, probe: DataFrame | None = None):
    """``(frame with cohort and rating columns, method)``; frame is None when
    no cohort can be found. ``probe``: see ``detect_cohort``."""
    flag, method = detect_cohort(merged, keyword, probe)
    if flag is None:
        return None, None
    rcol = bind_role(merged, "rating")
    rating = strict_double(merged, rcol) if rcol is not None else F.lit(None).cast("double")
    return merged.select(flag.alias("cohort"), rating.alias("rating"), _stands_for(merged)), method


_BOX_SCHEMA = ("cohort int, n bigint, q1 double, median double, q3 double, whisker_lo double, "
               "whisker_hi double, n_outliers bigint")


def cohort_rating_box(merged: DataFrame, keyword: str = DEFAULT_COHORT_KEYWORD,
                      probe: DataFrame | None = None) -> DataFrame:
    frame, _ = cohort_frame(merged, keyword, probe)
    if frame is None:
        return merged.sparkSession.createDataFrame([], _BOX_SCHEMA)
    return box_summary(frame, ["cohort"], "rating", weight=MERGED_ROWS)


def cohort_rating_outliers(merged: DataFrame, keyword: str = DEFAULT_COHORT_KEYWORD,
                           probe: DataFrame | None = None) -> DataFrame:
    frame, _ = cohort_frame(merged, keyword, probe)
    if frame is None:
        return merged.sparkSession.createDataFrame([], "cohort int, value double, n bigint")
    return box_outliers(frame, ["cohort"], "rating", weight=MERGED_ROWS)


def cohort_flag_sizes(merged: DataFrame, keyword: str = DEFAULT_COHORT_KEYWORD,
                      probe: DataFrame | None = None) -> DataFrame:
    """Per cohort: how it was detected, its rows and its rated rows."""
    frame, method = cohort_frame(merged, keyword, probe)
    if frame is None:
        return merged.sparkSession.createDataFrame([], "cohort int, method string, n_rows bigint, n_rated bigint")
    return frame.groupBy("cohort").agg(
        F.lit(method).alias("method"), F.sum(MERGED_ROWS).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("rating").isNotNull(), F.col(MERGED_ROWS))), F.lit(0)).alias("n_rated"))


def approx_rating_quartiles_by_cohort(merged: DataFrame, keyword: str = DEFAULT_COHORT_KEYWORD,
                                      accuracy: int = 10_000, probe: DataFrame | None = None) -> DataFrame:
    """Per cohort: exact rated count and approximate quartiles whose rank
    error is at most ``1/accuracy`` of the count (Greenwald-Khanna sketch).
    The sketch takes single rows, so ``merged`` must be the merged table itself."""
    frame, _ = cohort_frame(merged, keyword, probe)
    if frame is None:
        return merged.sparkSession.createDataFrame([], "cohort int, n bigint, q1 double, median double, q3 double")
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    out = frame.where(F.col("rating").isNotNull()).groupBy("cohort").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("cohort", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def report_role_binding(merged: DataFrame) -> DataFrame:
    return merged.sparkSession.createDataFrame(role_binding(merged.columns), "role string, column_name string")


def _value_counts(merged: DataFrame) -> DataFrame:
    """The merged table counted by rating, year, type and whether its marker is set, checkpointed.
    Reports that need no titles or genres read these counts, far fewer rows than the merged table has."""
    bound = {r: bind_role(merged, r) for r in ("rating", "year", "type", "marker")}
    columns = {c: F.col(f"`{c}`") for c in bound.values() if c is not None}
    if bound["marker"] is not None:
        columns[bound["marker"]] = F.when(columns[bound["marker"]].isNotNull(), "set")
    if not columns:
        return merged
    shared_root(merged.sparkSession)
    rows = merged.select(*[c.alias(name) for name, c in columns.items()], _stands_for(merged))
    return rows.groupBy(*[f"`{c}`" for c in columns]).agg(F.sum(MERGED_ROWS).alias(MERGED_ROWS)).checkpoint()


def run_reports(merged: DataFrame, out_dir: str, keyword: str = DEFAULT_COHORT_KEYWORD) -> DataFrame:
    """Write each report table under ``out_dir/<report>``, replacing earlier
    output; skip a report whose roles are unbound or, for the cohort report,
    when no cohort is found. Returns ``(report, status, n_rows)``."""
    spark = merged.sparkSession
    roles = {r: bind_role(merged, r) for r in ("rating", "year", "genres", "title")}
    counted = _value_counts(merged)
    builders = {
        "rating_distribution": (("rating",), lambda: rating_histogram(counted)),
        "genre_distribution": (("genres",), lambda: top_genres(merged)),
        "titles_by_year": (("year",), lambda: year_histogram(counted)),
        "top_rated_titles": (("rating", "title"), lambda: top_rated_titles(merged)),
        "cohort_rating_comparison": (("rating",), lambda: _cohort_or_none(counted, keyword)),
    }
    rows = []
    for name in REPORTS:
        needs, build = builders[name]
        if any(roles[r] is None for r in needs):
            rows.append((name, "skipped", None))
            continue
        table = build()
        if table is None:
            rows.append((name, "skipped", None))
            continue
        rows.append((name, "written", write_parquet(table, f"{out_dir}/{name}")))
    return spark.createDataFrame(rows, "report string, status string, n_rows bigint")


def _cohort_or_none(merged: DataFrame, keyword: str):
    frame, _ = cohort_frame(merged, keyword)
    return None if frame is None else box_summary(frame, ["cohort"], "rating", weight=MERGED_ROWS)


# Jobs over a folder of raw tables ------------------------------------------------

def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog: every merged row's type value comes from one of its rows."""
    return processed(spark, folder, "catalog")


def _counts(spark: SparkSession, folder: str, *roles: str, **chosen: str | None) -> DataFrame:
    """Counts of the merged table over the columns that ``roles`` bind to.
    ``chosen`` names a column for a role, as the reports' own arguments do."""
    names = [final for _, _, final in merged_plan(spark, folder)]
    bound = [bind_name(names, r, chosen.get(r)) for r in roles]
    return merged_counts(spark, folder, [c for c in dict.fromkeys(bound) if c is not None])


def rating_histogram_job(spark: SparkSession, folder: str, bins: int = RATING_BINS) -> DataFrame:
    return rating_histogram(_counts(spark, folder, "rating"), bins)


def rating_density_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_density_curve(_counts(spark, folder, "rating"))


def top_genres_job(spark: SparkSession, folder: str, k: int = TOP_GENRES, genres: str | None = None) -> DataFrame:
    return top_genres(_counts(spark, folder, "genres", genres=genres), k, genres)


def year_histogram_job(spark: SparkSession, folder: str, bins: int = YEAR_BINS) -> DataFrame:
    return year_histogram(_counts(spark, folder, "year"), bins)


def top_rated_titles_job(spark: SparkSession, folder: str, k: int = TOP_TITLES) -> DataFrame:
    return top_rated_titles(_counts(spark, folder, "rating", "title"), k)


def top_rated_titles_collapsed_job(spark: SparkSession, folder: str, k: int = TOP_TITLES) -> DataFrame:
    return top_rated_titles_collapsed(_counts(spark, folder, "rating", "title"), k)


COHORT_ROLES = ("type", "marker", "rating")


def cohort_rating_box_job(spark: SparkSession, folder: str, keyword: str = DEFAULT_COHORT_KEYWORD) -> DataFrame:
    return cohort_rating_box(_counts(spark, folder, *COHORT_ROLES), keyword, _catalog(spark, folder))


def cohort_rating_outliers_job(spark: SparkSession, folder: str, keyword: str = DEFAULT_COHORT_KEYWORD) -> DataFrame:
    return cohort_rating_outliers(_counts(spark, folder, *COHORT_ROLES), keyword, _catalog(spark, folder))


def cohort_flag_sizes_job(spark: SparkSession, folder: str, keyword: str = DEFAULT_COHORT_KEYWORD) -> DataFrame:
    return cohort_flag_sizes(_counts(spark, folder, *COHORT_ROLES), keyword, _catalog(spark, folder))


def approx_rating_quartiles_by_cohort_job(spark: SparkSession, folder: str,
                                          keyword: str = DEFAULT_COHORT_KEYWORD) -> DataFrame:
    return approx_rating_quartiles_by_cohort(merged_from_raw(spark, folder), keyword, probe=_catalog(spark, folder))


def report_role_binding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which merged column each report role binds to; reads only schemas."""
    names = [final for _, _, final in merged_plan(spark, folder)]
    return spark.createDataFrame(role_binding(names), "role string, column_name string")


def run_reports_job(spark: SparkSession, folder: str, keyword: str = DEFAULT_COHORT_KEYWORD) -> DataFrame:
    """Ingest, merge and write the merged table, then write the five reports."""
    work = fresh_folder(spark, "reports")
    inputs = ingest_all(spark, folder, f"{work}/processed")
    merge_titles_job(spark, f"{work}/processed", f"{work}/merged", inputs=inputs)
    return run_reports(spark.read.parquet(f"{work}/merged"), f"{work}/reports", keyword)


# DuckDB SQL stating each report's result over the raw tables -------------------

_RATINGS_CTE = "rv AS (SELECT averageRating AS v FROM merged WHERE averageRating IS NOT NULL AND NOT isnan(averageRating))"
RATING_HISTOGRAM_SQL = f"WITH {MERGED_SQL}, {_RATINGS_CTE}, " + sql_histogram("rv", RATING_BINS)
RATING_DENSITY_CURVE_SQL = (
    f"WITH {MERGED_SQL}, {_RATINGS_CTE}, "
    "ks AS (SELECT count(*) AS n, min(v) AS a, max(v) AS b, stddev_samp(v) AS sd FROM rv), "
    "kh AS (SELECT n, a, b, sd * pow(n, -0.2) AS h FROM ks WHERE n >= 2 AND sd > 0), "
    f"kp AS (SELECT range::INTEGER AS point, a + range * (b - a) / {DENSITY_POINTS - 1} AS x FROM range({DENSITY_POINTS}), kh) "
    "SELECT point, x, sum(exp(-0.5 * pow((x - v) / h, 2))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density, "
    f"sum(exp(-0.5 * pow((x - v) / h, 2))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) * any_value(n) * (any_value(b) - any_value(a)) / {RATING_BINS} AS scaled "
    "FROM kp, kh, rv GROUP BY point, x")
TOP_GENRES_SQL = (
    f"WITH {MERGED_SQL} SELECT genre, count(*)::BIGINT AS n FROM "
    f"(SELECT unnest({sql_pieces('genres')}) AS genre FROM merged) GROUP BY genre "
    f"ORDER BY n DESC, genre LIMIT {TOP_GENRES}")
YEAR_HISTOGRAM_SQL = (
    f"WITH {MERGED_SQL}, yv AS (SELECT CAST(trunc(startYear) AS BIGINT)::DOUBLE AS v FROM merged "
    "WHERE startYear IS NOT NULL), " + sql_histogram("yv", YEAR_BINS))
TOP_RATED_TITLES_SQL = (
    f"WITH {MERGED_SQL} SELECT row_number() OVER (ORDER BY averageRating DESC, primaryTitle ASC NULLS LAST)::INTEGER AS rank, "
    f"primaryTitle AS title, averageRating AS rating FROM merged WHERE averageRating IS NOT NULL "
    f"ORDER BY averageRating DESC, primaryTitle ASC NULLS LAST LIMIT {TOP_TITLES}")
TOP_RATED_TITLES_COLLAPSED_SQL = (
    f"WITH {MERGED_SQL}, t AS (SELECT primaryTitle AS title, averageRating AS rating FROM merged "
    f"WHERE averageRating IS NOT NULL ORDER BY averageRating DESC, primaryTitle ASC NULLS LAST LIMIT {TOP_TITLES}) "
    "SELECT title, avg(rating) AS mean_rating, count(*)::BIGINT AS n FROM t WHERE title IS NOT NULL GROUP BY title")
_COHORT_CTE = (
    "cf AS (SELECT CASE WHEN (SELECT coalesce(bool_or(contains(lower(type), 'netflix')), false) FROM merged) "
    "THEN coalesce(contains(lower(type), 'netflix'), false)::INTEGER ELSE (show_id IS NOT NULL)::INTEGER END AS cohort, "
    "averageRating AS rating, CASE WHEN (SELECT coalesce(bool_or(contains(lower(type), 'netflix')), false) FROM merged) "
    "THEN 'keyword' ELSE 'marker' END AS method FROM merged)")
COHORT_RATING_BOX_SQL = f"WITH {MERGED_SQL}, {_COHORT_CTE}, " + sql_box("cf", "cohort", "rating")
COHORT_RATING_OUTLIERS_SQL = f"WITH {MERGED_SQL}, {_COHORT_CTE}, " + sql_box("cf", "cohort", "rating", outliers=True)
COHORT_FLAG_SIZES_SQL = (
    f"WITH {MERGED_SQL}, {_COHORT_CTE} SELECT cohort, any_value(method) AS method, count(*)::BIGINT AS n_rows, "
    "count(rating)::BIGINT AS n_rated FROM cf GROUP BY cohort")
