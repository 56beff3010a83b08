import pytest

from marquee.plans import merge, reports
from marquee.session import fresh_folder
from oracle import assert_same, duck

CASES = [
    ("rating_histogram", reports.rating_histogram_job, reports.RATING_HISTOGRAM_SQL),
    ("rating_density_curve", reports.rating_density_curve_job, reports.RATING_DENSITY_CURVE_SQL),
    ("top_genres", reports.top_genres_job, reports.TOP_GENRES_SQL),
    ("year_histogram", reports.year_histogram_job, reports.YEAR_HISTOGRAM_SQL),
    ("top_rated_titles", reports.top_rated_titles_job, reports.TOP_RATED_TITLES_SQL),
    ("top_rated_titles_collapsed", reports.top_rated_titles_collapsed_job, reports.TOP_RATED_TITLES_COLLAPSED_SQL),
    ("cohort_rating_box", reports.cohort_rating_box_job, reports.COHORT_RATING_BOX_SQL),
    ("cohort_rating_outliers", reports.cohort_rating_outliers_job, reports.COHORT_RATING_OUTLIERS_SQL),
    ("cohort_flag_sizes", reports.cohort_flag_sizes_job, reports.COHORT_FLAG_SIZES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merge_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(merge.merged_from_raw(spark, folder), duck(folder), merge.MERGE_TITLES_SQL)


def test_merge_with_split_hot_keys_is_unchanged(spark, sf001):
    """Splitting every key with more than two right rows gives the same rows."""
    assert_same(merge.merged_from_raw(spark, sf001, hot_rows=2), duck(sf001), merge.MERGE_TITLES_SQL)


def test_reports_without_their_columns_are_skipped(spark):
    """There is a rating but no year, genres, title, type or id."""
    merged = spark.createDataFrame([(5.0,), (7.5,), (None,)], "averageRating double")
    got = {r.report: r.status for r in reports.run_reports(merged, fresh_folder(spark, "skipped")).collect()}
    assert got == {**dict.fromkeys(reports.REPORTS, "skipped"), "rating_distribution": "written"}


def test_reports_read_the_merged_table_three_times(spark, monkeypatch):
    """Once for the counts by value, once for genres and once for titles. Rows repeat and lack values."""
    work = fresh_folder(spark, "reads")
    rows = [("A", 5.0, 2001.0, "Drama", "Movie", "s1"), ("A", 5.0, 2001.0, "Drama", "Movie", "s1"), ("B", None, 2003.0, None, None, "s2"),
            (None, 7.5, None, "War", "TV Show", None), (None, float("nan"), 1990.0, "", "Movie", "s3"), (None, None, None, None, None, None)]
    schema = "primaryTitle string, averageRating double, startYear double, genres string, type string, show_id string"
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/merged")
    merged = spark.read.parquet(f"{work}/merged")
    builders = {"rating_distribution": "rating_histogram", "genre_distribution": "top_genres", "titles_by_year": "year_histogram",
                "top_rated_titles": "top_rated_titles"}
    want = {name: getattr(reports, f)(merged).collect() for name, f in builders.items()}
    want["cohort_rating_comparison"] = reports.cohort_rating_box(merged).collect()
    read = []
    for f in (*builders.values(), "cohort_frame"):
        monkeypatch.setattr(reports, f, lambda df, *more, call=getattr(reports, f), name=f: (read.extend([name] * bool(df.inputFiles())), call(df, *more))[1])
    reports.run_reports(merged, f"{work}/reports")
    assert read == ["top_genres", "top_rated_titles"]
    for name, expected in want.items():
        assert sorted(map(str, spark.read.parquet(f"{work}/reports/{name}").collect())) == sorted(map(str, expected)), name


def test_ingested_rows_are_not_counted_again(spark, sf001, monkeypatch):
    monkeypatch.setattr(merge, "row_counts", lambda frames: pytest.fail("counted again"))
    assert merge.merge_titles(spark, sf001).count() > 0
