"""Behaviour that only shows on hot keys, many small partitions and tables stored as folders."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.functions.text import PLAIN_INTEGER
from marquee.operators.joins import left_join_split_hot
from marquee.operators.profiling import first_non_null
from marquee.plans import reports, titles
from marquee.plans.merge import merged_counts, merged_from_raw, processed_row_counts
from marquee.plans.sources import processed
from marquee.session import fresh_folder
from marquee.sources.files import write_balanced
from marquee.sources.ingest import read_raw
from marquee.streaming import jobs


def test_left_rows_of_a_key_counted_hot_elsewhere_stay(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, x int")
    right = spark.createDataFrame([("b", i) for i in range(6)], "k string, y int")
    counted = spark.createDataFrame([(k,) for k in "aaaaaabbbbbb"], "k string")
    got = left_join_split_hot(left, right, "k", hot_rows=2, counted_on=counted)
    want = left.join(right, "k", "left")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_every_balanced_file_gets_rows(spark):
    path = f"{fresh_folder(spark, 'balanced')}/t"
    assert write_balanced(spark.range(20).repartition(20), path, 8) == 20
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 8 and sum(sizes) == 20


def test_patterns_reject_a_final_line_break(spark):
    values = spark.createDataFrame([("12",), ("12\n",)], "v string")
    assert [r[0] for r in values.select(F.col("v").rlike(PLAIN_INTEGER)).collect()] == [True, False]


def test_a_rating_report_reads_no_prose(spark, data_dir):
    merged = merged_from_raw(spark, os.path.join(data_dir, "sf0.001"))
    plan = merged.select("averageRating")._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in merged.select("averageRating")._jdf.queryExecution().executedPlan().toString().split("\n") if "ReadSchema" in line]
    assert scans and not any("overview" in s or "originalTitle" in s for s in scans), plan


def test_streams_read_a_table_stored_as_a_folder(spark, data_dir):
    source, folder = os.path.join(data_dir, "sf0.001"), fresh_folder(spark, "raw")
    spark.read.parquet(f"{source}/rating_updates.parquet").repartition(3).write.parquet(f"{folder}/rating_updates.parquet")
    for job in (jobs.daily_update_stats_streaming, jobs.hourly_update_counts_watermarked):
        rows = [sorted(map(str, job(spark, f).collect())) for f in (source, folder)]
        assert rows[0] and len(rows[0]) == len(rows[1])


def test_reports_from_counts_equal_those_over_the_merged_table(spark, odd):
    merged = merged_from_raw(spark, odd).checkpoint()
    catalog = processed(spark, odd, "catalog")
    pairs = [(reports.rating_histogram_job(spark, odd), reports.rating_histogram(merged)),
             (reports.year_histogram_job(spark, odd), reports.year_histogram(merged)),
             (reports.top_genres_job(spark, odd, genres="basics_genres"), reports.top_genres(merged, genres="basics_genres")),
             (reports.top_rated_titles_job(spark, odd, k=50), reports.top_rated_titles(merged, k=50)),
             (reports.cohort_flag_sizes_job(spark, odd, "movie"), reports.cohort_flag_sizes(merged, "movie", catalog)),
             (reports.cohort_rating_box_job(spark, odd, "movie"), reports.cohort_rating_box(merged, "movie", catalog))]
    for counted, whole in pairs:
        assert sorted(map(str, counted.collect())) == sorted(map(str, whole.collect()))


def test_first_values_follow_file_names_in_csv_and_parquet(spark):
    """The second file is the larger one, which Spark schedules first."""
    folder = fresh_folder(spark, "parts")
    first = spark.createDataFrame([(f"a{i}",) for i in range(3)], "v string").coalesce(1)
    second = spark.createDataFrame([(f"b{i:05d}",) for i in range(5000)], "v string").coalesce(1)
    for kind in ("csv", "parquet"):
        os.makedirs(f"{folder}/t.{kind}")
        for name, rows in (("a", first), ("b", second)):
            written = f"{folder}/{kind}-{name}"
            rows.write.option("header", True).format(kind).save(written)
            part = next(f for f in os.listdir(written) if f.startswith("part"))
            os.link(f"{written}/{part}", f"{folder}/t.{kind}/{name}.{kind}")
        for n, want in ((2, ["a0", "a1"]), (5, ["a0", "a1", "a2", "b00000", "b00001"])):
            got = first_non_null(read_raw(spark, f"{folder}/t.{kind}"), "v", n).orderBy("position").collect()
            assert [r["value"] for r in got] == want


def test_an_empty_feed_gives_no_rows(spark, data_dir):
    folder = fresh_folder(spark, "raw")
    for table in ("rating_updates", "title_basics"):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).limit(0).write.parquet(f"{folder}/{table}.parquet")
    for job in (jobs.ratings_stream_ingest_restartable, jobs.daily_update_stats_streaming,
                jobs.hourly_update_counts_watermarked, jobs.streaming_genre_counts):
        assert job(spark, folder).collect() == []


def test_no_task_holds_all_ratings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (titles.basics_ratings_join_job, titles.titles_per_year_by_type_job, titles.catalog_match_rate_by_type_job,
                titles.title_fanout_profile_job, merged_from_raw, lambda s, f: merged_counts(s, f, ["averageRating"])):
        plan = job(spark, folder)._jdf.queryExecution().sparkPlan().toString()
        assert any("SortMergeJoin" in line and "tconst" in line for line in plan.split("\n")), plan


def test_a_missing_processed_table_is_named(spark):
    folder = fresh_folder(spark, "processed")
    spark.range(1).write.parquet(f"{folder}/catalog")
    with pytest.raises(FileNotFoundError, match="metadata"):
        processed_row_counts(spark, folder)


def test_money_by_year_samples_nothing(spark, data_dir):
    spark.sparkContext.setJobGroup("money", "plan only")
    titles.metadata_money_by_year_job(spark, os.path.join(data_dir, "sf0.001"))
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("money")
    spark.sparkContext.setJobGroup("tests", "tests")
    assert len(started) <= 1  # reading the Parquet schema may take one
