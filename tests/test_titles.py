"""Genre counts, join checks and per-type summaries against DuckDB SQL."""

import pytest

from marquee.plans import genres, titles
from oracle import assert_same, duck

CASES = [
    ("genre_value_counts", genres.genre_value_counts_job, genres.GENRE_VALUE_COUNTS_SQL),
    ("mean_rating_by_genre", genres.mean_rating_by_genre_job, genres.MEAN_RATING_BY_GENRE_SQL),
    ("genre_rating_box", genres.genre_rating_box_job, genres.GENRE_RATING_BOX_SQL),
    ("catalog_list_counts", genres.catalog_list_counts_job, genres.CATALOG_LIST_COUNTS_SQL),
    ("metadata_genre_names", genres.metadata_genre_names_job, genres.METADATA_GENRE_NAMES_SQL),
    ("basics_ratings_join", titles.basics_ratings_join_job, titles.BASICS_RATINGS_JOIN_SQL),
    ("orphan_ratings", titles.orphan_ratings_job, titles.ORPHAN_RATINGS_SQL),
    ("titles_per_year_by_type", titles.titles_per_year_by_type_job, titles.TITLES_PER_YEAR_BY_TYPE_SQL),
    ("rating_box_by_title_type", titles.rating_box_by_title_type_job, titles.RATING_BOX_BY_TITLE_TYPE_SQL),
    ("runtime_histogram", titles.runtime_histogram_job, titles.RUNTIME_HISTOGRAM_SQL),
    ("top_voted_titles", titles.top_voted_titles_job, titles.TOP_VOTED_TITLES_SQL),
    ("catalog_metadata_join", titles.catalog_metadata_join_job, titles.CATALOG_METADATA_JOIN_SQL),
    ("unmatched_catalog_titles", titles.unmatched_catalog_titles_job, titles.UNMATCHED_CATALOG_TITLES_SQL),
    ("catalog_match_rate_by_type", titles.catalog_match_rate_by_type_job, titles.CATALOG_MATCH_RATE_BY_TYPE_SQL),
    ("title_fanout_profile", titles.title_fanout_profile_job, titles.TITLE_FANOUT_PROFILE_SQL),
    ("merge_fanout_by_show", titles.merge_fanout_by_show_job, titles.MERGE_FANOUT_BY_SHOW_SQL),
    ("cohort_rating_box_both_cohorts", titles.cohort_rating_box_both_cohorts_job,
     titles.COHORT_RATING_BOX_BOTH_COHORTS_SQL),
    ("metadata_money_by_year", titles.metadata_money_by_year_job, titles.METADATA_MONEY_BY_YEAR_SQL),
    ("ratings_repeated_keys", titles.ratings_repeated_keys_job, titles.RATINGS_REPEATED_KEYS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_genre_counts_sum_to_pieces(spark, odd):
    from pyspark.sql import functions as F

    from marquee.functions.text import list_pieces
    from marquee.plans.sources import processed

    basics = processed(spark, odd, "basics")
    total = basics.select(F.sum(F.size(list_pieces("genres")))).first()[0]
    assert genres.genre_value_counts(basics).agg(F.sum("n")).first()[0] == total
