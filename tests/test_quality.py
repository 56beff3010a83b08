"""Quality jobs against DuckDB SQL over the raw tables."""

import pytest

from marquee.plans import quality, titles
from oracle import assert_same, duck

CASES = [
    ("source_null_profile", quality.source_null_profile, quality.SOURCE_NULL_PROFILE_SQL),
    ("low_cardinality_profile", quality.low_cardinality_profile, quality.LOW_CARDINALITY_PROFILE_SQL),
    ("first_non_null_sample", quality.first_non_null_sample, quality.FIRST_NON_NULL_SAMPLE_SQL),
    ("strict_rating_cast", quality.strict_rating_cast, quality.STRICT_RATING_CAST_SQL),
    ("metadata_shifted_row_quarantine", quality.metadata_shifted_row_quarantine,
     quality.METADATA_SHIFTED_ROW_QUARANTINE_SQL),
    ("duplicate_rows_report", quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    ("infer_column_types", quality.infer_column_types, quality.INFER_COLUMN_TYPES_SQL),
    ("numeric_share_profile", quality.numeric_share_profile, quality.NUMERIC_SHARE_PROFILE_SQL),
    ("title_id_crosswalk_check", titles.title_id_crosswalk_check_job, titles.TITLE_ID_CROSSWALK_CHECK_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_strict_cast_fails_naming_the_column(spark):
    import tempfile

    from pyspark.errors import PySparkException

    folder = tempfile.mkdtemp(prefix="ratings-")
    # Made-up ratings rows with one value that is not a number.
    rows = [("t1", "7.5", "10"), ("t2", "\\N", "3"), ("t3", "seven", "1")]
    spark.createDataFrame(rows, "tconst string, averageRating string, numVotes string").write.parquet(
        f"{folder}/title_ratings.parquet")
    with pytest.raises(PySparkException, match="averageRating"):
        quality.strict_rating_cast(spark, folder).collect()
    spark.createDataFrame(rows[:2], "tconst string, averageRating string, numVotes string").write.mode(
        "overwrite").parquet(f"{folder}/title_ratings.parquet")
    assert sorted(quality.strict_rating_cast(spark, folder).collect()) == [("t1", 7.5), ("t2", None)]
