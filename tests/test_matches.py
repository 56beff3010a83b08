"""Best matches, people and the title table against DuckDB SQL."""

import pytest

from marquee.plans import matches
from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (matches.catalog_best_match_job, matches.CATALOG_BEST_MATCH_SQL),
    (matches.catalog_people_ratings_job, matches.CATALOG_PEOPLE_RATINGS_SQL),
    (matches.title_master_job, matches.TITLE_MASTER_SQL),
], ids=["best_match", "people", "title_master"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_missing_source_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="catalog"):
        matches.title_master_job(spark, str(tmp_path))
