import pytest

from marquee.plans import sources
from marquee.plans.merge import source_row_counts
from marquee.session import fresh_folder
from marquee.sources.ingest import ingest_available
from oracle import assert_same, duck

CASES = [("catalog", sources.INGEST_CATALOG_SQL), ("metadata", sources.INGEST_METADATA_SQL),
         ("basics", sources.INGEST_BASICS_SQL), ("ratings", sources.INGEST_RATINGS_SQL)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("source,sql", CASES)
def test_processed_tables_match_sql(spark, request, which, source, sql):
    folder = request.getfixturevalue(which)
    df = sources.processed(spark, folder, source)
    assert_same(df, duck(folder), sql)


def test_row_counts(spark, sf001):
    assert_same(source_row_counts(spark, sf001), duck(sf001), sources.SOURCE_ROW_COUNTS_SQL)


def test_missing_sources_are_reported(spark, odd):
    """Of four sources, one is not named and one has no file."""
    out = fresh_folder(spark, "available")
    paths = {"catalog": f"{odd}/catalog_titles.parquet", "ratings": f"{odd}/title_ratings.parquet", "basics": f"{odd}/no_such.parquet"}
    got = {r.source: (r.status, r.n_rows) for r in ingest_available(spark, paths, out).collect()}
    counts = {s: spark.read.parquet(paths[s]).count() for s in ("catalog", "ratings")}
    assert got == {**{s: ("converted", n) for s, n in counts.items()}, "metadata": ("missing", None), "basics": ("missing", None)}
