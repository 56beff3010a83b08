"""The merged table kept current while many small files land."""

import glob

import pytest

from marquee.operators import joins
from marquee.plans import refresh, report_refresh
from marquee.plans.merge import merged_from_raw
from marquee.plans.report_refresh import VIEWS, refresh_reports, view_counts
from marquee.session import fresh_folder
from marquee.sources.files import write_parquet

COLUMNS = {"catalog": "show_id title release_year", "metadata": "id title tconst_ref", "basics": "tconst primaryTitle startYear",
           "ratings": "tconst averageRating numVotes"}
TABLES = {"catalog": "catalog_titles", "metadata": "title_metadata", "basics": "title_basics", "ratings": "title_ratings"}


def land(spark, root, name, rows, columns_of=COLUMNS):
    """One file per source, in a folder that is also a raw table."""
    for source, columns in columns_of.items():
        frame = spark.createDataFrame(rows[source], ", ".join(f"{c} string" for c in columns.split())).coalesce(1)
        frame.toPandas().to_parquet(f"{root}/{TABLES[source]}.parquet/{name}.parquet")


def rows_of(i):
    return {"catalog": [(f"s{i}", f"Title {i}", "2001")], "metadata": [(str(i), f"title {i}", f"tt{i}")],
            "basics": [(f"tt{i}", f"Title {i}", "2001"), (f"tt9{i}", None, None)], "ratings": [(f"tt{(i + 1) % 12}", "7.5", "10")]}


def test_files_follow_runs_and_not_what_landed(spark, monkeypatch):
    root, state = fresh_folder(spark, "landing"), fresh_folder(spark, "state")
    landing = {s: f"{root}/{t}.parquet" for s, t in TABLES.items()}
    for folder in landing.values():
        refresh.os.makedirs(folder)
    for i in range(11):
        land(spark, root, f"part-{i:02d}", rows_of(i))
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):  # stops with a batch written and not listed
        stopped.setattr(refresh, "_list", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        refresh.refresh_merged(spark, landing, state, buckets=2)
    refresh.refresh_merged(spark, landing, state, buckets=2)
    assert len(glob.glob(f"{state}/**/*.parquet", recursive=True)) < 30
    land(spark, root, "part-11", rows_of(11))
    assert refresh.refresh_merged(spark, landing, state, buckets=2)["new_slices"]["ratings"] == ["part-11.parquet"]
    got, want = (sorted(map(str, df.collect())) for df in (refresh.read_merged(spark, state), merged_from_raw(spark, root)))
    assert got == want and len(got) == 12


def test_reports_count_only_rows_of_catalog_titles(spark, monkeypatch):
    root, state = fresh_folder(spark, "landing"), fresh_folder(spark, "state")
    landing = {s: f"{root}/{t}.parquet" for s, t in TABLES.items()}
    for folder in landing.values():
        refresh.os.makedirs(folder)
    columns = COLUMNS | {"catalog": "show_id title type", "metadata": "id title genres"}
    first = {"catalog": [("s1", "A", "Movie"), ("s2", None, "Movie"), ("s3", "C", None)], "metadata": [("1", "b", "Drama"), ("2", None, "War")],
             "basics": [("t1", "a", "2001"), ("t2", "B", "2002"), ("t3", "unlisted", "2003")], "ratings": [("t3", "5.0", "1"), ("t2", "6.0", "1")]}
    second = {"catalog": [("s4", "B", "TV Show"), ("s5", None, None)], "metadata": [("3", "A ", "Comedy"), ("4", "unlisted", "War")],
              "basics": [("t4", "A", None), ("t5", "unlisted", "2004")], "ratings": [("t1", "7.0", "1"), ("t1", "8.0", "1"), ("t5", "9.0", "1")]}
    read = []
    monkeypatch.setattr(report_refresh, "write_parquet", lambda df, path: (read.extend([path] * any("cleaned/basics" in f for f in df.inputFiles())), write_parquet(df, path))[1])
    for name, rows, near in (("part-0", first, {"t1"}), ("part-1", second, {"t1", "t2", "t4"})):
        land(spark, root, name, rows, columns)
        read.clear()
        refresh_reports(spark, landing, state)
        assert len(read) == 1  # basics is read by one step of a run
        assert {r.tconst for r in spark.read.parquet(f"{state}/touched/basics").collect()} == near
        merged = merged_from_raw(spark, root).selectExpr("*", "if(show_id is null, null, 'set') AS marker").drop("show_id").withColumnRenamed("marker", "show_id")
        for view, values in VIEWS.items():
            want = merged.groupBy(*values).count()
            assert sorted(map(str, map(tuple, view_counts(spark, state, view).collect()))) == sorted(map(str, map(tuple, want.collect())))


def test_a_refresh_reads_basics_once_and_rebuilds_touched_buckets(spark, monkeypatch):
    """The new slice has a repeated title, one without a name and a rating of an earlier title."""
    root, state = fresh_folder(spark, "landing"), fresh_folder(spark, "state")
    landing = {s: f"{root}/{t}.parquet" for s, t in TABLES.items()}
    for folder in landing.values():
        refresh.os.makedirs(folder)
    rows = [rows_of(i) for i in range(8)]
    land(spark, root, "part-0", {s: [r for part in rows for r in part[s]] for s in TABLES})
    refresh.refresh_merged(spark, landing, state)
    new = {"catalog": [("s8", "Title 3", "2001")], "metadata": [("8", None, "tt8"), ("9", "Unlisted", None)],
           "basics": [("tt8", "Title 3", "2002"), ("tt8", "Title 3", "2002"), ("tt88", None, None)], "ratings": [("tt5", "1.5", "3"), ("tt5", "2.5", "4")]}
    land(spark, root, "part-1", new)
    read = []

    def hot_keys(counted_on, *more):
        read.extend(counted_on.inputFiles())
        return found(counted_on, *more)

    found = joins.hot_keys
    monkeypatch.setattr(joins, "hot_keys", hot_keys)
    keys = spark.createDataFrame([("title 3",), ("title 5",), ("unlisted",), (None,)], "k string")
    want = {r[0] for r in keys.select(refresh.key_bucket("k", refresh.DEFAULT_BUCKETS)).collect()}
    assert set(refresh.refresh_merged(spark, landing, state)["buckets"]) == want
    assert read and not any("cleaned/basics" in file for file in read)
    got, want = (sorted(map(str, df.collect())) for df in (refresh.read_merged(spark, state), merged_from_raw(spark, root)))
    assert got == want and len(got) == 15
