"""Keep the five reports current while new slices of the four sources land.

The reports need only counts of merged rows per reported value. A new slice changes
the merged rows of the titles it names, also of those that came before it. So a run
counts the merged rows of just these titles twice, without and with the new slices,
and stores the difference; all differences together are the counts of the whole merge.

State lives under ``state_dir``:

- ``cleaned`` and ``cleaned_slices``: the cleaned slices (see ``refresh``);
- ``touched``: the titles that the last run looked at, their rows of each source, and all basics rows with a
  title of the catalog;
- ``changes/<view>/run=<n>``: what run ``n`` added to the counts and took from them;
- ``runs/run=<n>``: the slices that run ``n`` took in, written last;
- ``reports/<report>``: the report tables.

A run that stopped has no entry in ``runs``: its differences are ignored, and the
next run writes over them. So nothing is counted twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import match_key
from marquee.operators.roles import DEFAULT_COHORT_KEYWORD
from marquee.plans.merge import ID, KEY, MERGED_ROWS, TITLE_COLUMN, count_merged, rename_plan
from marquee.plans.refresh import BUCKET, DEFAULT_BUCKETS, SLICE, cleaned_slices, key_bucket, process_landed
from marquee.plans.reports import cohort_rating_box, rating_histogram, top_genres, top_rated_titles, year_histogram
from marquee.plans.sources import SOURCE_ORDER
from marquee.sources.files import ORDER_FILE, ORDER_ROW, write_parquet
from marquee.sources.ingest import path_exists

# Merged columns that are counted together. Of show_id it only matters whether it is set.
VIEWS = {"titles": ("type", "primaryTitle", "startYear", "averageRating", "show_id"), "genres": ("genres",)}


def _slices_taken(spark: SparkSession, state: str) -> tuple[int, dict[str, list[str]]]:
    """The number of finished runs, and the slices of each source that they took in."""
    taken: dict[str, list[str]] = {s: [] for s in SOURCE_ORDER}
    if not path_exists(spark, f"{state}/runs"):
        return 0, taken
    rows = spark.read.parquet(f"{state}/runs").collect()
    for r in rows:
        taken[r["source"]].append(r[SLICE])
    return len({r["run"] for r in rows}), taken


def _reported_columns(source: str, plan: list[tuple[str, str, str]]) -> set[str | None]:
    """The columns of a source that the reports and their joins need."""
    reported = {c for columns in VIEWS.values() for c in columns}
    return {SLICE, ID, TITLE_COLUMN.get(source)} | {column for s, column, final in plan if s == source and final in reported}


def _write_listed_basics(processed: dict[str, DataFrame], slices: list[str], plan: list[tuple[str, str, str]], path: str) -> DataFrame:
    """Write the basics rows that have a title of the catalog, with their title key. A run reads basics just for this:
    what it touches is found among these rows and taken from them."""
    basics = processed["basics"].where(F.col(SLICE).isin(slices))
    wanted = [f"`{c}`" for c in basics.columns if c in _reported_columns("basics", plan)]
    listed = processed["catalog"].select(match_key(TITLE_COLUMN["catalog"]).alias(KEY))
    write_parquet(basics.select(match_key(TITLE_COLUMN["basics"]).alias(KEY), *wanted).join(listed, KEY, "left_semi"), path)
    return basics.sparkSession.read.parquet(path)


def _touched_keys(processed: dict[str, DataFrame], basics: DataFrame, new: dict[str, list[str]]) -> DataFrame:
    """Title keys of the catalog whose merged rows the new slices can change; null stands for catalog rows without a title.
    ``basics`` has the rows with a title of the catalog."""
    def keyed(source: str) -> DataFrame:
        return processed[source].select(match_key(TITLE_COLUMN[source]).alias(KEY), SLICE)

    listed = keyed("catalog").select(KEY)
    named = {"catalog": keyed("catalog"), "metadata": keyed("metadata").join(listed, KEY, "left_semi"), "basics": basics}
    rated = processed["ratings"].where(F.col(SLICE).isin(new["ratings"])).select(ID)
    parts = [df.where(F.col(SLICE).isin(new[s])).select(KEY) for s, df in named.items()]
    return reduce(DataFrame.unionByName, [*parts, basics.join(rated.hint("merge"), ID, "left_semi").select(KEY)]).distinct()


def _write_touched_rows(processed: dict[str, DataFrame], basics: DataFrame, slices: dict[str, list[str]], plan: list[tuple[str, str, str]], touched: str) -> None:
    """Write the rows that the touched titles merge, with the columns that the reports need, to ``touched/<source>``.
    All counts of a run then read these few rows instead of the sources."""
    spark = processed["catalog"].sparkSession
    keys = spark.read.parquet(f"{touched}/keys")
    buckets = [r[0] for r in keys.select(key_bucket(F.col(KEY), DEFAULT_BUCKETS)).distinct().collect()]
    for source in SOURCE_ORDER:
        rows = processed[source].where(F.col(SLICE).isin(slices[source]))
        wanted = _reported_columns(source, plan)
        if source == "basics":
            rows = basics.join(keys, KEY, "left_semi")
        elif source in TITLE_COLUMN:
            near = rows.where(F.col(BUCKET).isin(buckets)).withColumn("_key", match_key(TITLE_COLUMN[source]))
            rows = near.join(keys, near["_key"].eqNullSafe(keys[KEY]), "left_semi")
        else:
            rows = rows.join(spark.read.parquet(f"{touched}/basics").select(ID).hint("merge"), ID, "left_semi")
        write_parquet(rows.select(*[f"`{c}`" for c in rows.columns if c in wanted]), f"{touched}/{source}")


def _view_counts(spark: SparkSession, touched: str, slices: dict[str, list[str]], plan: list[tuple[str, str, str]], columns: tuple[str, ...]) -> DataFrame:
    """Merged rows of the touched titles over the given slices, counted by value."""
    def load(source: str, wanted: set[str]) -> DataFrame:
        rows = spark.read.parquet(f"{touched}/{source}").where(F.col(SLICE).isin(slices[source])).select(*wanted)
        return rows.withColumn("show_id", F.when(F.col("show_id").isNotNull(), "set")) if "show_id" in wanted else rows

    return count_merged(load, plan, columns).groupBy(*columns).agg(F.sum(MERGED_ROWS).alias(MERGED_ROWS))


def view_counts(spark: SparkSession, state_dir: str, view: str) -> DataFrame:
    """Counts of the whole merge by the values of a view, from all finished runs."""
    runs = _slices_taken(spark, state_dir)[0]
    changes = spark.read.parquet(f"{state_dir}/changes/{view}").where(F.col("run") < runs)
    return changes.groupBy(*VIEWS[view]).agg(F.sum(MERGED_ROWS).alias(MERGED_ROWS)).where(F.col(MERGED_ROWS) > 0)


def refresh_reports(spark: SparkSession, landing: dict[str, str], state_dir: str, keyword: str = DEFAULT_COHORT_KEYWORD) -> dict[str, list[str]]:
    """Take in every slice that landed in ``landing`` (source to folder) since the last finished run
    and bring the report tables up to date. Returns the new slices of each source."""
    state = state_dir.rstrip("/")
    landed = process_landed(spark, landing, state)
    run, before = _slices_taken(spark, state)
    new = {s: [x for x in landed[s] if x not in before[s]] for s in SOURCE_ORDER}
    if any(new.values()):
        processed = cleaned_slices(spark, state)
        touched, hidden = f"{state}/touched", {ORDER_FILE, ORDER_ROW, SLICE, BUCKET}
        plan = rename_plan({s: [c for c in processed[s].columns if c not in hidden] for s in SOURCE_ORDER})
        after = {s: before[s] + new[s] for s in SOURCE_ORDER}
        basics = _write_listed_basics(processed, after["basics"], plan, f"{touched}/listed_basics")
        write_parquet(_touched_keys(processed, basics, new), f"{touched}/keys")
        _write_touched_rows(processed, basics, after, plan, touched)
        for view, columns in VIEWS.items():
            gone, come = (_view_counts(spark, touched, slices, plan, columns) for slices in (before, after))
            change = come.unionByName(gone.withColumn(MERGED_ROWS, -F.col(MERGED_ROWS))).groupBy(*columns).agg(F.sum(MERGED_ROWS).alias(MERGED_ROWS))
            write_parquet(change.where(F.col(MERGED_ROWS) != 0), f"{state}/changes/{view}/run={run}")
        taken = spark.createDataFrame([(s, x) for s in SOURCE_ORDER for x in new[s]], f"source string, {SLICE} string")
        write_parquet(taken.coalesce(1), f"{state}/runs/run={run}")  # one file, so it is there whole or not at all
    write_reports(spark, state, keyword)
    return new


def write_reports(spark: SparkSession, state: str, keyword: str) -> None:
    titles, genres = (view_counts(spark, state, v).checkpoint() for v in VIEWS)
    tables = {"rating_distribution": rating_histogram(titles), "genre_distribution": top_genres(genres), "titles_by_year": year_histogram(titles),
              "top_rated_titles": top_rated_titles(titles), "cohort_rating_comparison": cohort_rating_box(titles, keyword)}
    for name, table in tables.items():
        write_parquet(table, f"{state}/reports/{name}")


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """All five report tables as one: ``report``, ``position`` (bin, rank, cohort or place), ``label``, ``value``, ``n``."""
    def part(report: str, position: str, label: str, value: str, n: str) -> DataFrame:
        table = spark.read.parquet(f"{reports_dir}/{report}")
        return table.selectExpr(f"'{report}' AS report", f"CAST({position} AS int) AS position", f"CAST({label} AS string) AS label",
                                f"CAST({value} AS double) AS value", f"CAST({n} AS bigint) AS n")

    return reduce(DataFrame.unionByName, [
        part("rating_distribution", "bin", "NULL", "bin_lo", "n"), part("titles_by_year", "bin", "NULL", "bin_lo", "n"),
        part("genre_distribution", "row_number() OVER (ORDER BY n DESC, genre)", "genre", "NULL", "n"),
        part("top_rated_titles", "rank", "title", "rating", "NULL"), part("cohort_rating_comparison", "cohort", "NULL", "median", "n")])
