"""The title merge: catalog ⟕ metadata on the title key, then ⟕ (basics ⟕
ratings) on the same key.

Every catalog row survives. A catalog row with ``m`` metadata matches and
``b`` basics-ratings matches yields ``max(1, m) · max(1, b)`` rows; a null key
matches nothing. Column names are made unique ignoring case before joining.

Plan shape: basics is first semi-joined to the catalog's keys, so
only titles the catalog can reach meet the ratings join; both title joins
split keys with very many right rows over several tasks (see
``left_join_split_hot``), since a few episode titles hold a large share of
basics. Finding those keys is a small aggregation run while the plan is
built; everything else stays lazy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import match_key
from marquee.operators.joins import HOT_KEY_ROWS, collision_renames, left_join_large, left_join_split_hot, rename_columns
from marquee.plans.sources import (
    PROCESSED_SQL,
    RAW_TABLES,
    SOURCE_ORDER,
    processed,
    processed_all,
    raw_path,
    raw_table,
    read_processed,
)
from marquee.session import fresh_folder, shared_root
from marquee.sources.files import write_balanced
from marquee.sources.ingest import drop_hidden, ingest

KEY = "title_clean"
ID = "tconst"
# Text column each source contributes to the match key.
TITLE_COLUMN = {"catalog": "title", "metadata": "title", "basics": "primaryTitle"}
# Prefix a source's clashing column names get.
PREFIX = {"catalog": "", "metadata": "meta_", "basics": "basics_", "ratings": "ratings_"}
MERGED_FILES = 8
# Column of ``merged_counts`` that says how many merged rows a row stands for.
MERGED_ROWS = "merged_rows"


def rename_plan(columns: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """``(source, original, final)`` for every source column, catalog first."""
    exempt = {KEY, ("basics", ID), ("ratings", ID)}
    return collision_renames([(s, columns[s], PREFIX[s]) for s in SOURCE_ORDER], exempt)


def keyed(df: DataFrame, source: str) -> DataFrame:
    """Add the match key of ``source``."""
    return df.withColumn(KEY, match_key(TITLE_COLUMN[source]))


def basics_with_ratings(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each basics row paired with every rating of equal tconst; unrated
    titles once with null ratings; orphan ratings dropped."""
    rcols = [c for c in ratings.columns if c != ID]
    return left_join_large(basics, ratings, ID).select(*[F.col(f"`{c}`") for c in basics.columns + rcols])


def merge_frames(catalog: DataFrame, metadata: DataFrame, basics: DataFrame, ratings: DataFrame,
                 hot_rows: int = HOT_KEY_ROWS, whole: bool = False) -> DataFrame:
    """The merged table, lazily, from the four processed frames.

    A caller that writes the ``whole`` table needs every column of basics. Its rows with a title
    of the catalog are then checkpointed, so that basics is read once; looking for hot keys and
    merging use these rows. Without it, basics is read for each, but only in the columns needed.
    """
    frames = {"catalog": catalog, "metadata": metadata, "basics": basics, "ratings": ratings}
    plan = rename_plan({s: frames[s].columns for s in SOURCE_ORDER})
    names = {s: {o: f for (src, o, f) in plan if src == s} for s in SOURCE_ORDER}
    renamed = {s: rename_columns(keyed(frames[s], s) if s in TITLE_COLUMN else frames[s], names[s])
               for s in SOURCE_ORDER}

    cat, meta, bas = renamed["catalog"], renamed["metadata"], renamed["basics"]
    reach = cat.select(KEY).where(F.col(KEY).isNotNull())
    bas = bas.join(reach, KEY, "left_semi")
    counted_on = renamed["basics"]
    if whole:
        shared_root(bas.sparkSession)
        counted_on = bas = bas.checkpoint()
    br = basics_with_ratings(bas, renamed["ratings"])

    cm = left_join_split_hot(cat, meta, KEY, hot_rows, spread_by=(names["metadata"]["id"],))
    # Hot keys of the second join are counted on basics' key column alone,
    # which tracks the basics-ratings rows per key without computing them.
    merged = left_join_split_hot(cm, br, KEY, hot_rows, counted_on=counted_on.select(KEY),
                                 spread_by=(ID,))
    cols = ([KEY] + [names["catalog"][c] for c in catalog.columns]
            + [names["metadata"][c] for c in metadata.columns]
            + [names["basics"][c] for c in basics.columns]
            + [names["ratings"][c] for c in ratings.columns if c != ID])
    return merged.select(*[F.col(f"`{c}`") for c in cols])


def merged_from_raw(spark: SparkSession, folder: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The merged table computed lazily from the raw tables in ``folder``."""
    p = processed_all(spark, folder)
    return merge_frames(p["catalog"], p["metadata"], p["basics"], p["ratings"], hot_rows)


def merged_plan(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """``rename_plan`` of the raw tables in ``folder``; reads only their schemas."""
    return rename_plan({s: drop_hidden(raw_table(spark, folder, RAW_TABLES[s])).columns for s in SOURCE_ORDER})


def merged_counts(spark: SparkSession, folder: str, columns) -> DataFrame:
    """``count_merged`` of the raw tables in ``folder``."""
    return count_merged(lambda source, wanted: processed(spark, folder, source, columns=wanted), merged_plan(spark, folder), columns)


def count_merged(load: Callable[[str, set[str]], DataFrame], plan: list[tuple[str, str, str]], columns) -> DataFrame:
    """The merged table cut to ``columns``, as counts: each row stands for
    ``MERGED_ROWS`` merged rows. Equal values may come on several rows.
    ``load`` gives the processed frame of a source with at least the wanted columns.

    Every source is counted per title key and wanted value before it is joined.
    A title on very many rows then meets the other sources as a few counted
    rows, and its fan-out is multiplied instead of built.
    """
    def source(name: str, *keys: str) -> DataFrame:
        final = {o: f for s, o, f in plan if s == name and f in columns and (name, o) != ("ratings", ID)}
        df = load(name, {*final, *keys, *filter(None, [TITLE_COLUMN.get(name)])})
        key = [match_key(TITLE_COLUMN[name]).alias(KEY)] if name in TITLE_COLUMN else []
        return df.select(*key, *[F.col(k).alias(f"_{k}") for k in keys], *[F.col(f"`{o}`").alias(f) for o, f in final.items()])

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(KEY, *[c for c in df.columns if c in columns]).agg(F.count(F.lit(1)).alias(name))

    catalog = source("catalog")
    basics = left_join_large(source("basics", ID).join(catalog.select(KEY), KEY, "left_semi"), source("ratings", ID), f"_{ID}")
    joined = (counted(catalog, "_catalog").join(counted(source("metadata"), "_metadata"), KEY, "left")
              .join(counted(basics, "_basics"), KEY, "left"))
    rows = F.col("_catalog") * F.coalesce("_metadata", F.lit(1)) * F.coalesce("_basics", F.lit(1))
    return joined.select(*[f"`{c}`" for c in columns], rows.alias(MERGED_ROWS))


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """``(source, n_rows)`` for named frames, as one job."""
    spark = next(iter(frames.values())).sparkSession
    parts = [df.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("n_rows")) for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "source string, n_rows bigint")


def merge_titles_job(spark: SparkSession, processed_dir: str, out: str,
                     files: int = MERGED_FILES, hot_rows: int = HOT_KEY_ROWS, inputs: dict[str, int] | None = None) -> dict:
    """Read the four processed tables, merge them and replace the merged
    Parquet table at ``out`` with ``files`` near-equal files.

    Fails naming the source when a processed table is missing. Returns the
    input row counts and the rows written. The tables are counted unless the
    caller passes the counts as ``inputs``, as ingest returns them.
    """
    p = read_processed(spark, processed_dir)
    counts = inputs or {r["source"]: r["n_rows"] for r in row_counts(p).collect()}
    merged = merge_frames(p["catalog"], p["metadata"], p["basics"], p["ratings"], hot_rows, whole=True)
    n = write_balanced(merged, out, files)
    return {"inputs": counts, "rows_written": n}


def ingest_all(spark: SparkSession, folder: str, out_dir: str) -> dict[str, int]:
    """Ingest the four raw tables of ``folder`` into ``out_dir/<source>``."""
    return {s: ingest(spark, s, raw_path(folder, RAW_TABLES[s]), f"{out_dir}/{s}") for s in SOURCE_ORDER}


def merge_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw sources of ``folder``, merge them, write the merged table
    as eight balanced Parquet files in a fresh folder and return it."""
    work = fresh_folder(spark, "merge")
    inputs = ingest_all(spark, folder, f"{work}/processed")
    merge_titles_job(spark, f"{work}/processed", f"{work}/merged", inputs=inputs)
    return spark.read.parquet(f"{work}/merged")


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw sources of ``folder`` and count the processed tables."""
    work = fresh_folder(spark, "row-counts")
    ingest_all(spark, folder, f"{work}/processed")
    return processed_row_counts(spark, f"{work}/processed")


def processed_row_counts(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Rows of the four processed tables, one row per source. Fails naming
    the source when a table is absent."""
    return row_counts(read_processed(spark, processed_dir))


# DuckDB SQL for the merged table, as a common table expression after the
# processed tables.
MERGED_SQL = PROCESSED_SQL + ", " + (
    "merged AS (SELECT c.title_clean, c.show_id, c.type, c.title, c.director, c.cast_names, c.country, "
    "c.date_added, c.release_year, c.rating, c.duration, c.listed_in, c.description, m.id, m.tconst_ref, "
    "m.title AS meta_title, m.original_title, m.original_language, m.status, m.genres, m.budget, m.revenue, "
    "m.runtime, m.vote_average, m.vote_count, m.popularity, m.release_date, m.overview, m.adult, b.tconst, "
    "b.titleType, b.primaryTitle, b.originalTitle, b.isAdult, b.startYear, b.endYear, b.runtimeMinutes, "
    "b.genres AS basics_genres, b.averageRating, b.numVotes "
    "FROM (SELECT *, lower(trim(title, ' ')) AS title_clean FROM catalog) c "
    "LEFT JOIN (SELECT *, lower(trim(title, ' ')) AS k FROM metadata) m ON c.title_clean = m.k "
    "LEFT JOIN (SELECT bb.*, r.averageRating, r.numVotes, lower(trim(bb.primaryTitle, ' ')) AS k "
    "FROM basics bb LEFT JOIN ratings r ON bb.tconst = r.tconst) b ON c.title_clean = b.k)")
MERGE_TITLES_SQL = f"WITH {MERGED_SQL} SELECT * FROM merged"
