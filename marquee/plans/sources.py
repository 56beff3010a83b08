"""Naming and loading of the four title sources and the rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.text import NULL_MARKERS
from marquee.sources.files import ORDER_FILE, ORDER_ROW
from marquee.sources.ingest import (
    METADATA_FORMATTED_NUMERIC,
    METADATA_WORDS,
    clean,
    drop_hidden,
    metadata_text,
    path_exists,
    read_raw,
)

# Source name → stored raw table name.
RAW_TABLES = {
    "catalog": "catalog_titles",
    "metadata": "title_metadata",
    "basics": "title_basics",
    "ratings": "title_ratings",
}
SOURCE_ORDER = ("catalog", "metadata", "basics", "ratings")
FEED_TABLE = "rating_updates"


def raw_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A raw table as stored, with its row order in hidden columns."""
    return read_raw(spark, raw_path(folder, table))


def processed(spark: SparkSession, folder: str, source: str, keep_order: bool = False, columns=None) -> DataFrame:
    """The processed table of ``source``, computed lazily from its raw table.

    Metadata's automatic numeric conversion samples its columns in small jobs.
    A caller that names the ``columns`` it uses has only those sampled, and
    none when they are words, dates or repaired numbers.
    """
    raw = raw_table(spark, folder, RAW_TABLES[source])
    if columns is not None:
        raw = raw.select(*[f"`{c}`" for c in raw.columns if c in columns or c in (ORDER_FILE, ORDER_ROW)])
    if source == "metadata" and columns is not None and set(columns) <= {*METADATA_WORDS, *METADATA_FORMATTED_NUMERIC}:
        df = metadata_text(raw)
    else:
        df = clean(source, raw)
    return df if keep_order else drop_hidden(df)


def processed_all(spark: SparkSession, folder: str, metadata_columns=None) -> dict[str, DataFrame]:
    return {s: processed(spark, folder, s, columns=metadata_columns if s == "metadata" else None) for s in SOURCE_ORDER}


def read_processed(spark: SparkSession, processed_dir: str) -> dict[str, DataFrame]:
    """Processed tables written by ingest under ``processed_dir/<source>``.

    Fails naming the first missing source, before any other work starts.
    """
    out = {}
    for s in SOURCE_ORDER:
        path = f"{processed_dir.rstrip('/')}/{s}"
        if not path_exists(spark, path):
            raise FileNotFoundError(f"processed source '{s}' is missing at {path}")
        out[s] = spark.read.parquet(path)
    return out


# DuckDB SQL stating what the processed tables hold, used to test the jobs.
# ``raw`` tables are registered under their stored names.

_SQL_WS = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SQL_NUMBER = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_null_marked(x: str) -> str:
    markers = ", ".join("'" + m.replace("'", "''") + "'" for m in NULL_MARKERS)
    return f"(CASE WHEN {x} IN ({markers}) THEN NULL ELSE {x} END)"


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def sql_double(x: str) -> str:
    s = sql_strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{SQL_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def sql_long(x: str) -> str:
    s = sql_strip(x)
    return (f"COALESCE(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END, "
            f"CASE WHEN regexp_full_match({s}, '{SQL_NUMBER}') THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END)")


def sql_separators_removed(x: str) -> str:
    return f"regexp_replace({x}, '[,{_SQL_WS[1:-1]}]', '', 'g')"


def sql_pieces(x: str) -> str:
    """A list of trimmed, non-empty comma pieces."""
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), ','), lambda p: {sql_strip('p')}), "
            f"lambda p: p <> '')")


CATALOG_COLUMNS = ["show_id", "type", "title", "director", "cast_names", "country", "date_added", "release_year",
                 "rating", "duration", "listed_in", "description"]
METADATA_COLUMNS = ["id", "tconst_ref", "title", "original_title", "original_language", "status", "genres", "budget",
                  "revenue", "runtime", "vote_average", "vote_count", "popularity", "release_date", "overview",
                  "adult"]
BASICS_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
                "runtimeMinutes", "genres"]


def _marked(name: str, table: str, cols) -> str:
    return f"{name} AS (SELECT " + ", ".join(f"{sql_null_marked(c)} AS \"{c}\"" for c in cols) + f" FROM {table})"


def _typed(name: str, marked: str, cols, conv) -> str:
    return (f"{name} AS (SELECT " + ", ".join(f"{conv[c](c) if c in conv else c} AS \"{c}\"" for c in cols)
            + f" FROM {marked})")


_money = {c: (lambda x: sql_double(sql_separators_removed(x)))
          for c in ("budget", "revenue", "runtime", "vote_average", "vote_count")}

# The four processed tables as common table expressions (metadata's automatic
# conversion selects id and popularity on the stored tables).
PROCESSED_SQL = ", ".join([
    _marked("catalog_m", "catalog_titles", CATALOG_COLUMNS),
    _typed("catalog", "catalog_m", CATALOG_COLUMNS, {"release_year": sql_long}),
    _marked("metadata_m", "title_metadata", METADATA_COLUMNS),
    _typed("metadata", "metadata_m", METADATA_COLUMNS, {**_money, "id": sql_double, "popularity": sql_double}),
    _marked("basics_m", "title_basics", BASICS_COLUMNS),
    _typed("basics", "basics_m", BASICS_COLUMNS, {"isAdult": sql_long, "startYear": sql_double, "endYear": sql_double,
                                                "runtimeMinutes": sql_double}),
    _marked("ratings_m", "title_ratings", ["tconst", "averageRating", "numVotes"]),
    _typed("ratings", "ratings_m", ["tconst", "averageRating", "numVotes"],
           {"averageRating": sql_double, "numVotes": sql_long}),
])

INGEST_CATALOG_SQL = f"WITH {PROCESSED_SQL} SELECT * FROM catalog"
INGEST_METADATA_SQL = f"WITH {PROCESSED_SQL} SELECT * FROM metadata"
INGEST_BASICS_SQL = f"WITH {PROCESSED_SQL} SELECT * FROM basics"
INGEST_RATINGS_SQL = f"WITH {PROCESSED_SQL} SELECT * FROM ratings"
SOURCE_ROW_COUNTS_SQL = (
    "SELECT 'catalog' AS source, count(*)::BIGINT AS n_rows FROM catalog_titles UNION ALL "
    "SELECT 'metadata', count(*)::BIGINT FROM title_metadata UNION ALL "
    "SELECT 'basics', count(*)::BIGINT FROM title_basics UNION ALL "
    "SELECT 'ratings', count(*)::BIGINT FROM title_ratings")


def sql_histogram(values: str, bins: int) -> str:
    """Histogram of column ``v`` of CTE ``values`` by the edge definition:
    bin i holds lo + i·w ≤ v < lo + (i+1)·w, the last bin also the maximum."""
    return (
        f"hs AS (SELECT count(*) AS n, min(v) AS mn, max(v) AS mx FROM {values}), "
        f"hw AS (SELECT CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo, "
        f"CASE WHEN mx = mn THEN mx + 0.5 ELSE mx END AS hi, mx FROM hs WHERE n > 0), "
        f"hw2 AS (SELECT lo, hi, mx, (hi - lo) / {bins} AS w FROM hw), "
        f"hg AS (SELECT range::INTEGER AS bin, lo + range * w AS bin_lo, lo + (range + 1) * w AS bin_hi, mx "
        f"FROM range({bins}), hw2) "
        f"SELECT hg.bin, hg.bin_lo, hg.bin_hi, count(x.v)::BIGINT AS n FROM hg LEFT JOIN {values} x "
        f"ON x.v >= hg.bin_lo AND (x.v < hg.bin_hi OR (hg.bin = {bins - 1} AND x.v <= hg.mx)) "
        f"GROUP BY hg.bin, hg.bin_lo, hg.bin_hi")


def sql_box(frame: str, group: str, value: str, outliers: bool = False) -> str:
    """Tukey box summary per ``group`` of ``value`` in CTE ``frame``."""
    q = (f"bq AS (SELECT {group} AS g, count({value}) AS n, quantile_cont({value}, 0.25) AS q1, "
         f"quantile_cont({value}, 0.5) AS median, quantile_cont({value}, 0.75) AS q3 FROM {frame} "
         f"WHERE {value} IS NOT NULL GROUP BY {group}), "
         f"bf AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM bq), "
         f"bw AS (SELECT bf.g, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, "
         f"any_value(q3) AS q3, least(min({value}) FILTER (WHERE {value} >= lf), any_value(q1)) AS whisker_lo, "
         f"greatest(max({value}) FILTER (WHERE {value} <= hf), any_value(q3)) AS whisker_hi "
         f"FROM bf JOIN {frame} x ON x.{group} IS NOT DISTINCT FROM bf.g WHERE {value} IS NOT NULL GROUP BY bf.g) ")
    if outliers:
        return (q + f"SELECT bw.g AS {group}, x.{value} AS value, count(*)::BIGINT AS n FROM bw JOIN {frame} x "
                f"ON x.{group} IS NOT DISTINCT FROM bw.g WHERE x.{value} < whisker_lo OR x.{value} > whisker_hi "
                f"GROUP BY bw.g, x.{value}")
    return (q + f"SELECT bw.g AS {group}, n::BIGINT AS n, q1, median, q3, whisker_lo, whisker_hi, "
            f"(SELECT count(*) FROM {frame} x WHERE x.{group} IS NOT DISTINCT FROM bw.g "
            f"AND (x.{value} < whisker_lo OR x.{value} > whisker_hi))::BIGINT AS n_outliers FROM bw")
