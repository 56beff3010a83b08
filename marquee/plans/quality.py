"""Data-quality jobs over the raw and processed sources: profiles, repeats,
strict casts and the quarantine of shifted metadata lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import BOOLEAN_WORDS, NULL_MARKERS, lenient_double
from marquee.operators.profiling import (
    CATEGORY_LIMIT,
    approx_distinct_counts,
    distinct_counts,
    duplicate_profile,
    first_non_null,
    infer_types,
    null_profile,
)
from marquee.plans.sources import (
    BASICS_COLUMNS,
    CATALOG_COLUMNS,
    FEED_TABLE,
    METADATA_COLUMNS,
    RAW_TABLES,
    SOURCE_ORDER,
    SQL_NUMBER,
    raw_table,
    sql_double,
    sql_null_marked,
    sql_strip,
)
from marquee.session import fresh_folder
from marquee.sources.files import write_parquet
from marquee.sources.ingest import (
    METADATA_FORMATTED_NUMERIC,
    NUMERIC_SAMPLE,
    NUMERIC_THRESHOLD,
    clean_metadata,
    drop_hidden,
    mark_nulls,
    numeric_share,
)

CATEGORY_COLUMNS = ("original_language", "status", "title", "original_title")
INTEGER_ID = r"^[0-9]+\z"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    tables = [RAW_TABLES[s] for s in SOURCE_ORDER] + [FEED_TABLE]
    return _union([duplicate_profile(drop_hidden(raw_table(spark, folder, t)), t) for t in tables])


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for s in SOURCE_ORDER:
        t = RAW_TABLES[s]
        parts.append(infer_types(drop_hidden(mark_nulls(raw_table(spark, folder, t))))
                     .select(F.lit(t).alias("source"), "column_name", "inferred_type"))
    return _union(parts)


def source_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for s in SOURCE_ORDER:
        t = RAW_TABLES[s]
        parts.append(null_profile(drop_hidden(raw_table(spark, folder, t)))
                     .select(F.lit(t).alias("source"), "*"))
    return _union(parts)


def metadata_text_profile(metadata_raw: DataFrame, sample: int | None = NUMERIC_SAMPLE) -> DataFrame:
    """Numeric share of every metadata column except the repaired money and
    count columns, on null-marked values."""
    df = mark_nulls(metadata_raw)
    cols = [c for c in drop_hidden(df).columns if c not in METADATA_FORMATTED_NUMERIC]
    return numeric_share(df, cols, sample)


def numeric_share_profile(spark: SparkSession, folder: str, sample: int | None = NUMERIC_SAMPLE) -> DataFrame:
    return metadata_text_profile(raw_table(spark, folder, RAW_TABLES["metadata"]), sample)


def low_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    meta = drop_hidden(mark_nulls(raw_table(spark, folder, RAW_TABLES["metadata"])))
    return distinct_counts(meta, CATEGORY_COLUMNS)


def approx_low_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    meta = drop_hidden(mark_nulls(raw_table(spark, folder, RAW_TABLES["metadata"])))
    return approx_distinct_counts(meta, CATEGORY_COLUMNS)


def first_non_null_sample(spark: SparkSession, folder: str, table: str = "title_metadata",
                          column: str = "popularity", n: int = NUMERIC_SAMPLE) -> DataFrame:
    return first_non_null(mark_nulls(raw_table(spark, folder, table)), column, n)


def strict_rating_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings' average as double; a present value that is not a number fails
    the job with an error naming averageRating."""
    r = drop_hidden(mark_nulls(raw_table(spark, folder, RAW_TABLES["ratings"])))
    v = F.col("averageRating")
    parsed = lenient_double(v)
    msg = F.concat(F.lit("averageRating holds a value that is not a number: "), v)
    checked = F.when(v.isNotNull() & parsed.isNull(), F.raise_error(msg).cast("double")).otherwise(parsed)
    return r.select("tconst", checked.alias("averageRating"))


def split_shifted_metadata(metadata_raw: DataFrame):
    """``(valid, invalid)`` metadata rows; a row is invalid when its id is not
    one or more ASCII digits. Invalid rows carry ``reason``."""
    ok = F.coalesce(F.col("id").rlike(INTEGER_ID), F.lit(False))
    valid = metadata_raw.where(ok)
    invalid = metadata_raw.where(~ok).withColumn("reason", F.lit("id_not_integer"))
    return valid, invalid


def quarantine_metadata(spark: SparkSession, metadata_raw: DataFrame, quarantine: str, processed_out: str) -> dict:
    """Write invalid metadata rows to ``quarantine``, ingest only the valid
    rows into ``processed_out``, and report both counts."""
    valid, invalid = split_shifted_metadata(metadata_raw)
    n_invalid = write_parquet(drop_hidden(invalid), quarantine)
    processed_df, _ = clean_metadata(valid)
    n_valid = write_parquet(drop_hidden(processed_df), processed_out)
    return {"valid": n_valid, "invalid": n_invalid}


def metadata_shifted_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "quarantine")
    raw = raw_table(spark, folder, RAW_TABLES["metadata"])
    quarantine_metadata(spark, raw, f"{work}/quarantine", f"{work}/metadata")
    return spark.read.parquet(f"{work}/quarantine")


# DuckDB SQL stating what the quality jobs return, used to test them; the raw
# tables are registered under their stored names.

def _sql_lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_SQL_MARKERS = ", ".join(_sql_lit(m) for m in NULL_MARKERS)
_RAW_COLUMNS = {"catalog_titles": CATALOG_COLUMNS, "title_metadata": METADATA_COLUMNS,
                "title_basics": BASICS_COLUMNS, "title_ratings": ["tconst", "averageRating", "numVotes"]}


def _union_sql(parts: list[str]) -> str:
    return " UNION ALL ".join(f"({p})" for p in parts)


SOURCE_NULL_PROFILE_SQL = _union_sql([
    f"SELECT {_sql_lit(t)} AS source, {_sql_lit(c)} AS column_name, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS n_null, "
    f"count(*) FILTER (WHERE \"{c}\" IN ({_SQL_MARKERS}))::BIGINT AS n_marker, "
    f"(count(*) FILTER (WHERE \"{c}\" IS NULL) + count(*) FILTER (WHERE \"{c}\" IN ({_SQL_MARKERS})))::BIGINT "
    f"AS n_missing FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c in cols
])

LOW_CARDINALITY_PROFILE_SQL = _union_sql([
    f"SELECT {_sql_lit(c)} AS column_name, count(DISTINCT {sql_null_marked(c)})::BIGINT AS n_distinct, "
    f"count(DISTINCT {sql_null_marked(c)}) < {CATEGORY_LIMIT} AS is_categorical FROM title_metadata"
    for c in CATEGORY_COLUMNS
])

FIRST_NON_NULL_SAMPLE_SQL = (
    "WITH o AS (SELECT popularity, row_number() OVER () AS rn FROM title_metadata), "
    f"v AS (SELECT {sql_null_marked('popularity')} AS value, rn FROM o) "
    "SELECT row_number() OVER (ORDER BY rn)::BIGINT AS position, value FROM v WHERE value IS NOT NULL "
    f"ORDER BY rn LIMIT {NUMERIC_SAMPLE}"
)

STRICT_RATING_CAST_SQL = (
    f"SELECT tconst, {sql_double(sql_null_marked('averageRating'))} AS averageRating FROM title_ratings"
)

METADATA_SHIFTED_ROW_QUARANTINE_SQL = (
    "SELECT *, 'id_not_integer' AS reason FROM title_metadata WHERE NOT coalesce(regexp_full_match(id, '[0-9]+'), false)"
)

DUPLICATE_ROWS_REPORT_SQL = _union_sql([
    f"SELECT {_sql_lit(t)} AS source, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS n_distinct_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS n_repeated_rows, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1))::BIGINT AS n_repeated_keys, "
    f"(SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1))::BIGINT "
    "AS n_conflicting_keys"
    for t, k in [("catalog_titles", "show_id"), ("title_metadata", "id"), ("title_basics", "tconst"),
                 ("title_ratings", "tconst"), (FEED_TABLE, "update_id")]
])

_SQL_BOOLEANS = ", ".join(_sql_lit(b) for b in BOOLEAN_WORDS)


def _sql_inferred(c: str) -> str:
    x = sql_null_marked(f'"{c}"')
    bad_int = f"count(*) FILTER (WHERE {x} IS NOT NULL AND NOT (regexp_full_match({x}, '[+-]?[0-9]+') " \
              f"AND TRY_CAST({x} AS BIGINT) IS NOT NULL))"
    bad_num = f"count(*) FILTER (WHERE {x} IS NOT NULL AND NOT regexp_full_match({sql_strip(x)}, '{SQL_NUMBER}'))"
    bad_bool = f"count(*) FILTER (WHERE {x} IS NOT NULL AND {x} NOT IN ({_SQL_BOOLEANS}))"
    return (f"CASE WHEN count({x}) = 0 THEN 'string' WHEN {bad_int} = 0 THEN 'bigint' "
            f"WHEN {bad_num} = 0 THEN 'double' WHEN {bad_bool} = 0 THEN 'boolean' ELSE 'string' END")


INFER_COLUMN_TYPES_SQL = _union_sql([
    f"SELECT {_sql_lit(t)} AS source, {_sql_lit(c)} AS column_name, {_sql_inferred(c)} AS inferred_type FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c in cols
])


def _sql_numeric_share(c: str, sample: int) -> str:
    x = sql_null_marked(f'"{c}"')
    return (f"SELECT {_sql_lit(c)} AS column_name, count(*)::BIGINT AS n_sampled, "
            f"count(*) FILTER (WHERE regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?'))::BIGINT AS n_numeric, "
            "CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?'))"
            " / count(*) END AS share, "
            "coalesce(count(*) FILTER (WHERE regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?')) / nullif(count(*), 0) "
            f"> {NUMERIC_THRESHOLD}, false) AS converted "
            f"FROM (SELECT {x} AS v FROM (SELECT *, row_number() OVER () AS rn FROM title_metadata) "
            f"WHERE {x} IS NOT NULL ORDER BY rn LIMIT {sample})")


NUMERIC_SHARE_PROFILE_SQL = _union_sql([
    _sql_numeric_share(c, NUMERIC_SAMPLE) for c in METADATA_COLUMNS if c not in METADATA_FORMATTED_NUMERIC
])
