"""Set apart rows that can't take part in the merge, or would only repeat others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.merge import ID, TITLE_COLUMN
from marquee.plans.sources import PROCESSED_SQL, SOURCE_ORDER, processed
from marquee.session import fresh_folder, shared_root
from marquee.sources.files import drop_order, table_order, write_parquet

# Sources whose rows are of no use without a title; the merge keeps every catalog row.
NEED_TITLE = ("metadata", "basics")


def with_outcome(df: DataFrame, source: str, titles: DataFrame | None = None) -> DataFrame:
    """``df`` with its ``outcome``, the first that applies: 'no_key' without a value in the first column,
    'no_title', 'orphan' if ``titles`` lacks its title id, 'repeated' if a usable row further down has the
    same key, else 'clean'. ``df`` carries its stored row order."""
    shared_root(df.sparkSession)
    key = df.columns[0]
    fault = F.when(F.col(key).isNull(), "no_key")
    if source in NEED_TITLE:
        fault = fault.when(F.col(TITLE_COLUMN[source]).isNull(), "no_title")
    if titles is not None:
        df = df.join(titles.select(F.col(ID).alias(key), F.lit(True).alias("_known")), key, "left").select(*df.columns, "_known")
        fault = fault.when(F.col("_known").isNull(), "orphan")
    judged = df.withColumn("_fault", fault).withColumn("_at", table_order(df))
    # Written first, so that the rows of a frequent key meet it in several tasks.
    last = judged.where(F.col("_fault").isNull()).groupBy(key).agg(F.max("_at").alias("_last")).checkpoint()
    outcome = F.coalesce("_fault", F.when(F.col("_at") < F.col("_last"), "repeated"), F.lit("clean"))
    return judged.join(last, key, "left").withColumn("outcome", outcome).drop("_known", "_fault", "_at", "_last")


def sanity_pass(frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each source's clean rows to ``out_dir/clean/<source>``, where the merge can read them, and all others
    with their ``outcome`` to ``out_dir/quarantine/<source>``. Returns ``source``, ``outcome`` and ``n_rows``."""
    spark, reports = next(iter(frames.values())).sparkSession, []
    for source in SOURCE_ORDER:  # ratings come after the basics that they are checked against
        titles = spark.read.parquet(f"{out_dir}/clean/basics") if source == "ratings" else None
        judged = drop_order(with_outcome(frames[source], source, titles)).checkpoint()
        write_parquet(judged.where("outcome = 'clean'").drop("outcome"), f"{out_dir}/clean/{source}")
        write_parquet(judged.where("outcome <> 'clean'"), f"{out_dir}/quarantine/{source}")
        reports.append(judged.groupBy(F.lit(source).alias("source"), "outcome").agg(F.count("*").alias("n_rows")))
    return reduce(DataFrame.unionByName, reports)


def sources_sanity_pass(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The pass over the tables in ``folder``; its tables go to a fresh folder by default."""
    return sanity_pass({s: processed(spark, folder, s, keep_order=True) for s in SOURCE_ORDER}, out_dir or fresh_folder(spark, "sanity"))


# DuckDB SQL stating what the job returns, used to test it.

def _judged_sql(source: str, key: str, faults: str) -> str:
    return (f"{source}_f AS (SELECT {key} AS k, row_number() OVER () AS place, CASE WHEN {key} IS NULL THEN 'no_key' {faults} END AS fault FROM {source}), "
            f"{source}_o AS (SELECT k, coalesce(fault, CASE WHEN place < max(place) FILTER (WHERE fault IS NULL) OVER (PARTITION BY k) "
            f"THEN 'repeated' END, 'clean') AS outcome FROM {source}_f)")


SOURCES_SANITY_PASS_SQL = f"WITH {PROCESSED_SQL}, " + ", ".join([
    _judged_sql("catalog", "show_id", ""), _judged_sql("metadata", "id", "WHEN title IS NULL THEN 'no_title'"),
    _judged_sql("basics", "tconst", "WHEN primaryTitle IS NULL THEN 'no_title'"),
    _judged_sql("ratings", "tconst", "WHEN tconst NOT IN (SELECT k FROM basics_o WHERE outcome = 'clean') THEN 'orphan'")]) + " " + " UNION ALL ".join(
    f"SELECT '{s}' AS source, outcome, count(*)::BIGINT AS n_rows FROM {s}_o GROUP BY outcome" for s in SOURCE_ORDER)
