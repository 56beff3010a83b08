"""What the numeric columns of the processed tables hold, and what ingest lost from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import null_if_marker
from marquee.operators.stats import FEW_VALUES, box_summary
from marquee.plans.sources import PROCESSED_SQL, RAW_TABLES, SOURCE_ORDER, processed, raw_table, sql_null_marked
from marquee.session import fresh_folder
from marquee.sources.files import write_parquet
from marquee.sources.ingest import clean

NUMERIC = ("bigint", "double")
_GIVEN = "_given"


def numeric_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind in NUMERIC and not name.startswith("_src_")]


def column_values(frames: dict[str, DataFrame]) -> DataFrame:
    """Every value of every numeric column as ``source``, ``column_name`` and the double ``value``; NaN is null."""
    def stacked(source: str, df: DataFrame) -> DataFrame:
        value = [F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value")) for c in numeric_columns(df)]
        return df.select(F.lit(source).alias("source"), F.explode(F.array(*value)).alias("one")).select("source", "one.*")

    return reduce(DataFrame.unionByName, [stacked(s, df) for s, df in frames.items() if numeric_columns(df)])


def numeric_column_summary(frames: dict[str, DataFrame], few_values: int = FEW_VALUES) -> DataFrame:
    """The exact distribution of each numeric column: nulls, mean, extremes, quartiles, whiskers and outliers.
    ``frames`` names the tables. Equal values are counted together first, so a value on most rows is one row."""
    names = ["source", "column_name"]
    counted = column_values(frames).groupBy(*names, "value").agg(F.count("*").alias("rows"))
    path = f"{fresh_folder(counted.sparkSession, 'column-values')}/table"
    counted.write.parquet(path)
    counted = counted.sparkSession.read.parquet(path)
    known = F.col("value").isNotNull()
    totals = counted.groupBy(*names).agg(
        F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).alias("n_null"),
        (F.sum(F.col("value") * F.col("rows")) / F.sum(F.when(known, F.col("rows")))).alias("mean"),
        F.min("value").alias("smallest"), F.max("value").alias("largest"))
    boxes = box_summary(counted, names, "value", weight="rows", few_values=few_values)
    listed = counted.sparkSession.createDataFrame([(s, c) for s, df in frames.items() for c in numeric_columns(df)], "source string, column_name string")
    return listed.join(totals, names, "left").join(boxes, names, "left").na.fill(0, ["n_null", "n", "n_outliers"]).select(
        *names, "n_null", "n", "mean", "smallest", "q1", "median", "q3", "largest", "whisker_lo", "whisker_hi", "n_outliers")


def ingest_with_losses(source: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The processed table of ``source``, and what became of the values of its numeric columns:
    ``column_name``, ``lost`` (the text of a value that became null, else null) and ``n_values``.
    Null markers are no values. Kept and lost values are counted in one pass."""
    names = [c for c in raw.columns if not c.startswith("_src_")]
    both = clean(source, raw.withColumn(_GIVEN, F.struct(*[F.col(c).cast("string").alias(c) for c in names])))
    done = both.drop(_GIVEN)
    fates = []
    for c in numeric_columns(done):
        given = null_if_marker(F.col(f"{_GIVEN}.{c}"))
        fates.append(F.when(given.isNotNull(), F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNull(), given).alias("lost"))))
    fate = both.select(F.explode(F.array(*fates)).alias("fate")).where("fate is not null")
    return done, fate.groupBy("fate.column_name", "fate.lost").agg(F.count("*").alias("n_values"))


def conversion_loss(raw: dict[str, DataFrame], lost_values_path: str) -> DataFrame:
    """Per numeric column of each source, how many present values ingest lost: ``source`` (its raw table),
    ``column_name``, ``n_present``, ``n_lost``, ``share_lost``. The lost values themselves are written to
    ``lost_values_path`` as ``source``, ``column_name``, ``value`` and ``n_rows``, replacing any there."""
    spark = next(iter(raw.values())).sparkSession
    tables = {s: ingest_with_losses(s, df) for s, df in raw.items()}
    fates = reduce(DataFrame.unionByName, [f.select(F.lit(RAW_TABLES[s]).alias("source"), "*") for s, (_, f) in tables.items()])
    path = f"{fresh_folder(spark, 'conversions')}/table"
    fates.write.parquet(path)
    fates = spark.read.parquet(path)
    write_parquet(fates.where("lost is not null").select("source", "column_name", F.col("lost").alias("value"), F.col("n_values").alias("n_rows")), lost_values_path)
    listed = spark.createDataFrame([(RAW_TABLES[s], c) for s, (done, _) in tables.items() for c in numeric_columns(done)], "source string, column_name string")
    sums = fates.groupBy("source", "column_name").agg(F.sum("n_values").alias("n_present"), F.sum(F.when(F.col("lost").isNotNull(), F.col("n_values"))).alias("n_lost"))
    return listed.join(sums, ["source", "column_name"], "left").na.fill(0, ["n_present", "n_lost"]).select(
        "*", F.try_divide(F.col("n_lost").cast("double"), F.col("n_present").cast("double")).alias("share_lost"))


def numeric_column_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_column_summary({RAW_TABLES[s]: processed(spark, folder, s) for s in SOURCE_ORDER})


def ingest_conversion_loss_job(spark: SparkSession, folder: str, lost_values_path: str | None = None) -> DataFrame:
    """What ingest loses from the raw tables of ``folder``; lost values go to a fresh folder by default."""
    path = lost_values_path or f"{fresh_folder(spark, 'lost-values')}/table"
    return conversion_loss({s: raw_table(spark, folder, RAW_TABLES[s]) for s in SOURCE_ORDER}, path)


# DuckDB SQL stating what the jobs return, used to test them.

_NUMBERS = {"catalog": ["release_year"], "metadata": ["id", "budget", "revenue", "runtime", "vote_average", "vote_count", "popularity"],
            "basics": ["isAdult", "startYear", "endYear", "runtimeMinutes"], "ratings": ["averageRating", "numVotes"]}
_NUMERIC = [(s, c) for s in SOURCE_ORDER for c in _NUMBERS[s]]

NUMERIC_COLUMN_SUMMARY_SQL = f"WITH {PROCESSED_SQL}, v AS (" + " UNION ALL ".join(
    f"SELECT '{RAW_TABLES[s]}' AS source, '{c}' AS column_name, CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS v FROM {s}" for s, c in _NUMERIC) + (
    "), q AS (SELECT source, column_name, count(*) - count(v) AS n_null, count(v) AS n, avg(v) AS mean, min(v) AS smallest, max(v) AS largest, "
    "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL), "
    "w AS (SELECT source, column_name, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lo, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS hi, "
    "count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers FROM v JOIN q USING (source, column_name) GROUP BY ALL) "
    "SELECT source, column_name, n_null, n, mean, smallest, q1, median, q3, largest, least(lo, q1), greatest(hi, q3), n_outliers FROM q JOIN w USING (source, column_name)")

INGEST_CONVERSION_LOSS_SQL = f"WITH {PROCESSED_SQL}, v AS (" + " UNION ALL ".join(
    f"SELECT '{RAW_TABLES[s]}' AS source, '{c}' AS column_name, count(p) AS n_present, count(p) - count(d) AS n_lost FROM "
    f"(SELECT {sql_null_marked('r.' + c)} AS p, t.{c} AS d FROM {RAW_TABLES[s]} r POSITIONAL JOIN {s} t)" for s, c in _NUMERIC) + (
    ") SELECT *, CASE WHEN n_present > 0 THEN n_lost / n_present END FROM v")
