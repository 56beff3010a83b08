"""Column and table profiles: types, nulls, distinct counts and repeats.

Each profile is one aggregation over the table with one output value per
column, turned into rows with ``stack``; only these small results leave the
executors.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    BOOLEAN_WORDS,
    LENIENT_NUMBER,
    NULL_MARKERS,
    PLAIN_INTEGER,
    is_marker,
    strip_whitespace,
)
from marquee.sources.files import ORDER_FILE, ORDER_ROW

CATEGORY_LIMIT = 2000


def with_order(df: DataFrame) -> DataFrame:
    """``df`` with the stored-order columns; a frame without them is ordered
    by a generated increasing id."""
    if ORDER_ROW in df.columns:
        return df
    return df.select("*", F.lit("").alias(ORDER_FILE), F.monotonically_increasing_id().alias(ORDER_ROW))


def leading_files(df: DataFrame, cols, n: int) -> DataFrame:
    """``df`` cut to its first files in name order that hold ``n`` non-null
    values of every column, or all of it where no such cut exists. A sample of
    the first values then reads about as many files as it needs."""
    names = sorted({unquote(path.rsplit("/", 1)[-1]) for path in df.inputFiles()})
    files = 1
    while files < len(names):
        part = df.where(F.col(ORDER_FILE) <= F.lit(names[files - 1]))
        if min(part.agg(*[F.count(F.col(_q(c))) for c in cols]).first()) >= n:
            return part
        files *= 8
    return df


def first_values_filters(df: DataFrame, cols, n: int) -> dict:
    """For each column, a predicate true exactly on the rows holding its first
    ``n`` non-null values in stored order (file name, then row index).

    Per-file non-null counts come from one aggregation (one row per file);
    running sums over those rows find, per column, the file holding the
    ``n``-th value. Only that file's non-null row indices are then ranked,
    per column, to find the row index of that value: work bounded by one
    file, never by the table, and files after the cut are not read again.

    ``df`` must carry the stored-order columns (see ``with_order``).
    """
    from pyspark.sql import Window

    cols = list(cols)
    fcol, rcol = F.col(ORDER_FILE), F.col(ORDER_ROW)
    per_file = df.groupBy(fcol.alias("_f")).agg(*[F.count(F.col(_q(c))).alias(f"n{i}") for i, c in enumerate(cols)])
    before = Window.orderBy("_f").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_file.select("_f", *[F.col(f"n{i}") for i in range(len(cols))],
                          *[F.coalesce(F.sum(f"n{i}").over(before), F.lit(0)).alias(f"b{i}") for i in range(len(cols))])
    cut = cum.agg(*[
        F.min_by(F.struct(F.col("_f"), (F.lit(n) - F.col(f"b{i}")).alias("need")),
                 F.when((F.col(f"b{i}") < n) & (F.col(f"b{i}") + F.col(f"n{i}") >= n), F.col("_f"))).alias(f"c{i}")
        for i in range(len(cols))]).first()
    files = {i: cut[f"c{i}"] for i in range(len(cols)) if cut[f"c{i}"] is not None and cut[f"c{i}"]["_f"] is not None}
    last_rows = {}
    if files:
        # One scan of the cut files: each column's non-null row indices in its
        # cut file, numbered per column; the ``need``-th is the last sampled.
        marks = F.array(*[F.when((fcol == F.lit(st["_f"])) & F.col(_q(cols[i])).isNotNull(), F.lit(i))
                          for i, st in files.items()])
        cut_files = sorted({st["_f"] for st in files.values()})
        hits = (df.where(fcol.isin(cut_files)).select(F.explode(marks).alias("i"), rcol.alias("_r"))
                .where(F.col("i").isNotNull()))
        need = F.element_at(F.create_map(*[x for i, st in files.items()
                                           for x in (F.lit(i), F.lit(int(st["need"])))]), F.col("i"))
        ranked = hits.withColumn("_k", F.row_number().over(Window.partitionBy("i").orderBy("_r")))
        last_rows = {r["i"]: r["_r"] for r in ranked.where(F.col("_k") == need).select("i", "_r").collect()}
    preds = {}
    for i, c in enumerate(cols):
        x = F.col(_q(c))
        if i in files:
            f = F.lit(files[i]["_f"])
            preds[c] = x.isNotNull() & ((fcol < f) | ((fcol == f) & (rcol <= F.lit(last_rows[i]))))
        else:
            preds[c] = x.isNotNull()
    return preds


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (ORDER_FILE, ORDER_ROW)]


def _stack(wide: DataFrame, cols: list[str], fields: list[str], out: list[str]) -> DataFrame:
    """Turn ``f{i}_{field}`` columns of a one-row frame into one row per column."""
    items = ", ".join(_lit(c) + ", " + ", ".join(f"f{i}_{f}" for f in fields) for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {items}) as (column_name, {', '.join(out)})")


def infer_types(df: DataFrame) -> DataFrame:
    """Per column: bigint when every non-null value is a plain integer within
    64 bits, else double when every one is a lenient number, else boolean when
    every one is a boolean word, else string. No values gives string."""
    cols = _data_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(_q(c)).cast("string")
        is_int = x.rlike(PLAIN_INTEGER) & x.try_cast("long").isNotNull()
        is_num = strip_whitespace(x).rlike(LENIENT_NUMBER)
        is_bool = x.isin(list(BOOLEAN_WORDS))
        aggs += [F.count(x).alias(f"f{i}_n"),
                 F.count_if(x.isNotNull() & ~is_int).alias(f"f{i}_i"),
                 F.count_if(x.isNotNull() & ~is_num).alias(f"f{i}_d"),
                 F.count_if(x.isNotNull() & ~is_bool).alias(f"f{i}_b")]
    counts = _stack(df.agg(*aggs), cols, ["n", "i", "d", "b"], ["n", "bad_int", "bad_num", "bad_bool"])
    t = (F.when(F.col("n") == 0, "string").when(F.col("bad_int") == 0, "bigint")
         .when(F.col("bad_num") == 0, "double").when(F.col("bad_bool") == 0, "boolean").otherwise("string"))
    return counts.select("column_name", t.alias("inferred_type"))


def null_profile(df: DataFrame, markers=NULL_MARKERS) -> DataFrame:
    """Per column: rows, nulls, null-marker values and their sum."""
    cols = _data_columns(df)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        x = F.col(_q(c))
        aggs += [F.count_if(x.isNull()).alias(f"f{i}_z"),
                 F.count_if(is_marker(x.cast("string"), markers)).alias(f"f{i}_m")]
    wide = df.agg(*aggs)
    items = ", ".join(_lit(c) + f", f{i}_z, f{i}_m" for i, c in enumerate(cols))
    out = wide.selectExpr("n_rows", f"stack({len(cols)}, {items}) as (column_name, n_null, n_marker)")
    return out.select("column_name", F.col("n_rows").cast("long").alias("n_rows"),
                      F.col("n_null").cast("long").alias("n_null"), F.col("n_marker").cast("long").alias("n_marker"),
                      (F.col("n_null") + F.col("n_marker")).cast("long").alias("n_missing"))


def distinct_counts(df: DataFrame, cols, limit: int = CATEGORY_LIMIT) -> DataFrame:
    """Exact distinct non-null count per column, flagged categorical when
    strictly below ``limit``.

    Values are unpivoted to (column, value) pairs and de-duplicated by a
    shuffle on the pair, then counted per column; no task holds a set of all
    values of a column.
    """
    cols = list(cols)
    items = ", ".join(_lit(c) + ", " + f"CAST({_q(c)} AS STRING)" for c in cols)
    pairs = df.selectExpr(f"stack({len(cols)}, {items}) as (column_name, value)").where(F.col("value").isNotNull())
    counted = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(counted, "column_name", "left")
    n = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long")
    return out.select("column_name", n.alias("n_distinct"), (n < F.lit(limit)).alias("is_categorical"))


def approx_distinct_counts(df: DataFrame, cols, limit: int = CATEGORY_LIMIT, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates per column in one pass, with the
    categorical decision taken on the estimate."""
    cols = list(cols)
    wide = df.agg(*[F.approx_count_distinct(F.col(_q(c)), rsd).alias(f"f{i}_e") for i, c in enumerate(cols)])
    out = _stack(wide, cols, ["e"], ["est"])
    e = F.col("est").cast("double")
    return out.select("column_name", e.alias("n_distinct_estimate"), (e < F.lit(float(limit))).alias("is_categorical"))


def first_non_null(df: DataFrame, column: str, n: int) -> DataFrame:
    """The first ``n`` non-null values of ``column`` in stored row order:
    ``(position, value)``. The rows are found by ``first_values_filters``;
    numbering them sorts at most ``n`` rows."""
    from pyspark.sql import Window

    df = leading_files(with_order(df), [column], n)
    pred = first_values_filters(df, [column], n)[column]
    rows = df.where(pred).select(F.col(_q(column)).cast("string").alias("value"),
                                 F.col(ORDER_FILE).alias("_f"), F.col(ORDER_ROW).alias("_r"))
    return rows.select(F.row_number().over(Window.orderBy("_f", "_r")).cast("long").alias("position"), "value")


def duplicate_profile(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows, repeated rows, repeated first-column keys and
    keys whose rows differ.

    Rows are first collapsed to (distinct row, multiplicity) with map-side
    partial counts, so a row repeated very often costs one entry per task;
    keys are then counted over the distinct rows.
    """
    cols = _data_columns(df)
    key = cols[0]
    rows = df.groupBy(*[F.col(_q(c)) for c in cols]).agg(F.count(F.lit(1)).alias("_m"))
    per_key = rows.groupBy(F.col(_q(key))).agg(F.sum("_m").alias("_n"), F.count(F.lit(1)).alias("_v"))
    keys = per_key.agg(F.count_if(F.col("_n") > 1).alias("n_repeated_keys"),
                       F.count_if(F.col("_v") > 1).alias("n_conflicting_keys"),
                       F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
                       F.coalesce(F.sum("_v"), F.lit(0)).alias("n_distinct_rows"))
    return keys.select(F.lit(name).alias("source"), F.col("n_rows").cast("long").alias("n_rows"),
                       F.col("n_distinct_rows").cast("long").alias("n_distinct_rows"),
                       (F.col("n_rows") - F.col("n_distinct_rows")).cast("long").alias("n_repeated_rows"),
                       F.col("n_repeated_keys").cast("long").alias("n_repeated_keys"),
                       F.col("n_conflicting_keys").cast("long").alias("n_conflicting_keys"))
