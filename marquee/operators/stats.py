"""Distributed statistics behind the report charts.

Histograms, density curves, box summaries and rankings are computed as
aggregations; only single-row summaries (count, min, max, deviation) travel
to the driver, where they become literals in the next, lazy plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import at_most_rows
from marquee.session import shared_root

WHISKER = 1.5
# So many different values fit one task.
FEW_VALUES = 1_000_000


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _rows(weight: str | None) -> Column:
    """The number of rows, where column ``weight`` may say how many each row stands for."""
    return F.count(F.lit(1)) if weight is None else F.sum(weight)


def value_counts_checkpointed(df: DataFrame, value: str, weight: str | None = None) -> DataFrame:
    """Non-null values of ``value`` as ``(v, c)`` counts, written to the
    shared checkpoint folder.

    The input is read once; the summary actions and the final plan then read
    only the distinct values, and the written table survives executor loss.
    """
    shared_root(df.sparkSession)
    v = F.col(value).cast("double")
    return (df.withColumn("v", v).where(F.col("v").isNotNull()).groupBy("v")
            .agg(_rows(weight).alias("c")).checkpoint())


def histogram(df: DataFrame, value: str, bins: int, weight: str | None = None) -> DataFrame:
    """Equal-width histogram from min to max with empty bins included.

    Edge ``k`` is ``lo + k·w``. Bin ``i`` holds ``edge_i ≤ v < edge_{i+1}``;
    the last bin also holds the maximum; a constant column spans ``v ± 0.5``.
    The bin index from ``floor`` is corrected against the computed edges, so
    values on inner edges land in the upper bin despite rounding. Returns
    ``(bin, bin_lo, bin_hi, n)``; no rows for empty input.
    """
    spark = df.sparkSession
    counted = value_counts_checkpointed(df, value, weight)
    s = counted.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if s["lo"] is None:
        return _empty(spark, "bin int, bin_lo double, bin_hi double, n bigint")
    lo, hi = float(s["lo"]), float(s["hi"])
    if hi == lo:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    last = bins - 1

    def edge(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(w)

    raw = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(last))
    raw = F.greatest(raw, F.lit(0))
    fixed = (F.when(F.col("v") < edge(raw), raw - 1)
             .when((raw < F.lit(last)) & (F.col("v") >= edge(raw + 1)), raw + 1)
             .otherwise(raw))
    counts = counted.select(fixed.alias("bin"), "c").groupBy("bin").agg(F.sum("c").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin")).alias("bin_lo"), edge(F.col("bin") + 1).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def kernel_density(df: DataFrame, value: str, points: int = 200, bins: int = 30,
                   weight: str | None = None) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``h = s·n^(-1/5)``,
    evaluated at ``points`` evenly spaced values from min to max and scaled
    to a ``bins``-bin histogram of the same values.

    Values are first counted per distinct value, then each distinct value
    contributes to every grid point through an in-row array, and the
    contributions are summed per point. Returns ``(point, x, density,
    scaled)``; no rows when fewer than two values or zero deviation.
    """
    spark = df.sparkSession
    schema = "point int, x double, density double, scaled double"
    counted = value_counts_checkpointed(df, value, weight)
    s = counted.agg(F.sum("c").alias("n"), F.min("v").alias("a"), F.max("v").alias("b"),
                    F.sum(F.col("c") * F.col("v")).alias("t")).first()
    if not s["n"] or s["n"] < 2:
        return _empty(spark, schema)
    n, a, b = int(s["n"]), float(s["a"]), float(s["b"])
    mean = float(s["t"]) / n
    ss = counted.agg(F.sum(F.col("c") * F.pow(F.col("v") - F.lit(mean), 2)).alias("ss")).first()["ss"]
    sd = math.sqrt(float(ss) / (n - 1))
    if sd == 0:
        return _empty(spark, schema)
    h = sd * n ** (-0.2)
    step = (b - a) / (points - 1)
    w = (b - a) / bins
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    contrib = counted.select(F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: F.col("c") * F.exp(-F.pow((F.lit(a) + j * F.lit(step) - F.col("v")) / F.lit(h), 2) / 2),
    )).alias("point", "k"))
    dens = contrib.groupBy("point").agg((F.sum("k") * F.lit(norm)).alias("density"))
    return dens.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(a) + F.col("point") * F.lit(step)).alias("x"),
        "density",
        (F.col("density") * F.lit(n * w)).alias("scaled"),
    )


def ranked_counts(counted: DataFrame, groups: list[str], value: str, count: str = "_c") -> DataFrame:
    """Value counts with ``_below``: how many rows of the group lie before each value in order.

    ``counted`` has one row per group and value. It is dealt out by range of group
    and value, so a group of any size is spread over tasks; each adds up its own
    part, and what lies in the parts before it comes from a table of the parts."""
    shared_root(counted.sparkSession)
    order = [*groups, value]
    parts = counted.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*groups, "_part").agg(F.sum(count).alias("_sum")).withColumn("_ahead", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    inside = Window.partitionBy(*groups, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    running = parts.withColumn("_inside", F.coalesce(F.sum(count).over(inside), F.lit(0)))
    joined = _join_groups(running, sums.drop("_sum"), [*groups, "_part"])
    return joined.withColumn("_below", F.col("_ahead") + F.col("_inside")).select(*groups, value, count, "_below")


def _many_value_quartiles(counted: DataFrame, groups: list[str], value: str) -> DataFrame:
    """``n, q1, median, q3`` per group from running totals: only the values on either
    side of a quartile are picked, so no task holds a group."""
    ranked = ranked_counts(counted, groups, value)
    sizes = counted.groupBy(*groups).agg(F.sum("_c").alias("n"))
    picked, quartiles = [], []
    for i, share in enumerate((0.25, 0.5, 0.75)):
        at = (F.col("n") - 1) * F.lit(share)
        for side, rank in (("lo", F.floor(at)), ("hi", F.ceil(at))):
            holds = (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_c"))
            picked.append(F.max(F.when(holds, F.col(value))).alias(f"_{side}{i}"))
        part = at - F.floor(at)
        quartiles.append((F.col(f"_lo{i}") * (1 - part) + F.col(f"_hi{i}") * part).alias(("q1", "median", "q3")[i]))
    found = _join_groups(ranked, sizes, groups).groupBy(*groups).agg(F.first("n").alias("n"), *picked)
    return found.select(*groups, "n", *quartiles)


def _quartile_stats(df: DataFrame, groups: list[str], value: str, whis: float, weight: str | None, few_values: int = FEW_VALUES):
    """Per-group value counts and quartiles.

    Values are counted per (group, value) first. Up to ``few_values`` of these
    counts go to the exact percentile aggregate, which holds a group in one task;
    more are ranked by running totals."""
    shared_root(df.sparkSession)
    counted = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
               .agg(_rows(weight).alias("_c")).checkpoint())
    if at_most_rows(counted, few_values):
        q = counted.groupBy(*groups).agg(
            F.sum("_c").alias("n"),
            F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_c")).alias("_q"),
        )
        q = q.select(*groups, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3"))
    else:
        q = _many_value_quartiles(counted, groups, value)
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lf", F.col("q1") - F.lit(whis) * iqr).withColumn("_hf", F.col("q3") + F.lit(whis) * iqr)
    return counted, q


def _join_groups(left: DataFrame, right: DataFrame, groups: list[str]) -> DataFrame:
    """Join on group columns where null equals null."""
    if not groups:
        # One summary row: a broadcast of a single row, never a shuffle.
        k = F.lit(0)
        return left.withColumn("_k", k).join(F.broadcast(right.withColumn("_k", k)), "_k").drop("_k")
    r = right.select(*[F.col(g).alias(f"_g_{i}") for i, g in enumerate(groups)],
                     *[c for c in right.columns if c not in groups])
    cond = [left[g].eqNullSafe(r[f"_g_{i}"]) for i, g in enumerate(groups)]
    return left.join(r, cond, "inner").drop(*[f"_g_{i}" for i in range(len(groups))])


def box_summary(df: DataFrame, groups: list[str], value: str, whis: float = WHISKER,
                weight: str | None = None, few_values: int = FEW_VALUES) -> DataFrame:
    """Tukey box summary per group: ``n, q1, median, q3, whisker_lo,
    whisker_hi, n_outliers``.

    Quartiles interpolate linearly at ``p·(n−1)``. A whisker is the most
    extreme value inside its fence, never inside the box. Values outside the
    whiskers are exactly those outside the fences, so outliers are counted
    against the fences in the same pass.
    """
    counted, q = _quartile_stats(df, groups, value, whis, weight, few_values)
    j = _join_groups(counted, q, groups)
    v = F.col(value)
    agg = j.groupBy(*groups).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.least(F.min(F.when(v >= F.col("_lf"), v)), F.first("q1")).alias("whisker_lo"),
        F.greatest(F.max(F.when(v <= F.col("_hf"), v)), F.first("q3")).alias("whisker_hi"),
        F.coalesce(F.sum(F.when((v < F.col("_lf")) | (v > F.col("_hf")), F.col("_c"))), F.lit(0)).alias("n_outliers"),
    )
    return agg.select(*groups, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "whisker_lo", "whisker_hi",
                      F.col("n_outliers").cast("long").alias("n_outliers"))


def box_outliers(df: DataFrame, groups: list[str], value: str, whis: float = WHISKER,
                 weight: str | None = None, few_values: int = FEW_VALUES) -> DataFrame:
    """The values drawn as outlier points: one row per group and distinct
    value outside the whiskers, with how often it occurs."""
    counted, q = _quartile_stats(df, groups, value, whis, weight, few_values)
    j = _join_groups(counted, q, groups)
    v = F.col(value)
    return (j.where((v < F.col("_lf")) | (v > F.col("_hf")))
            .select(*groups, v.alias("value"), F.col("_c").cast("long").alias("n")))


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank column first.

    Sort-and-limit plans as a bounded top-k per partition; the rank is
    numbered over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(rank), *top.columns)


def value_counts(df: DataFrame, value: str, name: str = "n") -> DataFrame:
    """Occurrences of each non-null value (partial then final aggregation)."""
    return df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias(name))
