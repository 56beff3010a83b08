"""Values over time per key: periods of equal values, and the value at an earlier moment.

Both need rows in time order per key, and one key may hold a large share of all
rows. So a key's time is cut into slices. Windows run inside a slice; what has to
pass from one slice to the next is taken from a table with one row per key and
slice, which is as long as the time covered and not as the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def day_slice(at: str) -> Column:
    """One slice per day."""
    return F.floor(F.unix_micros(F.col(at)) / F.lit(MICROS_PER_DAY))


def value_periods(rows: DataFrame, key: str, at: str, values: list[str], time_slice=day_slice) -> DataFrame:
    """Periods during which ``values`` stayed the same: ``key``, ``valid_from``, ``valid_to``,
    the values and ``n_rows``. ``rows`` holds one row per key and time. Null equals null
    and NaN equals NaN; a key's last period has no end."""
    value = F.struct(*values)
    rows = rows.select(key, F.col(at).alias("_at"), value.alias("_value"), time_slice(at).alias("_slice"))
    per_key = Window.partitionBy(key).orderBy("_slice")
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(key, "_slice").agg(F.count("*").alias("_n"), F.max_by("_value", "_at").alias("_last")).select(
        key, "_slice", F.lag("_last").over(per_key).alias("_carried"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_total"))

    in_slice = Window.partitionBy(key, "_slice").orderBy("_at")
    place = F.col("_offset") + F.row_number().over(in_slice)
    before = F.coalesce(F.lag("_value").over(in_slice), F.col("_carried"))
    starts = rows.join(slices, [key, "_slice"]).withColumn("_place", place).withColumn("_before", before).where(
        (F.col("_place") == 1) | ~F.col("_before").eqNullSafe(F.col("_value"))).drop("_before", "_carried", "_offset")

    start = F.struct(F.col("_at").alias("at"), F.col("_place").alias("place"))
    following = starts.groupBy(key, "_slice").agg(F.min(start).alias("_first")).select(key, "_slice", F.lead("_first").over(per_key).alias("_later"))
    after = F.coalesce(F.lead(start).over(in_slice), F.col("_later"))
    return starts.join(following, [key, "_slice"]).withColumn("_next", after).select(
        key, F.col("_at").alias("valid_from"), F.col("_next.at").alias("valid_to"), *[F.col(f"_value.{v}").alias(v) for v in values],
        (F.coalesce("_next.place", F.col("_total") + 1) - F.col("_place")).alias("n_rows"))


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_at: str, order: list[str], found: str = "found", time_slice=day_slice) -> DataFrame:
    """Each left row with the latest right row of its ``key`` at or before ``left_at``, as the struct
    ``found``; null without one. ``order`` names the right side's time column and then what
    decides between rows of one time. No pairs of rows are formed."""
    payload, kept = F.struct(*right.columns), F.struct(*left.columns)
    rows = left.select(key, F.col(left_at).alias("_at"), F.lit(1).alias("_asks"), kept.alias("_left"), F.lit(None).cast(right.select(payload).schema[0].dataType).alias("_right"),
                       F.lit(None).cast(right.select(F.struct(*order)).schema[0].dataType).alias("_order"))
    rows = rows.unionByName(right.select(key, F.col(order[0]).alias("_at"), F.lit(0).alias("_asks"),
                                         F.lit(None).cast(left.select(kept).schema[0].dataType).alias("_left"), payload.alias("_right"),
                                         F.struct(*order).alias("_order"))).withColumn("_slice", time_slice("_at"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(key, "_slice").agg(F.max_by("_right", "_order").alias("_last")).select(
        F.col(key).alias("_key"), F.col("_slice").alias("_of"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy(key, "_slice").orderBy("_at", "_asks", "_order").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("_right", ignorenulls=True).over(so_far)
    # Keys and times may be null: such left rows stay and find nothing.
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_slice").eqNullSafe(F.col("_of"))
    joined = rows.withColumn("_latest", latest).join(slices, same, "left").where("_asks = 1")
    usable = F.col(key).isNotNull() & F.col("_at").isNotNull()
    return joined.select(*[F.col(f"_left.{c}").alias(c) for c in left.columns], F.when(usable, F.coalesce("_latest", "_carried")).alias(found))
