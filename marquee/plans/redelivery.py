"""Take in full redeliveries of the title basics and keep what they replace.

Under the store folder, ``versions/<n>`` holds delivery ``n`` whole, ``changes/<n>``
what it changed, ``history/delivery=<n>`` the former rows of changed and withdrawn
titles, and ``taken/<n>`` marks it as complete. The marker is written last: a run that
stopped before it is as if it had never begun, and the next one writes over its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.merge import ID
from marquee.sources.files import write_parquet
from marquee.sources.ingest import path_exists


def compare_deliveries(old: DataFrame, new: DataFrame, key: str = ID) -> DataFrame:
    """One row per key on which two deliveries differ: ``change`` ('added', 'withdrawn' or 'changed'),
    ``changed_columns`` in table order for 'changed', and the ``former`` row. Null equals null; text is compared as it is."""
    names = [c for c in new.columns if c != key]
    both = old.select(key, F.struct(*old.columns).alias("former")).join(new.select(key, F.struct(*names).alias("later")), key, "full")
    differs = F.array(*[F.when(~F.col(f"former.{c}").eqNullSafe(F.col(f"later.{c}")), F.lit(c)) for c in names])
    columns = F.filter(differs, lambda c: c.isNotNull())
    change = F.when(F.col("former").isNull(), "added").when(F.col("later").isNull(), "withdrawn").when(F.size(columns) > 0, "changed")
    return both.withColumn("change", change).where("change is not null").select(
        key, "change", F.when(F.col("change") == "changed", columns).alias("changed_columns"), "former")


def deliveries_taken(spark: SparkSession, store: str) -> int:
    taken = 0
    while path_exists(spark, f"{store}/taken/{taken}/_SUCCESS"):
        taken += 1
    return taken


def take_delivery(spark: SparkSession, delivery: DataFrame, store: str) -> DataFrame:
    """Make ``delivery``, one row per title, the stored table and return what it changes."""
    number = deliveries_taken(spark, store)
    write_parquet(delivery, f"{store}/versions/{number}")
    new = spark.read.parquet(f"{store}/versions/{number}")
    old = stored_basics(spark, store) if number else new.limit(0)
    write_parquet(compare_deliveries(old, new), f"{store}/changes/{number}")
    changes = spark.read.parquet(f"{store}/changes/{number}")
    write_parquet(changes.where("former is not null").select("change", "former.*"), f"{store}/history/delivery={number}")
    write_parquet(spark.range(1), f"{store}/taken/{number}")
    return changes.select(ID, "change", "changed_columns")


def stored_basics(spark: SparkSession, store: str) -> DataFrame:
    """The table as the last complete delivery left it."""
    return spark.read.parquet(f"{store}/versions/{deliveries_taken(spark, store) - 1}")
