"""Join rows with facts about their key, also if a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import fresh_folder

HOT_KEYS = 1000
"""A key is hot if it holds over one part in so many of the rows, so there are fewer of them."""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps neither
    compute it again nor lose it with an executor."""
    path = f"{fresh_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, facts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """``rows`` that have a key in ``facts``, with the facts' other columns.

    ``facts`` has one row per key, with the number of rows that hold it, and is
    read several times, so it should be stored. Facts about hot keys are
    broadcast, and their number is bounded by ``HOT_KEYS``; rows with these keys
    then travel under a random key, so no task gets more than a small share.
    """
    names = [c for c in facts.columns if c != key]
    total = facts.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) * HOT_KEYS > F.lit(total)
    told = F.struct(*names)
    marked = rows.join(F.broadcast(facts.where(hot).select(key, told.alias("_hot"))), key, "left").withColumn(
        "_spread", F.when(F.col("_hot").isNull(), F.col(key)).otherwise(F.xxhash64(*rows.columns)))
    rest = facts.where(~hot).select(F.col(key).alias("_spread"), told.alias("_rest"))
    return (marked.join(rest, "_spread", "left").withColumn("_told", F.coalesce("_hot", "_rest"))
            .where(F.col("_told").isNotNull()).select(*rows.columns, *[F.col(f"_told.{c}").alias(c) for c in names]))
