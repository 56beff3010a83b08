"""Joins: collision-safe renames and a left join that splits hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A right-side key holding more rows than this is split over several tasks.
HOT_KEY_ROWS = 50_000
# A right side with at most this many rows is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than
    ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_broadcast_small(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, broadcasting ``right`` when it
    has at most ``max_rows`` rows and otherwise leaving the strategy to Spark
    (a shuffle join at scale). Rows are the same either way."""
    if at_most_rows(right, max_rows):
        right = F.broadcast(right)
    return left.join(right, key, how)


def left_join_large(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` left-outer-joined to ``right``, a table that grows with the data, by sorting both.

    Spark guesses the size of the columns it reads from that of the compressed
    files. Left to itself, it copies millions of short rows to every task."""
    return left.join(right.hint("merge"), key, "left")


def collision_renames(sources, exempt=()) -> list[tuple[str, str, str]]:
    """Final names for the columns of sources merged left to right.

    ``sources`` is a sequence of ``(source, columns, prefix)``; the first
    source never changes. A later column whose name equals, ignoring case, a
    name taken by an earlier source (after its renames) gets the source's
    prefix, repeated until the name is free of every earlier name and of the
    source's own other names, ignoring case. ``exempt`` holds
    ``(source, column)`` pairs, or bare column names exempt everywhere, that
    keep their name (join keys). Returns ``(source, original, final)`` rows.
    """
    taken: set[str] = set()
    out = []
    for i, (source, columns, prefix) in enumerate(sources):
        own = {c.lower() for c in columns}
        finals = []
        for c in columns:
            keep = i == 0 or c in exempt or (source, c) in exempt
            name = c
            if not keep and name.lower() in taken:
                name = prefix + name
                while name.lower() in taken or name.lower() in own or name.lower() in {f.lower() for f in finals}:
                    name = prefix + name
            finals.append(name)
            out.append((source, c, name))
        taken |= {f.lower() for f in finals}
    return out


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename all columns at once, so chained renames cannot collide."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def hot_keys(counted_on: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS,
             broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``(key, _buckets)`` for every key with more than ``hot_rows`` rows in
    ``counted_on``: the number of tasks its rows are spread over.

    A partial aggregation over the key column alone; the result has at most
    ``rows / hot_rows`` rows and is checkpointed to the shared folder, then
    broadcast when it has at most ``broadcast_rows`` rows (a checked bound).
    """
    from marquee.session import shared_root

    shared_root(counted_on.sparkSession)
    hot = (counted_on.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > F.lit(hot_rows))
           .select(key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_buckets"))
           .checkpoint())
    return F.broadcast(hot) if at_most_rows(hot, broadcast_rows) else hot


def left_join_split_hot(left: DataFrame, right: DataFrame, key: str,
                        hot_rows: int = HOT_KEY_ROWS, broadcast_rows: int = 0,
                        counted_on: DataFrame | None = None, spread_by: tuple[str, ...] | None = None) -> DataFrame:
    """``left`` left-outer-joined to ``right`` on ``key``; null keys never match.

    A key with very many right rows would put all of its matches in one task.
    Hot keys are found by ``hot_keys`` over ``counted_on`` (default: the right
    side; any frame whose per-key counts track the right side's will do: keys
    that are hot there but absent on the right are joined as usual). The join is one shuffle join on
    ``(key, bucket)``: a hot key's right rows are spread over its buckets by a
    hash of ``spread_by`` (deterministic, so a retried task rebuilds the same
    buckets; by default the whole row, which makes the scan read every column) and its left rows are copied once per bucket; every other key
    has bucket 0. A hot key always has right rows, so a copy that met an
    empty bucket is the only way it can come out unmatched, and such rows are
    dropped: the result is exactly the left join.

    With ``broadcast_rows`` set, a right side of at most that many rows is
    broadcast instead: the left rows then stay where they are and no key can
    gather in one task. It is off by default because the row check is a job
    of its own, and adaptive execution already turns a shuffle join into a
    broadcast when the right side's shuffle output proves small.
    """
    cols = [key] + [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
    if broadcast_rows and at_most_rows(right, broadcast_rows):
        return join_broadcast_small(left, right, key, "left", broadcast_rows).select(*[f"`{c}`" for c in cols])
    hot = hot_keys(right if counted_on is None else counted_on, key, hot_rows)
    if counted_on is not None and not hot.isEmpty():
        hot = hot.join(right.select(key).join(hot, key, "left_semi").distinct(), key, "left_semi")
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in spread_by or right.columns])
    r = (right.join(hot, key, "left")
         .withColumn("_bucket", F.when(F.col("_buckets").isNull(), F.lit(0))
                     .otherwise(F.pmod(row_hash, F.col("_buckets").cast("long")).cast("int")))
         .withColumn("_matched", F.lit(True)).drop("_buckets"))
    l = (left.join(hot, key, "left")
         .withColumn("_hot", F.col("_buckets").isNotNull())
         .withColumn("_bucket", F.explode(F.when(F.col("_buckets").isNull(), F.array(F.lit(0)))
                                          .otherwise(F.sequence(F.lit(0), F.col("_buckets") - 1))))
         .drop("_buckets"))
    j = l.join(r, [key, "_bucket"], "left").where(~(F.col("_hot") & F.col("_matched").isNull()))
    return j.select(*[f"`{c}`" for c in cols])
