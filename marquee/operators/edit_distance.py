"""Join texts that differ by a few characters, without comparing all of them.

If at most ``d`` characters of a text are inserted, deleted or replaced, one of
``d + 1`` parts of it stays whole and moves by at most ``d`` places. So the left
texts are cut into parts, the right texts into the stretches that such a part
could fill, and only texts that share a part are compared. A part that very many
texts share (a common first word) would still pair all of them: within such a
part, texts must also agree after up to ``d`` characters are deleted from each,
which texts that close always do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_root

# A part that would pair more texts than this is divided by deletions.
HOT_PAIRS = 100_000

_BASE = 0x9E3779B97F4A7C15


def _part(text: Column, length: Column, part: int, parts: int, shift: int = 0) -> Column:
    """Hash of part number ``part`` of a text of ``length``; with ``shift``, of what stands there in ``text``."""
    start, end = (F.floor(length * i / parts).cast("int") for i in (part, part + 1))
    return F.xxhash64(length, F.lit(part), F.substring(text, start + F.lit(1 + shift), end - start))


def _left_parts(key: str, distance: int) -> Column:
    return F.array(*[_part(F.col(key), F.length(key), i, distance + 1) for i in range(distance + 1)])


def _right_parts(key: str, distance: int) -> Column:
    """What a left text's parts could be, given that it is up to ``distance`` longer or shorter.

    If ``i`` is the first whole part, each part before it was edited, so it has moved
    by at most ``i``; seen from the end, by at most ``distance - i``."""
    text, length = F.col(key), F.length(key)
    out = []
    for longer in range(-distance, distance + 1):  # of the right text
        for i in range(distance + 1):
            for shift in range(max(-i, longer - distance + i), min(i, longer + distance - i) + 1):
                start, end = (F.floor((length - longer) * k / (distance + 1)).cast("int") + shift for k in (i, i + 1))
                fits = (length >= longer) & (start >= 0) & (end <= length)
                out.append(F.when(fits, _part(text, length - longer, i, distance + 1, shift)))
    return F.array_distinct(F.filter(F.array(*out), lambda x: x.isNotNull()))


def deletion_hashes(text: str, distance: int) -> np.ndarray:
    """A hash of each text that is left after deleting up to ``distance`` characters."""
    points = np.array([ord(c) + 1 for c in text], dtype=np.uint64)
    n = len(points)
    powers = np.full(n + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(points * powers[:n], dtype=np.uint64)))
    found = []
    for deleted in range(min(distance, n) + 1):
        chosen = list(combinations(range(n), deleted))
        cuts = np.array(chosen, dtype=np.int64).reshape(len(chosen), deleted)
        edges = np.column_stack([np.full(len(cuts), -1), cuts, np.full(len(cuts), n)])
        total, factor = np.zeros(len(cuts), dtype=np.uint64), np.uint64(1)
        for k in range(deleted + 1):  # what follows k deletions moves k places left
            total += (sums[edges[:, k + 1]] - sums[edges[:, k] + 1]) * factor
            factor = factor * inverse
        found.append(total)
    return np.unique(np.concatenate(found)).view(np.int64)


def _deletions(key: str, distance: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: deletion_hashes(t, distance))

    return hashes(key)


def edit_distance_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, distance: int,
                       hot_pairs: int = HOT_PAIRS) -> DataFrame:
    """Pairs of ``left_key`` and ``right_key`` that differ by at most ``distance`` insertions, deletions and
    replacements of single code points, each pair once, with their ``distance``.

    Both keys must be distinct and have different names; nulls match nothing."""
    spark = left.sparkSession
    shared_root(spark)
    asked = left.where(F.col(left_key).isNotNull()).select(left_key, F.explode(F.array_distinct(_left_parts(left_key, distance))).alias("part")).checkpoint()
    held = right.where(F.col(right_key).isNotNull()).select(right_key, F.explode(_right_parts(right_key, distance)).alias("part")).join(
        asked.select("part").distinct(), "part", "left_semi").checkpoint()
    counts = asked.groupBy("part").agg(F.count("*").alias("asking")).join(held.groupBy("part").agg(F.count("*").alias("holding")), "part")
    hot = counts.where(F.col("asking") * F.col("holding") > hot_pairs).select("part").checkpoint()
    pairs = asked.join(hot, "part", "left_anti").join(held, "part").select(left_key, right_key)
    if not hot.isEmpty():
        sides = [side.join(hot, "part", "left_semi").withColumn("rest", F.explode(_deletions(key, distance)))
                 for side, key in ((asked, left_key), (held, right_key))]
        pairs = pairs.unionByName(sides[0].join(sides[1], ["part", "rest"]).select(left_key, right_key))
    # The threshold makes a comparison stop early and return -1.
    far = F.levenshtein(left_key, right_key, distance)
    return pairs.withColumn("distance", far).where("distance >= 0").distinct()
