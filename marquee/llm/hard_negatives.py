"""Mine hard negatives for contrastive training from labelled vectors.

For an anchor, the positives are its best-scoring vectors of the same label. A
hard negative has another label and scores close to a positive, but not so close
that it is likely to be mislabelled: its score lies in a window below the positive's.

All vectors are dealt over shards of bounded size. A shard's vectors are cut into
two halves, each half is clustered, and a pair of clusters is a cell (an inverted
multi-index). Centre and radius of a cluster bound the half-score that any of its
vectors can reach. A heap visits the cells by the sum of both bounds, highest
first, and stops once no other cell can change a window's best. So the result is
exact, whatever the clusters look like; they only decide how much is read.

Every anchor asks every shard, and the shards' answers are merged. Anchors stream
through the tasks that hold the shards, so neither side is ever collected.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.hot_keys import stored

POSITIVES, NEGATIVES = 5, 3
WINDOW = (50, 95)
"""Lowest and highest score of a negative, in hundredths of the positive's."""
SCALE = 256
SHARD_ROWS = 500_000
CELL_ROWS = 64
"""Vectors that a cell holds on average."""
LEARN_ROWS, LEARN_STEPS = 8192, 6
"""Vectors of a shard that its clusters are learnt from, and how often centres move."""
FIRST_ROWS = 256
"""Rows scored before the first look at whether to stop; doubled each time."""


def _clusters(half: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster of each row, and the centres and radii of ``k`` clusters."""
    pick = np.random.default_rng(0).permutation(len(half))[:LEARN_ROWS]
    sample = half[pick].astype(np.float64)
    centres = sample[:k].copy()

    def nearest(x: np.ndarray) -> np.ndarray:
        return np.argmin((centres**2).sum(1) / 2 - x @ centres.T, axis=1)

    for _ in range(LEARN_STEPS):
        own = nearest(sample)
        counts = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    own, radii = np.zeros(len(half), dtype=np.int64), np.zeros(k)
    for at in range(0, len(half), LEARN_ROWS):
        part = half[at:at + LEARN_ROWS].astype(np.float64)
        own[at:at + LEARN_ROWS] = found = nearest(part)
        np.maximum.at(radii, found, np.sqrt(((part - centres[found])**2).sum(1)))
    return own, centres, radii


class MultiIndex:
    """Vectors of one length in cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        middle = vectors.shape[1] // 2
        self.cut = slice(None, middle), slice(middle, None)
        self.k = max(1, min(len(ids), math.isqrt(len(ids) // CELL_ROWS)))
        halves = [_clusters(vectors[:, c], self.k) for c in self.cut]
        cell = halves[0][0] * self.k + halves[1][0]
        order = np.lexsort((ids, cell))
        self.centres, self.radii = [h[1] for h in halves], [h[2] for h in halves]
        self.starts = np.searchsorted(cell[order], np.arange(self.k**2 + 1)).tolist()
        self.ids, self.labels = ids[order], labels[order]
        self.longest = math.sqrt((vectors.astype(np.float64)**2).sum(1).max())
        # Sums of whole numbers are exact in a float as long as both vectors' lengths multiply to less than this.
        self.room = 1 << (24 if self.longest**2 < 1 << 24 else 53)
        self.vectors = vectors[order].astype(np.float32 if self.room == 1 << 24 else np.float64)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products with a query of whole numbers."""
        reach = self.longest * math.sqrt((query.astype(np.float64)**2).sum())
        kind = self.vectors.dtype if reach < self.room else np.float64 if reach < 1 << 53 else np.int64
        return (self.vectors[rows].astype(kind, copy=False) @ query.astype(kind)).astype(np.int64)

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows as (highest score possible, start, end), highest first."""
        halves = [query[c].astype(np.float64) for c in self.cut]
        bounds = [c @ q + r * np.sqrt(q @ q) for c, q, r in zip(self.centres, halves, self.radii)]
        first, second = [np.argsort(-b).tolist() for b in bounds]
        a, b = [np.sort(-x).tolist() for x in bounds]
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < self.k:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < self.k:
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            cell = first[i] * self.k + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield 1e-6 - bound * (1 - math.copysign(1e-9, bound)), self.starts[cell], self.starts[cell + 1]

    def search(self, query: np.ndarray, label: int, same: bool, anchor: int, windows: list[tuple[float, float]],
               count: int) -> list[list[tuple[int, int]]]:
        """For each window of scores the first ``count`` (id, score) in it: highest score first, then
        smallest id, among rows of the same or of another label, without the anchor itself."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        needed = min((low for low, _ in windows), default=math.inf)
        pending: list[np.ndarray] = []
        held, step = 0, FIRST_ROWS

        def settle() -> float:
            """Score the pending rows; returns the least score that can still change a window."""
            rows = np.concatenate(pending)
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)]
            scores, ids = self.scores(rows, query), self.ids[rows]
            least = math.inf
            for w, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                s, i = np.append(found[w][0], scores[inside]), np.append(found[w][1], ids[inside])
                best = np.lexsort((i, -s))[:count]
                found[w] = s[best], i[best]
                least = min(least, found[w][0][-1] if len(best) == count else low)
            return least

        for bound, start, end in self.cells(query) if windows else ():
            if held >= step:
                needed, pending, held, step = settle(), [], 0, 2 * step
            if bound < needed:
                break
            pending.append(np.arange(start, end))
            held += end - start
        if pending:
            settle()
        return [list(zip(i.tolist(), s.tolist())) for s, i in found]


def whole_vectors(vectors: DataFrame, id_column: str, label: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and ``vector`` with each component x as floor(scale * x). Rows are left out
    that lack one of them or have a component that is null, not finite or, when scaled, beyond 32 bits."""
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).try_cast("int"))
    usable = ~F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(usable)
    return rows.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), scaled.alias("vector")).where(
        ~F.exists("vector", lambda x: x.isNull()))


_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def _ask_shards(vectors: DataFrame, anchors: DataFrame, shards: int, count: int, window: tuple[int, int] | None) -> DataFrame:
    """Each shard's best ``count`` rows for each anchor. ``anchors`` has ``id``, ``label``, ``vector`` and
    ``positives``; without a ``window`` rows of the same label are sought, else negatives for each positive."""
    rows = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), "id", "label", "vector",
                          F.lit(None).cast(anchors.schema["positives"].dataType).alias("positives"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"), "id", "label", "vector", "positives")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, indexes = None, [], None

        def build() -> dict[int, MultiIndex]:
            """An index per length of vectors; of rows with one id and label, the first counts."""
            parts: dict[int, list] = {}
            for ids, labels, lists in held:
                sizes = lists.value_lengths().to_numpy()
                for size in np.unique(sizes).tolist():
                    own = np.flatnonzero(sizes == size)
                    flat = lists.take(pa.array(own)).flatten().to_numpy().reshape(len(own), size)
                    parts.setdefault(size, []).append((ids[own], labels[own], flat))
            out = {}
            for size, found in parts.items():
                ids, labels, flat = (np.concatenate(x) for x in zip(*found))
                _, first = np.unique(np.stack([ids, labels]), axis=1, return_index=True)
                out[size] = MultiIndex(ids[first], labels[first], flat[first])
            return out

        for batch in batches:
            shard_of, kind = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            edges = np.flatnonzero((np.diff(shard_of) != 0) | (np.diff(kind) != 0)) + 1
            out: list[tuple] = []
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if shard_of[a] != shard:
                    shard, held, indexes = shard_of[a], [], None
                ids, labels = part.column(2).to_numpy(), part.column(3).to_numpy()
                if kind[a] == 0:
                    held.append((ids, labels, part.column(4)))
                    continue
                if indexes is None:
                    indexes, held = build(), []
                for anchor, label, vector, positives in zip(ids.tolist(), labels.tolist(), part.column(4), part.column(5).to_pylist()):
                    query = vector.values.to_numpy()
                    if len(query) not in indexes:
                        continue
                    if window is None:
                        wanted, spans = [(None, None)], [(-math.inf, math.inf)]
                    else:
                        wanted = [(p["id"], p["score"]) for p in positives]
                        spans = [(-(-window[0] * s // 100), window[1] * s // 100) for _, s in wanted]
                    answers = indexes[len(query)].search(query, label, window is None, anchor, spans, count)
                    out += [(anchor, *p, i, s) for p, rows in zip(wanted, answers) for i, s in rows]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], pa.int64()) for c in range(5)],
                                             ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return (rows.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "kind", "id", "label", "vector")
            .mapInArrow(answer, _FOUND))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label: str = "label", vector: str = "embedding",
                        positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each row where ``is_anchor`` holds and each of its first ``positives`` rows of the same label,
    the first ``negatives`` rows of another label whose score lies in ``window``.

    Scores are inner products of whole numbers (see ``whole_vectors``, which also
    says which rows take no part). Higher scores come first, ties by smaller id.
    Vectors meet only vectors of their own length. Of rows with equal id and label
    the least vector counts; of anchors with one id, that with the least label.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    spark = vectors.sparkSession
    table = stored(whole_vectors(vectors, id_column, label, vector), "vectors")
    ids = vectors.where(is_anchor).select(F.col(id_column).cast("long").alias("id")).distinct()
    anchors = stored(table.join(ids, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(table.count() / SHARD_ROWS))

    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("positives")
    near = _ask_shards(table, anchors.select("*", none), shards, positives, None)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = stored(anchors.join(chosen.withColumnRenamed("anchor_id", "id"), "id"), "positives")

    hard = _ask_shards(table, asking, shards, negatives, window)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
