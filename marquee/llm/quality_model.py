"""Text quality scores by a factorisation machine.

A text is described by its hashed words, by statistics of its structure (length,
kinds of characters, repeated lines and words) and by numeric metadata columns.
Besides a weight, each feature has a short vector, and two features that occur
together add the inner product of theirs. So the model learns pairs, such as a
symbol share that is bad in prose and normal in code, with few parameters. All
pairs together cost no more than the features themselves: their sum is half of
(square of the sum - sum of the squares), per component of the vectors.

Labels are learnt from about ``TRAIN_TEXTS`` texts, picked by a hash of their id;
the model has some ten thousand numbers. Scoring reads every whole text once,
without a shuffle. Null texts are empty; missing metadata counts as average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import BYTE_VALUES, Block, blocks, range_hashes, word_hashes, words

TRAIN_TEXTS = 8000
"""About how many labelled texts are learnt from; fewer if there are fewer."""
BUCKETS = 2048
"""Places that words are hashed to."""
RANK = 6
"""Length of the vectors behind pairwise interactions."""
EPOCHS, BATCH, RATE, DECAY = 12, 128, 0.02, 1e-4
THRESHOLD = 0.3
_SHARES = 1 << 20

# Kinds of bytes whose share of a text is a feature; 0 is every other byte.
_KIND = np.zeros(256, dtype=np.int64)
for _kind, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-", b"#*$%&|<>{}[]~^_=+\\/@`", b" \t\n\v\f\r"), 1):
    _KIND[list(_members)] = _kind
_KIND[0x80:] = 6
_KINDS = 7
STATISTICS = _KINDS + 6


@dataclass
class Features:
    """Texts as sparse word values (``owner``, ``bucket``, ``value``) and a row of statistics each."""

    owner: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    statistics: np.ndarray


def _distinct(owner: np.ndarray, what: np.ndarray, texts: int) -> np.ndarray:
    """How many different values each text has."""
    order = np.lexsort((what, owner))
    owner, what = owner[order], what[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (what[1:] != what[:-1])
    return np.bincount(owner[new], minlength=texts)


def describe(block: Block) -> Features:
    """The features of a block's texts, without metadata."""
    texts, sizes = len(block), np.diff(block.offsets)
    found = words(block)
    hashes, owner, n_words = word_hashes(block, found, fold_case=True), found.owner, np.diff(found.first)
    pairs, counts = np.unique(owner * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    text = pairs // BUCKETS
    value = np.sqrt(counts)
    value /= np.sqrt(np.bincount(text, value**2, texts))[text]

    text_of = np.repeat(np.arange(texts), sizes)
    kinds = np.bincount(text_of * _KINDS + _KIND[block.data], minlength=texts * _KINDS).reshape(texts, _KINDS)
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(block.offsets[:-1][sizes > 0], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    lines = np.bincount(text_of[starts], minlength=texts)
    own_lines = _distinct(text_of[starts], range_hashes(BYTE_VALUES[block.data], starts, ends), texts)
    statistics = np.column_stack([
        kinds / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p(n_words), np.log1p(lines),
        np.bincount(owner, found.ends - found.starts, texts) / np.maximum(n_words, 1),
        own_lines / np.maximum(lines, 1), _distinct(owner, hashes, texts) / np.maximum(n_words, 1)])
    return Features(text, pairs % BUCKETS, value, statistics)


@dataclass
class QualityModel:
    """Weights and vectors: those of word buckets first, then statistics, then metadata."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def dense(self, statistics: np.ndarray) -> np.ndarray:
        """Statistics and metadata on a common scale; missing ones are average."""
        return np.clip(np.nan_to_num((statistics - self.mean) / self.spread, posinf=0, neginf=0), -5, 5)

    def score(self, found: Features, metadata: np.ndarray) -> np.ndarray:
        texts, dense = len(found.statistics), self.dense(np.column_stack([found.statistics, metadata]))
        squares = (self.vectors**2).sum(1)

        def sums(numbers: np.ndarray, by: np.ndarray) -> np.ndarray:
            return (numbers * by).sum(1)  # a matrix product rounds a row differently among other rows

        total = self.bias + np.bincount(found.owner, self.weights[found.bucket] * found.value, texts) + sums(dense, self.weights[BUCKETS:])
        total -= (np.bincount(found.owner, squares[found.bucket] * found.value**2, texts) + sums(dense**2, squares[BUCKETS:])) / 2
        for vector in self.vectors.T:
            total += (np.bincount(found.owner, vector[found.bucket] * found.value, texts) + sums(dense, vector[BUCKETS:]))**2 / 2
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit(samples: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray) -> QualityModel:
    """Learn from texts as (buckets, values, statistics with metadata) and labels 0 or 1."""
    statistics = np.stack([s[2] for s in samples])
    given = np.isfinite(statistics)
    count = np.maximum(given.sum(0), 1)
    mean = np.where(given, statistics, 0).sum(0) / count
    spread = np.sqrt((np.where(given, statistics - mean, 0)**2).sum(0) / count)
    random = np.random.default_rng(0)
    size = BUCKETS + statistics.shape[1]
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = QualityModel(float(np.log(share / (1 - share))), np.zeros(size), random.normal(0, 0.01, (size, RANK)), mean, np.where(spread > 1e-9, spread, 1))
    dense = model.dense(statistics)
    state = [np.zeros((size + 1, RANK + 1)) for _ in range(2)]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(samples))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            x = np.zeros((len(rows), size))
            for k, i in enumerate(rows):
                x[k, samples[i][0]] = samples[i][1]
            x[:, BUCKETS:] = dense[rows]
            sums = x @ model.vectors
            total = model.bias + x @ model.weights + ((sums**2).sum(1) - x**2 @ (model.vectors**2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels[rows]) / len(rows)
            gradient = np.zeros_like(state[0])
            gradient[:size, 0] = error @ x + DECAY * model.weights
            gradient[:size, 1:] = x.T @ (error[:, None] * sums) - (error @ x**2)[:, None] * model.vectors + DECAY * model.vectors
            gradient[size, 0] = error.sum()
            step += 1
            state[0] += 0.1 * (gradient - state[0])
            state[1] += 0.01 * (gradient**2 - state[1])
            move = RATE * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
            model.weights -= move[:size, 0]
            model.vectors -= move[:size, 1:]
            model.bias -= float(move[size, 0])
    return model


def _numbers(columns: list[pa.Array], texts: int) -> np.ndarray:
    """Metadata columns on a logarithmic scale; nulls are NaN."""
    if not columns:
        return np.zeros((texts, 0))
    values = np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns])
    return np.sign(values) * np.log1p(np.abs(values))


def _texts(docs: DataFrame, id_column: str, text: str, metadata: tuple[str, ...]) -> DataFrame:
    return docs.select(F.col(id_column), F.col(text), *[F.col(c).cast("double").alias(f"_m{i}") for i, c in enumerate(metadata)])


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                  metadata: tuple[str, ...] = ()) -> QualityModel | None:
    """Learn from ``labels`` (id and ``quality``, 0 or 1). Null labels and labels without a text are
    ignored; of several labels of one id the highest counts. None if nothing is labelled."""
    known = labels.where(F.col("quality").isNotNull() & F.col(id_column).isNotNull()).groupBy(id_column).agg(F.max("quality").alias("quality"))
    share = int(_SHARES * TRAIN_TEXTS / max(known.count(), TRAIN_TEXTS))
    picked = known.where(F.pmod(F.xxhash64(id_column), F.lit(_SHARES)) < share)
    rows = _texts(docs, id_column, text, metadata).join(F.broadcast(picked), id_column)  # TRAIN_TEXTS bounds the broadcast

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch.columns[2:-1], len(batch))
            for block in blocks(batch.column(1)):
                found, at = describe(block), slice(block.first, block.first + len(block))
                cut = np.searchsorted(found.owner, np.arange(1, len(block)))
                packed = [[x.tobytes() for x in part] for part in (
                    np.split(found.bucket.astype(np.int16), cut), np.split(found.value.astype(np.float32), cut),
                    np.column_stack([found.statistics, numbers[at]]))]
                yield pa.RecordBatch.from_arrays([*[pa.array(p, pa.binary()) for p in packed], batch.columns[-1].slice(block.first, len(block)).cast(pa.int32())],
                                                 ["buckets", "word_values", "statistics", "quality"])

    found = rows.mapInArrow(features, "buckets binary, word_values binary, statistics binary, quality int").collect()
    if not found:
        return None
    found.sort(key=lambda r: tuple(map(bytes, r[:3])))  # the order of tasks doesn't change the model
    return fit([(np.frombuffer(bytes(r[0]), np.int16), np.frombuffer(bytes(r[1]), np.float32), np.frombuffer(bytes(r[2]), np.float64)) for r in found],
               np.array([float(r[3] > 0) for r in found]))


def score_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id", text: str = "text",
                  metadata: tuple[str, ...] = ()) -> DataFrame:
    """Per row its id and ``score`` from 0 to 1, higher for better texts; 0.5 without a model.
    ``metadata`` names the columns that the model was trained with; others are ignored."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch.columns[2:], len(batch))
            for block in blocks(batch.column(1)):
                at = slice(block.first, block.first + len(block))
                scores = np.full(len(block), 0.5) if model is None else model.score(describe(block), numbers[at])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(scores)], [id_column, "score"])

    return _texts(docs, id_column, text, metadata).mapInArrow(score, f"`{id_column}` {id_type}, score double")


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of all ids whose labels are never learnt from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality(docs, labels.where(~held_out()), metadata=("n_chars",))
    return score_quality(docs, model, metadata=("n_chars",)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
