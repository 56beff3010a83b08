"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Few texts are ever confirmed to be harmless, so the classifier is trained on
positives and unlabelled text with a non-negative risk estimator. With a share
``p`` of toxic texts in the corpus, the loss on harmless texts is what the
unlabelled sample shows minus ``p`` times what the positives would show. Where
that difference turns negative the model has begun to fit the sample's noise,
and the step is reversed.

Texts are described by which words and word beginnings they hold. The sample is
bounded by ``POSITIVES`` and ``UNLABELLED`` texts, picked by a hash of their id,
and fits on the driver; the model is a few thousand weights. Scoring reads every
whole text once without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import FOLDED_VALUES, Block, blocks, range_hashes, words

POSITIVES = 2000
"""Most confirmed toxic texts used for training."""
UNLABELLED = 6000
"""Most unlabelled texts used for training."""
FEATURES = 1024
"""Most features kept."""
ENRICHMENT = 4
"""A feature is kept if its share among positives is at least this many times
its share of unlabelled texts, even if chance favoured it by ``SIGMAS`` standard errors."""
SIGMAS = 2
BEGINNINGS = (4, 5, 6)
"""Lengths in bytes of the word beginnings that count as features."""
STEPS = 400
THRESHOLD = 0.3


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """For every word and word beginning of a block: the text it is in and its hash."""
    found = words(block)
    sizes = found.ends - found.starts
    starts, ends, owners = [found.starts], [found.ends], [found.owner]
    for n in BEGINNINGS:
        longer = sizes > n
        starts.append(found.starts[longer])
        ends.append(found.starts[longer] + n)
        owners.append(found.owner[longer])
    return np.concatenate(owners), range_hashes(FOLDED_VALUES[block.data], np.concatenate(starts), np.concatenate(ends))


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights. Without features every score is 0."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        if not len(self.features):
            return np.zeros(len(block))
        owner, feature = text_features(block)
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        known = self.features[at] == feature
        pairs = np.unique(owner[known] * len(self.features) + at[known])  # a feature counts once per text
        total = np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], len(block))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50)))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Train on texts given as arrays of distinct feature hashes."""
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)

    def shares(sample: list[np.ndarray], features: np.ndarray) -> np.ndarray:
        values, counts = np.unique(np.concatenate(sample), return_counts=True)
        out = np.zeros(len(features))
        out[np.searchsorted(features, values)] = counts / len(sample)
        return out

    features = np.unique(np.concatenate(positive + unlabelled))
    p, u = shares(positive, features), shares(unlabelled, features)
    margin = p - SIGMAS * np.sqrt(p / len(positive)) - ENRICHMENT * (u + 1 / len(unlabelled))
    telling = np.argsort(-margin, kind="stable")[:FEATURES]
    features = features[np.sort(telling[margin[telling] > 0])]

    def matrix(sample: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.isin(features, x, assume_unique=True) for x in sample]).astype(np.float32)

    xp, xu = matrix(positive), matrix(unlabelled)
    w, b = np.zeros(len(features), np.float32), np.float32(np.log(prior / (1 - prior)))
    step = np.zeros((2, len(features) + 1))
    for i in range(1, STEPS + 1):
        zp, zu = xp @ w + b, xu @ w + b
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        harmless = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        # Gradients with respect to the scores of both samples.
        gp, gu = -prior * sp / len(sp), su / len(su)
        if harmless < 0:
            gp, gu = -gp, -gu
        else:
            gp = gp + prior * (sp - 1) / len(sp)
        gradient = np.append(gp @ xp + gu @ xu + 1e-5 * w, gp.sum() + gu.sum())
        step[0] = 0.9 * step[0] + 0.1 * gradient
        step[1] = 0.99 * step[1] + 0.01 * gradient**2
        move = 0.05 * (step[0] / (1 - 0.9**i)) / (np.sqrt(step[1] / (1 - 0.99**i)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), np.float32(b - move[-1])
    return ToxicityModel(features, w.astype(np.float64), float(b))


def _sample(docs: DataFrame, ids: DataFrame, size: int, text: str) -> list[np.ndarray]:
    """The distinct features of at most ``size`` texts among ``ids``."""
    picked = ids.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                owner, feature = text_features(block)
                order = np.argsort(owner, kind="stable")
                parts = np.split(feature[order], np.searchsorted(owner[order], np.arange(1, len(block))))
                yield pa.RecordBatch.from_arrays([pa.array([np.unique(x).tobytes() for x in parts], pa.binary())], ["features"])

    # The bound on the sample's size bounds the broadcast.
    rows = docs.join(F.broadcast(picked), "id", "left_semi").select(text).mapInArrow(describe, "features binary").collect()
    return [np.frombuffer(bytes(r.features), np.uint64) for r in rows]


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from ``labels`` (id and ``toxic``), of which only rows with a 1 count
    as known; all other texts are unlabelled. The share of toxic texts is that
    among labelled rows. Labels without a text and null labels are ignored."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy(F.col(id_column).alias("id")).agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    texts = docs.select(F.col(id_column).alias("id"), text)
    positive = _sample(texts, known.where("toxic = 1"), POSITIVES, text)
    return fit(positive, _sample(texts, texts, UNLABELLED, text), min(max(prior or 0.0, 1e-3), 0.9))


def score_texts(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id and ``score`` from 0 to 1. Null texts are empty; other columns are ignored."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(model.score(block))], [id_column, "score"])

    return docs.select(id_column, text).mapInArrow(score, f"`{id_column}` {id_type}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(place)):
                yield batch.slice(block.first, len(block)).filter(pa.array(model.score(block) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of all ids whose labels are never learnt from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
