"""The quality model on texts made up for the test, and its pair term against a plain sum."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.quality_model import BUCKETS, RANK, THRESHOLD, QualityModel, describe, score_quality, train_quality
from marquee.llm.texts import blocks

SCHEMA = "doc_id bigint, text string, depth int, quality string, score double"


@pytest.fixture(scope="module")
def rows():
    """A text is good if exactly one of two marks is in it, which no sum of single weights can tell."""
    r = random.Random(8)
    words = ["".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    out = []
    for i in range(3000):
        first, second = r.random() < 0.5, r.random() < 0.5
        text = [r.choice(words) for _ in range(12)] + ["lorem"] * first * 3 + ["ipsum"] * second * 3
        r.shuffle(text)
        out.append((i, " ".join(text), i % 7, int(first != second)))
    return out


def test_pairs_are_learnt_and_hold_on_unseen_texts(spark, rows):
    docs = spark.createDataFrame([(i, text, depth, None, None) for i, text, depth, _ in rows], SCHEMA).repartition(4)
    labels = spark.createDataFrame([(i, label) for i, _, _, label in rows if i % 4] + [(1, None), (9999, 1), (None, 1)], "doc_id bigint, quality int")
    model = train_quality(docs, labels, metadata=("depth",))
    scores = dict(map(tuple, score_quality(docs, model, metadata=("depth",)).collect()))
    right = [(scores[i] >= 0.5) == bool(label) for i, _, _, label in rows if i % 4 == 0]
    assert len(scores) == len(rows) and sum(right) / len(right) > 0.95
    assert scores == dict(map(tuple, score_quality(docs.repartition(9), train_quality(docs.repartition(3), labels, metadata=("depth",)), metadata=("depth",)).collect()))


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " \n\n", "字" * 5000, "same\nsame\n\nsame", "#" * 300_000, "word " * 100_000]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] * 2, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id bigint, quality int")
    for model in (train_quality(docs, labels, metadata=("depth",)), train_quality(docs, labels.limit(0), metadata=("depth",))):
        scores = [r.score for r in score_quality(docs, model, metadata=("depth",)).collect()]
        assert len(scores) == 2 * len(texts) and all(0 <= s <= 1 for s in scores)
    assert model is None and 0 < THRESHOLD < 1
    assert score_quality(docs.limit(0), model).collect() == []


def test_pair_term_equals_the_sum_over_all_pairs():
    r = np.random.default_rng(1)
    (block,) = blocks(pa.array(["some words, and some more", "Ünder 12 # lines\nlines", ""]))
    found = describe(block)
    size = BUCKETS + found.statistics.shape[1]
    model = QualityModel(0.3, r.normal(size=size) / 10, r.normal(size=(size, RANK)) / 10, np.zeros(size - BUCKETS), np.ones(size - BUCKETS))
    x = np.zeros((3, size))
    x[found.owner, found.bucket] = found.value
    x[:, BUCKETS:] = model.dense(found.statistics)
    for i, score in enumerate(model.score(found, np.zeros((3, 0)))):
        used = np.flatnonzero(x[i])
        pairs = sum(x[i, a] * x[i, b] * (model.vectors[a] @ model.vectors[b]) for a, b in itertools.combinations(used, 2))
        assert np.isclose(score, 1 / (1 + np.exp(-(0.3 + x[i] @ model.weights + pairs))))
