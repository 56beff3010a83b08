"""Hard negatives against plain Python over rows that the tests build."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.hard_negatives import MultiIndex, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, shard int"


def expected(rows, every):
    rows = {i: (label, [math.floor(256 * x) for x in map(float, vector)]) for i, vector, label in rows
            if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    out = set()
    for anchor, (label, vector) in rows.items():
        if anchor % every:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, v)), i, own) for i, (own, v) in rows.items() if i != anchor and len(v) == len(vector))
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive]
            out |= {(anchor, positive_id, k, i, -positive, -s) for k, (s, i, _) in enumerate(inside[:3], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with ties, one vector on a third of the rows, and rows that take no part."""
    r = np.random.default_rng(2)
    centres, common = r.normal(size=(6, 9)), r.normal(size=9).tolist()
    out = []
    for i in range(900):
        vector = common if i % 3 == 1 else (centres[i % 6] + r.normal(size=9) * r.choice([0.0, 0.1, 0.6])).tolist()
        out.append((i, vector, int(r.integers(0, 4)) if i % 3 else 1))
    odd = [(900, None, 1), (901, common, None), (902, [None, *common[1:]], 1), (903, [math.nan, *common[1:]], 1),
           (904, [math.inf, *common[1:]], 1), (910, [0.5, 0.25], 1), (911, [0.5, 0.5], 1), (912, [0.25, 0.5], 2), (920, [], 1), (921, [], 2),
           (930, [0.0] * 9, 3), (940, [9000.0] * 9, 2), (941, [9000.0] * 8 + [8999.0], 2), (942, [7000.0] * 9, 1), (None, common, 1)]
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in out + odd]


def test_against_every_pair(spark, rows):
    rows = rows + [row for row in rows if row[0] in (0, 7, 910)]  # repeated rows count once
    random.Random(1).shuffle(rows)
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = list(map(tuple, got.collect()))
    assert len(found) == len(set(found)) and set(found) == expected(rows, 10)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


def test_cells_come_by_their_bound_and_hold_no_higher_score():
    r = np.random.default_rng(5)
    vectors = (r.normal(size=(4000, 8)) * 90).astype(np.int32)
    index, query = MultiIndex(np.arange(4000), np.zeros(4000, np.int64), vectors), vectors[17]
    cells = list(index.cells(query))
    assert sum(end - start for _, start, end in cells) == 4000 and index.k > 4
    assert all(a[0] >= b[0] for a, b in zip(cells, cells[1:]))
    assert all(index.scores(np.arange(start, end), query).max() <= bound for bound, start, end in cells)
