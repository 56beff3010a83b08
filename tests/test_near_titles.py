"""Edit-distance joins against comparing every pair."""

import random

import pytest

from marquee.operators.edit_distance import edit_distance_join
from marquee.plans import near_titles


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def words():
    """Short, long, empty and accented texts, many of which begin alike."""
    r = random.Random(6)
    bases = ["", "a", "é", "the lake", "the late show", "𝔊roß ☕ haus", "x" * 90]
    out = set(bases)
    while len(out) < 500:
        text = list(r.choice(bases) or "ab")
        for _ in range(r.randint(1, 5)):
            at = r.randrange(len(text) + 1)
            text[at:at + r.randint(0, 1)] = r.choice(["", "a", " ", "é", "☕"])
        out.add("".join(text))
    return sorted(out)


@pytest.mark.parametrize("distance,hot_pairs", [(0, 10**9), (1, 10**9), (2, 10**9), (2, 5), (3, 50)])
def test_every_near_pair_is_found(spark, words, distance, hot_pairs):
    left, right = words[::2], words[1::3] + words[::4]
    got = edit_distance_join(spark.createDataFrame([(w,) for w in [*left, None]], "a string"),
                             spark.createDataFrame([(w,) for w in [*right, None]], "b string"), "a", "b", distance, hot_pairs)
    want = {(a, b, d) for a in left for b in right if abs(len(a) - len(b)) <= distance and (d := edits(a, b)) <= distance}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suggestions(spark, request, which):
    """DuckDB counts bytes, so keys with accents are compared in Python."""
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in near_titles.catalog_near_title_matches_job(spark, folder).collect()}
    held = {r.candidate: r.n for r in near_titles.keyed(near_titles.processed(spark, folder, "basics"), "basics").groupBy("title_clean").count()
            .toDF("candidate", "n").collect() if r.candidate is not None}
    asked = {r[0] for r in near_titles.keyed(near_titles.processed(spark, folder, "catalog"), "catalog").select("title_clean").distinct().collect()}
    want = set()
    for title in asked - held.keys() - {None}:
        near = [(d, k) for k in held if abs(len(k) - len(title)) <= 2 and len(set(k) ^ set(title)) <= 4 and (d := edits(title, k)) <= 2]
        want |= {(title, k, d, held[k]) for d, k in near if d == min(near)[0]}
    assert got == want and want
