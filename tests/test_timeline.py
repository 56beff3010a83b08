"""Periods and as-of joins against DuckDB SQL and a plain search."""

import datetime as dt
import random

import pytest

from marquee.operators.timeline import as_of_join, value_periods
from marquee.streaming import history
from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(history.rating_history_job, history.RATING_HISTORY_SQL),
                                     (history.rating_change_30_days_job, history.RATING_CHANGE_30_DAYS_SQL)], ids=["history", "change"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.fixture(scope="module")
def moments():
    """One key holds most rows, over many days; values repeat, return, and may be null or NaN."""
    r, start = random.Random(4), dt.datetime(2025, 1, 1)
    rows = {(r.choice("aaaaab"), start + dt.timedelta(hours=r.randrange(900))) for _ in range(500)}
    return [(k, t, r.choice([1.0, 2.0, None, float("nan")]), "x") for k, t in sorted(rows)]


def test_periods_join_without_gaps(spark, moments):
    got = value_periods(spark.createDataFrame(moments, "k string, t timestamp, v double, extra string").repartition(6), "k", "t", ["v"])
    want = []
    for key in "ab":
        own = [(t, str(v)) for k, t, v, _ in moments if k == key]
        starts = [i for i, (_, v) in enumerate(own) if i == 0 or own[i - 1][1] != v] + [len(own)]
        want += [(key, own[a][0], own[b][0] if b < len(own) else None, own[a][1], b - a) for a, b in zip(starts, starts[1:])]
    assert sorted((k, f, t, str(v), n) for k, f, t, v, n in map(tuple, got.collect())) == sorted(want, key=lambda w: w[:2])


def test_latest_row_at_or_before(spark, moments):
    """Two right rows of one time are told apart by their number; null keys and times find nothing."""
    r = random.Random(5)
    right = [(k, t, n) for k, t, *_ in moments[::3] for n in range(r.randint(1, 2))] + [(None, moments[0][1], 1)]
    left = [(i, r.choice("abc"), r.choice(moments)[1] + dt.timedelta(hours=r.randint(-30, 5))) for i in range(300)] + [(300, None, moments[9][1]), (301, "a", None)]
    got = as_of_join(spark.createDataFrame(left, "i int, k string, t timestamp"), spark.createDataFrame(right, "k string, t timestamp, n int"), "k", "t", ["t", "n"])
    want = {i: max(((s, n) for key, s, n in right if key == k and t is not None and s <= t), default=None) if k else None for i, k, t in left}
    assert {row.i: row.found and (row.found.t, row.found.n) for row in got.collect()} == want
