"""Operators checked against brute-force versions on small frames built here,
including null keys, repeated keys and repeated rows."""

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import upsert as upserts
from marquee.operators.graph import connected_components
from marquee.operators.joins import collision_renames, join_broadcast_small, left_join_split_hot
from marquee.operators.stats import box_outliers, box_summary, histogram, kernel_density
from marquee.operators.upsert import create_keyed, latest_per_key, read_keyed, upsert


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_collision_renames_ignore_case_and_repeat_prefix():
    plan = collision_renames([
        ("a", ["k", "Name", "x"], ""),
        ("b", ["k", "name", "b_name", "y"], "b_"),
    ], exempt={"k"})
    finals = {(s, o): f for s, o, f in plan}
    assert finals[("b", "k")] == "k"
    # "name" clashes with "Name"; "b_name" is the source's own column, so the
    # prefix repeats.
    assert finals[("b", "name")] == "b_b_name"
    assert finals[("b", "b_name")] == "b_name"
    names = [f.lower() for s, o, f in plan if not (s == "b" and o == "k")]
    assert len(names) == len(set(names))


@pytest.fixture(scope="module")
def join_sides(spark):
    left = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5), ("a", 2)], "k string, l int")
    right = spark.createDataFrame(
        [("a", 10), ("a", 11), ("a", 12), ("b", 20), (None, 30), ("d", 40), ("a", 10)], "k string, r int")
    return left, right


@pytest.mark.parametrize("hot_rows", [1, 2, 100])
def test_split_hot_join_equals_left_join(spark, join_sides, hot_rows):
    left, right = join_sides
    want = _rows(left.join(right, "k", "left").select("k", "l", "r"))
    got = _rows(left_join_split_hot(left, right, "k", hot_rows=hot_rows))
    assert got == want


def test_split_hot_join_with_broadcast_check(spark, join_sides):
    left, right = join_sides
    want = _rows(left.join(right, "k", "left").select("k", "l", "r"))
    assert _rows(left_join_split_hot(left, right, "k", hot_rows=1, broadcast_rows=100)) == want
    assert _rows(left_join_split_hot(left, right, "k", hot_rows=1, broadcast_rows=2)) == want


def test_broadcast_small_equals_join(spark, join_sides):
    left, right = join_sides
    want = _rows(left.join(right, "k", "left"))
    assert _rows(join_broadcast_small(left, right, "k", max_rows=100)) == want
    assert _rows(join_broadcast_small(left, right, "k", max_rows=3)) == want


@pytest.mark.parametrize("values,bins", [
    ([1.0, 1.9, 2.8, 4.6, 8.2, 10.0, 5.5, 5.5, 7.1, 3.3], 30),
    ([2.0, 2.0, 2.0], 10),
    ([0.1 * i for i in range(97)], 7),
])
def test_histogram_matches_numpy(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got = histogram(df, "v", bins).orderBy("bin").collect()
    counts, edges = np.histogram(np.array(values), bins=bins)
    assert [r["n"] for r in got] == counts.tolist()
    for r, lo, hi in zip(got, edges[:-1], edges[1:]):
        assert math.isclose(r["bin_lo"], lo, abs_tol=1e-9) and math.isclose(r["bin_hi"], hi, abs_tol=1e-9)


def test_histogram_of_nothing_is_empty(spark):
    assert histogram(spark.createDataFrame([(None,)], "v double"), "v", 5).count() == 0


def test_density_matches_direct_sum(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(1, 10), 1) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = kernel_density(df, "v", points=50, bins=30).orderBy("point").collect()
    x = np.array(values)
    n, sd = len(x), x.std(ddof=1)
    h = sd * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 50)
    dens = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    w = (x.max() - x.min()) / 30
    assert len(got) == 50
    for r, g, d in zip(got, grid, dens):
        assert math.isclose(r["x"], g, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["density"], d, rel_tol=1e-9)
        assert math.isclose(r["scaled"], d * n * w, rel_tol=1e-9)


def _box(values, whis=1.5):
    x = np.sort(np.array(values))
    q1, med, q3 = np.percentile(x, [25, 50, 75])
    lf, hf = q1 - whis * (q3 - q1), q3 + whis * (q3 - q1)
    lo = min(x[x >= lf].min(), q1)
    hi = max(x[x <= hf].max(), q3)
    out = x[(x < lf) | (x > hf)]
    return len(x), q1, med, q3, lo, hi, len(out), out


def test_box_summary_and_outliers_match_numpy(spark):
    rng = random.Random(3)
    data = {"g1": [rng.choice([5.0, 6.0, 6.5, 7.0, 7.2]) for _ in range(80)] + [0.5, 1.0, 9.9, 9.9],
            "g2": [3.0], "g3": [1.0, 2.0, 2.0, 100.0]}
    rows = [(g, v) for g, vs in data.items() for v in vs] + [("g1", None), (None, 4.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in box_summary(df, ["g"], "v").collect()}
    outs = box_outliers(df, ["g"], "v").collect()
    data[None] = [4.0, 5.0]
    for g, vs in data.items():
        n, q1, med, q3, lo, hi, n_out, out = _box(vs)
        r = got[g]
        assert r["n"] == n and r["n_outliers"] == n_out
        for a, b in zip((r["q1"], r["median"], r["q3"], r["whisker_lo"], r["whisker_hi"]), (q1, med, q3, lo, hi)):
            assert math.isclose(a, b, abs_tol=1e-9)
        mine = sorted(v for o in outs if o["g"] == g for v in [o["value"]] * o["n"])
        assert mine == sorted(out.tolist())


def _components_brute(edges, nodes):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in groups.values() for n in ms}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(60))
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(5, 5), (7, 8), (8, 7), (7, 8)]
    # A long chain, so labels need many rounds to travel.
    edges += [(100 + i, 101 + i) for i in range(12)]
    nodes += list(range(100, 113)) + [200]
    e = spark.createDataFrame(edges, "src long, dst long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r["node"]: r["component"] for r in connected_components(e, n).collect()}
    assert got == _components_brute(edges, nodes)


def test_connected_components_long_chains_and_a_hub(spark):
    # A chain whose smallest node is at the far end, one numbered out of
    # order, and a hub joined to many leaves and to the first chain's tail.
    edges = [(500 - i, 499 - i) for i in range(40)]
    order = random.Random(3).sample(range(1000, 1030), 30)
    edges += list(zip(order, order[1:]))
    edges += [(2000, 2001 + i) for i in range(50)] + [(2000, 500)]
    nodes = sorted({x for ab in edges for x in ab} | {3000})
    e = spark.createDataFrame(edges, "src long, dst long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r["node"]: r["component"] for r in connected_components(e, n).collect()}
    want = _components_brute(edges, nodes)
    assert got == want
    assert got[2050] == 460 and got[3000] == 3000 and got[order[0]] == 1000


def test_latest_per_key_picks_greatest_order(spark):
    rows = [("a", 1.0, 1, 5), ("a", 2.0, 2, 1), ("a", 3.0, 2, 3), ("b", 4.0, None, 1), ("b", 5.0, 1, 0),
            ("a", 3.0, 2, 3)]
    df = spark.createDataFrame(rows, "k string, v double, t int, u int")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["v"], ["t", "u"]).collect()}
    assert got == {"a": 3.0, "b": 5.0}


def test_upsert_replaces_and_inserts_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    base = spark.createDataFrame([(f"k{i}", float(i)) for i in range(40)], "k string, v double")
    create_keyed(base, path, ["k"], buckets=4)
    changes = spark.createDataFrame([("k3", 30.0), ("k7", 70.0), ("new", 1.5)], "k string, v double")
    upsert(spark, path, changes, ["k"], buckets=4)
    once = _rows(read_keyed(spark, path).select("k", "v"))
    upsert(spark, path, changes, ["k"], buckets=4)
    assert _rows(read_keyed(spark, path).select("k", "v")) == once
    want = {f"k{i}": float(i) for i in range(40)}
    want.update({"k3": 30.0, "k7": 70.0, "new": 1.5})
    assert dict(once) == want


def _bucket_files(path, buckets):
    folder = os.path.join(path, f"buckets={buckets}")
    return {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_large_keyed_tables_get_more_buckets(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    base = spark.range(3000).selectExpr("id as k", "cast(id as double) as v")
    create_keyed(base, path, ["k"], buckets=2)
    assert upserts.bucket_number(spark, path) == 2
    monkeypatch.setattr(upserts, "BUCKET_BYTES", 4000)
    changes = spark.createDataFrame([(5, -5.0), (3000, -1.0)], "k bigint, v double")
    upsert(spark, path, changes, ["k"])
    grown = upserts.bucket_number(spark, path)
    assert grown > 8
    want = {i: float(i) for i in range(3000)} | {5: -5.0, 3000: -1.0}
    assert dict(_rows(read_keyed(spark, path).select("k", "v"))) == want

    monkeypatch.undo()
    before = _bucket_files(path, grown)
    upsert(spark, path, spark.createDataFrame([(6, -6.0)], "k bigint, v double"), ["k"])
    assert len(before - _bucket_files(path, grown)) == 1  # one key, one bucket
    assert dict(_rows(read_keyed(spark, path).select("k", "v"))) == want | {6: -6.0}


def test_an_unfinished_copy_of_a_keyed_table_is_not_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    base = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k bigint, v double")
    create_keyed(base, path, ["k"], buckets=2)
    base.limit(1).withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{path}/buckets=64")
    assert read_keyed(spark, path).count() == 2
    with pytest.raises(ValueError):
        create_keyed(base, path, ["k"])


@pytest.mark.parametrize("n", [1, 7, 40, 1000])
def test_first_values_across_files_match_brute_force(spark, n):
    from marquee.operators.profiling import first_non_null
    from marquee.sources.files import ORDER_FILE, ORDER_ROW, scan_parquet_ordered
    from marquee.sources.ingest import numeric_share

    rng = random.Random(n)
    rows = [(i, rng.choice([None, None, "1.5", "x", str(i), "-3"]), rng.choice([None, "7", "a"])) for i in range(300)]
    path = os.path.join(tempfile.mkdtemp(prefix="files-"), "t")
    spark.createDataFrame(rows, "i int, v string, w string").repartition(5, "i").write.parquet(path)
    df = scan_parquet_ordered(spark, path)
    ordered = sorted(tuple(r) for r in df.select(ORDER_FILE, ORDER_ROW, "v", "w").collect())
    want_v = [v for _, _, v, _ in ordered if v is not None][:n]
    got = [r["value"] for r in first_non_null(df, "v", n).orderBy("position").collect()]
    assert got == want_v
    share = {r["column_name"]: r for r in numeric_share(df, ["v", "w"], n).collect()}
    want_w = [w for _, _, _, w in ordered if w is not None][:n]
    plain = __import__("re").compile(r"^-?[0-9]+(\.[0-9]+)?$")
    assert share["v"]["n_sampled"] == len(want_v)
    assert share["v"]["n_numeric"] == sum(1 for v in want_v if plain.match(v))
    assert share["w"]["n_sampled"] == len(want_w)
    assert share["w"]["n_numeric"] == sum(1 for w in want_w if plain.match(w))


def test_title_group_sizes_match_union_find(spark):
    from marquee.plans.groups import group_sizes, title_groups

    # Made-up titles: padding and case variants, a null title, a repeated id,
    # a metadata row linked only by its title id reference, and one hot title.
    catalog = spark.createDataFrame(
        [("s1", "Alpha"), ("s2", " alpha "), ("s3", "Beta"), ("s4", None), ("s1", "Alpha"), ("s5", "Lonely")]
        + [(f"h{i}", "Episode 1") for i in range(30)],
        "show_id string, title string")
    metadata = spark.createDataFrame(
        [(1, "ALPHA", None), (2, "Gamma", "tt9"), (3, None, "tt3"), (4, "Delta", None)],
        "id long, title string, tconst_ref string")
    basics = spark.createDataFrame(
        [("tt1", "Beta"), ("tt3", "Gamma"), ("tt9", "Zeta"), ("tt5", "episode 1"), ("tt6", "Episode 1 ")],
        "tconst string, primaryTitle string")
    got = {r["group_id"]: tuple(r)[1:] for r in group_sizes(title_groups(catalog, metadata, basics)).collect()}

    def key(t):
        return None if t is None else t.strip(" ").lower()

    members = ([(f"c:{s}", key(t)) for s, t in catalog.collect()]
               + [(f"m:{i}", key(t)) for i, t, _ in metadata.collect()]
               + [(f"b:{c}", key(t)) for c, t in basics.collect()])
    nodes = sorted({m for m, _ in members})
    edges = [(m, f"k:{k}") for m, k in members if k is not None]
    edges += [(f"m:{i}", f"b:{r}") for i, _, r in metadata.collect() for c, _ in basics.collect() if r == c]
    comp = _components_brute(edges, nodes + sorted({d for _, d in edges}))
    groups = {}
    for m in nodes:
        groups.setdefault(comp[m], set()).add(m)
    want = {}
    for ms in groups.values():
        if len(ms) >= 2:
            want[min(ms)] = (len(ms), sum(m[0] == "c" for m in ms), sum(m[0] == "m" for m in ms),
                             sum(m[0] == "b" for m in ms))
    assert got == want
    assert got["b:tt5"] == (32, 30, 0, 2)


def test_only_different_titles_are_searched_as_a_graph(spark):
    """Rows of one title add no edge; a reference to another title and an id on two titles add one each."""
    from marquee.plans.groups import member_homes

    catalog = spark.createDataFrame([("s1", "Alpha"), ("s2", "Beta"), ("s2", "Delta")], "show_id string, title string")
    metadata = spark.createDataFrame([("1", "alpha", "tt1"), ("2", "Gamma", "tt1")], "id string, title string, tconst_ref string")
    basics = spark.createDataFrame([(f"tt{i}", "Alpha ") for i in range(1, 50)], "tconst string, primaryTitle string")
    _, edges = member_homes(catalog, metadata, basics)
    assert sorted(map(tuple, edges.collect())) == [("k:delta", "k:beta"), ("k:gamma", "k:alpha")]


def test_group_sizes_follow_links_over_several_titles(spark):
    """A chain of made-up titles, each film naming the next title's id, is one group."""
    from marquee.plans.groups import group_sizes, title_groups

    catalog = spark.createDataFrame([("s1", "Title 0")], "show_id string, title string")
    metadata = spark.createDataFrame([(str(i), f"title {i}", f"tt{i + 1}") for i in range(12)], "id string, title string, tconst_ref string")
    basics = spark.createDataFrame([(f"tt{i}", f"Title {i}") for i in range(13)], "tconst string, primaryTitle string")
    assert [tuple(r) for r in group_sizes(title_groups(catalog, metadata, basics)).collect()] == [("b:tt0", 26, 1, 12, 13)]
