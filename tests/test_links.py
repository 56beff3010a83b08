"""Links from films to titles, measured on the ids that the metadata does give."""

import os

import pytest

from marquee.plans.links import learn_links, metadata_title_links, metadata_title_links_job
from marquee.plans.sources import processed
from marquee.session import fresh_folder


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_links_are_right_and_know_how_often(spark, data_dir, which):
    folder, path = os.path.join(data_dir, which), f"{fresh_folder(spark, 'weights')}/table"
    got = {r.id: r for r in metadata_title_links_job(spark, folder, path).collect()}
    titles = {r.tconst for r in processed(spark, folder, "basics").select("tconst").collect()}
    refs = {}
    for r in processed(spark, folder, "metadata").select("id", "tconst_ref").collect():
        refs.setdefault(r.id, set()).add(r.tconst_ref)
    assert got.keys() == refs.keys() - {None}
    known = {i: next(iter(r)) for i, r in refs.items() if i is not None and len(r) == 1 and next(iter(r)) in titles}
    right = [got[i].tconst == ref for i, ref in known.items()]
    assert len(known) > 50 and sum(right) / len(right) >= 0.9
    linked = [(got[i].probability, got[i].tconst == ref) for i, ref in known.items() if got[i].tconst]
    assert abs(sum(p for p, _ in linked) - sum(ok for _, ok in linked)) / len(linked) <= 0.1
    weights = {(r.field, r.level): r.weight for r in spark.read.parquet(path).collect()}
    assert weights["year", "same"] > 0 > weights.get(("year", "different"), -1)


def test_nothing_to_link(spark, odd):
    metadata, basics = processed(spark, odd, "metadata"), processed(spark, odd, "basics")
    path = f"{fresh_folder(spark, 'weights')}/table"
    assert metadata_title_links(metadata.limit(0), basics, path).collect() == []
    assert all(r.tconst is None for r in metadata_title_links(metadata, basics.limit(0), path).collect())


def test_pairs_are_found_once(spark):
    """Finding the pairs is the costly part; what is learnt from them must not find them again."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, f"tt{i}-{j}", ["same", "same", "same", "same", "shared", "movie"] if j == 0 else ["same", "missing", "close", "different", "different", "short"])
            for i in range(20) for j in range(2)]
    pairs = spark.createDataFrame(rows, "id bigint, tconst string, levels array<string>")
    learn_links(pairs.mapInArrow(counted, pairs.schema), 20)[0].collect()
    assert read.value == len(rows)
