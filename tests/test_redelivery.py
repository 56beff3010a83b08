"""Redeliveries of a small table, with nulls, repeated runs and a stop half-way."""

from marquee.plans.redelivery import stored_basics, take_delivery
from marquee.session import fresh_folder

SCHEMA = "tconst string, primaryTitle string, startYear double"


def test_changes_history_and_repeats(spark):
    store = fresh_folder(spark, "store")
    first = spark.createDataFrame([("a", "One", 1.0), ("b", None, None), ("c", "Three", None), ("d", "Four", 4.0)], SCHEMA)
    second = spark.createDataFrame([("e", "Five", 5.0), ("c", "three", 3.0), ("b", None, None), ("a", "One ", 1.0)], SCHEMA)
    assert {tuple(r) for r in take_delivery(spark, first, store).collect()} == {(k, "added", None) for k in "abcd"}
    # A stop before the end leaves tables of the next number behind, which must not count.
    spark.range(3).write.parquet(f"{store}/versions/1")
    got = {r.tconst: (r.change, r.changed_columns) for r in take_delivery(spark, second, store).collect()}
    assert got == {"a": ("changed", ["primaryTitle"]), "c": ("changed", ["primaryTitle", "startYear"]), "d": ("withdrawn", None), "e": ("added", None)}
    assert sorted(map(str, stored_basics(spark, store).collect())) == sorted(map(str, second.collect()))
    assert take_delivery(spark, second, store).collect() == []
    history = spark.read.parquet(f"{store}/history").where("delivery = 1")
    assert {tuple(r)[:4] for r in history.collect()} == {("changed", "a", "One", 1.0), ("changed", "c", "Three", None), ("withdrawn", "d", "Four", 4.0)}
