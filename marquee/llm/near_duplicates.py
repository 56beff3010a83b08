"""Group near-duplicate texts by the Jaccard similarity of their word shingles.

A text's sketch is the lowest ``SKETCH`` hashes of its shingles, all from one
hash function. Two similar texts keep mostly the same values, so texts meet in
inverted lists of kept values:

1. Texts with equal shingle sets become one.
2. Similar sketches share over half of their values, hence also one of the rarer
   half of each. Only those values get lists, so a passage that many different
   texts quote brings nobody together unless it makes up most of them.
3. Each list first links its members to its hub, the member whose values are the
   most common in the corpus: the original of a group of edited copies. No pairs
   of copies are made.
4. Members that are still apart are compared with the others of their list,
   after dropping those whose shingles are too often theirs alone to be similar
   to any text of the list's sizes. Edited copies of one hub are only compared if
   they share edits, so a large group of copies isn't paired with itself.

The lowest values of both sketches together estimate a pair's similarity; pairs
that may pass are confirmed on the full sets. A pair at the threshold is missed
with a chance of about one in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hot_keys import join_counted, stored
from marquee.llm.texts import Block, blocks, mix, range_hashes, word_hashes, words
from marquee.operators.graph import connected_components

SKETCH = 32
SHARED = 0.5
"""The share of their values that similar sketches have in common at the least."""
NEAR = 60
"""From this similarity to its hub on, in hundredths, a text is seen as an edited copy."""
PARITY_BITS = 512
SLACK = 0.3
"""How far an estimate may lie below the threshold: over four standard errors."""


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block, sorted, and where each text's start.
    A text with fewer words than ``size`` has its whole sequence as its one shingle. Hashes have
    63 bits, so that they keep their order as signed numbers."""
    found = words(block)
    hashes = word_hashes(block, found, fold_case=True)
    counts = np.diff(found.first)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(block)), per_text)
    starts = found.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    shingles = range_hashes(hashes, starts, np.minimum(starts + size, found.first[owner + 1])) >> np.uint64(1)
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))[:len(owner)]
    return shingles[new], np.searchsorted(owner[new], np.arange(len(block) + 1))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _parities(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set, ``PARITY_BITS`` bits that tell whether an odd number of its shingles falls on each.
    Two sets differ in at least as many shingles as these bits do."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places = owner * PARITY_BITS + (mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(places, minlength=(len(bounds) - 1) * PARITY_BITS) & 1
    packed = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    return _lists(packed, np.arange(len(bounds)) * (PARITY_BITS // 64))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per text: ``n`` (distinct shingles), a digest of the set in two parts, the sketch and the parities."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                shingles, bounds = shingle_sets(block, size)
                n = np.diff(bounds)
                kept = np.minimum(n, SKETCH)
                at = np.arange(kept.sum()) + np.repeat(bounds[:-1] - np.cumsum(kept) + kept, kept)
                digests = [range_hashes(mix(shingles + np.uint64(seed)), bounds[:-1], bounds[1:]).view(np.int64) for seed in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(n), *map(pa.array, digests),
                     _lists(shingles[at], np.concatenate(([0], np.cumsum(kept)))), _parities(shingles, bounds)],
                    ["id", "n", "d1", "d2", "sketch", "parity"])

    return docs.mapInArrow(sketch, "id bigint, n bigint, d1 bigint, d2 bigint, sketch array<bigint>, parity array<bigint>")


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id`` and the whole shingle set of the texts in ``ids``."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), _lists(*shingle_sets(block, size))], ["id", "shingles"])

    return docs.join(ids.select("id").distinct().hint("shuffle_hash"), "id", "left_semi").mapInArrow(spell, "id bigint, shingles array<bigint>")


def _with_both(pairs: DataFrame, facts: DataFrame, *names: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(facts.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in names]), side)
    return pairs


def _estimate(threshold: float) -> Column:
    """Whether the lowest values of both sketches together leave a pair in the running."""
    lowest = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), lowest))
    return shared >= (threshold - SLACK) * F.size(lowest)


def _close(percent: int) -> Column:
    """Whether the parities of ``a`` and ``b`` allow them to be similar; never false for a similar pair."""
    apart = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _confirm(pairs: DataFrame, texts: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar."""
    likely = stored(_with_both(pairs.distinct(), classes, "n", "sketch", "parity").where(_close(percent) & _estimate(percent / 100)).select("a", "b"), "likely-pairs")
    ids = likely.select(F.explode(F.array("a", "b")).alias("id"))
    sets = stored(full_sets(texts, ids, size), "shingle-sets")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - both
    return stored(_with_both(likely, sets, "shingles").where(100 * both >= percent * union).select("a", "b"), "links")


def _rare_values(classes: DataFrame) -> DataFrame:
    """One row per text and value of the rarer half of its sketch, if other texts hold the value:
    ``id``, ``n``, ``value`` and ``common``, how often all its values occur."""
    rows = classes.select("id", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    counts = stored(rows.groupBy("value").agg(F.count("*").alias("count")).where("count > 1"), "value-counts")
    held = join_counted(rows, counts, "value").groupBy("id", "n", "kept").agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("held"))
    # Values that no other text holds are the rarest and take their places first.
    listed = F.col("kept") - F.ceil(F.col("kept") * SHARED) + 1 - (F.col("kept") - F.size("held"))
    return (held.withColumn("listed", listed.cast("int")).where("listed > 0")
            .select("id", "n", F.aggregate("held", F.lit(0).cast("long"), lambda total, x: total + x["count"]).alias("common"),
                    F.explode(F.slice("held", F.lit(1), F.col("listed"))).alias("v"))
            .select("id", "n", "common", "v.value"))


def _apart(members: DataFrame, hubs: DataFrame, classes: DataFrame, components: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of list members in different components that may still be similar."""
    placed = members.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("value").agg(
        F.count("*").alias("count"), F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"))
    mixed = stored(mixed.where("low < high").join(hubs.select("value", "hub"), "value"), "mixed-lists")
    rows = stored(join_counted(placed, mixed, "value").select("id", "n", "value", "component", "least", "low", "hub"), "mixed-members")
    sets = stored(full_sets(texts, rows, size), "open-sets")
    # How many shingles each of these texts shares with any other of them.
    shingles = sets.select("id", F.explode("shingles").alias("shingle"))
    known = stored(shingles.groupBy("shingle").agg(F.count("*").alias("count")).where("count > 1"), "shared-shingles")
    shared = join_counted(shingles, known, "shingle").groupBy("id").agg(F.count("*").alias("shared"))
    # Similar sets have percent * (n_a + n_b) <= (100 + percent) * overlap, and no overlap exceeds what is shared.
    # Hubs were compared with all of their lists.
    able = percent * (F.col("n") + F.col("least")) <= (100 + percent) * F.col("shared")
    rows = stored(rows.join(shared, "id").where(able & (F.col("id") != F.col("hub"))), "open-members")
    edits = stored(_edits(rows, sets, percent).join(classes.select("id", "parity"), "id"), "edits")
    far = rows.join(edits.where("far").select("id", "hub", "parity"), ["id", "hub"])
    left, right = (far.select(F.col("value").alias(f"value_{side}"), *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "component", "shared", "parity")],
                              *(["low"] if side == "a" else [])) for side in ("a", "b"))
    fits = percent * (F.col("n_a") + F.col("n_b")) <= (100 + percent) * F.least("shared_a", "shared_b")
    # One side is outside the component that holds the list's lowest id, so a large group isn't paired with itself.
    pairs = left.where(F.col("component_a") != F.col("low")).join(
        right, (F.col("value_a") == F.col("value_b")) & (F.col("component_a") != F.col("component_b")) & fits & _close(percent))
    return (pairs.select("id_a", "id_b").unionByName(_equally_edited(edits.where("near"), percent))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")))


def _edits(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per text and hub: ``edits``, the shingles that only one of them has, and
    whether the text is ``near`` the hub, ``far`` from it, or both. The two ranges
    overlap by the distance of similar texts, so such texts are always both near
    or both far."""
    pairs = rows.select("id", "hub", "n", "component").distinct()
    both = pairs.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
    found = both.select("id", "hub", "n", "component", F.size("hub_shingles").alias("n_hub"), F.concat(
        F.array_except("shingles", "hub_shingles"), F.array_except("hub_shingles", "shingles")).alias("edits"))
    total, apart = F.col("n") + F.col("n_hub"), F.size("edits")

    def at_least(similarity: int) -> Column:
        return 100 * (total - apart) >= similarity * (total + apart)

    return found.select("*", at_least(NEAR).alias("near"), (~at_least(NEAR + 100 - percent)).alias("far"), at_least(percent).alias("linked"))


def _equally_edited(edits: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts near one hub that share enough edits to be similar.

    At least one text of a pair in two components is not linked to the hub. Hence
    a text ``b`` must share more than ``needed`` of its edits with the other, so one of
    them is among its rarest ones, all but ``needed``. Copies that were edited
    independently share none of these and form no pairs.
    """
    marks = edits.select("id", "hub", "linked", "n", "n_hub", F.size("edits").alias("apart"), F.explode("edits").alias("edit"))
    marks = marks.withColumn("mark", F.xxhash64("hub", "edit")).drop("edit")
    counts = stored(marks.groupBy("mark").agg(F.count("*").alias("count")).where("count > 1"), "edit-counts")
    held = stored(join_counted(marks, counts, "mark"), "shared-edits")
    needed = F.floor(((100 + percent) * F.col("apart") + (100 - percent) * (F.col("n_hub") - F.col("n"))) / (2 * (100 + percent)))
    # Edits that no other text has are the rarest and take their places first.
    rare = (held.groupBy("id", "hub", "n", "n_hub", "apart").agg(F.sort_array(F.collect_list(F.struct("count", "mark"))).alias("held"))
            .withColumn("listed", (F.size("held") - needed).cast("int")).where("listed > 0")
            .select("id", F.explode(F.slice("held", F.lit(1), F.col("listed"))).alias("v")).select("id", "v.mark"))
    facts = edits.select("id", "n", "component", "parity").distinct()
    left, right = (rows.join(facts.select("id", "n", "component", "parity"), "id").select(
        *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "component", "parity", "mark")])
        for side, rows in (("a", held.where("not linked").select("id", "mark")), ("b", rare)))
    return left.join(right, (F.col("mark_a") == F.col("mark_b")) & (F.col("component_a") != F.col("component_b")) & _close(percent)).select("id_a", "id_b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``n_shingles``, ``component_id`` (the smallest id it is
    linked to, over any number of links) and ``kept`` (it is that id).

    Texts are linked if the intersection of their sets of ``size``-word shingles is
    at least ``percent`` hundredths of the union; A-Z counts as a-z. Null texts and
    texts without words are linked with nothing. Ids must be whole numbers that
    occur once; rows without one are left out, and other columns are ignored.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    all_sketches = stored(sketches(texts, size), "sketches")
    same = ["n", "d1", "d2"]
    classes = stored(all_sketches.where("n > 0").groupBy(*same).agg(F.min(F.struct("id", "sketch", "parity")).alias("first"))
                     .select(*same, "first.*"), "classes")
    members = stored(_rare_values(classes), "list-members")
    hubs = stored(members.groupBy("value").agg(F.count("*").alias("count"), F.max(F.struct("common", -F.col("id"))).alias("hub"))
                  .where("count > 1").select("value", "count", (-F.col("hub.col2")).alias("hub")), "hubs")
    stars = join_counted(members, hubs, "value").where(F.col("id") != F.col("hub")).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    links = _confirm(stars, texts, classes, size, percent).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    components = stored(connected_components(links), "components")
    more = _confirm(_apart(members, hubs, classes, components, texts, size, percent), texts, classes, size, percent)
    if not more.isEmpty():
        components = connected_components(links.unionByName(more.select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    placed = classes.join(components, classes["id"] == components["node"], "left").select(
        *same, F.coalesce("component", "id").alias("component"), F.lit(1).alias("count"))
    grouped = all_sketches.select("id", *same).join(placed.drop("count"), same, "left").withColumn(
        "component_id", F.coalesce("component", "id"))
    return grouped.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id",
                          (F.col("id") == F.col("component_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=85)
