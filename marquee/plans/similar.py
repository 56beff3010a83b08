"""'More like this': the most similar other titles of each catalog title.

Titles are compared by the terms they share, rare ones counting most. Nearly all
words are on so many titles that the pairs sharing one grow with the square of the
catalog, so pairs are never stored. Blocks of titles meet instead, and each meeting
keeps only the best few of a title. Terms on a large share of all titles are left
until the end: what they could add is bounded by both titles' weight in them, and
only titles that could still be among the best are compared by them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import distinct_pieces
from marquee.plans.sources import processed
from marquee.session import shared_root

BEST = 10
# Terms on more than this share of the titles are compared last, and only where they can matter.
FREQUENT_SHARE = 1 / 64
# So many titles look for similar ones at a time, among so many others.
SEEKERS, OTHERS = 50_000, 100_000


def title_terms(catalog: DataFrame) -> DataFrame:
    """``show_id`` and each of its ``term``s once: words of the description, categories and people,
    in lower case. Equal text from different columns gives different terms."""
    def hashed(column: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.xxhash64(F.lit(column), F.lower(v)))

    words = F.regexp_extract_all(F.coalesce("description", F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    terms = F.concat(hashed("description", words), *[hashed(c, distinct_pieces(c)) for c in ("listed_in", "director", "cast_names")])
    return catalog.dropDuplicates(["show_id"]).select("show_id", F.explode(F.array_distinct(terms)).alias("term"))


def term_weights(terms: DataFrame, titles: int) -> DataFrame:
    """``show_id``, ``term``, ``weight`` and ``n_titles`` with the term. A title's squared weights sum to one."""
    held = terms.join(terms.groupBy("term").agg(F.count("*").alias("n_titles")), "term").withColumn("raw", F.log(F.lit(titles) / F.col("n_titles")))
    length = held.groupBy("show_id").agg(F.sqrt(F.sum(F.col("raw")**2)).alias("length"))
    return held.join(length, "show_id").where("raw > 0").select("show_id", "term", (F.col("raw") / F.col("length")).alias("weight"), "n_titles")


class _Terms:
    """The terms of a block's titles in one list column, title after title."""

    def __init__(self, column: pa.ChunkedArray):
        lists = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
        entries = lists.flatten()
        self.term, self.weight = (entries.field(i).to_numpy(zero_copy_only=False) for i in range(2))
        self.sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        self.ends = np.cumsum(self.sizes)
        self.title = np.repeat(np.arange(len(lists)), self.sizes)
        # The length of each title's part in these terms.
        self.length = np.sqrt(np.bincount(self.title, self.weight**2, minlength=len(lists)))

    def numbered(self, known: np.ndarray) -> np.ndarray:
        """The place of each term in the sorted ``known`` ones, or their number if it isn't there."""
        place = np.searchsorted(known, self.term)
        return np.where(known[np.minimum(place, len(known) - 1)] == self.term, place, len(known)) if len(known) else place


def best_in_block(seekers: pa.Table, others: pa.Table, best: int) -> pa.Table:
    """The ``best`` of ``others`` for each of ``seekers``, exactly. Both have ``show_id`` and lists ``few`` and
    ``frequent`` of terms with weights. A title may find itself."""
    if not seekers.num_rows or not others.num_rows:
        return pa.table({"show_id": pa.array([], "string"), "similar_id": pa.array([], "string"), "similarity": pa.array([], "double")})
    others = others.sort_by("show_id")
    mine, my_frequent, theirs, their_frequent = (_Terms(t.column(c)) for t in (seekers, others) for c in ("few", "frequent"))
    by_term = np.argsort(theirs.term, kind="stable")
    holders, weights = theirs.title[by_term], theirs.weight[by_term]
    known, starts = np.unique(theirs.term[by_term], return_index=True)
    starts = np.concatenate([starts, [len(holders)] * 2])  # an unknown term has no holders
    place = mine.numbered(known)
    frequent = np.unique(their_frequent.term)
    my_place, their_place = my_frequent.numbered(frequent), their_frequent.numbered(frequent)
    # The best few of the parts' maxima are that many different titles, so the least of them is a lower bound.
    parts = 8 * best
    padded = -(-others.num_rows // parts) * parts
    begins, ends, bounds = starts[place].tolist(), starts[place + 1].tolist(), np.concatenate([[0], mine.ends]).tolist()
    held = starts[place + 1] - starts[place]
    most_open, found = their_frequent.length.max(initial=0.0), []
    for i in range(seekers.num_rows):
        terms = slice(bounds[i], bounds[i + 1])
        spans = [slice(*span) for span in zip(begins[terms], ends[terms])] or [slice(0)]
        shares = np.concatenate([weights[s] for s in spans]) * np.repeat(mine.weight[terms], held[terms])
        scores = np.bincount(np.concatenate([holders[s] for s in spans]), shares, minlength=padded)
        reached = np.partition(scores.reshape(parts, -1).max(axis=1), parts - best)[parts - best] * (1 - 1e-9)
        open_ = my_frequent.length[i] * (1 + 1e-9)
        hopeful = np.flatnonzero(scores[:others.num_rows] >= reached - open_ * most_open)
        similarity = scores[hopeful]
        if open_:
            could = similarity + open_ * their_frequent.length[hopeful] >= reached
            hopeful, similarity = hopeful[could], similarity[could]
            own = np.zeros(len(frequent) + 1)
            ours = slice(my_frequent.ends[i] - my_frequent.sizes[i], my_frequent.ends[i])
            own[my_place[ours]] = my_frequent.weight[ours]
            own[-1] = 0.0
            sizes = their_frequent.sizes[hopeful]
            entry = np.arange(sizes.sum()) + np.repeat(their_frequent.ends[hopeful] - np.cumsum(sizes), sizes)
            similarity = similarity + np.bincount(np.repeat(np.arange(len(hopeful)), sizes), own[their_place[entry]] * their_frequent.weight[entry],
                                                  minlength=len(hopeful))
        first = np.lexsort((hopeful, -similarity))[:best]
        first = first[similarity[first] > 0]
        found.append((np.full(len(first), i), hopeful[first], similarity[first]))
    seeker, other, similarity = (np.concatenate(x) for x in zip(*found))
    return pa.table({"show_id": seekers.column("show_id").take(pa.array(seeker)), "similar_id": others.column("show_id").take(pa.array(other)),
                     "similarity": similarity})


def most_similar(weights: DataFrame, titles: int, best: int = BEST, rare: int | None = None,
                 seekers: int = SEEKERS, others: int = OTHERS) -> DataFrame:
    """Exactly the ``best`` other titles of each by ``similarity``, the product of their weights summed over
    shared terms; fewer where fewer share any. Equal ones come by id. Terms on more than ``rare`` titles are compared last."""
    rare = int(titles * FREQUENT_SHARE) if rare is None else rare
    term, few = F.struct("term", "weight"), F.col("n_titles") <= rare
    # A term that no other title has counts in the weights of the rest only.
    packed = weights.where("n_titles > 1").groupBy("show_id").agg(
        F.collect_list(F.when(few, term)).alias("few"), F.collect_list(F.when(~few, term)).alias("frequent")).checkpoint()
    n_seekers, n_others = (max(1, math.ceil(titles / size)) for size in (seekers, others))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("show_id"), F.lit(n)).cast("int")

    def meeting(seeking: Column, sought: Column) -> DataFrame:
        return packed.select(seeking.alias("_seekers"), sought.alias("_others"), "show_id", "few", "frequent").groupBy("_seekers", "_others")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    found = meeting(block(n_seekers), every(n_others)).cogroup(meeting(every(n_seekers), block(n_others))).applyInArrow(
        lambda mine, theirs: best_in_block(mine, theirs, best + 1), "show_id string, similar_id string, similarity double")
    by_similarity = Window.partitionBy("show_id").orderBy(F.desc("similarity"), "similar_id")
    return (found.where("show_id <> similar_id").withColumn("rank", F.row_number().over(by_similarity)).where(F.col("rank") <= best)
            .select("show_id", "rank", "similar_id", "similarity").checkpoint())


def similar_catalog_titles(catalog: DataFrame, best: int = BEST, rare: int | None = None) -> DataFrame:
    """Per ``show_id`` and ``rank`` the ``similar_id`` of another title and their ``similarity`` from 0 to 1."""
    shared_root(catalog.sparkSession)
    terms, titles = title_terms(catalog).checkpoint(), catalog.select("show_id").distinct().count()
    return most_similar(term_weights(terms, titles).checkpoint(), titles, best, rare)


def similar_catalog_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_catalog_titles(processed(spark, folder, "catalog"))
