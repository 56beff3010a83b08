"""Cross-source title groups: catalog, metadata and basics rows that refer to
the same title, linked by equal title keys or by metadata's title id
reference, followed transitively.

Each row belongs to its title key, so rows that share a key are never paired.
Only what connects different keys is searched as a graph: members on rows with
several keys, and references to a title of another name. That graph is small
however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import match_key
from marquee.operators.graph import connected_components
from marquee.operators.joins import join_broadcast_small
from marquee.plans.sources import RAW_TABLES, raw_table
from marquee.session import shared_root
from marquee.sources.ingest import drop_hidden, mark_nulls


def member_homes(catalog: DataFrame, metadata: DataFrame, basics: DataFrame):
    """``(members, edges)``: each member label ``c:``/``m:``/``b:`` once with its ``home``, the node ``k:<key>`` of
    its least title key or the member itself without one; and edges between homes that belong together."""
    def rows(df: DataFrame, prefix: str, label: str, title: str, *more: str) -> DataFrame:
        member = F.concat(F.lit(prefix), F.col(label).cast("string"))
        home = F.coalesce(F.concat(F.lit("k:"), match_key(title)), member)
        return df.select(member.alias("member"), home.alias("home"), *more).where(F.col("member").isNotNull())

    films = rows(metadata, "m:", "id", "title", "tconst_ref")
    homes = rows(catalog, "c:", "show_id", "title").unionByName(films.drop("tconst_ref")).unionByName(rows(basics, "b:", "tconst", "primaryTitle"))
    members = homes.groupBy("member").agg(F.min("home").alias("home"), (F.min("home") != F.max("home")).alias("several")).checkpoint()
    several = members.where("several").select("member", F.col("home").alias("dst"))
    titles = members.select("member", F.col("home").alias("dst"))
    links = films.where(F.col("tconst_ref").isNotNull()).select(F.concat(F.lit("b:"), "tconst_ref").alias("member"), F.col("home").alias("src"))
    edges = (join_broadcast_small(homes, several, "member", "inner").select(F.col("home").alias("src"), "dst")
             .unionByName(links.join(titles, "member").select("src", "dst")))
    return members.select("member", "home"), edges.where("src <> dst")


def title_groups(catalog: DataFrame, metadata: DataFrame, basics: DataFrame) -> DataFrame:
    """One row per member of a group of at least two members:
    ``(member, group_id, group_size)``; ``group_id`` is the smallest member
    label of the group."""
    shared_root(catalog.sparkSession)
    members, edges = member_homes(catalog, metadata, basics)
    joined = connected_components(edges).withColumnRenamed("node", "home")
    m = join_broadcast_small(members, joined, "home").select("member", F.coalesce("component", "home").alias("component"))
    # Written first, so that the members of a frequent title meet it in several tasks.
    g = m.groupBy("component").agg(F.min("member").alias("group_id"), F.count(F.lit(1)).alias("group_size")).where("group_size >= 2").checkpoint()
    return m.join(g, "component").select("member", "group_id", F.col("group_size").cast("long").alias("group_size"))


def group_sizes(groups: DataFrame) -> DataFrame:
    """Per group of ``title_groups``: ``(group_id, group_size, n_catalog,
    n_metadata, n_basics)``, its members by source.

    Sizes a title merge before running it: a group with many basics members
    is a key the merge will split over several tasks. One aggregation with
    map-side partial counts, so a group holding a large share of all rows
    reaches the shuffle as one partial row per task.
    """
    source = F.substring("member", 1, 2)
    return groups.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count_if(source == F.lit("c:")).alias("n_catalog"),
        F.count_if(source == F.lit("m:")).alias("n_metadata"),
        F.count_if(source == F.lit("b:")).alias("n_basics"))


def _text_sources(spark: SparkSession, folder: str):
    def text(source):
        return drop_hidden(mark_nulls(raw_table(spark, folder, RAW_TABLES[source])))
    return text("catalog"), text("metadata"), text("basics")


def cross_source_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    return title_groups(*_text_sources(spark, folder))


def title_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return group_sizes(title_groups(*_text_sources(spark, folder)))
