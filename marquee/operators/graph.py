"""Connected components of a graph given as an edge DataFrame.

Minimum-label propagation with pointer jumping: every node starts with its
own label and repeatedly takes the smallest of its label, its neighbours'
labels and its label's own label, until no label changes. A label is always a
node of the same component and only decreases, so at the fixed point every
component carries its smallest node. The jump lets a label cross many hops in
one round, so a long chain settles in far fewer rounds than its length.

Each round is two joins and one aggregation with map-side partial minima, so
a hub node with very many edges is reduced before the shuffle rather than
gathered in one task. The aggregation also carries each node's previous
label, so whether anything changed is read from the round's own output
without another join. Rounds are cut from the lineage with ``checkpoint()``
into the shared checkpoint folder, so a lost executor only costs the current
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_root


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``src``,
    ``dst``) and of ``nodes`` (column ``node``); ``component`` is the
    smallest node id of the component."""
    spark = edges.sparkSession
    shared_root(spark)
    sym = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    all_nodes = sym.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = all_nodes.distinct().select("node", F.col("node").alias("label")).checkpoint()
    no_label = F.lit(None).cast(labels.schema["label"].dataType)
    while True:  # labels only fall, so this ends
        msgs = sym.join(labels, sym["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        jumps = (labels.join(labels.select(F.col("node").alias("label"), F.col("label").alias("_via")), "label")
                 .select("node", F.col("_via").alias("label")))
        offers = (labels.select("node", "label", F.col("label").alias("_old"))
                  .unionByName(msgs.select("node", "label", no_label.alias("_old")))
                  .unionByName(jumps.select("node", "label", no_label.alias("_old"))))
        new = offers.groupBy("node").agg(F.min("label").alias("label"), F.max("_old").alias("_old")).checkpoint()
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("_old")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
