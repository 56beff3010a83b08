"""Suggest titles for catalog entries that the exact title match misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.edit_distance import edit_distance_join
from marquee.plans.merge import KEY, keyed
from marquee.plans.sources import processed
from marquee.session import shared_root

NEAR = 2


def catalog_near_title_matches(catalog: DataFrame, basics: DataFrame, distance: int = NEAR) -> DataFrame:
    """For each match key of the catalog that no title has, the closest keys that titles do have, if
    at most ``distance`` characters apart: ``title_clean``, ``candidate_clean``, ``distance`` and
    ``n_basics``, the titles with that key. Ties are all listed."""
    shared_root(catalog.sparkSession)
    held = keyed(basics.select("primaryTitle"), "basics").where(F.col(KEY).isNotNull()).groupBy(
        F.col(KEY).alias("candidate_clean")).agg(F.count("*").alias("n_basics")).checkpoint()
    missed = keyed(catalog.select("title"), "catalog").select(KEY).where(F.col(KEY).isNotNull()).distinct().join(
        held.select(F.col("candidate_clean").alias(KEY)), KEY, "left_anti")
    near = edit_distance_join(missed, held.select("candidate_clean"), KEY, "candidate_clean", distance)
    closest = near.groupBy(KEY).agg(F.min("distance").alias("distance"), F.collect_list(F.struct("distance", "candidate_clean")).alias("found"))
    best = closest.select(KEY, "distance", F.explode("found").alias("one")).where("one.distance = distance")
    return best.select(KEY, F.col("one.candidate_clean").alias("candidate_clean"), "distance").join(held, "candidate_clean").select(
        KEY, "candidate_clean", "distance", "n_basics")


def catalog_near_title_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_near_title_matches(processed(spark, folder, "catalog"), processed(spark, folder, "basics"))
