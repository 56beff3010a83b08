"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, encode.

Each stage takes the documents that the one before it left and returns documents
with the same columns; the last returns piece ids, decoded once as a check. ``run`` writes every stage's
result to the shared folder and reads it again, so a stage is never computed
twice and a lost executor costs only the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, near_duplicates, pieces, suffix_dedup, tokens, toxicity
from marquee.llm.hot_keys import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier learnt from ``labels`` finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates, and one row
    of each document: later stages would take a repeated row for another text. Rows without an id stay."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    kept = docs.where("doc_id is not null").join(stored(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)
    return kept.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 200 bytes and more that also occur elsewhere; ``n_chars`` is counted anew."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = suffix_dedup.remove_repeats(docs, carry=others, as_text=True).withColumnRenamed("kept_text", "text")
    columns = {"n_chars": F.length("text")} | {c: F.col(f"rest.`{c}`") for c in others}
    return cut.select(*[columns.get(c, F.col(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each remaining document, and a digest of the text decoded from them."""
    return pieces.encode_and_decode(docs, tokens.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_text", without_repeats),
    ("benchmark_leaks", without_benchmark),
    ("piece_ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
