"""Allow and block rules for URLs, matched as joins on short hashes.

A rule names a host and a path prefix. It fits the host, all its subdomains and
every path that starts with the prefix; the longest fitting rule decides.
Instead of comparing each URL with each rule, a URL is expanded into all pairs
of a host suffix and a path up to some ``/``. Only a short prefix of each pair's
SHA-256 digest is the join key, which keeps the key small; the full digest and
the rest of the path confirm a hit. A URL has a few dozen expressions however
many rules there are, and one very common host only repeats keys on the URL
side, which Spark splits when it joins by shuffle.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"

DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

PREFIX_HEX = 8
"""Hex digits of a digest in the join key: four bytes."""


def _lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty where the URL is null or has no ``://``."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end, unchanged; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder_of(path: Column) -> Column:
    """The path up to and with its last ``/``; empty if it has none."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def _host_suffixes(host: Column) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _path_folders(path: Column) -> Column:
    """Empty, and the path up to each of its ``/``: ``/a/b`` gives the empty text, ``/`` and ``/a/``."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.when(i == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))))


def rule_keys(rules: DataFrame) -> DataFrame:
    """Each rule with its text, its digest and the short key it is joined on. Rules
    without a host or verdict are ignored; a null path is empty. Of rules with
    equal host and path, ``block`` wins."""
    host, path = _lower_ascii(F.col("host")), F.coalesce(F.col("path"), F.lit(""))
    keyed = (rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
             .groupBy(host.alias("rule_host"), path.alias("rule_path")).agg(F.max("verdict").alias("rule_verdict")))
    digest = _digest(F.col("rule_host"), _folder_of(F.col("rule_path")))
    return keyed.select(
        F.concat("rule_host", "rule_path").alias("rule"), "rule_path", "rule_verdict",
        digest.alias("rule_digest"), F.substring(digest, 1, PREFIX_HEX).alias("key"))


def judge_urls(pages: DataFrame, keys: DataFrame, id_column: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the deciding
    ``rule`` (null if none fits) and ``verdict``.

    ``keys`` comes from ``rule_keys``; mark it for broadcast where the number of
    rules is known to be small. Repeated rows stay repeated; null URLs have an
    empty host and path and take the default verdict. Other columns of ``pages``
    are ignored.
    """
    row = ["_id", "host", "path"]
    # Equal rows have equal answers: they are judged once and repeated afterwards.
    distinct = (pages.select(F.col(id_column).alias("_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
                .groupBy(*row).agg(F.count("*").cast("int").alias("_copies")))
    pairs = F.flatten(F.transform(
        "_suffixes", lambda h: F.transform("_folders", lambda f: F.struct(h.alias("host"), f.alias("folder")))))
    expressions = (distinct.withColumns({"_suffixes": _host_suffixes(F.col("host")), "_folders": _path_folders(F.col("path"))})
                   .select(*row, "_copies", F.explode(pairs).alias("_e"))
                   .select(*row, "_copies", _digest(F.col("_e.host"), F.col("_e.folder")).alias("_digest"))
                   .withColumn("key", F.substring("_digest", 1, PREFIX_HEX)))
    fits = (F.col("_digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    hit = F.when(fits, F.struct(F.length("rule").alias("size"), "rule", F.col("rule_verdict").alias("verdict")))
    return (expressions.join(keys, "key", "left")
            .groupBy(*row, "_copies").agg(F.max(hit).alias("_hit"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
            .select(F.col("_id").alias(id_column), "host", "path", F.col("_hit.rule").alias("rule"),
                    F.coalesce("_hit.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the default rules on every page's URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, F.broadcast(rule_keys(spark.createDataFrame(DEFAULT_RULES, RULE_SCHEMA))))
