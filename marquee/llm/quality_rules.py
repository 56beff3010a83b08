"""Quality rules for web text: a table of thresholds compiled into one projection.

Each text gets a row of measures (words, characters, symbols, repeated lines,
repeated three-word windows, stop words) and a verdict. A rule bounds the ratio
of two measures; the whole table becomes one boolean expression, so adding a
rule costs a comparison and no pass over the data. Only built-in functions are
used: the plan has no shuffle, join or Python, and a text never leaves its row.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

STOP_WORDS = (
    # English
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was",
    # French
    "le", "la", "les", "de", "des", "et", "en", "un", "que", "pour",
    # German
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein",
    # Spanish
    "el", "los", "las", "y", "del", "una", "por", "con", "no", "se",
)


class Rule(NamedTuple):
    """Keep a text only if ``low <= part / whole <= high``; a missing bound is open."""

    name: str
    part: str
    whole: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.5, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.05, None),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", None, 0.5),
)


def _repeated_window_words() -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Every window becomes one number: its hash, rounded down to a multiple of
    the word count, plus its position. Sorting brings equal windows together in
    n log n steps, and neighbours are compared word by word.
    """
    n = F.size("_words").cast("long")

    def position(x: Column) -> Column:
        return (x % n).cast("int")

    def word(i: Column) -> Column:
        return F.get("_words", i)

    def covered(a: Column, b: Column) -> Column:
        p, q = position(a), position(b)
        same = (a - a % n == b - b % n) & (word(p) == word(q)) & (word(p + 1) == word(q + 1)) & (word(p + 2) == word(q + 2))
        return F.when(same, F.array(p, p + 1, p + 2, q, q + 1, q + 2)).otherwise(F.array().cast("array<int>"))

    last = F.greatest(F.size("_windows") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("_windows", F.lit(1), last), F.slice("_windows", F.lit(2), last), covered)
    return F.size(F.array_distinct(F.flatten(pairs)))


def _window_keys() -> Column:
    n = F.size("_words").cast("long")

    def key(i: Column) -> Column:
        h = F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
        h = F.shiftrightunsigned(h, 2)
        # coalesce marks the elements as never null, which lets Spark sort plain longs
        return F.coalesce(h - h % n + i, F.lit(0).cast("long"))

    return F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("_words") - 3), key))).otherwise(
        F.array().cast("array<bigint>"))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures every rule can refer to, all ``long``:
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (of these, equal to an
    earlier one), ``n_repeat_words`` and ``n_stop_words``. A null text counts as
    empty. Input columns with these names are replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = F.regexp_replace(whole, "[\\t\\n\\x0B\\f\\r]", " ")
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    split = docs.select(
        *kept,
        F.array_remove(F.split(spaced, " "), "").alias("_words"),
        F.filter(F.split(whole, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "").alias("_lines"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    keyed = split.withColumn("_windows", _window_keys())
    stop_words = F.array(*[F.lit(w) for w in STOP_WORDS])
    return keyed.select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words().cast("long").alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: F.array_contains(stop_words, F.lower(w)))).cast("long").alias("n_stop_words"))


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression over the measures: true where every rule holds.
    Bounds are multiplied out, so a text without words or lines divides by nothing."""
    holds = F.lit(True)
    for r in rules:
        if r.low is not None:
            holds = holds & (F.col(r.part) >= F.col(r.whole) * F.lit(r.low))
        if r.high is not None:
            holds = holds & (F.col(r.part) <= F.col(r.whole) * F.lit(r.high))
    return holds


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with its measures, ``base_failed`` (fewer than 50 words, or more
    than half of the words in repeated three-word windows) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measures(docs, text).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & compile_rules(rules))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")
