"""Column expressions for cleaning delimited text.

Every function here returns a ``Column`` built from Spark's own expressions,
so it runs inside whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that ingest reads as missing: the two-character TSV marker
# followed by the default missing-value tokens of the common CSV readers.
NULL_MARKERS = (
    "\\N",
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A lenient number: optional sign, digits with an optional fraction or a bare
# fraction, then an optional exponent. Outer white space is removed first.
LENIENT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A plain integer: optional sign and ASCII digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"

# The shape the numeric-share test counts: optional minus, digits, optional
# dot-and-digits fraction; no padding, plus sign or exponent.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Boolean spellings accepted by type inference.
BOOLEAN_WORDS = ("True", "False", "true", "false", "TRUE", "FALSE")

# Java regex flag that makes \s match every Unicode white-space character.
_UNICODE = "(?U)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_marker(c: Column | str, markers=NULL_MARKERS) -> Column:
    """Null when the whole value equals a marker (exact, case-sensitive)."""
    c = col_of(c)
    return F.when(~c.isin(list(markers)), c)


def null_if_marker_sql(name: str, markers=NULL_MARKERS) -> str:
    """``null_if_marker`` as a SQL expression over a quoted column name, so a
    wide table is cleaned with one projection call."""
    items = ", ".join("'" + m.replace("\\", "\\\\").replace("'", "\\'") + "'" for m in markers)
    return f"CASE WHEN {name} IN ({items}) THEN NULL ELSE {name} END"


def is_marker(c: Column | str, markers=NULL_MARKERS) -> Column:
    return col_of(c).isin(list(markers))


def strip_whitespace(c: Column | str) -> Column:
    """Remove all Unicode white space at both ends."""
    return F.regexp_replace(col_of(c), _UNICODE + r"^\s+|\s+$", "")


def strip_separators(c: Column | str) -> Column:
    """Delete every comma and every Unicode white-space character."""
    return F.regexp_replace(col_of(c), _UNICODE + r"[\s,]", "")


def lenient_double(c: Column | str) -> Column:
    """Parse text as a double by the lenient number rule; anything else is null."""
    t = strip_whitespace(F.col(c) if isinstance(c, str) else c.cast("string"))
    return F.when(t.rlike(LENIENT_NUMBER), t.try_cast("double"))


def lenient_long(c: Column | str) -> Column:
    """Parse text as a long: plain integers keep every digit, other lenient
    numbers are truncated toward zero, anything else is null."""
    t = strip_whitespace(F.col(c) if isinstance(c, str) else c.cast("string"))
    exact = F.when(t.rlike(PLAIN_INTEGER), t.try_cast("long"))
    via_double = F.when(t.rlike(LENIENT_NUMBER), t.try_cast("double").try_cast("long"))
    return F.coalesce(exact, via_double)


def truncate_to_long(c: Column | str) -> Column:
    """Truncate a double toward zero; out-of-range and NaN give null."""
    c = col_of(c)
    return F.when(~F.isnan(c), c.try_cast("long"))


def match_key(c: Column | str) -> Column:
    """Title match key: U+0020 spaces trimmed at both ends, then lower-cased.

    Tabs, no-break spaces, inner spaces, accents and punctuation stay.
    """
    return F.lower(F.trim(col_of(c)))


def list_pieces(c: Column | str, sep: str = ",") -> Column:
    """Split a comma list into trimmed, non-empty pieces (an array).

    Null reads as empty text; pieces keep their case; repeats are kept.
    """
    parts = F.split(F.coalesce(col_of(c), F.lit("")), _escape_regex(sep))
    trimmed = F.transform(parts, lambda p: strip_whitespace(p))
    return F.filter(trimmed, lambda p: p != F.lit(""))


def distinct_pieces(c: Column | str, sep: str = ",") -> Column:
    """As ``list_pieces`` with repeats inside one value removed."""
    return F.array_distinct(list_pieces(c, sep))


def contains_ignore_case(c: Column | str, keyword: str) -> Column:
    return F.lower(col_of(c)).contains(keyword.lower())


def _escape_regex(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)
