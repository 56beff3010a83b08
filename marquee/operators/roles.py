"""Report roles and the catalog cohort.

A report role binds to the first candidate column name present in the
schema; binding reads only the schema and starts no job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import contains_ignore_case, lenient_double

# Candidate column names per report role, highest priority first.
ROLE_CANDIDATES = {
    "rating": ("averageRating", "avg_rating", "rating"),
    "year": ("startYear", "year", "release_year", "start_year"),
    "genres": ("genres", "meta_genres", "basics_genres", "genre"),
    "title": ("primaryTitle", "title", "meta_primaryTitle", "name"),
    "type": ("type", "source", "platform"),
    "marker": ("show_id",),
}

# The streaming service whose catalog forms the cohort in the comparison chart.
DEFAULT_COHORT_KEYWORD = "Netflix"


def bind_role(df: DataFrame, role: str, override: str | None = None) -> str | None:
    """The column ``role`` binds to: ``override`` if given, else the first
    candidate present (exact name match), else None."""
    return bind_name(df.columns, role, override)


def bind_name(columns: list[str], role: str, override: str | None = None) -> str | None:
    """As ``bind_role``, from column names alone."""
    names = ROLE_CANDIDATES[role] if override is None else (override,)
    return next((c for c in names if c in columns), None)


def role_binding(columns: list[str]) -> list[tuple[str, str | None]]:
    return [(role, bind_name(columns, role)) for role in ROLE_CANDIDATES]


def strict_double(df: DataFrame, column: str) -> Column:
    """The column as double, NaN as null; text that is not a lenient number
    fails the job with an error naming the column."""
    field = df.schema[column].dataType.typeName()
    c = F.col(f"`{column}`")
    if field == "string":
        parsed = lenient_double(c)
        bad = c.isNotNull() & parsed.isNull()
        msg = F.concat(F.lit(f"column {column} holds a value that is not a number: "), c)
        return F.when(bad, F.raise_error(msg).cast("double")).otherwise(parsed)
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def detect_cohort(df: DataFrame, keyword: str = DEFAULT_COHORT_KEYWORD, probe: DataFrame | None = None):
    """How catalog rows are told apart: ``(flag column or None, method)``.

    If any value of the type column contains ``keyword`` ignoring case, the
    flag is that test (null counts as no); otherwise, if the marker column
    exists, the flag is whether it is set; otherwise no cohort is found. The
    keyword test stops at the first matching row. ``probe``, when given, is a
    smaller frame holding every type value of ``df`` (such as the catalog a
    merged table was built from); the keyword search runs on it instead.
    """
    tcol = bind_role(df, "type")
    if tcol is not None:
        hit = contains_ignore_case(F.col(f"`{tcol}`").cast("string"), keyword)
        search = probe if probe is not None and tcol in probe.columns else df
        if not search.where(hit).isEmpty():
            return F.coalesce(hit, F.lit(False)).cast("int"), "keyword"
    marker = bind_role(df, "marker")
    if marker is not None:
        return F.col(f"`{marker}`").isNotNull().cast("int"), "marker"
    return None, None
