"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readable names of the experience-level and company-size codes.
LEVEL_LABELS = {"EN": "Entry-level", "MI": "Mid-level", "SE": "Senior", "EX": "Executive"}
SIZE_LABELS = {"S": "Small", "M": "Medium", "L": "Large"}
# Ordinal encodings used by the correlation features.
LEVEL_RANKS = {"EN": 1, "MI": 2, "SE": 3, "EX": 4}
SIZE_RANKS = {"S": 1, "M": 2, "L": 3}
LEVEL_CODES = ("EN", "MI", "SE", "EX")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relabel(c: str | Column, labels: dict[str, str]) -> Column:
    """Replace known codes by their label; any other value, NULL included, passes through."""
    c = col_(c)
    out = None
    for code, label in labels.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out.otherwise(c)


def encode(c: str | Column, codes: dict[str, int]) -> Column:
    """Map exact codes to integers; other codes and NULL give NULL."""
    c = col_(c)
    out = None
    for code, rank in codes.items():
        out = F.when(c == code, F.lit(rank)) if out is None else out.when(c == code, F.lit(rank))
    return out.cast("int")


def skill_items(c: str | Column) -> Column:
    """Items of a comma-joined skill list: split on ',', trimmed of spaces, empty
    items dropped, repeats kept. A NULL list gives NULL (so explode yields nothing)."""
    return F.filter(F.transform(F.split(col_(c), ","), lambda x: F.trim(x)), lambda x: x != "")


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is NULL or 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def growth(current: Column, prior: Column) -> Column:
    """(current - prior) / prior; NULL when prior is NULL or 0."""
    return F.try_divide(current.cast("double") - prior.cast("double"), prior.cast("double"))


def growth_pct(current: Column, prior: Column) -> Column:
    """100 * (current / prior - 1); NULL when prior is NULL or 0."""
    return F.lit(100.0) * (F.try_divide(current.cast("double"), prior.cast("double")) - F.lit(1.0))


def utc_month(c: str | Column) -> Column:
    """First day of the calendar month (session time zone, UTC for the jobs)."""
    return F.trunc(F.to_date(col_(c)), "month")


def joined_sorted(arr: Column, sep: str = ", ") -> Column:
    """Sort an array of strings by code point and join it."""
    return F.array_join(F.array_sort(arr), sep)
