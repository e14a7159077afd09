"""Validation predicates for review fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.ratings import parse_rating

# White space for blank-text checks: space, tab, newline, carriage return, form feed, vertical tab.
BLANK_PATTERN = r"^[ \t\n\r\f\x0B]*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bad_rating(c: str | Column = "star_rating") -> Column:
    """True when the rating, trimmed, is not one of 1..5 (NULL counts as bad)."""
    r = parse_rating(c)
    return F.coalesce(~r.between(1, 5), F.lit(True))


def blank_text(c: str | Column) -> Column:
    """True for empty or white-space-only text; NULL for NULL text."""
    return _col(c).rlike(BLANK_PATTERN)


def valid_date(c: str | Column = "review_date") -> Column:
    """True for a real calendar date written YYYY-MM-DD; False otherwise, NULL included."""
    d = _col(c)
    ok = d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(d, "yyyy-MM-dd").isNotNull()
    return F.coalesce(ok, F.lit(False))


def bad_votes(helpful: str | Column = "helpful_votes", total: str | Column = "total_votes") -> Column:
    """True when either count is missing or not only digits, or helpful exceeds total."""
    h, t = _col(helpful), _col(total)
    digits = h.rlike(r"^[0-9]+\z") & t.rlike(r"^[0-9]+\z")
    over = h.try_cast("decimal(38,0)") > t.try_cast("decimal(38,0)")
    return F.coalesce(~digits | over, F.lit(True))
