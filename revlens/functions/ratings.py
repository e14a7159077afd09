"""Star ratings: text to integer, and the sentiment derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rating(c: str | Column = "star_rating") -> Column:
    """Rating as an integer, never failing.

    Outer spaces and tabs are removed; what remains becomes an integer only
    when it is nothing but ASCII digits, so '4.5', 'bad' and '' become NULL
    while '0' and '6' stay numbers.
    """
    trimmed = F.trim(_col(c), F.lit(" \t"))
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("int"))


def sentiment(rating: str | Column, negative_max: int | Column = 3) -> Column:
    """'negative' for a rating at or below the cutoff, else 'positive' (a NULL rating too)."""
    cutoff = negative_max if isinstance(negative_max, Column) else F.lit(negative_max)
    return F.when(_col(rating) <= cutoff, F.lit("negative")).otherwise(F.lit("positive"))


def negative_label(rating: str | Column, negative_max: int | Column = 3) -> Column:
    """Numeric class label: 1.0 for negative, 0.0 for positive, NULL for a NULL rating.

    The meaning is fixed, whatever the class frequencies of a category.
    """
    cutoff = negative_max if isinstance(negative_max, Column) else F.lit(negative_max)
    r = _col(rating)
    return F.when(r.isNull(), F.lit(None).cast("double")).otherwise((r <= cutoff).cast("double"))
