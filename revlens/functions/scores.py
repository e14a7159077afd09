"""Probabilities and votes."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_probability(vector: str | Column, index: int = 1) -> Column:
    """One element of a probability vector; index 1 is the negative class."""
    return vector_to_array(_col(vector))[index]


def mean_of(cols: list[str | Column]) -> Column:
    """Unweighted row-wise mean; NULL when any input is NULL."""
    return reduce(add, [_col(c) for c in cols]) / F.lit(float(len(cols)))


def threshold_label(c: str | Column, threshold: float = 0.5, digits: int | None = None) -> Column:
    """1.0 when strictly above the threshold, else 0.0; NULL stays NULL.

    ``digits`` rounds first, so that a mean that is 0.5 up to floating-point
    noise counts as a tie.
    """
    v = _col(c)
    if digits is not None:
        v = F.round(v, digits)
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise((v > F.lit(threshold)).cast("double"))
