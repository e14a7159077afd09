"""A repeatable train/holdout split keyed on a review id.

The side depends only on the key: md5 of ``'<seed>:' || key``, first eight
hex digits read as an unsigned number, modulo 100. It is a plain filter, so it
needs no sort or shuffle and survives any repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: str | Column = "review_id", seed: int = 42) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def is_training(key: str | Column = "review_id", train_percent: int = 70, seed: int = 42) -> Column:
    return split_bucket(key, seed) < train_percent


def split_side(key: str | Column = "review_id", train_percent: int = 70, seed: int = 42) -> Column:
    return F.when(is_training(key, train_percent, seed), F.lit("train")).otherwise(F.lit("holdout"))
