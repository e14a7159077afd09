"""Current versions and complete rows.

Reviews arrive more than once: a line written twice in a file, and a review
resent in a later file. The current version of a review is its row with the
greatest ``received_at``; rows tied there are identical copies.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ratings import parse_rating
from revlens.session import storage_root


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    A ``row_number() = 1`` filter, which Spark plans with a partial
    WindowGroupLimit before the shuffle, so repeats are cut map-side and only
    one row per key and task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def latest_of_mostly_single(df: DataFrame, keys: list[str], order: str, most: int = 5_000_000) -> DataFrame:
    """As ``latest_per_key``, for whole rows of which few share their key: only those are shuffled and sorted.

    Digests of the keys that come more than once are found first, and sent to every task. Two keys with
    one digest are only ranked without need. Beyond ``most`` digests all rows are ranked.
    """
    storage_root(df.sparkSession)
    marked = df.withColumn("_digest", F.xxhash64(*keys))
    repeated = marked.groupBy("_digest").agg(F.count("*").alias("n")).where("n > 1").select("_digest").checkpoint()
    if repeated.count() > most:
        return latest_per_key(df, keys, order)
    single, several = (marked.join(F.broadcast(repeated), "_digest", how).drop("_digest") for how in ("left_anti", "left_semi"))
    return single.union(latest_per_key(several, keys, order))


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Per review_id the row with the greatest received_at, all columns unchanged."""
    return latest_per_key(reviews, ["review_id"], "received_at")


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with a value in every column (or in every column of ``subset``).

    Empty and blank text count as values.
    """
    return df.dropna(how="any", subset=subset)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Current, complete reviews with an integer ``rating`` column added.

    The starting point of every report and model. Whether a row is complete is
    worked out before the versions of a review meet, so only that flag and the
    columns a job reads are shuffled, not whole reviews.
    """
    complete = reduce(and_, (F.col(c).isNotNull() for c in reviews.columns))
    latest = current_reviews(reviews.withColumn("_complete", complete)).where("_complete").drop("_complete")
    return latest.withColumn("rating", parse_rating("star_rating"))
