"""Rating statistics over cleaned reviews.

Every aggregate here is a hash (or sort) aggregate with a partial,
map-side step, so a hot key is combined before the shuffle. Ranks and
shares are computed on the small aggregated result only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def segment_summary(df: DataFrame, col: str = "vine", values: tuple[str, ...] = ("Y", "N"),
                    rating: str = "rating") -> DataFrame:
    """Size and mean rating of each named segment, every segment present even when empty.

    One aggregate with a conditional count and mean per segment, then an unpivot
    of that single row, so the table is read once.
    """
    aggs = []
    for i, v in enumerate(values):
        hit = F.col(col) == F.lit(v)
        aggs.append(F.count_if(hit).alias(f"n{i}"))
        aggs.append(F.avg(F.when(hit, F.col(rating))).alias(f"a{i}"))
    one = df.agg(*aggs)
    stacked = ", ".join(f"'{v}', n{i}, a{i}" for i, v in enumerate(values))
    return one.selectExpr(f"stack({len(values)}, {stacked}) as ({col}, reviews, avg_rating)")


def avg_rating_by(df: DataFrame, by: list[str], rating: str = "rating") -> DataFrame:
    """Mean of non-NULL ratings per group, with the group size and rated count."""
    return df.groupBy(*by).agg(
        F.avg(rating).alias("avg_rating"),
        F.count(F.lit(1)).alias("reviews"),
        F.count(rating).alias("rated"),
    )


def share_by(df: DataFrame, by: str) -> DataFrame:
    """Rows and their percentage of all rows per value of ``by``."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.withColumn("percent", F.col("reviews") * F.lit(100.0) / total)


def value_counts(df: DataFrame, col: str, name: str = "reviews") -> DataFrame:
    """Rows per distinct value; NULL is a value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def ranked_counts(df: DataFrame, by: str, key: str, name: str = "reviews") -> DataFrame:
    """Rows per (by, key), ranked within ``by`` by count descending, ties by key with NULL last."""
    counts = df.groupBy(by, key).agg(F.count(F.lit(1)).alias(name))
    w = Window.partitionBy(by).orderBy(F.col(name).desc(), F.col(key).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))


def top_groups(df: DataFrame, key: str, k: int = 10, carry: str | None = None,
               carry_order: str | None = None, name: str = "reviews") -> DataFrame:
    """The k largest groups of ``key``, ties by key, with ``rank`` 1..k.

    ``carry`` adds an attribute of the group taken from its row with the
    smallest ``carry_order``. The limit is planned as a top-k
    (TakeOrderedAndProject), so no global sort happens.
    """
    aggs = [F.count(F.lit(1)).alias(name)]
    if carry:
        aggs.append(F.min_by(carry, carry_order).alias(carry))
    counts = df.groupBy(key).agg(*aggs)
    top = counts.orderBy(F.col(name).desc(), F.col(key)).limit(k)
    w = Window.orderBy(F.col(name).desc(), F.col(key))
    cols = ["rank", key] + ([carry] if carry else []) + [name]
    return top.withColumn("rank", F.row_number().over(w)).select(*cols)


def first_rows(df: DataFrame, n: int, order: str) -> DataFrame:
    """The n rows with the smallest ``order`` value, with ``rank`` 1..n."""
    top = df.orderBy(order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(order)))


def mean_before(df: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Adds ``earlier`` and ``earlier_avg``: number and mean of the key's values on earlier days.

    Values are first summed per key and day, so the running sums go over days and even the
    most frequent key has few; its rows then meet their day's sums on many tasks.
    """
    daily = df.groupBy(key, day).agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    past = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    earlier = daily.select(key, day, F.coalesce(F.sum("n").over(past), F.lit(0)).alias("earlier"),
                           (F.sum("total").over(past) / F.sum("n").over(past)).alias("earlier_avg"))
    return df.join(earlier, [key, day])
