"""Words that set a group's negative reviews apart from its positive ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chi-squared with one degree of freedom: one word in a thousand scores higher by chance.
CHANCE = 10.83


def two_by_two_ratio(negative: Column, positive: Column, n: Column, p: Column) -> Column:
    """Log-likelihood ratio of having a word and being negative.

    ``negative`` of ``n`` negative and ``positive`` of ``p`` positive reviews have the word.
    """
    with_word, total = negative + positive, n + p

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    return 2 * (cell(negative, with_word, n) + cell(positive, with_word, p)
                + cell(n - negative, total - with_word, n) + cell(p - positive, total - with_word, p))


def complaint_words(reviews: DataFrame, by: str, threshold: float = CHANCE) -> DataFrame:
    """(``by``, ``word``, ``negative``, ``positive``, ``score``) of words typical of a group's negative reviews.

    ``reviews`` has ``words``, each counted once a review, and ``is_negative``. Every review
    also counts under no word, which gives the group's totals in the same aggregate.
    """
    entries = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("words"))
    counts = reviews.select(by, "is_negative", F.explode(entries).alias("word")).groupBy(by, "word").agg(
        F.count_if("is_negative").alias("negative"), F.count_if(~F.col("is_negative")).alias("positive"))
    group = Window.partitionBy(by)
    totals = [F.max(F.when(F.col("word").isNull(), F.col(c))).over(group).alias(name) for c, name in (("negative", "n"), ("positive", "p"))]
    rows = counts.select("*", *totals).where("word IS NOT NULL AND n > 0 AND p > 0 AND negative * p > positive * n")
    score = two_by_two_ratio(*(F.col(c) for c in ("negative", "positive", "n", "p")))
    return rows.select(by, "word", "negative", "positive", score.alias("score")).where(F.col("score") > threshold)
