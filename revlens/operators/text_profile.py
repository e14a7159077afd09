"""Word-cloud counts, collocations and length histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_counts(df: DataFrame, words: str, by: str = "category") -> DataFrame:
    """Occurrences of every word per group."""
    return (df.select(by, F.explode(words).alias("word"))
            .groupBy(by, "word").agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, k: int = 100, by: str = "category") -> DataFrame:
    """The k most frequent words per group, ties by word, with weight = count / the group's top count.

    The rank filter is planned with a partial WindowGroupLimit before the shuffle.
    """
    w = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = F.max("count").over(Window.partitionBy(by))
    return ranked.select(by, F.col("rank").cast("int").alias("rank"), "word", "count",
                         (F.col("count") / top).alias("weight"))


def _xlogy(k: Column, x: Column) -> Column:
    return k * F.log(F.greatest(x, F.lit(1e-10)))


def _binomial_ll(k: Column, n: Column, x: Column) -> Column:
    return _xlogy(k, x) + _xlogy(n - k, F.lit(1.0) - x)


def log_likelihood_ratio(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio that word 2 follows word 1 more often than chance.

    c12 pair count, c1 and c2 word counts, n words in all (Dunning, 1993;
    Manning and Schuetze, 1999, section 5.3.4).
    """
    c12, c1, c2, n = (x.cast("double") for x in (c12, c1, c2, n))
    p = c2 / n
    p1 = c12 / c1
    p2 = F.coalesce(F.try_divide(c2 - c12, n - c1), F.lit(0.0))  # word 1 may be the only word there is
    ll = (_binomial_ll(c12, c1, p) + _binomial_ll(c2 - c12, n - c1, p)
          - _binomial_ll(c12, c1, p1) - _binomial_ll(c2 - c12, n - c1, p2))
    return F.lit(-2.0) * ll


def adjacent_pairs(tokens: str) -> Column:
    """Array of (w1, w2) structs for neighbouring tokens."""
    n = F.size(tokens) - 1
    return F.when(n > 0, F.arrays_zip(F.slice(tokens, 1, n).alias("w1"),
                                      F.slice(tokens, 2, n).alias("w2")))


def collocations(df: DataFrame, tokens: str, stops: list[str], by: str = "category",
                 threshold: float = 30.0) -> DataFrame:
    """Neighbouring word pairs that score above ``threshold`` against their words' counts.

    Pairs are formed from the token sequence before stop words go, and a pair
    holding a stop word is dropped; single-word counts and the word total are
    over the tokens that are not stop words.
    """
    stopset = sorted({s.lower() for s in stops})
    not_stop = (lambda c: ~c.isin(stopset)) if stopset else (lambda c: F.lit(True))
    unigrams = (df.select(by, F.explode(tokens).alias("word")).where(not_stop(F.col("word")))
                .groupBy(by, "word").agg(F.count(F.lit(1)).alias("n")))
    totals = unigrams.groupBy(by).agg(F.sum("n").alias("words"))
    pairs = (df.select(by, F.explode(adjacent_pairs(tokens)).alias("p"))
             .select(by, F.col("p.w1").alias("word1"), F.col("p.w2").alias("word2"))
             .where(not_stop(F.col("word1")) & not_stop(F.col("word2")))
             .groupBy(by, "word1", "word2").agg(F.count(F.lit(1)).alias("pair_count")))
    u1 = unigrams.select(by, F.col("word").alias("word1"), F.col("n").alias("count1"))
    u2 = unigrams.select(by, F.col("word").alias("word2"), F.col("n").alias("count2"))
    scored = pairs.join(u1, [by, "word1"]).join(u2, [by, "word2"]).join(totals, by)
    score = log_likelihood_ratio(F.col("pair_count"), F.col("count1"), F.col("count2"), F.col("words"))
    return (scored.withColumn("score", score).where(F.col("score") > threshold)
            .select(by, "word1", "word2", "pair_count", "count1", "count2", "score"))


def equal_width_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the smallest to the largest value.

    The last bin also holds the maximum; empty bins are reported with 0; when
    all values are equal, bin 0 holds them all and every width is 0. The bin of
    a value is computed in integer arithmetic, so edges are exact.
    """
    lengths = df.select(F.col(col).cast("long").alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(F.count("*").alias("n"))
    # From here on there is one row for each distinct value, not for each text.
    every = Window.partitionBy()
    ranged = lengths.select("v", "n", F.min("v").over(every).alias("lo"), F.max("v").over(every).alias("hi"))
    span = F.col("hi") - F.col("lo")
    place = F.when(span > 0, F.least(F.lit(bins - 1), F.floor(F.lit(bins) * (F.col("v") - F.col("lo")) / span))).otherwise(F.lit(0))
    counts = ranged.groupBy(place.cast("int").alias("bin")).agg(F.sum("n").alias("n"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).join(counts, "bin", "left")
    lo, hi = F.max("lo").over(every), F.max("hi").over(every)
    width = (hi - lo).cast("double") / F.lit(float(bins))
    return grid.select("bin", (lo + F.col("bin") * width).alias("lower"), (lo + (F.col("bin") + 1) * width).alias("upper"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))
