"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, by: str, col: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ``col`` per ``by`` from mergeable HLL sketches.

    The sketch keeps exact lists for small groups and about 0.8% relative
    standard error (lg_config_k = 14) for large ones; partial sketches merge
    map-side.
    """
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).alias("customers"),
    )


def quantiles(df: DataFrame, by: str, col: str, probs: tuple[float, ...] = (0.5, 0.9, 0.99),
              accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of ``col`` per ``by``: one row per group and probability.

    Rank error is at most n / accuracy; every answer is a value that occurs.
    """
    arr = F.percentile_approx(col, [float(p) for p in probs], accuracy)
    per = df.groupBy(by).agg(arr.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("v"))
    return per.select(by, F.explode(pairs).alias("_pq")).select(
        by, F.col("_pq.p").alias("p"), F.col("_pq.v").cast("int").alias("chars"))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts, in one pass.

    A frequent-items sketch of at most ``tracked`` keys is kept per task and
    merged; its counts are off by less than 3.5 / ``tracked`` of the rows. Keys
    are reported when the estimate reaches three quarters of the threshold, so
    every key at the threshold is found and none under half of it is.
    """
    least = 0.75 * share
    top = df.agg(F.expr(f"approx_top_k(`{col}`, {math.ceil(1 / least) + 1}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.explode("top").alias("t"))
            .where(F.col("t.item").isNotNull() & (F.col("t.count") >= F.lit(least) * F.col("n")))
            .select(F.col("t.item").alias(col), F.col("t.count").alias("reviews")))
