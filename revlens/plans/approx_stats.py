"""Approximate statistics: distinct reviewers, length quantiles, heavily reviewed products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import text_length
from revlens.operators import approx
from revlens.operators.current import current_reviews
from revlens.sources.tables import load


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_reviews(load(spark, tables_dir, "reviews"))


def approx_distinct_customers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per category, with the exact review count."""
    cur = _current(spark, tables_dir).where(F.col("customer_id").isNotNull())
    return approx.distinct_estimate(cur, "category", "customer_id").select("category", "reviews", "customers")


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body length per category."""
    lengths = load(spark, tables_dir, "reviews").withColumn("len", text_length("review_body"))
    cur = current_reviews(lengths).where(F.col("len").isNotNull())
    return approx.quantiles(cur.select("category", "len"), "category", "len")


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least 1% of current reviews, with approximate counts."""
    return approx.heavy_hitters(_current(spark, tables_dir), "product_id", share=0.01)
