"""Inputs shared by the jobs: cleaned rows of a category role and the stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.split import is_training
from revlens.operators import features
from revlens.operators.current import clean_reviews
from revlens.sources.tables import load


def stops(spark: SparkSession, tables_dir: str) -> list[str]:
    return features.stop_word_list(load(spark, tables_dir, "stop_words"))


def category_rows(spark: SparkSession, tables_dir: str, role: str | list[str], rated: bool = True,
                  reviews: DataFrame | None = None) -> DataFrame:
    """Cleaned reviews of the categories with ``role`` (or one of several), with their category cutoff; ``reviews`` defaults to the stored rows."""
    reviews = load(spark, tables_dir, "reviews") if reviews is None else reviews
    cats = load(spark, tables_dir, "categories").where(F.col("role").isin(role)).select("category", "negative_max")
    rows = clean_reviews(reviews).join(cats, "category", "inner")
    return rows.where(F.col("rating").isNotNull()) if rated else rows


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated cleaned reviews of the training categories on the training side of the split."""
    return category_rows(spark, tables_dir, "train").where(is_training("review_id"))
