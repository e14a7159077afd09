"""Naive Bayes models of many categories from one table of counts.

What multinomial naive Bayes on TF-IDF features needs of its training rows are
sums: documents per hashed word, and word counts per label. One aggregate
collects them for all categories at once. Counts can be added and taken away,
so new reviews, and versions that they replace, bring a model up to date
without the reviews counted earlier. The models are standard MLlib pipelines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import features

# Bucket that every document has once: its counts are the numbers of documents.
DOCUMENTS = -1


def label_counts(rows: DataFrame, stops: list[str], num_features: int = features.NUM_FEATURES) -> DataFrame:
    """(``category``, ``bucket``, ``docs``, ``positive``, ``negative``) of rows with ``category``, ``review_body`` and ``label``.

    ``docs`` are the rows that hold a hashed word, ``positive`` and ``negative`` its
    occurrences in rows of label 0 and 1. At most ``num_features`` + 1 rows a category.
    """
    hashed = features.hashing_tf("words", "tf", num_features).transform(features.words_of(rows, stops))
    own = F.array(F.struct(F.lit(DOCUMENTS).alias("bucket"), F.lit(1.0).alias("value")))
    cells = hashed.select("category", "label", F.explode(F.concat(own, features.sparse_entries("tf"))).alias("cell"))

    def total(label: float):
        return F.sum(F.when(F.col("label") == label, F.col("cell.value")).otherwise(0.0)).cast("long")

    return cells.groupBy("category", F.col("cell.bucket").alias("bucket")).agg(
        F.count("*").alias("docs"), total(0.0).alias("positive"), total(1.0).alias("negative"))


def combined(added: list[DataFrame], removed: list[DataFrame]) -> DataFrame:
    """Counts of ``added`` less those of ``removed``."""
    numbers = ["docs", "positive", "negative"]
    minus = [r.select("category", "bucket", *((-F.col(c)).alias(c) for c in numbers)) for r in removed]
    rows = reduce(DataFrame.unionByName, added + minus)
    totals = rows.groupBy("category", "bucket").agg(*(F.sum(c).alias(c) for c in numbers))
    return totals.where("docs <> 0 OR positive <> 0 OR negative <> 0")


def models_from_counts(counts: DataFrame, categories: list[str], stops: list[str], num_features: int = features.NUM_FEATURES,
                       smoothing: float = 1.0) -> dict[str, PipelineModel]:
    """A pipeline with its feature stages for each category; fails clearly for one with a single class.

    The counts, at most ``num_features`` + 1 rows a category, pass through the driver, as the models do. MLlib fits
    each classifier on two rows: the mean features of either class, weighted by its documents.
    """
    table = counts.where(F.col("category").isin(categories)).toArrow()
    spark = counts.sparkSession
    stages = [features.tokenizer("review_body", "tokens"), features.stop_word_remover(stops, "tokens", "words"),
              features.hashing_tf("words", "tf", num_features)]

    def fit(category: str) -> tuple[str, PipelineModel]:
        own = table.filter(pc.equal(table["category"], category)).sort_by("bucket")
        bucket, docs, *of_label = (own[c].to_numpy() for c in ("bucket", "docs", "positive", "negative"))
        n, sizes = (docs[0], [c[0] for c in of_label]) if len(bucket) and bucket[0] == DOCUMENTS else (0, [0, 0])
        if min(sizes) == 0:
            raise ValueError(f"training rows of {category!r} hold only one class; a classifier needs both")
        found = np.zeros(num_features)
        found[bucket[1:]] = docs[1:]
        idf = np.log((n + 1.0) / (found + 1.0))
        rows = [(float(label), float(size), SparseVector(num_features, bucket[1:], count[1:] * idf[bucket[1:]] / size))
                for label, (size, count) in enumerate(zip(sizes, of_label))]
        bayes = NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight", smoothing=smoothing, modelType="multinomial")
        model = bayes.fit(spark.createDataFrame(rows, ["label", "weight", "features"]).coalesce(1))
        weigh = ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="tf", outputCol="features")
        return category, PipelineModel([*stages, weigh, model])

    with ThreadPoolExecutor(max_workers=max(1, len(categories))) as pool:
        return dict(pool.map(fit, categories))
