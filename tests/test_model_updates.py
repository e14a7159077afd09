"""Models and reports brought up to date after a delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators import classify, counted_bayes
from revlens.plans import sentiment_models as sm
from revlens.plans.inputs import stops


def negative_scores(model, rows):
    scored = classify.score_members([("m", model)], rows, "p").collect()
    return {r.review_id: r.p1 for r in scored}


def test_models_from_counts_equal_mllib(spark, mid_dir):
    rows = sm.labelled_rows(spark, mid_dir, "train", "nb").where("category IN ('Beauty', 'Toys')").cache()
    words, train = stops(spark, mid_dir), rows.where("is_train")
    models = counted_bayes.models_from_counts(counted_bayes.label_counts(train, words), ["Beauty", "Toys"], words)
    for name, model in models.items():
        own = rows.where(F.col("category") == name).select("review_id", "review_body", "label", "is_train")
        want = classify.sentiment_pipeline("nb", words).fit(own.where("is_train").select("review_body", "label"))
        found, wanted = negative_scores(model, own), negative_scores(want, own)
        assert found and all(abs(found[i] - wanted[i]) < 1e-9 for i in wanted)


def test_one_class_fails_clearly(spark):
    # Made-up training rows, all of one class.
    rows = spark.createDataFrame([("Toys", "good", 0.0)] * 3, "category string, review_body string, label double")
    for name in ("Toys", "Shoes"):
        with pytest.raises(ValueError, match="one class"):
            counted_bayes.models_from_counts(counted_bayes.label_counts(rows, []), [name], [])
