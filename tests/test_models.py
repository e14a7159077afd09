"""Sentiment models and topics: stated laws, closed forms, round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import functions as F

from revlens.functions.scores import class_probability
from revlens.operators import classify, features
from revlens.operators.voting import members_by_order
from revlens.plans import sentiment_models as sm
from revlens.plans import text_features as tf
from revlens.plans.inputs import stops as stop_list
from revlens.plans.inputs import training_rows
from revlens.sources.tables import load


def _majority(spark, tables_dir, algorithm):
    rows = sm.labelled_rows(spark, tables_dir, "train", algorithm).where(~F.col("is_train"))
    out = {}
    for r in rows.groupBy("category").agg(F.avg("label").alias("neg")).collect():
        out[r.category] = max(r.neg, 1 - r.neg)
    return out


@pytest.mark.parametrize("algorithm", ["nb", "lr"])
def test_category_models_beat_majority(spark, large_dir, mid_dir, algorithm):
    # On the smaller tables a category's holdout has a few dozen rows, too few
    # for 262,144 smoothed features to beat the majority class reliably.
    tables_dir = large_dir
    job = sm.nb_category_models if algorithm == "nb" else sm.lr_category_models
    got = job(spark, tables_dir).collect()
    assert len(got) == 8
    base = _majority(spark, tables_dir, algorithm)
    for r in got:
        assert r.model == r.dataset
        assert 0.0 <= r.accuracy <= 1.0
        assert r.accuracy > base[r.dataset], (r.dataset, r.accuracy, base[r.dataset])


def test_pooled_models_against_stored_copy(spark, mid_dir):
    got = {(r.algorithm, r.dataset): r for r in sm.pooled_sentiment_models(spark, mid_dir).collect()}
    holdout = sm.labelled_rows(spark, mid_dir, "train", "lr").union(sm.labelled_rows(spark, mid_dir, "unseen", "lr"))
    holdout = holdout.where(~F.col("is_train"))
    stored = classify.load_models(sm._model_dir(spark, mid_dir, "pooled"), ["nb", "lr"])
    for algorithm, model in stored.items():
        scored = model.transform(holdout).select("category", "label", "prediction").toPandas()
        assert {d for a, d in got if a == algorithm} == set(scored["category"])
        for category, rows in scored.groupby("category"):
            r = got[algorithm, category]
            assert r.reviews == len(rows)
            assert r.majority == pytest.approx(rows["label"].value_counts().max() / len(rows))
            assert r.accuracy == pytest.approx((rows["label"] == rows["prediction"]).mean())
    # Over all categories together there are enough rows to beat the more frequent label.
    for algorithm in stored:
        own = [r for (a, _), r in got.items() if a == algorithm]
        assert sum(r.accuracy * r.reviews for r in own) > sum(r.majority * r.reviews for r in own)


def test_vote_reports(spark, mid_dir):
    for job, n in [(sm.nb_ensemble_holdout_report, 8), (sm.nb_unseen_category_report, 2),
                   (sm.lr_ensemble_holdout_report, 8), (sm.lr_unseen_category_report, 2)]:
        got = job(spark, mid_dir).collect()
        assert len(got) == n
        assert all(0.0 <= r.accuracy <= 1.0 for r in got)


def test_round_trip_scores_agree(spark, mid_dir):
    got = sm.classifier_round_trip(spark, mid_dir)
    assert got.where(F.abs(F.col("after") - F.col("before")) > 1e-12 * F.abs(F.col("before"))).count() == 0
    holdout = sm.labelled_rows(spark, mid_dir, "train", "nb").where(~F.col("is_train")).count()
    assert got.count() == holdout
    assert got.count() == got.select("model", "review_id").distinct().count()


@pytest.mark.parametrize("job", [sm.furniture_transfer_errors, sm.lr_furniture_transfer_errors])
def test_transfer_errors_laws(spark, mid_dir, job):
    got = job(spark, mid_dir).collect()
    assert got
    assert len(got) == len({(r.model, r.review_id) for r in got})
    for r in got:
        assert r.prediction != r.label
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_scored_new_reviews(spark, mid_dir):
    got = sm.score_new_reviews(spark, mid_dir)
    rows = got.collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.avg_probability <= 1.0
        assert r.predicted_label == (1.0 if round(r.avg_probability, 12) > 0.5 else 0.0)
    again = sm.score_new_reviews(spark, mid_dir)
    assert again.count() == len(rows) == got.select("file_id", "line_no").distinct().count()


def test_one_class_training_fails_clearly(spark):
    # Made-up training rows, all of one class.
    df = spark.createDataFrame([("Toys", "good", 0.0, True)] * 3,
                               "category string, review_body string, label double, is_train boolean")
    with pytest.raises(ValueError, match="one class"):
        classify.fit_per_category(df, ["Toys"], "nb", [])


def test_closed_form_matches_mllib(spark, mid_dir):
    """MLlib naive Bayes on word (vocabulary) TF-IDF gives the closed-form parameters."""
    cat = "Beauty"
    weights = tf.naive_bayes_term_weights(spark, mid_dir).where(F.col("category") == cat).toPandas()
    rows = training_rows(spark, mid_dir).where(F.col("category") == cat)
    rows = rows.withColumn("label", (F.col("rating") <= F.col("negative_max")).cast("double"))
    stops = stop_list(spark, mid_dir)
    vocab = sorted(set(weights.word))
    pipe = Pipeline(stages=[features.tokenizer(), features.stop_word_remover(stops),
                            CountVectorizerModel.from_vocabulary(vocab, inputCol="words", outputCol="tf"),
                            IDF(inputCol="tf", outputCol="features"),
                            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0)])
    nb = pipe.fit(rows).stages[-1]
    theta = nb.theta.toArray()
    index = {w: i for i, w in enumerate(vocab)}
    for label in (0.0, 1.0):
        part = weights[weights.label == label]
        got = part.set_index("word").log_theta.reindex(vocab).to_numpy()
        assert np.allclose(got, theta[int(label)], atol=1e-9)
        assert np.isclose(part.log_prior.iloc[0], nb.pi.toArray()[int(label)], atol=1e-12)
    assert index


def test_chained_members_equal_separate_scoring(spark):
    """Chaining members on one DataFrame gives each member's own probabilities."""
    # Made-up short reviews with a planted sentiment word.
    data = [(f"r{i}", ("great fine item" if i % 3 else "awful broke item") + f" w{i % 5}",
             0.0 if i % 3 else 1.0) for i in range(60)]
    df = spark.createDataFrame(data, "review_id string, review_body string, label double")
    a = classify.sentiment_pipeline("nb", ["item"], 1024).fit(df)
    b = classify.sentiment_pipeline("lr", ["fine"], 1024).fit(df)
    c = classify.sentiment_pipeline("nb", ["item"], 1024).fit(df.where("review_id <> 'r1'"))
    chained = classify.score_members([("a", a), ("b", b), ("c", c)], df, "_p").orderBy("review_id").collect()
    for k, model in enumerate([a, b, c], start=1):
        alone = (model.transform(df).select("review_id", class_probability("probability").alias("p"))
                 .orderBy("review_id").collect())
        assert [round(r[f"_p{k}"], 12) for r in chained] == [round(r.p, 12) for r in alone]
    assert set(chained[0].asDict()) == {"review_id", "review_body", "label", "_p1", "_p2", "_p3"}


def test_accuracy_matches_mllib_evaluator(spark, mid_dir):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    report = {r.model: r.accuracy for r in sm.nb_category_models(spark, mid_dir).collect()}
    models = sm.stored_models(spark, mid_dir, "nb", ["Beauty"])
    rows = sm.labelled_rows(spark, mid_dir, "train", "nb").where(
        (F.col("category") == "Beauty") & ~F.col("is_train"))
    scored = models["Beauty"].transform(rows.select("review_body", "label"))
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="accuracy")
    assert abs(evaluator.evaluate(scored) - report["Beauty"]) < 1e-12


@pytest.mark.parametrize("job,algorithm,role,orders", [(sm.nb_ensemble_holdout_report, "nb", "train", [3, 4, 5]),
                                                       (sm.lr_unseen_category_report, "lr", "unseen", list(range(1, 9)))])
def test_vote_reports_equal_votes_of_members_scored_alone(spark, mid_dir, job, algorithm, role, orders):
    names = members_by_order(load(spark, mid_dir, "categories"), orders)
    models = sm.stored_models(spark, mid_dir, algorithm, names)
    held = sm.labelled_rows(spark, mid_dir, role, algorithm, role == "train").where(~F.col("is_train"))
    held = held.select("review_id", "category", "label", "review_body").toPandas().set_index("review_id")
    rows = spark.createDataFrame(held[["review_body"]].reset_index())
    alone = [models[n].transform(rows).select("review_id", class_probability("probability").alias("p"))
             .toPandas().set_index("review_id").p for n in names]
    held["hit"] = (sum(alone) / len(alone) > 0.5).astype(float) == held.label
    got = {r.dataset: r.accuracy for r in job(spark, mid_dir).collect()}
    assert got == pytest.approx(held.groupby("category").hit.mean().to_dict())
