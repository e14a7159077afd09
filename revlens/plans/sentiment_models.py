"""Sentiment model jobs: per-category training, soft-vote reports, transfer, round trip, scoring.

Naive Bayes members label a review negative at or below their category's
``negative_max``; logistic regression members use 3. Label 1.0 is always
negative. Models are stored below the shared storage root, one pipeline per
category and algorithm, and later jobs load them instead of refitting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.ratings import negative_label
from revlens.functions.split import is_training
from revlens.operators import classify, counted_bayes
from revlens.operators.voting import members_by_order
from revlens.plans import landing as landing_jobs
from revlens.plans.inputs import category_rows, stops
from revlens.session import workspace
from revlens.sources.copies import new_copy, newest_copy, read_copy, store_copy
from revlens.sources.tables import load

# Naive Bayes models trained in this process, by (model folder, algorithm): the in-memory side of
# a round trip.
_TRAINED: dict[tuple[str, str], dict[str, PipelineModel]] = {}


def _model_dir(spark: SparkSession, tables_dir: str, algorithm: str) -> str:
    return workspace(spark, tables_dir, "models", algorithm)


def counts_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the word counts behind the naive Bayes models lie."""
    return workspace(spark, tables_dir, "models", "nb_counts")


def labelled_rows(spark: SparkSession, tables_dir: str, role: str, algorithm: str,
                  category_cutoff: bool = True, reviews: DataFrame | None = None) -> DataFrame:
    """Rated cleaned reviews of a role with label and split side; ``reviews`` defaults to the stored rows.

    Naive Bayes uses the category cutoff when ``category_cutoff``; otherwise,
    and for logistic regression, the cutoff is 3.
    """
    rows = category_rows(spark, tables_dir, role, reviews=reviews)
    cutoff = F.col("negative_max") if (algorithm == "nb" and category_cutoff) else F.lit(3)
    return rows.select("category", "review_id", "product_id", "product_title", "review_body",
                       negative_label("rating", cutoff).alias("label"),
                       is_training("review_id").alias("is_train"))


def _training_categories(spark: SparkSession, tables_dir: str) -> list[str]:
    cats = load(spark, tables_dir, "categories")
    return members_by_order(cats, list(range(1, 9)))


def train_category_models(spark: SparkSession, tables_dir: str, algorithm: str) -> dict[str, PipelineModel]:
    """Fits, stores and returns one pipeline per training category.

    Naive Bayes models come from one aggregate over all categories, which is stored
    beside them so that later deliveries can be added to it.
    """
    categories = _training_categories(spark, tables_dir)
    staged = classify.stage_rows(labelled_rows(spark, tables_dir, "train", algorithm),
                                 workspace(spark, tables_dir, "staging", f"{algorithm}_train_rows"))
    words, root = stops(spark, tables_dir), _model_dir(spark, tables_dir, algorithm)
    if algorithm == "nb":
        counts = store_copy(counted_bayes.label_counts(staged.where("is_train"), words), counts_path(spark, tables_dir))
        models = counted_bayes.models_from_counts(counts, categories, words)
    else:
        models = classify.fit_per_category(staged, categories, algorithm, words)
    classify.save_models(models, root)
    if algorithm == "nb":
        _TRAINED[(root, algorithm)] = models
    return models


def stored_models(spark: SparkSession, tables_dir: str, algorithm: str,
                  names: list[str] | None = None) -> dict[str, PipelineModel]:
    """The stored pipelines of ``names`` (default: all training categories), loaded from storage.

    Models that were never stored are trained and stored first.
    """
    names = names or _training_categories(spark, tables_dir)
    root = _model_dir(spark, tables_dir, algorithm)
    if not all(newest_copy(spark, f"{root}/{name}") for name in names):
        train_category_models(spark, tables_dir, algorithm)
    return classify.load_models(root, names)


def _category_report(spark: SparkSession, tables_dir: str, algorithm: str) -> DataFrame:
    models = train_category_models(spark, tables_dir, algorithm)
    staged = read_copy(spark, workspace(spark, tables_dir, "staging", f"{algorithm}_train_rows"))
    return classify.holdout_accuracy(models, staged)


def nb_category_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and stores a naive Bayes model per training category; reports holdout accuracy."""
    return _category_report(spark, tables_dir, "nb")


def lr_category_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and stores a logistic regression model per training category; reports holdout accuracy."""
    return _category_report(spark, tables_dir, "lr")


def pooled_sentiment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model per algorithm, trained on all training categories together; its accuracy on every category's holdout.

    Shows whether separate category models and their vote are worth keeping.
    Unseen categories are scored, never trained on. The label cutoff is 3 for
    both algorithms, so both are judged on the same labels. The models are
    stored with their feature stages.
    """
    train = labelled_rows(spark, tables_dir, "train", "lr")
    unseen = labelled_rows(spark, tables_dir, "unseen", "lr").where(~F.col("is_train"))
    rows = train.union(unseen).select("category", "review_body", "label", "is_train")
    staged = classify.stage_rows(rows, workspace(spark, tables_dir, "staging", "pooled_rows"))
    corpus, words = staged.where("is_train").select("review_body", "label"), stops(spark, tables_dir)
    models = {a: classify.sentiment_pipeline(a, words).fit(corpus) for a in classify.ALGORITHMS}
    classify.save_models(models, _model_dir(spark, tables_dir, "pooled"))
    reports = [classify.accuracy_by_category(m, staged.where("NOT is_train")).select(F.lit(a).alias("algorithm"), "*")
               for a, m in models.items()]
    return reduce(DataFrame.union, reports)


def _vote_report(spark: SparkSession, tables_dir: str, algorithm: str, orders: list[int], role: str,
                 category_cutoff: bool) -> DataFrame:
    names = members_by_order(load(spark, tables_dir, "categories"), orders)
    models = stored_models(spark, tables_dir, algorithm, names)
    rows = labelled_rows(spark, tables_dir, role, algorithm, category_cutoff).where(~F.col("is_train"))
    voted = classify.soft_vote([(n, models[n]) for n in names], rows.select("category", "review_body", "label"))
    hit = (F.col("predicted_label") == F.col("label")).cast("double")
    return voted.groupBy(F.col("category").alias("dataset")).agg(F.avg(hit).alias("accuracy"))


def nb_ensemble_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-member naive Bayes vote (vote_order 3, 4, 5) on every training category's holdout."""
    return _vote_report(spark, tables_dir, "nb", [3, 4, 5], "train", True)


def lr_ensemble_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-member logistic regression vote on every training category's holdout."""
    return _vote_report(spark, tables_dir, "lr", [3, 4, 5], "train", True)


def nb_unseen_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-member naive Bayes vote on the holdout part of the unseen categories (cutoff 3)."""
    return _vote_report(spark, tables_dir, "nb", list(range(1, 9)), "unseen", False)


def lr_unseen_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-member logistic regression vote on the holdout part of the unseen categories."""
    return _vote_report(spark, tables_dir, "lr", list(range(1, 9)), "unseen", False)


def furniture_transfer_errors(spark: SparkSession, tables_dir: str,
                              models: tuple[str, ...] = ("Apparel", "Automotive"),
                              algorithm: str = "nb") -> DataFrame:
    """Stored models of other categories scored on every transfer-category review;
    the reviews each model gets wrong (label cutoff 3)."""
    loaded = stored_models(spark, tables_dir, algorithm, list(models))
    rows = labelled_rows(spark, tables_dir, "transfer", "nb", category_cutoff=False)
    base = rows.select("review_id", "product_id", "product_title", "review_body", "label")
    scored = classify.score_members([(m, loaded[m]) for m in models], base, "_p")
    per_model = F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"_p{k}").alias("probability"))
        for k, m in enumerate(models, start=1)])).alias("s")
    long = scored.select("review_id", "product_id", "product_title", "review_body", "label", per_model)
    out = long.select(F.col("s.model").alias("model"), "review_id", "product_id", "product_title",
                      "review_body", "label", F.col("s.probability").alias("probability"),
                      (F.col("s.probability") > 0.5).cast("double").alias("prediction"))
    return out.where(F.col("prediction") != F.col("label"))


def lr_furniture_transfer_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transfer error list for the stored Apparel and Automotive logistic regression models."""
    return furniture_transfer_errors(spark, tables_dir, algorithm="lr")


def classifier_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each naive Bayes model scores its holdout in memory and after a store-and-load round trip."""
    root = _model_dir(spark, tables_dir, "nb")
    models = _TRAINED.get((root, "nb")) or train_category_models(spark, tables_dir, "nb")
    classify.save_models(models, root)
    reloaded = classify.load_models(root, list(models))
    staged = read_copy(spark, workspace(spark, tables_dir, "staging", "nb_train_rows"))
    out_path = new_copy(workspace(spark, tables_dir, "tables", "classifier_round_trip"))

    def compare(cat: str, model: PipelineModel) -> None:
        rows = staged.where((F.col("category") == cat) & ~F.col("is_train")).select("review_id", "review_body")
        both = classify.score_members([(cat, model), (cat, reloaded[cat])], rows, "_p")
        (both.select(F.lit(cat).alias("model"), "review_id", F.col("_p1").alias("before"),
                     F.col("_p2").alias("after"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model")
         .parquet(out_path))

    classify.for_each_model(models, compare)
    return spark.read.parquet(out_path).select("model", "review_id", "before", "after")


def score_new_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests landed files, then scores every new review with the stored eight-member naive Bayes vote.

    Scores are stored one partition a file, each put in place whole, and files already
    in the score table are skipped, so a restart scores no line twice.
    """
    landed = landing_jobs.ingest_review_files(spark, tables_dir).where(F.col("review_body").isNotNull())
    path = workspace(spark, tables_dir, "tables", "review_scores")
    try:
        done = spark.read.parquet(path).select("file_id").distinct()
        landed = landed.join(done, "file_id", "left_anti")
    except AnalysisException:
        pass
    if not landed.isEmpty():
        names = _training_categories(spark, tables_dir)
        models = stored_models(spark, tables_dir, "nb", names)
        rows = landed.select("file_id", "line_no", "review_id", "review_body")
        member_path = workspace(spark, tables_dir, "staging", "new_review_member_scores")
        voted = classify.soft_vote_staged([(n, models[n]) for n in names], rows,
                                          ["file_id", "line_no", "review_id"], member_path)
        scores = voted.select("file_id", "line_no", "review_id", "avg_probability", "predicted_label")
        (scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_id").parquet(path))
    return spark.read.parquet(path).select("file_id", "line_no", "review_id", "avg_probability",
                                           "predicted_label")
