"""Per-category sentiment classifiers and their soft vote.

A model is always an MLlib ``PipelineModel`` holding its own feature stages
(tokens, stop words, hashed counts, IDF) and the classifier, so a stored model
scores raw review text by itself and reloads without knowing its class.

Training data is staged once as Parquet partitioned by category below the
shared storage root: that cuts the lineage of the cleaning shuffle, lets every
category's fit read only its own partition, and lets a lost executor's work
be recomputed from the staged files. The categories are fitted concurrently.

Scoring several members never joins: the members' stages are chained on one
DataFrame, each writing its own columns, after the feature steps they share
have run once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.scores import class_probability, mean_of, threshold_label
from revlens.operators import features
from revlens.sources.copies import mark_finished, new_copy, newest_copy, store_copy

ALGORITHMS = ("nb", "lr")


def classifier(algorithm: str):
    if algorithm == "nb":
        return NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    if algorithm == "lr":
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=10, regParam=0.0,
                                  elasticNetParam=0.0, fitIntercept=True, standardization=True, threshold=0.5)
    raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")


def sentiment_pipeline(algorithm: str, stops: list[str], num_features: int = features.NUM_FEATURES) -> Pipeline:
    """Feature stages and classifier as one pipeline over ``review_body`` and ``label``."""
    return Pipeline(stages=[
        features.tokenizer("review_body", "tokens"),
        features.stop_word_remover(stops, "tokens", "words"),
        features.hashing_tf("words", "tf", num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=0),
        classifier(algorithm),
    ])


def stage_rows(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` partitioned by category as the next copy below ``path`` and reads it back."""
    return store_copy(df, path, "category")


# Training rows per task when fitting: about 100-200 MB of review text.
ROWS_PER_TASK = 200_000


def check_both_classes(train: DataFrame, categories: list[str]) -> dict[str, int]:
    """Training rows per category; fails clearly when a category holds fewer than two classes."""
    counts = train.groupBy("category").agg(F.count_if(F.col("label") == 1.0).alias("neg"),
                                           F.count_if(F.col("label") == 0.0).alias("pos")).collect()
    seen = {r.category: (r.neg, r.pos) for r in counts}
    bad = [c for c in categories if min(seen.get(c, (0, 0))) == 0]
    if bad:
        raise ValueError(f"training rows of {bad} hold only one class; a classifier needs both")
    return {c: sum(seen[c]) for c in categories}


def fit_slots(spark, algorithm: str) -> int:
    """How many categories to fit at once.

    Every concurrent fit holds feature-wide arrays on the driver (an iterative
    fit several of them per pass), so concurrency follows the driver's heap:
    about one logistic-regression fit per 512 MB, naive Bayes twice as many.
    """
    heap_mb = _size_mb(spark.conf.get("spark.driver.memory", "1g"))
    per_fit_mb = 512 if algorithm == "lr" else 256
    return max(1, int(heap_mb // per_fit_mb))


def _size_mb(text: str) -> float:
    """Megabytes in a JVM size setting such as '16g', '512m' or '1024k'."""
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return float(text[:-1]) * units[text[-1]]
    return float(text) / (1024 * 1024)


def fit_per_category(staged: DataFrame, categories: list[str], algorithm: str, stops: list[str],
                     num_features: int = features.NUM_FEATURES) -> dict[str, PipelineModel]:
    """One fitted pipeline per category, trained on its training rows (``is_train``)."""
    train = staged.where(F.col("is_train"))
    sizes = check_both_classes(train, categories)

    def fit(cat: str) -> tuple[str, PipelineModel]:
        # Small categories are fitted in few tasks: every task of an iterative fit
        # carries dense buffers as wide as the feature space.
        tasks = max(1, -(-sizes[cat] // ROWS_PER_TASK))
        rows = train.where(F.col("category") == cat).select("review_body", "label").coalesce(tasks)
        return cat, sentiment_pipeline(algorithm, stops, num_features).fit(rows)

    slots = min(len(categories), fit_slots(staged.sparkSession, algorithm))
    with ThreadPoolExecutor(max_workers=max(1, slots)) as pool:
        return dict(pool.map(fit, categories))


def save_model(model: PipelineModel, path: str) -> None:
    """Stores a model as the next copy below ``path``; an earlier one stays as it is."""
    folder = new_copy(path)
    model.save(folder)
    mark_finished(SparkSession.builder.getOrCreate(), folder)


def load_model(path: str) -> PipelineModel:
    """The newest model below ``path`` whose saving has finished."""
    folder = newest_copy(SparkSession.builder.getOrCreate(), path)
    if folder is None:
        raise FileNotFoundError(f"no finished model is stored below {path}")
    return PipelineModel.load(folder)


def save_models(models: dict[str, PipelineModel], root: str) -> None:
    """Stores every model below ``root`` (one folder per name), concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        list(pool.map(lambda kv: save_model(kv[1], f"{root}/{kv[0]}"), models.items()))


def load_models(root: str, names: list[str]) -> dict[str, PipelineModel]:
    """Loads the models ``names`` from ``root`` concurrently; the stored metadata names each class."""
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        return dict(zip(names, pool.map(lambda n: load_model(f"{root}/{n}"), names)))


def for_each_model(models: dict[str, PipelineModel], job) -> dict[str, object]:
    """Runs ``job(name, model)`` for every model concurrently, one Spark job each.

    Scoring disjoint row sets with different models as separate jobs keeps each
    task's closure to the one model it applies; a union of all branches would
    ship every model to every task.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        return dict(zip(models, pool.map(lambda kv: job(*kv), models.items())))


def holdout_accuracy(models: dict[str, PipelineModel], staged: DataFrame) -> DataFrame:
    """(model, dataset, accuracy): each model on its own category's holdout rows.

    One aggregate job per model, run concurrently; the report holds their results.
    """
    def accuracy(cat: str, model: PipelineModel) -> float | None:
        rows = staged.where((F.col("category") == cat) & ~F.col("is_train")).select("review_body", "label")
        hit = (F.col("prediction") == F.col("label")).cast("double")
        return model.transform(rows).agg(F.avg(hit)).first()[0]

    results = for_each_model(models, accuracy)
    spark = staged.sparkSession
    return spark.createDataFrame([(c, c, results[c]) for c in models],
                                 "model string, dataset string, accuracy double")


def accuracy_by_category(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(dataset, reviews, majority, accuracy) of one model on the rows of each category.

    ``majority`` is the share of the more frequent label, which a model has to beat.
    """
    negative, n = F.count_if(F.col("label") == 1.0), F.count("*")
    return model.transform(rows).groupBy(F.col("category").alias("dataset")).agg(
        n.alias("reviews"), (F.greatest(negative, n - negative) / n).alias("majority"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def _same_params(a, b) -> bool:
    def params(stage):
        return {p.name: stage.getOrDefault(p) for p in stage.params if stage.isDefined(p)}
    return type(a) is type(b) and params(a) == params(b)


def score_members(members: list[tuple[str, PipelineModel]], df: DataFrame, prefix: str = "p_") -> DataFrame:
    """Adds ``<prefix><k>`` = member k's P(label 1) (k from 1), chaining members on ``df``.

    Feature steps all members share with identical settings run once; each
    member's own fitted stages (IDF and classifier) write distinct columns.
    """
    first = members[0][1].stages
    shared = 0
    while shared < len(first) - 1 and all(
            len(m.stages) == len(first) and _same_params(m.stages[shared], first[shared]) for _, m in members):
        if "IDF" in type(first[shared]).__name__:
            break
        shared += 1
    out = df
    for stage in first[:shared]:
        out = stage.transform(out)
    temp = []
    for k, (_, model) in enumerate(members, start=1):
        stages = model.stages[shared:]
        for i, stage in enumerate(stages):
            extra = {}
            for name in ("outputCol", "probabilityCol", "rawPredictionCol", "predictionCol"):
                if stage.hasParam(name):
                    new = f"_m{k}_{name}_{i}"
                    extra[stage.getParam(name)] = new
                    temp.append(new)
            if i > 0:
                prev = stages[i - 1]
                src = f"_m{k}_outputCol_{i - 1}" if prev.hasParam("outputCol") else None
                for name in ("inputCol", "featuresCol"):
                    if stage.hasParam(name) and src:
                        extra[stage.getParam(name)] = src
            out = stage.copy(extra).transform(out)
        out = out.withColumn(f"{prefix}{k}", class_probability(f"_m{k}_probabilityCol_{len(stages) - 1}", 1))
        out = out.drop(*[c for c in out.columns if c.startswith(f"_m{k}_")])
    shared_cols = [c for c in out.columns if c not in df.columns and not c.startswith(prefix)]
    return out.drop(*shared_cols)


def soft_vote(members: list[tuple[str, PipelineModel]], df: DataFrame) -> DataFrame:
    """Adds ``avg_probability`` (plain mean of the members' P(label 1)) and ``predicted_label``."""
    scored = score_members(members, df, "_vote_p")
    avg = mean_of([f"_vote_p{k}" for k in range(1, len(members) + 1)])
    out = scored.withColumn("avg_probability", avg).withColumn(
        "predicted_label", threshold_label("avg_probability", 0.5))
    return out.drop(*[f"_vote_p{k}" for k in range(1, len(members) + 1)])


def soft_vote_staged(members: list[tuple[str, PipelineModel]], df: DataFrame, keys: list[str],
                     path: str) -> DataFrame:
    """The soft vote of ``members`` on ``df``, one scoring job per member.

    Each member scores the rows in its own job, so a task carries one model
    instead of all of them, and writes (keys, member, probability) to a new
    folder below ``path``, partitioned by member. The vote is then one grouped aggregate of
    those narrow rows: ``avg_probability`` and ``predicted_label`` per key,
    for keys every member scored.
    """
    spark, path = df.sparkSession, new_copy(path)

    def score(name: str, model: PipelineModel) -> None:
        one = score_members([(name, model)], df, "_p")
        (one.select(*keys, F.lit(name).alias("member"), F.col("_p1").alias("probability"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("member")
         .parquet(path))

    slots = max(1, fit_slots(spark, "nb"))
    with ThreadPoolExecutor(max_workers=min(len(members), slots)) as pool:
        list(pool.map(lambda m: score(*m), members))
    names = [n for n, _ in members]
    scored = spark.read.parquet(path).where(F.col("member").isin(names))
    # Added up in the members' order, so that a mean at the threshold is the same on every run.
    own = [F.max(F.when(F.col("member") == n, F.col("probability"))).alias(f"_p{k}") for k, n in enumerate(names)]
    votes = scored.groupBy(*keys).agg(*own).dropna(subset=[f"_p{k}" for k in range(len(names))])
    votes = votes.select(*keys, mean_of([f"_p{k}" for k in range(len(names))]).alias("avg_probability"))
    return votes.withColumn("predicted_label", threshold_label("avg_probability", 0.5))
