"""Jobs over stored member scores: latest scores, votes and accuracy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.scores import threshold_label
from revlens.operators import voting
from revlens.plans.common_sql import RATING_SQL
from revlens.sources.tables import load

THREE = [3, 4, 5]
EIGHT = [1, 2, 3, 4, 5, 6, 7, 8]


def latest_member_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored score of every review by every member model."""
    return voting.latest_scores(load(spark, tables_dir, "member_scores")).select(
        "review_id", "member", "algorithm", "probability", "scored_at")


LATEST_MEMBER_SCORES_SQL = """
SELECT review_id, member, algorithm, probability, scored_at FROM member_scores
QUALIFY row_number() OVER (PARTITION BY review_id, member, algorithm ORDER BY scored_at DESC) = 1
"""


def join_member_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight naive Bayes members' stored scores lined up by an inner join on review_id."""
    scores = load(spark, tables_dir, "member_scores").where(F.col("algorithm") == "nb")
    members = voting.members_by_order(load(spark, tables_dir, "categories"), EIGHT)
    return voting.join_members(scores, members)


JOIN_MEMBER_SCORES_SQL = "WITH s AS (SELECT * FROM member_scores WHERE algorithm = 'nb'), " + ", ".join(
    f"m{k} AS (SELECT review_id, probability AS probability_{k} FROM s "
    f"WHERE member = (SELECT category FROM categories WHERE vote_order = {k}))" for k in EIGHT
) + " SELECT m1.review_id, " + ", ".join(f"probability_{k}" for k in EIGHT) + " FROM m1 " + " ".join(
    f"JOIN m{k} ON m{k}.review_id = m1.review_id" for k in EIGHT[1:])


def _votes(spark: SparkSession, tables_dir: str, orders: list[int], role: str,
           cutoff_from_category: bool) -> DataFrame:
    cats = load(spark, tables_dir, "categories")
    members = voting.members_by_order(cats, orders)
    latest = voting.latest_scores(load(spark, tables_dir, "member_scores"))
    votes = voting.soft_vote(latest, members)
    labels = voting.review_labels(load(spark, tables_dir, "reviews"), cats).where(F.col("role") == role)
    joined = votes.join(labels, "review_id", "inner")
    nb_cut = F.col("negative_max") if cutoff_from_category else F.lit(3)
    return joined.select("algorithm", "review_id", "category", "avg_probability", "predicted_label",
                         voting.label_for(F.col("algorithm"), nb_cut).alias("label"),
                         "review_body")


def member_soft_vote_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Beauty, Electronics and Shoes scores soft-voted for the training categories' reviews."""
    return _votes(spark, tables_dir, THREE, "train", True).drop("review_body")


def member_soft_vote_eight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight stored member scores soft-voted for the unseen categories' reviews."""
    return _votes(spark, tables_dir, EIGHT, "unseen", False).drop("review_body")


def vote_misclassified_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-category reviews whose three-member vote disagrees with the label."""
    v = _votes(spark, tables_dir, THREE, "train", True)
    return v.where(F.col("label") != F.col("predicted_label")).select(
        "algorithm", "review_id", "category", "label", "predicted_label", "avg_probability", "review_body")


def member_ensemble_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the stored three-member vote per algorithm and training category."""
    v = _votes(spark, tables_dir, THREE, "train", True)
    return voting.accuracy_by(v.withColumnRenamed("category", "dataset"), ["algorithm", "dataset"])


def member_unseen_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the stored eight-member vote per algorithm and unseen category."""
    v = _votes(spark, tables_dir, EIGHT, "unseen", False)
    return voting.accuracy_by(v.withColumnRenamed("category", "dataset"), ["algorithm", "dataset"])


def _single_member_rows(spark: SparkSession, tables_dir: str, cutoff_from_category: bool) -> DataFrame:
    cats = load(spark, tables_dir, "categories")
    latest = voting.latest_scores(load(spark, tables_dir, "member_scores"))
    labels = voting.review_labels(load(spark, tables_dir, "reviews"), cats)
    joined = latest.join(labels, "review_id", "inner")
    nb_cut = F.col("negative_max") if cutoff_from_category else F.lit(3)
    return joined.select("algorithm", "member", "category",
                         voting.label_for(F.col("algorithm"), nb_cut).alias("label"),
                         threshold_label("probability").alias("predicted_label"))


def member_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each stored member on its own category's scored reviews."""
    rows = _single_member_rows(spark, tables_dir, True).where(F.col("member") == F.col("category"))
    acc = voting.accuracy_by(rows, ["algorithm", "member"])
    return acc.select("algorithm", F.col("member").alias("model"), F.col("member").alias("dataset"),
                      "accuracy", "scored")


def member_transfer_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each stored member alone on every scored category (cutoff 3 throughout)."""
    rows = _single_member_rows(spark, tables_dir, False)
    acc = voting.accuracy_by(rows.withColumnRenamed("category", "dataset"), ["algorithm", "member", "dataset"])
    return acc.select("algorithm", "member", "dataset", "accuracy", "scored")


def soft_vote_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the three-member vote beat each category's own model? Per algorithm and training category.

    vote_accuracy is the stored three-member vote's accuracy on the category,
    own_accuracy that of the category's own stored model on the same
    category, and gain their difference; both use the naive Bayes category
    cutoff or 3 for logistic regression.
    """
    vote = member_ensemble_accuracy(spark, tables_dir).select(
        "algorithm", "dataset", F.col("accuracy").alias("vote_accuracy"), F.col("scored").alias("vote_scored"))
    own = member_accuracy_report(spark, tables_dir).select(
        "algorithm", "dataset", F.col("accuracy").alias("own_accuracy"), F.col("scored").alias("own_scored"))
    out = vote.join(own, ["algorithm", "dataset"], "inner")
    return out.select("algorithm", "dataset", "vote_accuracy", "own_accuracy",
                      (F.col("vote_accuracy") - F.col("own_accuracy")).alias("gain"), "vote_scored", "own_scored")


def vote_member_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set of voters among the eight stored members, ranked on the training categories.

    All sets are judged on the same reviews, those that every member scored;
    the accuracy on unseen categories shows whether the choice carries over.
    """
    cats = load(spark, tables_dir, "categories")
    members = voting.members_by_order(cats, EIGHT)
    probabilities = [f"probability_{k}" for k in EIGHT]
    latest = voting.latest_scores(load(spark, tables_dir, "member_scores"))
    scored = voting.pivot_members(latest, members, ["algorithm", "review_id"]).dropna(subset=probabilities)
    labels = voting.review_labels(load(spark, tables_dir, "reviews"), cats).where(F.col("role").isin("train", "unseen"))
    cutoff = F.when(F.col("role") == "train", F.col("negative_max")).otherwise(3)
    rows = (scored.join(labels, "review_id")
            .select("algorithm", "role", voting.label_for(F.col("algorithm"), cutoff).alias("label"),
                    F.array(*probabilities).alias("p")).where(F.col("label").isNotNull()))
    return voting.rank_member_sets(rows, len(members))


def vote_threshold_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many negative reviews the stored vote finds at each threshold, and how many of its alarms are false.

    The three-member vote on training categories and the eight-member vote on unseen ones.
    """
    votes = _votes(spark, tables_dir, THREE, "train", True).withColumn("role", F.lit("train")).union(
        _votes(spark, tables_dir, EIGHT, "unseen", False).withColumn("role", F.lit("unseen")))
    return voting.threshold_tradeoff(votes.dropna(subset=["avg_probability", "label"]), ["algorithm", "role"])


# --- DuckDB statements of the expected results ---

_LATEST = """latest AS (
  SELECT * FROM member_scores
  QUALIFY row_number() OVER (PARTITION BY review_id, member, algorithm ORDER BY scored_at DESC) = 1
)"""
_LABELS = f"""labels AS (
  SELECT r.review_id, r.category, r.review_body, c.role, c.negative_max, {RATING_SQL} AS rating
  FROM (SELECT * FROM reviews QUALIFY row_number() OVER
        (PARTITION BY review_id ORDER BY received_at DESC) = 1) r
  LEFT JOIN categories c USING (category)
)"""


def _vote_sql(orders: list[int], role: str, nb_cutoff: str) -> str:
    n = len(orders)
    members = ", ".join(str(o) for o in orders)
    return f"""{_LATEST}, {_LABELS},
mem AS (SELECT category AS member FROM categories WHERE vote_order IN ({members})),
v AS (
  SELECT algorithm, review_id, avg(probability) AS a, count(probability) AS nn
  FROM latest JOIN mem USING (member)
  GROUP BY algorithm, review_id HAVING count(*) = {n}
), votes AS (
  SELECT v.algorithm, v.review_id, l.category,
         CASE WHEN nn = {n} THEN a END AS avg_probability,
         CASE WHEN nn < {n} THEN NULL WHEN round(a, 12) > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS predicted_label,
         CASE WHEN l.rating IS NULL THEN NULL
              WHEN l.rating <= (CASE WHEN v.algorithm = 'nb' THEN {nb_cutoff} ELSE 3 END) THEN 1.0
              ELSE 0.0 END::DOUBLE AS label,
         l.review_body
  FROM v JOIN labels l USING (review_id) WHERE l.role = '{role}'
)"""


_THREE_SQL = _vote_sql(THREE, "train", "l.negative_max")
_EIGHT_SQL = _vote_sql(EIGHT, "unseen", "3")

MEMBER_SOFT_VOTE_THREE_SQL = f"""WITH {_THREE_SQL}
SELECT algorithm, review_id, category, avg_probability, predicted_label, label FROM votes"""

MEMBER_SOFT_VOTE_EIGHT_SQL = f"""WITH {_EIGHT_SQL}
SELECT algorithm, review_id, category, avg_probability, predicted_label, label FROM votes"""

VOTE_MISCLASSIFIED_REVIEWS_SQL = f"""WITH {_THREE_SQL}
SELECT algorithm, review_id, category, label, predicted_label, avg_probability, review_body
FROM votes WHERE label <> predicted_label"""

_ACC = ("avg(CASE WHEN label IS NOT NULL AND predicted_label IS NOT NULL "
        "THEN (label = predicted_label)::DOUBLE END) AS accuracy, "
        "count(*) FILTER (WHERE label IS NOT NULL AND predicted_label IS NOT NULL) AS scored")

MEMBER_ENSEMBLE_ACCURACY_SQL = f"""WITH {_THREE_SQL}
SELECT algorithm, category AS dataset, {_ACC} FROM votes GROUP BY algorithm, category"""

MEMBER_UNSEEN_ACCURACY_SQL = f"""WITH {_EIGHT_SQL}
SELECT algorithm, category AS dataset, {_ACC} FROM votes GROUP BY algorithm, category"""


def _single_sql(nb_cutoff: str) -> str:
    return f"""{_LATEST}, {_LABELS},
s AS (
  SELECT s.algorithm, s.member, l.category,
         CASE WHEN l.rating IS NULL THEN NULL
              WHEN l.rating <= (CASE WHEN s.algorithm = 'nb' THEN {nb_cutoff} ELSE 3 END) THEN 1.0
              ELSE 0.0 END::DOUBLE AS label,
         CASE WHEN s.probability IS NULL THEN NULL WHEN s.probability > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE
           AS predicted_label
  FROM latest s JOIN labels l USING (review_id)
)"""


MEMBER_ACCURACY_REPORT_SQL = f"""WITH {_single_sql("l.negative_max")}
SELECT algorithm, member AS model, member AS dataset, {_ACC}
FROM s WHERE member = category GROUP BY algorithm, member"""

MEMBER_TRANSFER_MATRIX_SQL = f"""WITH {_single_sql("3")}
SELECT algorithm, member, category AS dataset, {_ACC}
FROM s GROUP BY algorithm, member, category"""

SOFT_VOTE_GAIN_SQL = f"""WITH v AS ({MEMBER_ENSEMBLE_ACCURACY_SQL}), o AS ({MEMBER_ACCURACY_REPORT_SQL})
SELECT v.algorithm, v.dataset, v.accuracy AS vote_accuracy, o.accuracy AS own_accuracy,
       v.accuracy - o.accuracy AS gain, v.scored AS vote_scored, o.scored AS own_scored
FROM v JOIN o ON o.algorithm = v.algorithm AND o.dataset = v.dataset"""

VOTE_MEMBER_SELECTION_SQL = f"""WITH {_LATEST}, {_LABELS},
p AS (SELECT algorithm, review_id, list(probability ORDER BY vote_order) AS p
      FROM latest JOIN categories c ON c.category = latest.member
      WHERE vote_order BETWEEN 1 AND 8 GROUP BY ALL HAVING count(probability) = 8),
r AS (SELECT algorithm, role, p,
             rating <= CASE WHEN algorithm = 'nb' AND role = 'train' THEN negative_max ELSE 3 END AS negative
      FROM p JOIN labels USING (review_id) WHERE rating IS NOT NULL AND role IN ('train', 'unseen')),
v AS (SELECT algorithm, role, s.range AS s,
             ((round(list_avg(list_filter(p, lambda x, i: ((s.range >> (i - 1)) & 1) = 1)), 12) > 0.5) = negative)::INT AS hit
      FROM r, range(1, 256) s),
a AS (SELECT algorithm, array_to_string(list_filter(range(1, 9), lambda k: ((s >> (k - 1)) & 1) = 1), '') AS members,
             avg(hit) FILTER (WHERE role = 'train') AS train_accuracy,
             avg(hit) FILTER (WHERE role = 'unseen') AS unseen_accuracy
      FROM v GROUP BY algorithm, s)
SELECT algorithm, members, train_accuracy, unseen_accuracy,
       CASE WHEN train_accuracy IS NOT NULL THEN rank() OVER (
         PARTITION BY algorithm ORDER BY train_accuracy DESC NULLS LAST) END::INTEGER AS rank FROM a"""

VOTE_THRESHOLD_TRADEOFF_SQL = f"""
WITH votes AS (
  SELECT algorithm, 'train' AS role, avg_probability, label FROM ({MEMBER_SOFT_VOTE_THREE_SQL})
  UNION ALL SELECT algorithm, 'unseen', avg_probability, label FROM ({MEMBER_SOFT_VOTE_EIGHT_SQL})),
counted AS (
  SELECT *, round(avg_probability, 12) > threshold / 100 AS flagged
  FROM votes, (SELECT range::INT AS threshold FROM range(101)) WHERE avg_probability IS NOT NULL AND label IS NOT NULL)
SELECT algorithm, role, threshold, count(*) AS reviews, count(*) FILTER (label = 1) AS negatives, count(*) FILTER (flagged) AS flagged,
  count(*) FILTER (flagged AND label = 1) AS found, count(*) FILTER (flagged AND label = 1) / nullif(count(*) FILTER (flagged), 0) AS precision,
  count(*) FILTER (flagged AND label = 1) / nullif(count(*) FILTER (label = 1), 0) AS recall
FROM counted GROUP BY algorithm, role, threshold"""
