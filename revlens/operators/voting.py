"""Soft voting over stored member scores.

Member models of the training categories wrote P(negative) for reviews into a
score table. Votes line the members up per review with one grouped aggregate
(a pivot by conditional aggregation), not with one join per member, so the
scores shuffle once on review_id.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.ratings import negative_label, parse_rating
from revlens.functions.scores import mean_of, threshold_label
from revlens.operators.current import current_reviews, latest_per_key

SCORE_KEY = ["review_id", "member", "algorithm"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """The latest score of every (review, member, algorithm); a later NULL replaces a value."""
    return latest_per_key(scores, SCORE_KEY, "scored_at")


def members_by_order(categories: DataFrame, orders: list[int]) -> list[str]:
    """Member names for vote positions, in position order.

    Reads the fixed categories dimension (one row per category) to the driver.
    """
    rows = (categories.where(F.col("vote_order").isin(orders))
            .select("category", "vote_order").collect())
    by_order = {r.vote_order: r.category for r in rows}
    missing = [o for o in orders if o not in by_order]
    if missing:
        raise ValueError(f"no category has vote_order {missing}")
    return [by_order[o] for o in orders]


def pivot_members(scores: DataFrame, members: list[str], keys: list[str]) -> DataFrame:
    """One row per ``keys`` with ``has_k`` (member k scored it) and ``probability_k``."""
    aggs = []
    for k, m in enumerate(members, start=1):
        hit = F.col("member") == F.lit(m)
        aggs.append(F.count_if(hit).alias(f"has_{k}"))
        aggs.append(F.max(F.when(hit, F.col("probability"))).alias(f"probability_{k}"))
    return scores.where(F.col("member").isin(members)).groupBy(*keys).agg(*aggs)


def soft_vote(latest: DataFrame, members: list[str]) -> DataFrame:
    """Mean member probability per (algorithm, review_id) where every member has scored.

    ``avg_probability`` is NULL if any member's probability is NULL; the
    prediction rounds the mean to 12 places before the strict 0.5 threshold.
    """
    wide = pivot_members(latest, members, ["algorithm", "review_id"])
    complete = wide.where(F.least(*[F.col(f"has_{k}") for k in range(1, len(members) + 1)]) > 0) \
        if len(members) > 1 else wide.where(F.col("has_1") > 0)
    avg = mean_of([f"probability_{k}" for k in range(1, len(members) + 1)])
    return complete.select("algorithm", "review_id", avg.alias("avg_probability"),
                           threshold_label(avg, 0.5, digits=12).alias("predicted_label"))


def review_labels(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Current category, role, cutoff and rating of every review, from its current row."""
    cur = current_reviews(reviews).select("review_id", "category", "star_rating", "review_body")
    cats = categories.select("category", "role", "negative_max")
    return cur.join(cats, "category", "left").withColumn("rating", parse_rating("star_rating"))


def label_for(algorithm: F.Column, cutoff_nb: F.Column | int, cutoff_lr: int = 3) -> F.Column:
    """Class label; naive Bayes members use the category cutoff, logistic ones ``cutoff_lr``."""
    nb_cut = cutoff_nb if isinstance(cutoff_nb, F.Column) else F.lit(cutoff_nb)
    cutoff = F.when(algorithm == F.lit("nb"), nb_cut).otherwise(F.lit(cutoff_lr))
    return negative_label("rating", cutoff)


def accuracy_by(df: DataFrame, keys: list[str], label: str = "label",
                prediction: str = "predicted_label") -> DataFrame:
    """Share of rows with both values present where they agree, and how many such rows."""
    both = F.col(label).isNotNull() & F.col(prediction).isNotNull()
    return df.groupBy(*keys).agg(
        F.avg(F.when(both, (F.col(label) == F.col(prediction)).cast("double"))).alias("accuracy"),
        F.count_if(both).alias("scored"),
    )


def join_members(scores: DataFrame, members: list[str]) -> DataFrame:
    """Inner equi-join of the members' score rows on review_id, repeats multiplied out.

    Each member's filter reaches the scan, so every score row is shuffled once,
    by its own member's branch; the chain of joins keeps the review_id
    partitioning of its left side, and small members are broadcast.
    """
    base = scores.select("review_id", "member", "probability")
    out = None
    for k, m in enumerate(members, start=1):
        side = base.where(F.col("member") == F.lit(m)).select(
            "review_id", F.col("probability").alias(f"probability_{k}"))
        out = side if out is None else out.join(side, "review_id", "inner")
    return out


def rank_member_sets(rows: DataFrame, n: int) -> DataFrame:
    """Accuracy of the vote of every non-empty set of ``n`` members, and its rank on the training role.

    ``rows`` hold ``algorithm``, ``role``, ``label`` and ``p``, the members'
    probabilities in vote order. Each row votes once per set, and the hits are
    added up before anything is shuffled: a row per algorithm, set and task.
    """
    sets = [s for size in range(1, n + 1) for s in combinations(range(1, n + 1), size)]
    votes = F.array(*(F.struct(F.lit("".join(map(str, s))).alias("members"),
                               mean_of([F.element_at("p", k) for k in s]).alias("mean")) for s in sets))
    each = rows.select("algorithm", "role", "label", F.explode(votes).alias("v"))
    hit = (threshold_label("v.mean", 0.5, digits=12) == F.col("label")).cast("double")
    sums = each.groupBy("algorithm", F.col("v.members").alias("members")).agg(
        *(F.avg(F.when(F.col("role") == role, hit)).alias(f"{role}_accuracy") for role in ("train", "unseen")))
    best_first = Window.partitionBy("algorithm").orderBy(F.col("train_accuracy").desc_nulls_last())
    return sums.withColumn("rank", F.when(F.col("train_accuracy").isNotNull(), F.rank().over(best_first)))


def threshold_tradeoff(votes: DataFrame, by: list[str]) -> DataFrame:
    """For each threshold of 0 to 100 percent what a vote flagged above it finds, per group.

    Votes are counted once by the number of thresholds below them; the report is made of those counts.
    """
    level = F.size(F.filter(F.transform(F.sequence(F.lit(0), F.lit(100)), lambda t: t / F.lit(100)),
                            lambda t: F.round("avg_probability", 12) > t))
    counts = votes.groupBy(*by, F.col("label").alias("label"), level.alias("level")).agg(F.count("*").alias("n"))
    rows = counts.withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(100))))
    flagged, negative = F.col("level") > F.col("threshold"), F.col("label") == 1.0

    def total(which):
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    report = rows.groupBy(*by, "threshold").agg(F.sum("n").alias("reviews"), total(negative).alias("negatives"), total(flagged).alias("flagged"),
                                                total(flagged & negative).alias("found"))
    return report.select("*", F.try_divide("found", "flagged").alias("precision"), F.try_divide("found", "negatives").alias("recall"))
