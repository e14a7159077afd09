"""Validation of delivered reviews: volumes, repeats, versions and bad fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.validation import bad_rating, bad_votes, blank_text, valid_date
from revlens.operators.current import current_reviews

QUARANTINE_RULES = ("rating", "body", "date", "votes", "vine")


def any_null(df: DataFrame) -> F.Column:
    return F.greatest(*[F.col(c).isNull() for c in df.columns])


def volume_counts(reviews: DataFrame, by: str = "category") -> DataFrame:
    """rows, distinct reviews, copies and resent versions per ``by``.

    Rows are first reduced per (by, review_id, received_at) and then per
    (by, review_id), each with a map-side partial step.
    """
    versions = reviews.groupBy(by, "review_id", "received_at").agg(F.count(F.lit(1)).alias("n"))
    per_review = versions.groupBy(by, "review_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    out = per_review.groupBy(by).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("reviews"),
        F.sum("versions").alias("versions"),
    )
    return out.select(by, "rows", "reviews",
                      (F.col("rows") - F.col("versions")).alias("copies"),
                      (F.col("versions") - F.col("reviews")).alias("resent"))


def current_field_counts(reviews: DataFrame, by: str = "category") -> DataFrame:
    """Counts of incomplete rows and bad fields among current reviews per ``by``."""
    cur = current_reviews(reviews)
    return cur.groupBy(by).agg(
        F.count_if(any_null(cur)).alias("incomplete"),
        F.count_if(F.col("review_body").isNull()).alias("null_body"),
        F.count_if(blank_text("review_body")).alias("blank_body"),
        F.count_if(F.col("star_rating").isNotNull() & bad_rating("star_rating")).alias("bad_rating"),
        F.count_if(~valid_date("review_date")).alias("bad_date"),
    )


def quality_report(reviews: DataFrame) -> DataFrame:
    vol = volume_counts(reviews)
    fields = current_field_counts(reviews)
    out = vol.join(fields, "category", "left")
    cols = ["incomplete", "null_body", "blank_body", "bad_rating", "bad_date"]
    return out.select("category", "rows", "reviews", "copies", "resent",
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols])


def failed_rules(cur: DataFrame) -> F.Column:
    """Array of the rule names a review fails, in a fixed order."""
    checks = {
        "rating": bad_rating("star_rating"),
        "body": F.coalesce(blank_text("review_body"), F.lit(True)),
        "date": ~valid_date("review_date"),
        "votes": bad_votes("helpful_votes", "total_votes"),
        "vine": ~F.coalesce(F.col("vine").isin("Y", "N"), F.lit(False)),
    }
    return F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_RULES]),
                    lambda x: x.isNotNull())


def split_valid(cur: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows, one per review and failed rule; reviews passing every rule)."""
    tagged = cur.withColumn("_failed", failed_rules(cur))
    bad = tagged.select("review_id", F.explode("_failed").alias("reason"), "category", "file_id")
    good = tagged.where(F.size("_failed") == 0).drop("_failed")
    return bad, good


def review_versions(reviews: DataFrame) -> DataFrame:
    """Reviews delivered more than once, with their versions, copies and first and last arrival."""
    per = reviews.groupBy("review_id").agg(
        F.count_distinct("received_at").alias("versions"),
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min_by("file_id", "received_at").alias("first_file"),
        F.max_by("file_id", "received_at").alias("last_file"),
    )
    return per.where(F.col("copies") > 1)


def reconcile_deliveries(deliveries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Announced against stored rows for every loaded file."""
    files = (deliveries.where(F.col("loaded"))
             .dropDuplicates(["file_id"])
             .select("file_id", "category", "declared_rows"))
    per_id = reviews.groupBy("file_id", "review_id").agg(F.count(F.lit(1)).alias("n"))
    stored = per_id.groupBy("file_id").agg(F.sum("n").alias("stored_rows"),
                                           F.count(F.lit(1)).alias("distinct_reviews"))
    out = files.join(stored, "file_id", "left")
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "file_id", "category", "declared_rows",
        stored_rows.alias("stored_rows"),
        F.coalesce(F.col("distinct_reviews"), F.lit(0)).cast("bigint").alias("distinct_reviews"),
        (F.col("declared_rows") == stored_rows).alias("matches"),
    )
