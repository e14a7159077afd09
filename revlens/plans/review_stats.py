"""Cleaning and rating-statistics jobs over the review table.

All of them start from the cleaned reviews: the current version of every
review, complete rows only, with an integer rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.ratings import negative_label, parse_rating, sentiment
from revlens.functions.split import is_training, split_side
from revlens.functions.text import strip_punctuation, text_length
from revlens.functions.validation import valid_date
from revlens.operators import stats
from revlens.operators.current import clean_reviews, current_reviews, drop_incomplete
from revlens.plans.common_sql import CLEAN_CTE, CURRENT_CTE, RATING_SQL, TRAIN_SQL
from revlens.sources.tables import load

HOT_PRODUCT = "PZ8Q4K2M7X"


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_reviews(load(spark, tables_dir, "reviews"))


def drop_incomplete_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows with a value in every column, repeats kept."""
    return drop_incomplete(load(spark, tables_dir, "reviews")).select(
        "review_id", "star_rating", "review_body", "category", "file_id", "received_at")


DROP_INCOMPLETE_REVIEWS_SQL = """
SELECT review_id, star_rating, review_body, category, file_id, received_at
FROM reviews WHERE COLUMNS(*) IS NOT NULL
"""


def parse_star_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each raw rating text became, with its row count."""
    r = load(spark, tables_dir, "reviews")
    return (r.groupBy(F.col("star_rating").alias("raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw", parse_rating("raw").alias("rating"), "rows"))


PARSE_STAR_RATING_SQL = f"""
SELECT star_rating AS raw, {RATING_SQL} AS rating, count(*) AS rows
FROM reviews GROUP BY star_rating
"""


def labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews with their sentiment (cutoff 3; a NULL rating is positive)."""
    return _clean(spark, tables_dir).select(
        "review_id", "category", "rating", sentiment("rating").alias("sentiment"))


LABELLED_REVIEWS_SQL = f"""
WITH {CLEAN_CTE}
SELECT review_id, category, rating,
       CASE WHEN rating <= 3 THEN 'negative' ELSE 'positive' END AS sentiment
FROM clean
"""


def vine_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews written under the reviewer programme (vine exactly 'Y')."""
    return (_clean(spark, tables_dir).where(F.col("vine") == "Y")
            .select("review_id", "category", "rating", "vine"))


VINE_REVIEWS_SQL = f"""
WITH {CLEAN_CTE}
SELECT review_id, category, rating, vine FROM clean WHERE vine = 'Y'
"""


def lookup_product_reviews(spark: SparkSession, tables_dir: str,
                           product_id: str = HOT_PRODUCT) -> DataFrame:
    """All cleaned reviews of one product, with the columns an analyst reads."""
    return (_clean(spark, tables_dir).where(F.col("product_id") == product_id)
            .select("review_id", "product_id", "helpful_votes", "total_votes",
                    "verified_purchase", "review_body", sentiment("rating").alias("sentiment")))


LOOKUP_PRODUCT_REVIEWS_SQL = f"""
WITH {CLEAN_CTE}
SELECT review_id, product_id, helpful_votes, total_votes, verified_purchase, review_body,
       CASE WHEN rating <= 3 THEN 'negative' ELSE 'positive' END AS sentiment
FROM clean WHERE product_id = '{HOT_PRODUCT}'
"""


def preview_reviews(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n cleaned reviews in review_id order."""
    return stats.first_rows(_clean(spark, tables_dir), n, "review_id").select(
        "rank", "review_id", "category", "star_rating", "review_body")


PREVIEW_REVIEWS_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY review_id) AS INTEGER) AS rank,
       review_id, category, star_rating, review_body
FROM clean ORDER BY review_id LIMIT 20
"""


def total_votes_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews per total_votes text."""
    return stats.value_counts(_clean(spark, tables_dir), "total_votes")


TOTAL_VOTES_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE}
SELECT total_votes, count(*) AS reviews FROM clean GROUP BY total_votes
"""


def vine_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean rating of the 'Y' and 'N' segments, both always present."""
    return stats.segment_summary(_clean(spark, tables_dir), "vine", ("Y", "N"))


VINE_SEGMENT_SUMMARY_SQL = f"""
WITH {CLEAN_CTE}, seg(vine) AS (VALUES ('Y'), ('N'))
SELECT seg.vine, count(clean.review_id) AS reviews, avg(clean.rating) AS avg_rating
FROM seg LEFT JOIN clean ON clean.vine = seg.vine
GROUP BY seg.vine
"""


def avg_rating_by_vine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per vine value as delivered."""
    return stats.avg_rating_by(_clean(spark, tables_dir), ["vine"]).select(
        "vine", "avg_rating", "reviews", "rated")


AVG_RATING_BY_VINE_SQL = f"""
WITH {CLEAN_CTE}
SELECT vine, avg(rating) AS avg_rating, count(*) AS reviews, count(rating) AS rated
FROM clean GROUP BY vine
"""


def vine_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of cleaned reviews per vine value."""
    return stats.share_by(_clean(spark, tables_dir), "vine").select("vine", "reviews", "percent")


VINE_SHARE_SQL = f"""
WITH {CLEAN_CTE}
SELECT vine, count(*) AS reviews, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM clean GROUP BY vine
"""


def rating_distribution_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per rating in each category, most frequent first."""
    return stats.ranked_counts(_clean(spark, tables_dir), "category", "rating").select(
        "category", "rating", "reviews", "rank")


RATING_DISTRIBUTION_BY_CATEGORY_SQL = f"""
WITH {CLEAN_CTE}
SELECT category, rating, count(*) AS reviews,
       CAST(row_number() OVER (PARTITION BY category
                               ORDER BY count(*) DESC, rating ASC NULLS LAST) AS INTEGER) AS rank
FROM clean GROUP BY category, rating
"""


def category_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per category."""
    return stats.avg_rating_by(_clean(spark, tables_dir), ["category"]).select(
        "category", "avg_rating", "rated")


CATEGORY_AVG_RATING_SQL = f"""
WITH {CLEAN_CTE}
SELECT category, avg(rating) AS avg_rating, count(rating) AS rated FROM clean GROUP BY category
"""


def vine_rating_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and count per category and vine value: do programme reviewers rate differently?"""
    return stats.avg_rating_by(_clean(spark, tables_dir), ["category", "vine"]).select(
        "category", "vine", "reviews", "avg_rating")


VINE_RATING_BY_CATEGORY_SQL = f"""
WITH {CLEAN_CTE}
SELECT category, vine, count(*) AS reviews, avg(rating) AS avg_rating
FROM clean GROUP BY category, vine
"""


def top_reviewed_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k products with the most cleaned reviews, titled by their smallest review_id."""
    return stats.top_groups(_clean(spark, tables_dir), "product_id", k,
                            carry="product_title", carry_order="review_id")


TOP_REVIEWED_PRODUCTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank,
       product_id, arg_min(product_title, review_id) AS product_title, count(*) AS reviews
FROM clean GROUP BY product_id ORDER BY reviews DESC, product_id LIMIT 10
"""


def _with_cutoffs(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    cats = load(spark, tables_dir, "categories").select("category", "negative_max", "role", "vote_order")
    return df.join(cats, "category", "left")


def sentiment_balance_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative and positive counts per category, overall and among training rows."""
    rows = _with_cutoffs(spark, tables_dir, _clean(spark, tables_dir).where(F.col("rating").isNotNull()))
    neg = F.col("rating") <= F.col("negative_max")
    train = is_training("review_id")
    out = rows.groupBy("category").agg(
        F.count_if(neg).alias("negative"),
        F.count_if(~neg).alias("positive"),
        F.count_if(neg & train).alias("train_negative"),
        F.count_if(~neg & train).alias("train_positive"),
    )
    return out.withColumn("both_classes", (F.col("train_negative") > 0) & (F.col("train_positive") > 0))


SENTIMENT_BALANCE_BY_CATEGORY_SQL = f"""
WITH {CLEAN_CTE},
r AS (SELECT clean.*, c.negative_max FROM clean LEFT JOIN categories c USING (category)
      WHERE rating IS NOT NULL)
SELECT category,
       count(*) FILTER (WHERE rating <= negative_max) AS negative,
       count(*) FILTER (WHERE NOT rating <= negative_max) AS positive,
       count(*) FILTER (WHERE rating <= negative_max AND {TRAIN_SQL}) AS train_negative,
       count(*) FILTER (WHERE NOT rating <= negative_max AND {TRAIN_SQL}) AS train_positive,
       (count(*) FILTER (WHERE rating <= negative_max AND {TRAIN_SQL}) > 0
        AND count(*) FILTER (WHERE NOT rating <= negative_max AND {TRAIN_SQL}) > 0) AS both_classes
FROM r GROUP BY category
"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or holdout side of every cleaned review, from its review_id alone."""
    return _clean(spark, tables_dir).select("review_id", "category", split_side("review_id").alias("side"))


TRAIN_TEST_SPLIT_SQL = f"""
WITH {CLEAN_CTE}
SELECT review_id, category, CASE WHEN {TRAIN_SQL} THEN 'train' ELSE 'holdout' END AS side FROM clean
"""


def sentiment_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric class label of every rated cleaned review: 1.0 negative, 0.0 positive."""
    rows = _with_cutoffs(spark, tables_dir, _clean(spark, tables_dir).where(F.col("rating").isNotNull()))
    return rows.select("review_id", "category",
                       sentiment("rating", F.col("negative_max")).alias("sentiment"),
                       negative_label("rating", F.col("negative_max")).alias("label"))


SENTIMENT_LABEL_INDEX_SQL = f"""
WITH {CLEAN_CTE}
SELECT review_id, category,
       CASE WHEN rating <= c.negative_max THEN 'negative' ELSE 'positive' END AS sentiment,
       CASE WHEN rating <= c.negative_max THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM clean LEFT JOIN categories c USING (category) WHERE rating IS NOT NULL
"""


def review_text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every current review body in code points."""
    lengths = load(spark, tables_dir, "reviews").withColumn("chars", text_length("review_body"))
    return current_reviews(lengths).select("review_id", "chars")


REVIEW_TEXT_LENGTHS_SQL = f"""
WITH {CURRENT_CTE}
SELECT review_id, CAST(length(review_body) AS INTEGER) AS chars FROM cur
"""


def strip_review_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current review body with ASCII punctuation deleted."""
    cur = current_reviews(load(spark, tables_dir, "reviews"))
    return cur.select("review_id", strip_punctuation("review_body").alias("clean_body"))


STRIP_REVIEW_PUNCTUATION_SQL = f"""
WITH {CURRENT_CTE}
SELECT review_id, regexp_replace(review_body, '[!-/:-@\\[-`{{-~]', '', 'g') AS clean_body FROM cur
"""


def rating_before_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's rating beside the mean rating that its product had on earlier days, which the buyer saw.

    Reviews of the same day don't count, and those without a rating or a valid date are left out.
    """
    rows = _clean(spark, tables_dir).where(F.col("rating").isNotNull() & valid_date("review_date"))
    rows = rows.select("review_id", "product_id", F.to_date("review_date").alias("review_day"), "rating")
    found = stats.mean_before(rows, "product_id", "review_day", "rating")
    return found.select("review_id", "product_id", "review_day", "rating", F.col("earlier").alias("earlier_reviews"), "earlier_avg")


RATING_BEFORE_REVIEW_SQL = f"""WITH {CLEAN_CTE},
dated AS (
  SELECT review_id, product_id, TRY_CAST(review_date AS DATE) AS review_day, rating FROM clean
  WHERE rating IS NOT NULL AND regexp_full_match(review_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(review_date AS DATE) IS NOT NULL)
SELECT *, count(*) OVER past AS earlier_reviews, avg(rating) OVER past AS earlier_avg FROM dated
WINDOW past AS (PARTITION BY product_id ORDER BY review_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""
