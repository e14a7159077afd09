"""Product jobs: what else its buyers reviewed, what they complain about, and when they all write at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import cloud_words
from revlens.functions.validation import valid_date
from revlens.operators.complaints import complaint_words
from revlens.operators.current import clean_reviews, current_reviews
from revlens.operators.together import products_together
from revlens.plans.common_sql import CLEAN_CTE, CURRENT_CTE
from revlens.plans.inputs import stops
from revlens.plans.text_features import CLOUD_WORDS_SQL, STOPS_CTE
from revlens.sources.tables import load


def products_reviewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the ten products whose customers are most alike, to suggest what else a buyer may want."""
    return products_together(current_reviews(load(spark, tables_dir, "reviews")))


def product_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What buyers of each product complain about: words far more common in its negative reviews (up to 3 stars)."""
    rated = clean_reviews(load(spark, tables_dir, "reviews")).where("rating IS NOT NULL")
    words = cloud_words("review_body", stops(spark, tables_dir)).alias("words")
    return complaint_words(rated.select("product_id", (F.col("rating") <= 3).alias("is_negative"), words), "product_id")


def review_bursts(spark: SparkSession, tables_dir: str, least: int = 5) -> DataFrame:
    """Runs of consecutive days on which a product was reviewed, with ``least`` or more reviews, to find campaigns.

    Reviews without a rating or a valid date are left out. Days are summed first, so even a
    product with very many reviews brings at most one row a day to its sessions.
    """
    rows = clean_reviews(load(spark, tables_dir, "reviews")).where(F.col("rating").isNotNull() & valid_date("review_date"))
    days = rows.groupBy("product_id", F.to_date("review_date").alias("day")).agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    # A day lasts up to 25 hours where clocks change, and two days at least 47.
    runs = days.groupBy("product_id", F.session_window(F.col("day").cast("timestamp"), "36 hours")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("reviews"),
        (F.sum("stars") / F.sum("n")).alias("avg_rating"))
    return runs.where(F.col("reviews") >= least).drop("session_window")


# --- DuckDB statements of the expected results ---

REVIEW_BURSTS_SQL = f"""WITH {CLEAN_CTE},
d AS (SELECT product_id, TRY_CAST(review_date AS DATE) AS day, rating FROM clean
      WHERE rating IS NOT NULL AND regexp_full_match(review_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(review_date AS DATE) IS NOT NULL),
r AS (SELECT *, day - CAST(dense_rank() OVER (PARTITION BY product_id ORDER BY day) AS INTEGER) AS run FROM d)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*) AS reviews, avg(rating) AS avg_rating
FROM r GROUP BY product_id, run HAVING count(*) >= 5"""

PRODUCTS_REVIEWED_TOGETHER_SQL = f"""WITH {CURRENT_CTE},
b AS (SELECT DISTINCT customer_id, product_id FROM cur WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
s AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS shared
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT s.*, shared / (n.n + o.n - shared) AS similarity
      FROM s JOIN n USING (product_id) JOIN n o ON o.product_id = s.other_product_id)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_product_id, shared, similarity FROM r
WINDOW w AS (PARTITION BY product_id ORDER BY similarity DESC, shared DESC, other_product_id)
QUALIFY row_number() OVER w <= 10"""

PRODUCT_COMPLAINTS_SQL = f"""WITH {CLEAN_CTE}, {STOPS_CTE},
r AS (SELECT product_id, rating <= 3 AS bad, list_distinct({CLOUD_WORDS_SQL}) AS words FROM clean, stops WHERE rating IS NOT NULL),
t AS (SELECT product_id, count(*) FILTER (bad) AS n, count(*) FILTER (NOT bad) AS p FROM r GROUP BY product_id),
w AS (SELECT product_id, bad, unnest(words) AS word FROM r),
c AS (SELECT product_id, word, count(*) FILTER (bad) AS negative, count(*) FILTER (NOT bad) AS positive FROM w GROUP BY ALL),
cells AS (SELECT c.*, n, p, unnest([
    {{'o': negative, 'e': (negative + positive) * n / (n + p)}}, {{'o': positive, 'e': (negative + positive) * p / (n + p)}},
    {{'o': n - negative, 'e': (n + p - negative - positive) * n / (n + p)}},
    {{'o': p - positive, 'e': (n + p - negative - positive) * p / (n + p)}}]) AS cell
  FROM c JOIN t USING (product_id) WHERE n > 0 AND p > 0 AND negative / n > positive / p)
SELECT product_id, word, negative, positive, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score
FROM cells GROUP BY product_id, word, negative, positive HAVING score > 10.83"""
