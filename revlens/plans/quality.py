"""Validation jobs: quality report, quarantine, repeated deliveries, reconciliation."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import quality
from revlens.operators.current import current_reviews
from revlens.plans.common_sql import ANY_NULL_SQL, CURRENT_CTE
from revlens.sources.catalog import write_table
from revlens.sources.tables import load

# DuckDB pieces shared by the statements of expected results below.
_BAD_RATING_SQL = ("coalesce(NOT (CASE WHEN regexp_full_match(trim(star_rating, ' \t'), '[0-9]+') "
                   "THEN TRY_CAST(trim(star_rating, ' \t') AS INTEGER) END BETWEEN 1 AND 5), true)")
_BLANK_SQL = "regexp_full_match(review_body, '[ \\t\\n\\r\\f\\x0B]*')"
_VALID_DATE_SQL = ("coalesce(regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                   "AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL, false)")
_BAD_VOTES_SQL = ("coalesce(NOT (regexp_full_match(helpful_votes, '[0-9]+') "
                  "AND regexp_full_match(total_votes, '[0-9]+')) "
                  "OR TRY_CAST(helpful_votes AS DECIMAL(38,0)) > TRY_CAST(total_votes AS DECIMAL(38,0)), true)")


def review_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: volume, repeats, resent versions, missing and malformed fields.

    Every run appends its report to a stored table partitioned by load (the
    time of the run), so earlier loads' reports stay for comparison; the
    run's own report is returned as read back.
    """
    report = quality.quality_report(load(spark, tables_dir, "reviews"))
    load_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    stored = write_table(report.withColumn("load_id", F.lit(load_id)), tables_dir, "review_quality_report",
                         partition_by=["load_id"], mode="append")
    return stored.where(F.col("load_id") == load_id).drop("load_id")


REVIEW_QUALITY_REPORT_SQL = f"""
WITH {CURRENT_CTE},
vol AS (
  SELECT category, count(*) AS rows, count(DISTINCT review_id) AS reviews,
         count(*) - count(DISTINCT (review_id, received_at)) AS copies,
         count(DISTINCT (review_id, received_at)) - count(DISTINCT review_id) AS resent
  FROM reviews GROUP BY category
), f AS (
  SELECT category,
         count(*) FILTER (WHERE {ANY_NULL_SQL}) AS incomplete,
         count(*) FILTER (WHERE review_body IS NULL) AS null_body,
         count(*) FILTER (WHERE {_BLANK_SQL}) AS blank_body,
         count(*) FILTER (WHERE star_rating IS NOT NULL AND {_BAD_RATING_SQL}) AS bad_rating,
         count(*) FILTER (WHERE NOT {_VALID_DATE_SQL}) AS bad_date
  FROM cur GROUP BY category
)
SELECT vol.category, rows, reviews, copies, resent,
       coalesce(incomplete, 0) AS incomplete, coalesce(null_body, 0) AS null_body,
       coalesce(blank_body, 0) AS blank_body, coalesce(bad_rating, 0) AS bad_rating,
       coalesce(bad_date, 0) AS bad_date
FROM vol LEFT JOIN f USING (category)
"""


def quarantine_invalid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews failing validation, one row per failed rule.

    Writes the quarantine table and the validated review table (reviews that
    pass every rule), and returns the quarantine table as read back.
    """
    cur = current_reviews(load(spark, tables_dir, "reviews"))
    bad, good = quality.split_valid(cur)
    write_table(good, tables_dir, "validated_reviews", partition_by=["category"])
    return write_table(bad, tables_dir, "quarantined_reviews")


QUARANTINE_INVALID_REVIEWS_SQL = f"""
WITH {CURRENT_CTE},
t AS (
  SELECT review_id, category, file_id,
         [CASE WHEN {_BAD_RATING_SQL} THEN 'rating' END,
          CASE WHEN coalesce({_BLANK_SQL}, true) THEN 'body' END,
          CASE WHEN NOT {_VALID_DATE_SQL} THEN 'date' END,
          CASE WHEN {_BAD_VOTES_SQL} THEN 'votes' END,
          CASE WHEN NOT coalesce(vine IN ('Y', 'N'), false) THEN 'vine' END] AS reasons
  FROM cur
)
SELECT review_id, reason, category, file_id
FROM (SELECT review_id, category, file_id, unnest(reasons) AS reason FROM t)
WHERE reason IS NOT NULL
"""


def duplicate_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews delivered more than once, with versions, copies and first and last arrival."""
    return quality.review_versions(load(spark, tables_dir, "reviews"))


DUPLICATE_REVIEW_VERSIONS_SQL = """
SELECT review_id, count(DISTINCT received_at) AS versions, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received,
       arg_min(file_id, received_at) AS first_file, arg_max(file_id, received_at) AS last_file
FROM reviews GROUP BY review_id HAVING count(*) > 1
"""


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded file's announced row count against the rows stored for it."""
    return quality.reconcile_deliveries(load(spark, tables_dir, "deliveries"),
                                        load(spark, tables_dir, "reviews"))


DELIVERY_RECONCILIATION_SQL = """
WITH files AS (
  SELECT DISTINCT ON (file_id) file_id, category, declared_rows FROM deliveries WHERE loaded
), s AS (
  SELECT file_id, count(*) AS stored_rows, count(DISTINCT review_id) AS distinct_reviews
  FROM reviews GROUP BY file_id
)
SELECT file_id, category, declared_rows,
       CAST(coalesce(stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(coalesce(distinct_reviews, 0) AS BIGINT) AS distinct_reviews,
       declared_rows = coalesce(stored_rows, 0) AS matches
FROM files LEFT JOIN s USING (file_id)
"""
