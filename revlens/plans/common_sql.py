"""Shared pieces of the DuckDB statements of the expected results that the tests compare jobs with.

Each statement is a constant beside its job; these are the common
table expressions they start from.
"""

# Current version of every review: its row with the greatest received_at.
CURRENT_CTE = """cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC) = 1
)"""

# Integer rating from the text: outer spaces and tabs removed, digits only.
RATING_SQL = ("CASE WHEN regexp_full_match(trim(star_rating, ' \t'), '[0-9]+') "
              "THEN TRY_CAST(trim(star_rating, ' \t') AS INTEGER) END")

# Current reviews with no NULL column, plus the integer rating.
CLEAN_CTE = CURRENT_CTE + f""",
clean AS (
  SELECT *, {RATING_SQL} AS rating FROM cur WHERE COLUMNS(*) IS NOT NULL
)"""

# Training side of the md5 split.
TRAIN_SQL = "(CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 100 < 70)"

# Columns of the review table, in table order.
REVIEW_COLUMNS = (
    "review_id", "marketplace", "customer_id", "product_id", "product_parent", "product_title",
    "product_category", "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase",
    "review_headline", "review_body", "review_date", "category", "file_id", "received_at",
)

# True when some review column is NULL.
ANY_NULL_SQL = "(" + " OR ".join(f"{c} IS NULL" for c in REVIEW_COLUMNS) + ")"
