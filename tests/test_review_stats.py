"""Cleaning and rating statistics against DuckDB statements of the expected results."""

from __future__ import annotations

import pytest

from revlens.plans import review_stats as rs
from tests.compare import assert_same, duck

CASES = [
    (rs.drop_incomplete_reviews, rs.DROP_INCOMPLETE_REVIEWS_SQL),
    (rs.parse_star_rating, rs.PARSE_STAR_RATING_SQL),
    (rs.labelled_reviews, rs.LABELLED_REVIEWS_SQL),
    (rs.vine_reviews, rs.VINE_REVIEWS_SQL),
    (rs.lookup_product_reviews, rs.LOOKUP_PRODUCT_REVIEWS_SQL),
    (rs.preview_reviews, rs.PREVIEW_REVIEWS_SQL),
    (rs.total_votes_distribution, rs.TOTAL_VOTES_DISTRIBUTION_SQL),
    (rs.vine_segment_summary, rs.VINE_SEGMENT_SUMMARY_SQL),
    (rs.avg_rating_by_vine, rs.AVG_RATING_BY_VINE_SQL),
    (rs.vine_share, rs.VINE_SHARE_SQL),
    (rs.rating_distribution_by_category, rs.RATING_DISTRIBUTION_BY_CATEGORY_SQL),
    (rs.category_avg_rating, rs.CATEGORY_AVG_RATING_SQL),
    (rs.vine_rating_by_category, rs.VINE_RATING_BY_CATEGORY_SQL),
    (rs.top_reviewed_products, rs.TOP_REVIEWED_PRODUCTS_SQL),
    (rs.sentiment_balance_by_category, rs.SENTIMENT_BALANCE_BY_CATEGORY_SQL),
    (rs.train_test_split, rs.TRAIN_TEST_SPLIT_SQL),
    (rs.sentiment_label_index, rs.SENTIMENT_LABEL_INDEX_SQL),
    (rs.rating_before_review, rs.RATING_BEFORE_REVIEW_SQL),
    (rs.review_text_lengths, rs.REVIEW_TEXT_LENGTHS_SQL),
    (rs.strip_review_punctuation, rs.STRIP_REVIEW_PUNCTUATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
