"""Validation jobs against DuckDB statements of the expected results."""

from __future__ import annotations

import pytest

from revlens.plans import quality as q
from tests.compare import assert_same, duck

CASES = [
    (q.review_quality_report, q.REVIEW_QUALITY_REPORT_SQL),
    (q.quarantine_invalid_reviews, q.QUARANTINE_INVALID_REVIEWS_SQL),
    (q.duplicate_review_versions, q.DUPLICATE_REVIEW_VERSIONS_SQL),
    (q.delivery_reconciliation, q.DELIVERY_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_report_law(spark, mid_dir):
    rows = q.review_quality_report(spark, mid_dir).collect()
    assert rows
    for r in rows:
        assert r.rows == r.reviews + r.copies + r.resent


def test_quarantine_keys_unique(spark, odd_dir):
    df = q.quarantine_invalid_reviews(spark, odd_dir)
    assert df.count() == df.select("review_id", "reason").distinct().count()
