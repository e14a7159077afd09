"""Votes over stored member scores against DuckDB statements of the expected results."""

from __future__ import annotations

import pytest

from revlens.plans import member_votes as mv
from tests.compare import assert_same, duck

CASES = [
    (mv.latest_member_scores, mv.LATEST_MEMBER_SCORES_SQL),
    (mv.join_member_scores, mv.JOIN_MEMBER_SCORES_SQL),
    (mv.member_soft_vote_three, mv.MEMBER_SOFT_VOTE_THREE_SQL),
    (mv.member_soft_vote_eight, mv.MEMBER_SOFT_VOTE_EIGHT_SQL),
    (mv.vote_misclassified_reviews, mv.VOTE_MISCLASSIFIED_REVIEWS_SQL),
    (mv.member_accuracy_report, mv.MEMBER_ACCURACY_REPORT_SQL),
    (mv.member_ensemble_accuracy, mv.MEMBER_ENSEMBLE_ACCURACY_SQL),
    (mv.member_unseen_accuracy, mv.MEMBER_UNSEEN_ACCURACY_SQL),
    (mv.member_transfer_matrix, mv.MEMBER_TRANSFER_MATRIX_SQL),
    (mv.soft_vote_gain, mv.SOFT_VOTE_GAIN_SQL),
    (mv.vote_threshold_tradeoff, mv.VOTE_THRESHOLD_TRADEOFF_SQL),
    (mv.vote_member_selection, mv.VOTE_MEMBER_SELECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
