"""Approximate statistics checked against exact answers within their stated bounds."""

from __future__ import annotations

import math

from revlens.plans import approx_stats as ap
from tests.compare import duck

CUR = """WITH cur AS (SELECT * FROM reviews QUALIFY row_number() OVER
         (PARTITION BY review_id ORDER BY received_at DESC) = 1)"""


def test_distinct_customers(spark, mid_dir):
    got = {r.category: (r.reviews, r.customers)
           for r in ap.approx_distinct_customers_by_category(spark, mid_dir).collect()}
    want = duck(mid_dir).execute(f"""{CUR} SELECT category, count(*), count(DISTINCT customer_id)
        FROM cur WHERE customer_id IS NOT NULL GROUP BY category""").fetchall()
    assert len(got) == len(want)
    for cat, n, d in want:
        assert got[cat][0] == n
        if d < 100:
            assert got[cat][1] == d
        else:
            assert abs(got[cat][1] - d) <= 0.05 * d


def test_length_quantiles(spark, odd_dir):
    got = ap.approx_review_length_quantiles(spark, odd_dir).collect()
    con = duck(odd_dir)
    lengths = {}
    for cat, ln in con.execute(f"{CUR} SELECT category, length(review_body) FROM cur "
                               "WHERE review_body IS NOT NULL").fetchall():
        lengths.setdefault(cat, []).append(ln)
    assert len(got) == 3 * len(lengths)
    for r in got:
        xs = sorted(lengths[r.category])
        n = len(xs)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.chars]
        assert ranks, "answer must occur in the data"
        assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_top_products(spark, mid_dir):
    got = {r.product_id: r.reviews for r in ap.approx_top_products(spark, mid_dir).collect()}
    con = duck(mid_dir)
    n = con.execute(f"{CUR} SELECT count(*) FROM cur").fetchone()[0]
    truth = dict(con.execute(f"{CUR} SELECT product_id, count(*) FROM cur GROUP BY product_id").fetchall())
    assert "PZ8Q4K2M7X" in got
    for p, c in truth.items():
        if c >= 0.01 * n:
            assert p in got
    for p, est in got.items():
        assert truth[p] >= 0.005 * n
        assert abs(truth[p] - est) <= 0.001 * n
