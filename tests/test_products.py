"""Products reviewed together, product complaints and bursts of reviews, against DuckDB statements of the expected results."""

from __future__ import annotations

import random
import re

import pytest

from revlens.operators import together
from revlens.operators.together import products_together
from revlens.plans import products
from tests.compare import assert_same, duck

CASES = [(products.products_reviewed_together, products.PRODUCTS_REVIEWED_TOGETHER_SQL),
         (products.product_complaints, products.PRODUCT_COMPLAINTS_SQL),
         (products.review_bursts, products.REVIEW_BURSTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("active,pairs_per_task", [(0, 1_000_000), (3, 1_000_000), (12, 1_000_000), (3, 20)])
def test_very_active_customers_count_in_full(spark, monkeypatch, active, pairs_per_task):
    """Each limit for very active customers, and each number of tasks, gives what counting all pairs gives."""
    monkeypatch.setattr(together, "PAIRS_PER_TASK", pairs_per_task)
    rng = random.Random(5)
    bought = {(f"c{c}", f"p{rng.randrange(40):02d}") for c in range(30) for _ in range(30 if c < 4 else rng.randrange(6))}
    buyers = {}
    for c, p in bought:
        buyers.setdefault(p, set()).add(c)
    want = set()
    for p, own in buyers.items():
        found = sorted((-len(own & o) / len(own | o), -len(own & o), q) for q, o in buyers.items() if q != p and len(own & o) > 1)
        want |= {(p, k, q, -n) for k, (_, n, q) in enumerate(found[:10], 1)}
    rows = spark.createDataFrame([*bought, *list(bought)[:9], ("c1", None), (None, "p01")], "customer_id string, product_id string")
    assert {tuple(r)[:4] for r in products_together(rows, active=active).collect()} == want and want


def test_pairs_are_counted_by_number(spark):
    """Each pair of products is shuffled once, as two numbers, and not as two texts in either order."""
    rows = spark.createDataFrame([(f"c{c}", f"p{p}") for c in range(3) for p in range(3)], "customer_id string, product_id string")
    found = products_together(rows)
    assert found.count() == 6
    assert "(number#" in found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [number#")[1]


def test_tasks_are_dealt_by_the_pairs_that_they_make(spark, monkeypatch):
    """Few rows can make many pairs, so the number of tasks that list them follows the pairs."""
    monkeypatch.setattr(together, "PAIRS_PER_TASK", 100)
    rows = spark.createDataFrame([(f"c{c}", f"p{p}") for c in range(20) for p in range(10)], "customer_id string, product_id string")
    plan = products_together(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"RepartitionByExpression \[customer_id#\d+\], (\d+)", plan) == ["21"]  # 20 customers with 10 x 10 pairs


def test_a_customer_with_many_groups_is_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(together, "PAIRS_PER_TASK", 100)
    held = spark.createDataFrame([("a", g) for g in range(40)] + [("b", g) for g in range(3)], "customer_id string, group long")
    counted = together.shared_by_groups(held)
    assert {tuple(r) for r in counted.collect()} == {(g, o, 1 + (o < 3)) for o in range(40) for g in range(o + 1)}
    assert "part#" in counted._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[1]


def test_no_reviews_give_no_products(spark):
    for rows in ([], [(None, "p1"), ("c1", None)], [("c1", "p1")] * 3):
        assert products_together(spark.createDataFrame(rows, "customer_id string, product_id string")).collect() == []
