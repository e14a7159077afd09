"""Positions in a global order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revlens.operators.ranking import with_positions


def test_positions_follow_the_order(spark):
    rng = random.Random(3)
    # One value holds a third of the rows, and some rows are equal.
    rows = [(rng.choice([7, 7, rng.randint(0, 50), rng.randint(0, 5000)]), rng.choice("abcdef")) for _ in range(5000)]
    found = with_positions(spark.createDataFrame(rows, "n int, word string").repartition(5), [F.col("n").desc(), F.col("word")]).collect()
    assert [(r.n, r.word) for r in sorted(found, key=lambda r: r["index"])] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r["index"] for r in found) == list(range(5000))


def test_no_window_over_all_rows(spark):
    plan = with_positions(spark.range(1000), [F.col("id")])._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan  # the ranges are stored, not found again
    assert plan.count("Window") == 1 and "_n#" in plan[plan.index("Window"):].splitlines()[0]


def test_no_rows(spark):
    assert with_positions(spark.range(0), [F.col("id")]).collect() == []
