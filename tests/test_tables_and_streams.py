"""Stored tables against DuckDB, and streams against their batch equivalents."""

from __future__ import annotations

import time

import pytest
from revlens.plans import member_votes as mv
from revlens.plans import review_stats as rs
from revlens.streaming import jobs
from tests.compare import assert_same, duck, rows


def test_streaming_stats_equal_batch(spark, odd_dir):
    got = jobs.streaming_category_rating_stats(spark, odd_dir).toPandas()
    cur = duck(odd_dir).execute(rs.CATEGORY_AVG_RATING_SQL).df()
    counts = duck(odd_dir).execute(
        rs.VINE_RATING_BY_CATEGORY_SQL.replace("GROUP BY category, vine", "GROUP BY category")
        .replace("SELECT category, vine,", "SELECT category,")).df()
    want = cur.merge(counts[["category", "reviews"]], on="category")[["category", "reviews", "rated", "avg_rating"]]
    assert rows(got, list(want.columns)) == rows(want, list(want.columns))


def test_streaming_vote_equals_batch(spark, odd_dir):
    got = jobs.streaming_member_vote(spark, odd_dir)
    assert_same(got, duck(odd_dir), mv.MEMBER_SOFT_VOTE_THREE_SQL)


def test_daily_counts_are_positive(spark, odd_dir):
    out = jobs.streaming_daily_review_counts(spark, odd_dir).collect()
    assert all(r.reviews > 0 for r in out)
    assert len({(r.category, r.review_day) for r in out}) == len(out)


def test_daily_counts_drop_late_rows(spark, tmp_path):
    """Made-up arrivals: a third file brings a day far behind the watermark, which is dropped."""
    schema = "review_id string, category string, review_date string"
    src = str(tmp_path / "in")
    first = [("a", "Toys", "2017-03-01"), ("b", "Toys", "2017-03-01"), ("a", "Toys", "2017-03-01"),
             ("c", "Toys", "2017-03-20"), ("d", "Toys", "2017/03/20")]
    second = [("f", "Toys", "2017-06-01")]
    third = [("e", "Toys", "2016-11-02"), ("g", "Toys", "2017-09-01")]
    for rows in (first, second, third):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src, mode="append")
        time.sleep(1.1)  # distinct file times keep the arrival order
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    q = (jobs.daily_counts(stream, "30 days").writeStream.outputMode("append").format("memory")
         .queryName("daily_test").option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(str(r.review_day), r.reviews) for r in spark.table("daily_test").collect()}
    assert ("2017-03-01", 2) in got
    assert ("2017-03-20", 2) in got
    assert not any(day.startswith("2016-11") for day, _ in got)


def test_stream_rerun_changes_nothing(spark, odd_dir):
    first = jobs.streaming_review_ingest(spark, odd_dir)
    a = rows(first.toPandas(), ["review_id", "received_at", "file_id"])
    b = rows(jobs.streaming_review_ingest(spark, odd_dir).toPandas(), ["review_id", "received_at", "file_id"])
    assert a == b
