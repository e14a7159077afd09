"""Streams take their input in a few batches, however many files it came in. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.session import stored_paths, table_name, workspace
from revlens.streaming import jobs
from revlens.streaming.replay import replay_ranges
from revlens.streaming.upsert import latest_generation

TEXT = ("marketplace", "customer_id", "product_id", "product_parent", "product_title", "product_category", "helpful_votes",
        "total_votes", "vine", "verified_purchase", "review_headline", "review_body")


def tables(spark, folder: str, files: int) -> str:
    """400 reviews, one a day as they arrive, the first 50 of them sent again; three members' scores of each review."""
    n = F.col("id")
    at = F.timestamp_seconds(1_400_000_000 + n * 86_400)
    rows = spark.range(450).select(
        F.concat(F.lit("R"), n % 400).alias("review_id"), *(F.lit("x").alias(c) for c in TEXT), (n % 5 + 1).cast("string").alias("star_rating"),
        F.to_date(at).cast("string").alias("review_date"), F.lit("Toys").alias("category"), n.alias("file_id"), at.alias("received_at"))
    members = F.explode(F.array(*map(F.lit, "abc"))).alias("member")
    scores = rows.select("review_id", members, F.lit("nb").alias("algorithm"), (F.col("file_id") / 450).alias("probability"),
                         F.col("received_at").alias("scored_at"))
    categories = spark.createDataFrame([("a", "train", 3, 3), ("b", "train", 4, 3), ("c", "train", 5, 3), ("Toys", "train", 8, 3)],
                                       "category string, role string, vote_order int, negative_max int")
    for name, df in (("reviews", rows), ("member_scores", scores), ("categories", categories)):
        df.repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return folder


def batches(spark, folder: str, stream: str) -> int:
    return len(stored_paths(spark, workspace(spark, folder, "streams", stream, "checkpoint", "commits", "[0-9]*")))


def test_votes_take_few_batches(spark, tmp_path):
    folder = tables(spark, str(tmp_path), 6)
    assert jobs.streaming_member_vote(spark, folder).count() == 400
    assert batches(spark, folder, "member_vote") == 4


def test_category_figures_keep_no_text(spark, tmp_path):
    folder = tables(spark, str(tmp_path), 6)
    stats = jobs.streaming_category_rating_stats(spark, folder).first()
    # Reviews 50 to 399 have their first version, 0 to 49 the one of 400 to 449: all ratings come equally often.
    assert (stats.reviews, stats.rated, stats.avg_rating) == (400, 400, 3.0)
    assert batches(spark, folder, "category_stats") == 4
    state, _ = latest_generation(spark, table_name(folder, "stats_reviews"), workspace(spark, folder, "tables", "stats_reviews"))
    assert "review_body" not in spark.table(state).columns


def test_ingest_takes_few_batches(spark, tmp_path):
    folder = tables(spark, str(tmp_path), 6)
    stored = jobs.streaming_review_ingest(spark, folder)
    assert stored.count() == 400 and stored.where("file_id >= 400").count() == 50
    assert batches(spark, folder, "review_ingest") == 4


def test_ingest_shuffles_no_range_and_sorts_no_compacted_row(spark, tmp_path):
    """Ranges keep the files that their input's splits give; the compacted table is returned without a search for versions."""
    folder = tables(spark, str(tmp_path), 6)
    stored = jobs.streaming_review_ingest(spark, folder)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan
    replayed = stored_paths(spark, workspace(spark, folder, "streams", "review_ingest", "input", "*.parquet"))
    assert len(replayed) > 4
    assert jobs.streaming_review_ingest(spark, folder).count() == stored.count() == 400


def test_stopped_ingest_takes_what_was_written(spark, tmp_path):
    folder = tables(spark, str(tmp_path), 2)
    reviews = spark.read.parquet(f"{folder}/reviews.parquet")
    stops = replay_ranges(reviews, "received_at", workspace(spark, folder, "streams", "review_ingest", "input"))
    assert len(list(stops)) == 4  # all ranges are written, and none was read
    assert jobs.streaming_review_ingest(spark, folder).count() == 400


def test_daily_counts_do_not_depend_on_files(spark, tmp_path):
    """A batch that held a part of a range would close days whose reviews are in the other parts."""
    found = [{(r.review_day, r.reviews) for r in jobs.streaming_daily_review_counts(spark, tables(spark, f"{tmp_path}/{n}", n)).collect()}
             for n in (1, 6)]
    assert found[0] == found[1] and len(found[0]) > 300


def test_daily_counts_replay_no_text(spark, tmp_path):
    folder = tables(spark, str(tmp_path), 2)
    assert jobs.streaming_daily_review_counts(spark, folder).count() > 300
    replayed = spark.read.parquet(workspace(spark, folder, "streams", "daily_counts", "input"))
    assert sorted(replayed.columns) == ["category", "received_at", "review_date", "review_id"] and replayed.count() == 450
