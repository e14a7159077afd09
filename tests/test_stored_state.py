"""Stored tables and replays survive a stop and take in what arrives later."""

from __future__ import annotations

import glob
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.functions.text import cloud_words
from revlens.operators.current import latest_of_mostly_single
from revlens.operators.features import tokenizer
from revlens.operators.text_profile import collocations
from revlens.plans.review_stats import vine_rating_by_category
from revlens.session import dataset_key, stored_paths
from revlens.sources.copies import new_copy, newest_copy, read_copy, store_copy
from revlens.streaming.replay import replay_files
from revlens.streaming.upsert import append_versions, compact, current_versions, latest_generation, merge_latest


@pytest.fixture
def versions(spark):
    return spark.range(100).select(F.concat(F.lit("R"), (F.col("id") % 40).cast("string")).alias("review_id"),
                                   F.col("id").alias("received_at"))


def test_stopped_replay_goes_on_and_takes_new_rows(spark, versions, tmp_path):
    folder = f"{tmp_path}/input"
    versions.where("received_at < 25").write.parquet(folder)  # what a replay stopped after its first range leaves
    rows = versions.union(versions.limit(3))
    for expected in (rows, rows.union(spark.createDataFrame([("new", 500)], versions.schema))):
        replay_files(expected, "received_at", folder)
        assert Counter(spark.read.parquet(folder).collect()) == Counter(expected.collect())


def test_stopped_compaction_loses_nothing(spark, versions, tmp_path):
    name, path, keys = "stopped_compaction", f"{tmp_path}/table", ["review_id"]
    append_versions(versions, name, path, keys, 4)
    # What a compaction stopped during its write leaves: files, but no mark of a commit.
    versions.limit(1).write.parquet(f"{path}/g0001_stopped")
    os.remove(f"{path}/g0001_stopped/_SUCCESS")
    assert current_versions(spark, name, path, keys, "received_at").count() == 40
    assert compact(spark, name, path, keys, "received_at", 4, versions.schema).count() == 40
    moved = latest_generation(spark, name, path)
    append_versions(spark.createDataFrame([("new", 500)], versions.schema), name, path, keys, 4)
    assert current_versions(spark, name, path, keys, "received_at").count() == 41
    assert latest_generation(spark, name, path) == moved


def test_merge_adds_only_newer_rows(spark, versions, tmp_path):
    table = ("merged_versions", f"{tmp_path}/merged", ["review_id"], "received_at")
    merge_latest(versions.repartition(8), *table, buckets=4)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{tmp_path}/merged/*/*.parquet")}
    assert before and len(before) <= 4
    small = spark.createDataFrame([("R1", 500), ("R2", 1), ("new", 7)], versions.schema)
    for _ in range(2):  # the second time nothing is newer
        merge_latest(small, *table)
        assert spark.table(latest_generation(spark, *table[:2])[0]).count() == 42
    assert all(os.path.getmtime(f) == t for f, t in before.items())
    found = dict(current_versions(spark, *table).collect())
    assert len(found) == 41 and (found["R1"], found["R2"], found["new"]) == (500, 82, 7)
    assert compact(spark, *table, 4, versions.schema, spare=0.25).count() == 41
    assert latest_generation(spark, *table[:2])[1].endswith("g0000")


def test_replaced_versions_are_told_before_the_newer_are_stored(spark, versions, tmp_path):
    """The batch is read once, also when the replaced versions are asked for."""
    table = ("told_versions", f"{tmp_path}/told", ["review_id"], "received_at")
    merge_latest(versions, *table, buckets=4)
    reads, told = spark.sparkContext.accumulator(0), []

    def read(row):
        reads.add(1)
        return row

    sent = [("R1", 500), ("R1", 400), ("R2", 1), ("new", 7)]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(sent, 1).map(read), versions.schema)
    merge_latest(batch, *table, before=lambda newer: told.extend(
        (r.review_id, r.received_at, r.old and r.old.received_at) for r in newer.collect()))
    assert sorted(told) == [("R1", 500, 81), ("new", 7, None)] and reads.value == len(sent)
    assert spark.table(latest_generation(spark, *table[:2])[0]).count() == 42


def test_compaction_counts_all_and_current_rows_in_one_pass(spark, versions, tmp_path, monkeypatch):
    """With and without replaced versions, and for an empty table."""
    def counted(df):
        raise AssertionError("the table was read for one count alone")

    for i, (rows, expected) in enumerate(((versions, 40), (versions.where("received_at < 40"), 40), (versions.limit(0), 0))):
        table = (f"compacted_{i}", f"{tmp_path}/{i}", ["review_id"])
        append_versions(rows, *table, 4)
        with monkeypatch.context() as patched:
            patched.setattr(type(rows), "count", counted)
            found = compact(spark, *table, "received_at", 4, versions.schema)
        assert found.count() == found.select("review_id").distinct().count() == expected
        assert latest_generation(spark, *table[:2])[1].endswith("g0000") == (i > 0)


def test_earlier_copies_stay_and_unfinished_ones_are_not_read(spark, tmp_path):
    path = str(tmp_path / "numbers")
    assert newest_copy(spark, path) is None
    first = store_copy(spark.range(3), path)
    store_copy(spark.range(5), path)
    unfinished = new_copy(path)
    spark.range(9).write.parquet(unfinished)
    os.remove(f"{unfinished}/_SUCCESS")
    assert (first.count(), read_copy(spark, path).count()) == (3, 5)


def test_names_of_stored_state_are_stable(tmp_path):
    before = dataset_key(str(tmp_path))
    (tmp_path / "new_delivery").write_text("x")
    assert dataset_key(str(tmp_path)) == dataset_key(f"file://{tmp_path}/") == before
    assert dataset_key("hdfs://store/reviews") == dataset_key("hdfs://store/reviews/")


def test_reports_shuffle_no_review_text(spark, small_dir):
    plan = vine_rating_by_category(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    window = plan[plan.index("Window"):]
    below = window[window.index("Project"):].splitlines()[0]
    assert "AS _complete" in below and re.search(r"[\[ ]star_rating#\d+[,\]]", below)
    assert not re.search(r"[\[ ]review_(body|headline)#\d+[,\]]", below)


def test_words_are_split_before_case_is_folded(spark):
    words = spark.createDataFrame([("İstanbul ROCKS",)], "t string").select(cloud_words("t").alias("w")).first()["w"]
    assert len(words) == 2 and words[1] == "rocks"


def test_category_with_one_distinct_word_has_no_collocation_error(spark):
    rows = spark.createDataFrame([("c", "same same same")], "category string, review_body string")
    tokens = tokenizer("review_body", "tokens").transform(rows)
    assert collocations(tokens, "tokens", [], "category").collect() == []


@pytest.mark.parametrize("most", [0, 100])
def test_rows_that_came_once_are_not_ranked(spark, most):
    rows = spark.range(50).select((F.col("id") % 45).alias("key"), F.col("id").alias("at"), F.lit("text").alias("body"))
    found = latest_of_mostly_single(rows, ["key"], "at", most)
    assert {(r.key, r.at) for r in found.collect()} == {(k, k + 45 if k < 5 else k) for k in range(45)}
    ranked = found._jdf.queryExecution().optimizedPlan().toString().split("Window [")[1]
    assert ("LeftSemi" in ranked) == (most > 0)
