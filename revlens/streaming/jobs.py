"""Streaming jobs over the review and member-score tables.

Each job replays its input table as files in arrival order, runs a checkpointed
stream to the end of the available input (``availableNow``), and returns its
maintained result. A rerun resumes from the checkpoint and processes nothing
twice; every batch write is also safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.ratings import parse_rating
from revlens.operators import voting
from revlens.operators.current import latest_per_key
from revlens.operators.quality import any_null
from revlens.session import table_name, workspace
from revlens.sources.tables import load
from revlens.streaming.replay import files_per_range, replay_files, replay_ranges
from revlens.streaming.upsert import (
    append_versions,
    compact,
    current_versions,
    merge_latest,
    read_or_none,
)

REVIEW_KEY = ["review_id"]


def _stream(spark: SparkSession, tables_dir: str, table: str, order: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """The rows of a table as a stream by ``order``, with ``columns`` (default: all)."""
    src = load(spark, tables_dir, table).select(*(columns or ["*"]))
    folder = replay_files(src, order, workspace(spark, tables_dir, "streams", name, "input"))
    # A batch for each range: the number of batches, each of which reads the stored state, doesn't grow with the files.
    return spark.readStream.schema(src.schema).option("maxFilesPerTrigger", files_per_range(spark, folder)).parquet(folder)


def _state_partitions(spark: SparkSession, tables_dir: str, table: str) -> int:
    """Partitions of a job's state, which grows with its input: sized like that, at most the session's shuffle partitions."""
    splits = load(spark, tables_dir, table).rdd.getNumPartitions()
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, 4 * splits))


def _run(stream_writer, spark: SparkSession, tables_dir: str, name: str, state_partitions: int) -> None:
    """Runs a stream to the end of the available input from its checkpoint.

    ``state_partitions`` sets the shuffle partitions of the stream's session, and so the
    buckets of tables first written by a batch. Structured Streaming fixes the number for
    stateful operators at a query's first start and keeps it in its checkpoint; the
    caller's setting is restored once the query has started.
    """
    location = workspace(spark, tables_dir, "streams", name, "checkpoint")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        q = stream_writer.option("checkpointLocation", location).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    q.awaitTermination()


def streaming_review_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams review rows into a stored table holding one current version per review.

    Merge-on-read: each batch is appended to a table bucketed on review_id,
    so a batch costs only its own rows; current versions are read with a
    shuffle-free bucketed dedupe, and the table is compacted to one row per
    review when the available input is done. Each range of arrival is ingested
    when it has been written, as a batch of however many files it has.
    """
    name = table_name(tables_dir, "review_versions")
    path = workspace(spark, tables_dir, "tables", "review_versions")
    buckets = _state_partitions(spark, tables_dir, "reviews")
    reviews, folder = load(spark, tables_dir, "reviews"), workspace(spark, tables_dir, "streams", "review_ingest", "input")
    for _ in replay_ranges(reviews, "received_at", folder):
        writer = spark.readStream.schema(reviews.schema).parquet(folder).writeStream.foreachBatch(
            lambda b, _: append_versions(b, name, path, REVIEW_KEY, buckets))
        _run(writer, spark, tables_dir, "review_ingest", buckets)
    return compact(spark, name, path, REVIEW_KEY, "received_at", buckets, reviews.schema).select(*reviews.columns)


FIGURES = ("reviews", "rated", "rating_sum")


def _figures(reviews: DataFrame) -> DataFrame:
    """What each version of a review adds to its category's figures while it is current; nothing if it is incomplete."""
    rating, complete = parse_rating("star_rating"), ~any_null(reviews)
    adds = F.lit(1), rating.isNotNull().cast("int"), F.coalesce(rating, F.lit(0))
    return reviews.select("review_id", "received_at", "category",
                          *(F.when(complete, v).otherwise(0).alias(c) for c, v in zip(FIGURES, adds)))


def streaming_category_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category counts and mean rating over current complete reviews, kept up to date per batch.

    The state holds the figures of each review's current version, not its text.
    Each batch writes the change it makes to the sums (new versions in,
    the versions they replace out) to a log partitioned by batch, before the
    state is updated; a replayed batch whose change is
    already logged only repeats the idempotent table update.
    """
    name, path = table_name(tables_dir, "stats_reviews"), workspace(spark, tables_dir, "tables", "stats_reviews")
    log = workspace(spark, tables_dir, "tables", "stats_changes")

    def apply(batch: DataFrame, batch_id: int) -> None:
        def log_change(newer: DataFrame) -> None:
            both = F.array(F.struct("category", *FIGURES),
                           F.struct(F.col("old.category").alias("category"), *((-F.col(f"old.{c}")).alias(c) for c in FIGURES)))
            totals = (newer.select(F.inline(both)).where(F.col("category").isNotNull())
                      .groupBy("category").agg(*(F.sum(c).alias(c) for c in FIGURES)))
            (totals.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log))

        logged = read_or_none(batch.sparkSession, log)
        is_new = logged is None or logged.where(F.col("batch_id") == batch_id).limit(1).count() == 0
        merge_latest(_figures(batch), name, path, REVIEW_KEY, "received_at", before=log_change if is_new else None)

    stream = _stream(spark, tables_dir, "reviews", "received_at", "category_stats")
    _run(stream.writeStream.foreachBatch(apply), spark, tables_dir, "category_stats",
         _state_partitions(spark, tables_dir, "reviews"))
    sums = spark.read.parquet(log).groupBy("category").agg(
        F.sum("reviews").alias("reviews"), F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum"))
    return sums.where(F.col("reviews") > 0).select(
        "category", F.col("reviews").cast("bigint").alias("reviews"), F.col("rated").cast("bigint").alias("rated"),
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"))


def streaming_member_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-member soft vote per review, recomputed for the reviews each batch of scores touches."""
    scores, votes = ((table_name(tables_dir, t), workspace(spark, tables_dir, "tables", t)) for t in ("stream_scores", "stream_votes"))
    members = voting.members_by_order(load(spark, tables_dir, "categories"), [3, 4, 5])
    score_key, vote_key = ["review_id", "member", "algorithm"], ["algorithm", "review_id"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        merge_latest(batch, *scores, score_key, "scored_at")
        touched = batch.select("review_id").distinct()
        latest = current_versions(s, *scores, score_key, "scored_at").join(touched, "review_id", "left_semi")
        voted = voting.soft_vote(latest, members).withColumn("_batch", F.lit(batch_id))
        merge_latest(voted, *votes, vote_key, "_batch")

    stream = _stream(spark, tables_dir, "member_scores", "scored_at", "member_vote")
    _run(stream.writeStream.foreachBatch(apply), spark, tables_dir, "member_vote",
         _state_partitions(spark, tables_dir, "member_scores"))
    cats = load(spark, tables_dir, "categories")
    labels = voting.review_labels(load(spark, tables_dir, "reviews"), cats).where(F.col("role") == "train")
    out = current_versions(spark, *votes, vote_key, "_batch").drop("_batch").join(labels, "review_id", "inner")
    return out.select("algorithm", "review_id", "category", "avg_probability", "predicted_label",
                      voting.label_for(F.col("algorithm"), F.col("negative_max")).alias("label"))


def daily_counts(reviews: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Reviews per category and review day of a review stream, closed by an event-time watermark.

    The event time is the review date (YYYY-MM-DD, or YYYY/MM/DD); rows whose
    date lies further behind the newest date seen than ``lateness`` are
    dropped, and a review resent within the allowance counts once. In append
    mode a day is emitted once the watermark passes its end. As in any
    Structured Streaming aggregate, a batch drops rows behind the watermark
    reached by the batch before it.
    """
    day = F.coalesce(F.try_to_timestamp(F.col("review_date"), F.lit("yyyy-MM-dd")),
                     F.try_to_timestamp(F.col("review_date"), F.lit("yyyy/MM/dd")))
    events = (reviews.withColumn("event_time", day).where(F.col("event_time").isNotNull())
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["review_id"]))
    counts = (events.groupBy(F.window("event_time", "1 day"), "category")
              .agg(F.count(F.lit(1)).alias("reviews")))
    return counts.select("category", F.to_date(F.col("window.start")).alias("review_day"), "reviews")


def streaming_daily_review_counts(spark: SparkSession, tables_dir: str, lateness: str = "30 days") -> DataFrame:
    """Reviews per category and review day as rows stream in by arrival, days closed after ``lateness``."""
    out = workspace(spark, tables_dir, "tables", "daily_review_counts")
    stream = _stream(spark, tables_dir, "reviews", "received_at", "daily_counts", ["review_id", "review_date", "category", "received_at"])
    writer = daily_counts(stream, lateness).writeStream.outputMode("append").format("parquet").option("path", out)
    _run(writer, spark, tables_dir, "daily_counts", _state_partitions(spark, tables_dir, "reviews"))
    return spark.read.parquet(out)


# --- DuckDB statements of the expected results ---

STREAMING_CATEGORY_RATING_STATS_SQL = """WITH cur AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC) = 1),
clean AS (SELECT *, CASE WHEN regexp_full_match(trim(star_rating, ' \t'), '[0-9]+')
                    THEN TRY_CAST(trim(star_rating, ' \t') AS INTEGER) END AS rating
          FROM cur WHERE COLUMNS(*) IS NOT NULL)
SELECT category, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating
FROM clean GROUP BY category"""
