"""Text jobs against DuckDB statements of the expected results and MLlib's own hashing."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from revlens.functions.split import is_training
from revlens.operators import features, text_profile
from revlens.plans import text_features as tf
from revlens.plans.common_sql import REVIEW_COLUMNS
from revlens.plans.inputs import category_rows
from tests.compare import assert_same, duck

CASES = [
    (tf.tokenize_reviews, tf.TOKENIZE_REVIEWS_SQL),
    (tf.remove_review_stop_words, tf.REMOVE_REVIEW_STOP_WORDS_SQL),
    (tf.idf_by_category, tf.IDF_BY_CATEGORY_SQL),
    (tf.naive_bayes_term_weights, tf.NAIVE_BAYES_TERM_WEIGHTS_SQL),
    (tf.vocabulary_by_count, tf.VOCABULARY_BY_COUNT_SQL),
    (tf.word_frequencies_by_category, tf.WORD_FREQUENCIES_BY_CATEGORY_SQL),
    (tf.word_cloud_counts, tf.WORD_CLOUD_COUNTS_SQL),
    (tf.review_length_histogram, tf.REVIEW_LENGTH_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_tokenizer_edge_cases(spark):
    from revlens.operators.features import tokenizer
    df = spark.createDataFrame([(1, " A  b. "), (2, ""), (3, "  "), (4, "x y")], "id int, review_body string")
    got = {r.id: r.tokens for r in tokenizer().transform(df).collect()}
    assert got == {1: ["", "a", "", "b."], 2: [""], 3: [], 4: ["x y"]}


def test_hashed_counts_match_hashing_tf(spark, small_dir):
    counts = tf.hashed_term_counts(spark, small_dir)
    words = tf.remove_review_stop_words(spark, small_dir)
    h = HashingTF(numFeatures=262144)
    per_review = {r.review_id: r.words for r in words.collect()}
    got = {}
    for r in counts.collect():
        got.setdefault(r.review_id, {})[r.bucket] = r["count"]
    bucket = {w: h.indexOf(w) for w in {w for ws in per_review.values() for w in ws}}
    for rid, ws in per_review.items():
        want = {}
        for w in ws:
            want[bucket[w]] = want.get(bucket[w], 0.0) + 1.0
        assert got.get(rid, {}) == want
        assert sum(got.get(rid, {}).values()) == len(ws)


def test_tfidf_weights(spark, small_dir):
    out = tf.tfidf_vectors(spark, small_dir)
    assert out.where(F.col("weight") <= 0).count() == 0
    assert out.count() == out.select("review_id", "bucket").distinct().count()


def test_histogram_all_equal(spark):
    df = spark.createDataFrame([(5,), (5,)], "len int")
    got = text_profile.equal_width_histogram(df, "len").orderBy("bin").collect()
    assert [r["count"] for r in got] == [2] + [0] * 9
    assert all(r.lower == r.upper == 5.0 for r in got)


def test_histogram_reads_the_reviews_once(spark, mid_dir):
    plan = tf.review_length_histogram(spark, mid_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_histogram_without_values(spark):
    got = text_profile.equal_width_histogram(spark.createDataFrame([(None,)], "len int"), "len").collect()
    assert [(r["count"], r.lower) for r in got] == [(0, None)] * 10


def test_collocations_find_planted_phrase(spark):
    from revlens.functions.text import cloud_words
    # Made-up review text with one phrase repeated far above chance.
    texts = [("Toys", "the ice cream was here and ice cream again " + f"filler{i} word{i}") for i in range(60)]
    df = spark.createDataFrame(texts, "category string, review_body string")
    toks = df.select("category", cloud_words("review_body").alias("tokens"))
    got = text_profile.collocations(toks, "tokens", ["the", "and", "was", "here", "again"]).collect()
    pairs = {(r.word1, r.word2) for r in got}
    assert ("ice", "cream") in pairs
    assert all(r.score > 30 for r in got)


def _brute_force_collocations(docs, stops, threshold):
    import re
    stopset = {s.lower() for s in stops}
    unigrams, pairs, totals = {}, {}, {}
    for cat, text in docs:
        if text is None:
            continue
        toks = []
        for w in re.findall(r"[\w']+", text.lower()):
            w = w.replace("_", "")
            if not w or w.isdigit():
                continue
            w = re.sub(r"'s$", "", w)
            if w:
                toks.append(w)
        for w in toks:
            if w not in stopset:
                unigrams[(cat, w)] = unigrams.get((cat, w), 0) + 1
                totals[cat] = totals.get(cat, 0) + 1
        for a, b in zip(toks, toks[1:]):
            if a not in stopset and b not in stopset:
                pairs[(cat, a, b)] = pairs.get((cat, a, b), 0) + 1

    def ll(k, n, x):
        return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))

    out = {}
    for (cat, a, b), c12 in pairs.items():
        c1, c2, n = unigrams[(cat, a)], unigrams[(cat, b)], totals[cat]
        p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
        score = -2 * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))
        if score > threshold:
            out[(cat, a, b)] = score
    return out


def test_collocations_match_brute_force(spark):
    from revlens.functions.text import cloud_words
    # Made-up reviews, with odd rows: NULL and empty text, digits, possessives, upper case.
    docs = [("Toys", "The ice cream truck's bell rang. ICE CREAM again!"),
            ("Toys", None), ("Toys", ""), ("Toys", "123 456 ice cream 789"),
            ("Music", "Vinyl crackle, vinyl crackle and the vinyl crackle again; vinyl crackle.")]
    docs += [("Toys", f"ice cream and filler{i} toy{i} block{i}") for i in range(25)]
    docs += [("Music", f"vinyl crackle song{i} beat{i}") for i in range(25)]
    stops = ["the", "and", "again"]
    df = spark.createDataFrame(docs, "category string, review_body string")
    toks = df.where("review_body IS NOT NULL").select("category", cloud_words("review_body").alias("tokens"))
    got = {(r.category, r.word1, r.word2): r.score
           for r in text_profile.collocations(toks, "tokens", stops, threshold=5.0).collect()}
    want = _brute_force_collocations(docs, stops, 5.0)
    assert set(got) == set(want) and want
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9 * max(1.0, abs(want[k]))


def test_tfidf_weights_computed_by_hand(spark, odd_dir):
    words = {r.review_id: r.words for r in tf.remove_review_stop_words(spark, odd_dir).collect()}
    reviews = category_rows(spark, odd_dir, "train").select("category", "review_id", is_training("review_id").alias("t")).collect()
    bucket = cache(features.hashing_tf("words", "tf").indexOf)
    counts = {(r.category, r.review_id): Counter(map(bucket, words[r.review_id])) for r in reviews}
    n_docs = Counter(r.category for r in reviews if r.t)
    df = Counter((r.category, b) for r in reviews if r.t for b in counts[r.category, r.review_id])
    want = {(c, i, b): n * math.log((n_docs[c] + 1) / (df[c, b] + 1)) for (c, i), own in counts.items() if n_docs[c]
            for b, n in own.items()}
    got = {(r.category, r.review_id, r.bucket): r.weight for r in tf.tfidf_vectors(spark, odd_dir).collect()}
    assert got and set(got) == {k for k, w in want.items() if w}
    assert all(math.isclose(w, want[k], abs_tol=1e-9) for k, w in got.items())


def test_word_statistics_hold_no_row_per_review_and_word(spark, tmp_path):
    """Grouping by review and word would take memory for every word of every review; the rows are made up."""
    row = {c: "x" for c in REVIEW_COLUMNS} | {"star_rating": "5", "category": "Toys", "review_body": "the ball ball bounces"}
    rows = spark.range(40).select(*(F.lit(v).alias(c) for c, v in row.items() if c != "review_id"), F.col("id").cast("string").alias("review_id"))
    rows = rows.withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    rows.write.parquet(f"{tmp_path}/reviews.parquet")
    spark.createDataFrame([("Toys", "train", 3)], "category string, role string, negative_max int").write.parquet(f"{tmp_path}/categories.parquet")
    spark.createDataFrame([("the", "english")], "word string, list_name string").write.parquet(f"{tmp_path}/stop_words.parquet")
    found = tf.idf_by_category(spark, str(tmp_path))
    for report in (found, tf.naive_bayes_term_weights(spark, str(tmp_path))):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert not any("review_id" in line for line in plan.splitlines() if "Aggregate(key" in line)
    counts = {r.word: r.df for r in found.collect()}
    assert set(counts) == {"ball", "bounces"} and counts["ball"] == counts["bounces"] <= 40
