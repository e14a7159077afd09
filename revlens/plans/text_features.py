"""Text jobs: tokens, stop words, hashed counts, TF-IDF, vocabularies, word clouds, lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.ratings import negative_label
from revlens.functions.split import is_training
from revlens.functions.text import cloud_words, text_length
from revlens.operators import features, text_profile
from revlens.operators.current import current_reviews
from revlens.plans.inputs import category_rows, stops, training_rows
from revlens.plans.common_sql import CLEAN_CTE, CURRENT_CTE, TRAIN_SQL
from revlens.sources.tables import load


def _stops(spark: SparkSession, tables_dir: str) -> list[str]:
    return stops(spark, tables_dir)


def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_reviews(load(spark, tables_dir, "reviews"))
    return cur.where(F.col("review_body").isNotNull())


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case white-space tokens of every current review body."""
    return features.tokenizer("review_body", "tokens").transform(_bodies(spark, tables_dir)).select(
        "review_id", "tokens")


def remove_review_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every current review body without stop words."""
    return features.words_of(_bodies(spark, tables_dir), _stops(spark, tables_dir)).select("review_id", "words")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts (262,144 buckets) of every current review body."""
    words = features.words_of(_bodies(spark, tables_dir), _stops(spark, tables_dir))
    return features.hashed_counts(words.select("review_id", "words"))


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed counts of training-category reviews weighted by the category's training IDF.

    The IDF table has at most (training categories x buckets) rows, a bound
    fixed by the feature size, so it joins without shuffling the counts.
    """
    rows = category_rows(spark, tables_dir, "train").withColumn("is_train", is_training("review_id"))
    words = features.words_of(rows.select("category", "review_id", "is_train", "review_body"),
                              _stops(spark, tables_dir))
    tf = words.select("category", "review_id", "is_train", "words")
    counts = features.hashed_counts(tf.select(F.struct("category", "review_id", "is_train").alias("k"), "words"),
                                    key="k")
    counts = counts.select("k.category", "k.review_id", "k.is_train", "bucket", "count")
    train = counts.where("is_train")
    n_docs = rows.where("is_train").groupBy("category").agg(F.count(F.lit(1)).alias("n_docs"))
    df = train.groupBy("category", "bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = (n_docs.join(df, "category", "left")
           .select("category", "bucket", features.idf_weight(F.col("n_docs"), F.col("df")).alias("idf")))
    unseen = n_docs.select("category", features.idf_weight(F.col("n_docs"), F.lit(0)).alias("idf0"))
    joined = counts.join(F.broadcast(idf), ["category", "bucket"], "left").join(F.broadcast(unseen), "category")
    weight = F.col("count") * F.coalesce(F.col("idf"), F.col("idf0"))
    return (joined.select("category", "review_id", "bucket", weight.alias("weight"))
            .where(F.col("weight") != 0))


def _word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (category, word) over training rows: df, per-class term totals, N, n_c and idf.

    A word's occurrences and its presence are told apart within each review, so that one
    grouped aggregate with a map-side partial step does for both: no task holds more than
    the distinct words. The per-category row counts are a tiny broadcast side.
    """
    train = training_rows(spark, tables_dir).select(
        "category", "review_body",
        negative_label("rating", F.col("negative_max")).alias("label"))
    words = features.words_of(train, _stops(spark, tables_dir))

    def cells(found: F.Column, tf: int, df: int) -> F.Column:
        return F.transform(found, lambda w: F.struct(w.alias("word"), F.lit(tf).alias("tf"), F.lit(df).alias("df")))

    both = F.concat(cells(F.col("words"), 1, 0), cells(F.array_distinct("words"), 0, 1))
    per_word = words.select("category", "label", F.inline(both)).groupBy("category", "word").agg(
        F.sum("df").alias("df"),
        F.sum(F.when(F.col("label") == 0.0, F.col("tf")).otherwise(0)).alias("tf0"),
        F.sum(F.when(F.col("label") == 1.0, F.col("tf")).otherwise(0)).alias("tf1"))
    docs = train.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("label") == 0.0).alias("n0"),
        F.count_if(F.col("label") == 1.0).alias("n1"))
    out = per_word.join(F.broadcast(docs), "category")
    return out.withColumn("idf", features.idf_weight(F.col("n_docs"), F.col("df")))


def idf_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF of every word in each training category's training rows."""
    return _word_stats(spark, tables_dir).select("category", "word", "df", "idf")


def naive_bayes_term_weights(spark: SparkSession, tables_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Closed-form multinomial naive Bayes parameters per training category on word TF-IDF.

    log_prior = ln((n_c + a) / (N + 2a)); log_theta = ln((S_cj + a) / (sum_j S_cj + V a)),
    where S_cj, the class's summed TF-IDF weight of word j, is idf_j times the
    class's count of word j, and V is the category's number of distinct words.
    Class totals and V are one row per category, joined back to its words; both
    classes are reported for every word.
    """
    stats = _word_stats(spark, tables_dir)
    a = F.lit(float(smoothing))
    wide = stats.select(
        "category", "word", "n_docs", "n0", "n1",
        (F.col("idf") * F.col("tf0")).alias("s0"), (F.col("idf") * F.col("tf1")).alias("s1"),
    )
    totals = wide.groupBy("category").agg(F.sum("s0").alias("t0"), F.sum("s1").alias("t1"), F.count(F.lit(1)).alias("v"))
    wide = wide.join(F.broadcast(totals), "category")
    classes = F.array(
        F.struct(F.lit(0.0).alias("label"), F.col("n0").alias("n_c"), F.col("s0").alias("s"), F.col("t0").alias("t")),
        F.struct(F.lit(1.0).alias("label"), F.col("n1").alias("n_c"), F.col("s1").alias("s"), F.col("t1").alias("t")))
    long = wide.select("category", "word", "n_docs", "v", F.explode(classes).alias("c"))
    log_prior = F.log((F.col("c.n_c") + a) / (F.col("n_docs") + F.lit(2.0) * a))
    log_theta = F.log((F.col("c.s") + a) / (F.col("c.t") + F.col("v") * a))
    return long.select("category", F.col("c.label").alias("label"), "word",
                       log_prior.alias("log_prior"), log_theta.alias("log_theta"))


def vocabulary_by_count(spark: SparkSession, tables_dir: str, size: int = features.NUM_FEATURES) -> DataFrame:
    """The topic model's vocabulary: words of the topic-training category ranked by total count."""
    rows = category_rows(spark, tables_dir, "topic_train", rated=False)
    words = features.words_of(rows.select("review_id", "review_body"), _stops(spark, tables_dir))
    return features.vocabulary(words, "review_id", "words", size)


def word_frequencies_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-cloud word counts per category, stop words and numbers dropped."""
    bodies = _bodies(spark, tables_dir)
    words = bodies.select("category", cloud_words("review_body", _stops(spark, tables_dir)).alias("words"))
    return text_profile.word_counts(words, "words")


def word_cloud_counts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The 100 most frequent words of each word-cloud category with their relative weight."""
    cats = load(spark, tables_dir, "categories").where(F.col("word_cloud")).select("category")
    bodies = _bodies(spark, tables_dir).join(cats, "category", "inner")
    words = bodies.select("category", cloud_words("review_body", _stops(spark, tables_dir)).alias("words"))
    return text_profile.top_words(text_profile.word_counts(words, "words"), k)


def word_pair_collocations(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Neighbouring word pairs a word cloud would show as one phrase, per category."""
    bodies = _bodies(spark, tables_dir)
    tokens = bodies.select("category", cloud_words("review_body").alias("tokens"))
    return text_profile.collocations(tokens, "tokens", _stops(spark, tables_dir), threshold=threshold)


def review_length_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of current review body length, empty bins included."""
    lengths = load(spark, tables_dir, "reviews").withColumn("len", text_length("review_body"))
    lengths = current_reviews(lengths).select("len")
    return text_profile.equal_width_histogram(lengths, "len", bins)


# --- DuckDB statements of the expected results ---

_WS = "[ \\t\\n\\r\\f\\x0B]"
_STRIPPED = f"regexp_replace(lower(review_body), '{_WS}+$', '')"
# Tokens as MLlib's Tokenizer makes them: lower-case, split at each white-space
# character, trailing empty tokens dropped.
_TOKENS = (f"CASE WHEN {_STRIPPED} = '' AND review_body <> '' THEN []::VARCHAR[] "
           f"ELSE string_split_regex({_STRIPPED}, '{_WS}') END")
STOPS_CTE = "stops AS (SELECT list(DISTINCT lower(trim(word))) AS s FROM stop_words)"
_WORDS = f"list_filter({_TOKENS}, lambda t: NOT list_contains(stops.s, lower(t)))"

TOKENIZE_REVIEWS_SQL = f"""WITH {CURRENT_CTE}
SELECT review_id, {_TOKENS} AS tokens FROM cur WHERE review_body IS NOT NULL"""

REMOVE_REVIEW_STOP_WORDS_SQL = f"""WITH {CURRENT_CTE}, {STOPS_CTE}
SELECT review_id, {_WORDS} AS words FROM cur, stops WHERE review_body IS NOT NULL"""

_TRAIN_WORDS = f"""{CLEAN_CTE}, {STOPS_CTE},
tr AS (SELECT clean.*, c.negative_max FROM clean JOIN categories c USING (category)
       WHERE c.role = 'train' AND rating IS NOT NULL AND {TRAIN_SQL}),
w AS (SELECT category, review_id, rating, negative_max, unnest({_WORDS}) AS word FROM tr, stops),
n AS (SELECT category, count(*) AS n_docs FROM tr GROUP BY category),
d AS (SELECT category, word, count(DISTINCT review_id) AS df FROM w GROUP BY category, word),
idf AS (SELECT d.category, d.word, d.df, ln((n.n_docs + 1.0) / (d.df + 1.0)) AS idf
        FROM d JOIN n USING (category))"""

IDF_BY_CATEGORY_SQL = f"WITH {_TRAIN_WORDS} SELECT category, word, df, idf FROM idf"

NAIVE_BAYES_TERM_WEIGHTS_SQL = f"""WITH {_TRAIN_WORDS},
x AS (SELECT w.category, w.review_id, w.word,
             CASE WHEN rating <= negative_max THEN 1.0 ELSE 0.0 END AS label, count(*) * any_value(idf.idf) AS x
      FROM w JOIN idf USING (category, word) GROUP BY ALL),
s AS (SELECT category, label, word, sum(x) AS s FROM x GROUP BY ALL),
labels AS (SELECT * FROM (VALUES (0.0), (1.0)) t(label)),
grid AS (SELECT idf.category, idf.word, labels.label FROM idf, labels),
st AS (SELECT category, label, sum(s) AS s_total FROM s GROUP BY ALL),
nc AS (SELECT category, CASE WHEN rating <= negative_max THEN 1.0 ELSE 0.0 END AS label, count(*) AS n_c
       FROM tr GROUP BY ALL),
v AS (SELECT category, count(*) AS v FROM idf GROUP BY category)
SELECT g.category, g.label::DOUBLE AS label, g.word,
       ln((coalesce(nc.n_c, 0) + 1.0) / (n.n_docs + 2.0)) AS log_prior,
       ln((coalesce(s.s, 0) + 1.0) / (coalesce(st.s_total, 0) + v.v)) AS log_theta
FROM grid g LEFT JOIN s USING (category, label, word) LEFT JOIN st USING (category, label)
LEFT JOIN nc USING (category, label) JOIN n USING (category) JOIN v USING (category)"""

VOCABULARY_BY_COUNT_SQL = f"""WITH {CLEAN_CTE}, {STOPS_CTE},
m AS (SELECT review_id, review_body FROM clean JOIN categories c USING (category) WHERE c.role = 'topic_train'),
w AS (SELECT review_id, unnest({_WORDS}) AS word FROM m, stops),
s AS (SELECT word, count(*) AS total, count(DISTINCT review_id) AS docs FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY total DESC, word) - 1 AS INTEGER) AS index, word, total, docs
FROM s ORDER BY total DESC, word LIMIT 262144"""

CLOUD_WORDS_SQL = """list_filter(list_transform(list_filter(regexp_extract_all(lower(review_body), '[\\p{L}\\p{N}'']+'),
    lambda t: NOT regexp_full_match(t, '[0-9]+') AND NOT list_contains(stops.s, t)),
    lambda t: regexp_replace(t, '''s$', '')), lambda t: length(t) > 0)"""

WORD_FREQUENCIES_BY_CATEGORY_SQL = f"""WITH {CURRENT_CTE}, {STOPS_CTE},
w AS (SELECT category, unnest({CLOUD_WORDS_SQL}) AS word FROM cur, stops WHERE review_body IS NOT NULL)
SELECT category, word, count(*) AS count FROM w GROUP BY category, word"""

WORD_CLOUD_COUNTS_SQL = f"""WITH {CURRENT_CTE}, {STOPS_CTE},
w AS (SELECT category, unnest({CLOUD_WORDS_SQL}) AS word FROM cur JOIN categories c USING (category) CROSS JOIN stops
      WHERE review_body IS NOT NULL AND c.word_cloud),
cnt AS (SELECT category, word, count(*) AS count FROM w GROUP BY category, word),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY count DESC, word) AS rank,
             max(count) OVER (PARTITION BY category) AS top FROM cnt)
SELECT category, CAST(rank AS INTEGER) AS rank, word, count, count / top AS weight FROM r WHERE rank <= 100"""

REVIEW_LENGTH_HISTOGRAM_SQL = f"""WITH {CURRENT_CTE},
l AS (SELECT length(review_body) AS v FROM cur WHERE review_body IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM l),
c AS (SELECT CASE WHEN hi > lo THEN least(9, floor(10 * (v - lo) / (hi - lo))) ELSE 0 END AS bin,
             count(*) AS n FROM l, b GROUP BY ALL),
g AS (SELECT range AS bin FROM range(10))
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 10.0 AS lower,
       lo + (g.bin + 1) * (hi - lo) / 10.0 AS upper, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin"""
