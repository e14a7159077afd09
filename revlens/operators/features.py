"""Text features: tokens, stop words, hashed term counts, IDF and vocabularies.

The feature steps are MLlib's own transformers (Tokenizer, StopWordsRemover,
HashingTF), so stored models carry exactly the featurization they were
trained with. Statistics over words (document frequencies, IDF, vocabularies)
are grouped aggregates with a map-side partial step, so a hot word costs one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import with_positions

NUM_FEATURES = 262144


def stop_word_list(stop_words: DataFrame, list_name: str | None = None) -> list[str]:
    """Distinct trimmed stop words, lower-cased, sorted.

    A stop list is a fixed dictionary, not data that grows with the reviews.
    """
    df = stop_words if list_name is None else stop_words.where(F.col("list_name") == list_name)
    words = df.select(F.lower(F.trim("word")).alias("w")).where(F.col("w") != "").distinct()
    return sorted(r.w for r in words.collect())


def tokenizer(input_col: str = "review_body", output_col: str = "tokens") -> Tokenizer:
    """Lower-cases and splits at white space; leading and inner empty tokens stay, trailing ones go."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_word_remover(stops: list[str], input_col: str = "tokens", output_col: str = "words") -> StopWordsRemover:
    """Drops stop words ignoring case, keeping order and repeats of the rest."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=list(stops),
                            caseSensitive=False, locale="en_US")


def hashing_tf(input_col: str = "words", output_col: str = "tf", num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw term counts in MurmurHash3 buckets (seed 42); words sharing a bucket add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def words_of(df: DataFrame, stops: list[str], text: str = "review_body", output_col: str = "words") -> DataFrame:
    """Adds the stop-word-free token list of ``text`` (rows with NULL text must be filtered first)."""
    toks = tokenizer(text, "_tokens").transform(df)
    return stop_word_remover(stops, "_tokens", output_col).transform(toks).drop("_tokens")


def sparse_entries(vector: str | Column) -> Column:
    """(index, value) structs of a sparse vector column, as an array to explode."""
    parts = F.unwrap_udt(vector)  # the stored form: type, size, indices, values
    return F.arrays_zip(parts["indices"].alias("bucket"), parts["values"].alias("value"))


def hashed_counts(df: DataFrame, key: str = "review_id", words: str = "words",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """One row per (key, bucket) with the bucket's term count; no shuffle."""
    tf = hashing_tf(words, "_tf", num_features).transform(df)
    return (tf.select(key, F.explode(sparse_entries("_tf")).alias("_e"))
            .select(key, F.col("_e.bucket").alias("bucket"), F.col("_e.value").alias("count")))


def document_frequency(terms: DataFrame, by: list[str], doc: str, term: str) -> DataFrame:
    """Documents containing each term per group: rows (by..., term, df)."""
    return terms.select(*by, doc, term).distinct().groupBy(*by, term).agg(F.count(F.lit(1)).alias("df"))


def idf_weight(n_docs: Column, df: Column) -> Column:
    """ln((N + 1) / (df + 1)), MLlib's smoothed inverse document frequency."""
    return F.log((n_docs + F.lit(1.0)) / (df + F.lit(1.0)))


def word_totals(words: DataFrame, doc: str = "review_id", col: str = "words") -> DataFrame:
    """Every word with its count (``total``) and the number of documents that have it (``docs``)."""
    per_doc = (words.select(doc, F.explode(col).alias("word"))
               .groupBy(doc, "word").agg(F.count(F.lit(1)).alias("n")))
    return per_doc.groupBy("word").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("docs"))


def vocabulary(words: DataFrame, doc: str = "review_id", col: str = "words",
               size: int = NUM_FEATURES) -> DataFrame:
    """The ``size`` most frequent words: (index, word, total, docs), ties by word. No task ranks them all."""
    ranked = with_positions(word_totals(words, doc, col), [F.col("total").desc(), F.col("word")])
    return ranked.where(F.col("index") < size).select(F.col("index").cast("int").alias("index"), "word", "total", "docs")
