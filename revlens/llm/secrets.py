"""Secrets in texts: known forms by pattern, unknown ones by character statistics.

Two Markov models of neighbouring characters, one of random strings and one of
ordinary identifiers, are compared by their log-likelihood ratio; a token that
reads like a random string is reported, whatever characters it is made of. The
ratio adds up along the token, so short ones need clearer signs. Everything
runs as DataFrame expressions: matches are cut out with regular expressions,
and their places follow from the lengths of the text between them by a running
sum.
"""

from __future__ import annotations

import operator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.batches import texts

# kind: pattern, group whose length counts, least length. The order breaks ties between spans.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "random": (r"[A-Za-z0-9+/_=-]{8,}", 0, 8),  # below that, too few pairs to tell a random string from a word
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:-1]
OPEN, CLOSE = "\x01", "\x02"  # marks around random tokens in a working copy of the text
CODES = 128  # the models cover ASCII
# On held-out text: finds 97 % of random strings of 8 letters and over 99 % from 12 on, and takes 1 ordinary word in 4,000 for one.
THRESHOLD = 12.0


def identifier_samples(docs: DataFrame, rows: int = 20_000) -> DataFrame:
    """Labelled samples (``sample``, ``is_random``) for the two models, from about ``rows`` documents.

    Ordinary samples are all long words of these documents, with numbers in them set
    apart by punctuation, and plain numbers; random ones are digests of the
    documents' ids, written in hexadecimal and in base 64.
    """
    share = min(1.0, rows / max(1, docs.count()))
    some = texts(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    digest = F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256)
    random = some.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("sample"), F.lit(True).alias("is_random"))
    part = "(?:[A-Za-z]++|[0-9]++)"
    words = F.regexp_extract_all("text", F.lit(f"(?<![A-Za-z0-9+/_=-]){part}(?:[+/_=-]++{part})*+(?![A-Za-z0-9+/_=-])"), F.lit(0))
    words = F.filter(words, lambda w: F.length(w) >= PATTERNS["random"][2])
    number = F.abs(F.xxhash64("doc_id")).cast("string")
    ordinary = some.select(F.explode(F.concat(words, F.array(number))).alias("sample"), F.lit(False).alias("is_random"))
    return ordinary.union(random)


def train_markov(samples: DataFrame, smoothing: float = 0.5) -> np.ndarray:
    """Log-likelihood ratio (random against ordinary) of each character following another.

    Entry ``128 * a + b`` belongs to character b after character a. Samples
    that are missing or not ASCII are left out.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("sample") - 1), lambda i: F.substring("sample", i, F.lit(2)))
    counts = (samples.where(F.col("sample").rlike(r"^[\x01-\x7F]{2,}$"))
              .select("is_random", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").agg(F.count("*").alias("n")))
    table = np.full((2, CODES, CODES), smoothing)
    for row in counts.collect():  # at most 2 * 128 * 128 rows
        table[int(row["is_random"]), ord(row["pair"][0]), ord(row["pair"][1])] += row["n"]
    chance = np.log(table / table.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def likelihood_ratio(token: Column, ratios: np.ndarray) -> Column:
    """Log-likelihood ratio of an ASCII token: the further above 0, the surer it is a random string."""
    table = F.lit(ratios)
    codes = F.transform(F.split(token, "(?!^)"), F.ascii)
    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(codes, start, lambda x, b: F.struct(
        (x["total"] + F.coalesce(F.element_at(table, x["last"] * CODES + b + 1), F.lit(0.0))).alias("total"), b.alias("last")),
        lambda x: x["total"])


def _marked(ratios: np.ndarray, threshold: float) -> Column:
    """The text with marks around each token that reads like a random string."""
    text, pattern = F.translate("text", OPEN + CLOSE, "  "), F.lit(PATTERNS["random"][0])
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("token"))
    return F.array_join(F.transform(parts, lambda x: F.concat(x["gap"], F.when(
        likelihood_ratio(x["token"], ratios) > threshold, F.concat(F.lit(OPEN), x["token"], F.lit(CLOSE))).otherwise(
        F.coalesce(x["token"], F.lit(""))))), "")


def _matches(kind: str) -> Column:
    """All matches of a pattern in order: text length before each, its own length, and whether it counts."""
    pattern, group, least = PATTERNS[kind]
    text, marks = F.col("text"), 0
    if kind == "random":
        text, marks, pattern, group = F.col("marked"), 2, f"{OPEN}([^{CLOSE}]*+){CLOSE}", 1
    pattern = F.lit(pattern)
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"))

    def row(x: Column, i: Column) -> Column:
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"),
                        (F.length(x["match"]) - marks).alias("size"), (F.length(x["value"]) >= least).alias("counts"))

    rows = F.filter(F.transform(found, row), lambda x: x["size"].isNotNull())
    return F.when(F.regexp_like(text, pattern), rows).otherwise(F.array())


def secret_spans(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its spans: (``start``, ``kind``, ``end``) in characters, the end excluded.

    Spans are ordered by start, then kind. A random token that overlaps a span
    of a known form is left out. A missing text counts as empty; repeated rows
    and rows without an id each get a row of their own.
    """
    found = F.concat(*map(_matches, KINDS))
    rows = texts(docs).withColumn("row", F.monotonically_increasing_id()).withColumn("marked", _marked(ratios, threshold))
    rows = rows.select("doc_id", "row", F.explode_outer(found).alias("m")).select("doc_id", "row", "m.*").repartition("row")
    place = Window.partitionBy("row", "kind").orderBy("i")
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(place)).withColumn("start", F.col("end") - F.col("size"))
    known = F.col("counts") & (F.col("kind") < len(BASE_KINDS))
    forward = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("row").orderBy(F.col("start").desc()).rangeBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("known_end", F.max(F.when(known, F.col("end"))).over(forward))
            .withColumn("known_start", F.min(F.when(known, F.col("start"))).over(backward)))
    apart = (F.coalesce(F.col("known_end"), F.lit(0)) <= F.col("start")) & (
        F.col("known_start").isNull() | (F.col("known_start") >= F.col("end")))
    span = F.when(known | (F.col("counts") & apart), F.struct("start", "kind", "end"))
    return rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Per document the number of spans of each known form, a digest of those, and all spans as text."""
    found = secret_spans(docs, ratios, threshold)
    known = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, partial(operator.eq, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
