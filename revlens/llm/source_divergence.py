"""How the sources of each language differ in the words they use.

Words are shuffled as 64-bit digests. Their text is written once beside the
digests and read again only where it is needed: to see, by the smallest and the
largest string of each digest that counts, whether two words share one, and to
name the words that are reported. Words that do share a digest are told apart
by a number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.batches import buffer_of, slices, word_codes
from revlens.session import storage_root

SCALE = 1_000_000_000
# Counts, one for each word and source, that one task brings together before it hands them on.
MAX_COUNTED = 1_000_000
# Word counts, words times sources, that one task holds at once.
MAX_CELLS = 1 << 20

_LETTERS = np.full(256, 32, dtype=np.uint8)  # what each byte of a text becomes: letters stay, others part the words
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)


def _written(df: DataFrame) -> DataFrame:
    """The same rows from a table of their own in the shared folder, of which later jobs read only the columns they need."""
    spark: SparkSession = df.sparkSession
    path = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    raw, offsets = buffer_of(batch["text"])
    plain = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LETTERS[raw]))
    codes, ends, words = word_codes(plain)
    kinds = max(1, len(words))
    doc = np.repeat(np.arange(batch.num_rows), np.diff(ends))
    # Once per document and word, with its occurrences.
    key, times = np.unique(doc * kinds + codes, return_counts=True)
    doc, code = np.divmod(key, kinds)
    return pa.table({"lang": batch["lang"].take(pa.array(doc)), "term": words.take(pa.array(code)), "source": batch["source"].take(pa.array(doc)),
                     "n": times, "docs": np.ones(len(key), dtype=np.int64)})


def _total(parts: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(parts).group_by(["lang", "term", "source"]).aggregate([("n", "sum"), ("docs", "sum")])
    return found.select(["lang", "term", "source", "n_sum", "docs_sum"]).rename_columns(["lang", "term", "source", "n", "docs"])


def _by_term(counts: pa.Table) -> list[pa.RecordBatch]:
    found = counts.group_by(["lang", "term"]).aggregate([("docs", "sum"), ("source", "list"), ("n", "list")])
    return found.select(["lang", "term", "docs_sum", "source_list", "n_list"]).rename_columns(
        ["lang", "term", "docs", "source", "n"]).to_batches(65_536)


def counted(batches: Iterator[pa.RecordBatch], most: int = MAX_COUNTED) -> Iterator[pa.RecordBatch]:
    """Word counts of many documents, handed on whenever ``most`` counts have come together."""
    parts: list[pa.Table] = []
    for part in slices(batches):
        parts.append(_count_slice(part))
        if sum(p.num_rows for p in parts) > most:
            parts = [_total(parts)]
            if parts[0].num_rows > most / 2:
                yield from _by_term(parts.pop())
    if parts:
        yield from _by_term(_total(parts))


def term_counts(docs: DataFrame) -> DataFrame:
    """By ``lang`` and ``term`` the documents with the term, ``docs``, and its occurrences ``n`` in each ``source``, within each task.

    Words are runs of letters and of characters beyond ASCII; A to Z count as lower case.
    ``source`` is a number.
    """
    return docs.mapInArrow(counted, "lang string, term string, docs long, source array<int>, n array<long>")


def _kept(terms: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of a language, with their counts in each source."""
    key = ["lang", "digest", "part"]
    # One shuffle serves both groupings, as equal keys of the second lie together after it.
    cells = terms.drop("term").repartition("lang", "digest").select(*key, "docs", F.posexplode(F.arrays_zip("source", "n")).alias("i", "cell"))
    counts = cells.groupBy(*key, "cell.source").agg(F.sum("cell.n").alias("n"), F.sum(F.when(F.col("i") == 0, F.col("docs"))).alias("docs"))
    counts = counts.groupBy(*key).agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                                      F.collect_list("source").alias("source"), F.collect_list("n").alias("n"))
    return _written(counts.where(F.col("docs") >= min_docs).drop("docs"))


def kept_terms(terms: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """The terms that count, and all terms with the number ``part`` that tells those of one digest apart."""
    terms = terms.withColumn("part", F.lit(0))
    kept = _kept(terms, min_docs)
    texts_of = terms.join(kept.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(
        F.min("term").alias("first"), F.max("term").alias("last"))
    shared = _written(texts_of.where(F.col("first") < F.col("last")).select("digest"))
    if shared.isEmpty():
        return kept, terms
    parts = terms.join(shared, "digest", "left_semi").select("digest", "term").distinct().withColumn(
        "part", F.row_number().over(Window.partitionBy("digest").orderBy("term")))
    terms = _written(terms.drop("part").join(parts, ["digest", "term"], "left").withColumn("part", F.coalesce("part", F.lit(0))))
    return _kept(terms, min_docs), terms


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total) in exact whole numbers; three decimals at a time, so that nothing overflows."""
    out = np.zeros(np.broadcast(count, total).shape, dtype=np.int64)
    for _ in range(3):
        digits, count = np.divmod(count * 1000, total)
        out = out * 1000 + digits
    return out + 1


class Sources:
    """The sources of each language, and the sums of counts and kept terms that shares refer to.

    The report has a row for each pair of sources, so they are few beside the terms.
    """

    def __init__(self, docs: DataFrame):
        rows = docs.select("lang", "source").distinct().toArrow().combine_chunks()
        self.names = rows["source"].unique().sort()
        self.of = {lang: pc.index_in(rows.filter(pc.equal(rows["lang"], lang))["source"], self.names).sort().to_numpy()
                   for lang in rows["lang"].unique().to_pylist()}
        self.scale: dict[str, np.ndarray] = {}
        self.scale_of_all: dict[str, int] = {}

    def numbered(self, docs: DataFrame) -> DataFrame:
        """The documents with a number in place of the name of their source."""
        names = docs.sparkSession.createDataFrame(list(enumerate(self.names.to_pylist())), "number int, source string")
        return docs.join(F.broadcast(names), "source").select("lang", "text", F.col("number").alias("source"))

    def add_up(self, kept: DataFrame) -> None:
        """Takes the sums from the terms that count."""
        cells = kept.select("lang", F.explode(F.arrays_zip("source", "n")).alias("cell"))
        found = {(r[0], r[1]): r[2] for r in cells.groupBy("lang", "cell.source").agg(F.sum("cell.n")).collect()}
        for lang, terms, total in kept.groupBy("lang").agg(F.count("*"), F.sum("total")).collect():
            self.scale[lang] = np.array([found.get((lang, k), 0) + terms for k in self.of[lang].tolist()], dtype=np.int64)
            self.scale_of_all[lang] = total + terms

    def pairs(self) -> pa.Table:
        """Each source of a language with each other one."""
        parts = [(lang, own[a], own[b]) for lang, own in self.of.items() for a, b in [np.nonzero(~np.eye(len(own), dtype=bool))]]
        return pa.table({"lang": pa.array([lang for lang, a, _ in parts for _ in a], pa.string()),
                         **{c: self.names.take(pa.array(np.concatenate([p[k] for p in parts] or [[]]).astype(np.int64)))
                            for k, c in ((1, "source"), (2, "item"))}})

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
        """Terms of one language at a time with their counts, a row for each term and a column for each source."""
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["lang"], lang))
                step = max(1, MAX_CELLS // len(self.of[lang]))
                for part in (own.slice(i, step) for i in range(0, own.num_rows, step)):
                    counts = np.zeros((part.num_rows, len(self.of[lang])), dtype=np.int64)
                    column = np.searchsorted(self.of[lang], part["source"].flatten().to_numpy())
                    counts[pc.list_parent_indices(part["source"]).to_numpy(), column] = part["n"].flatten().to_numpy()
                    yield lang, part, counts


def _gain(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rows(lang: str, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * n, pa.string()), **columns})


def source_pairs(kept: DataFrame, sources: Sources) -> DataFrame:
    """(``lang``, ``source``, ``item``, ``value``): how far each source is from each other one of its language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for lang, _, counts in sources.blocks(batches):
            p = shares(counts + 1, sources.scale[lang])
            sums[lang] = sums.get(lang, 0) + np.stack([_gain(p[:, k: k + 1], p).sum(axis=0) for k in range(p.shape[1])])
        for lang, found in sums.items():
            own, other = np.divmod(np.arange(found.size), len(found))
            names = sources.names.take(pa.array(sources.of[lang]))
            yield _rows(lang, source=names.take(pa.array(own)), item=names.take(pa.array(other)), value=found.ravel())

    sums = kept.select("lang", "source", "n").mapInArrow(run, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = kept.sparkSession.createDataFrame(sources.pairs())
    return pairs.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0).cast("long")))


def leading_terms(kept: DataFrame, terms: DataFrame, sources: Sources, top: int) -> DataFrame:
    """(``lang``, ``source``, ``item``, ``value``, ``rank``): the words that a source uses more than its language, to rank ``top``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part, counts in sources.blocks(batches):
            p = shares(counts + 1, sources.scale[lang])
            q = shares(part["total"].to_numpy()[:, None] + 1, np.array(sources.scale_of_all[lang]))
            term, source = np.nonzero((counts > 0) & (p > q))
            at = pa.array(term)
            yield _rows(lang, source=sources.names.take(pa.array(sources.of[lang][source])), value=_gain(p, q)[term, source],
                        digest=part["digest"].take(at), part=part["part"].take(at))

    found = kept.mapInArrow(run, "lang string, source string, value long, digest long, part int")
    place = Window.partitionBy("lang", "source")
    # Words level with the last rank all stay until their text decides.
    rank = F.rank().over(place.orderBy(F.desc("value")))
    found = _written(found.withColumn("rank", rank).where(F.col("rank") <= top).drop("rank"))
    names = terms.select("digest", "part", "term").join(found.select("digest", "part").distinct(), ["digest", "part"], "left_semi").groupBy(
        "digest", "part").agg(F.min("term").alias("item"))
    rank = F.row_number().over(place.orderBy(F.desc("value"), "item"))
    return found.join(names, ["digest", "part"]).withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "source", "item", "value", "rank")


def divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Ranks for each source of a language the other sources by distance, and the words it favours.

    Columns: ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item``, ``value``, ``rank``.
    Words in fewer than ``min_docs`` documents of the language don't count. Shares of
    words are whole numbers in billionths, smoothed by one; a value is the squared
    difference of two shares over the second one, for pairs summed over all words. Missing
    texts, languages and sources count as empty ones. A source without words is compared
    all the same; if its language has no word that counts, all distances are 0.
    """
    docs = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    sources = Sources(docs)
    terms = _written(term_counts(sources.numbered(docs)).withColumn("digest", digest(F.col("term"))))
    kept, terms = kept_terms(terms, min_docs)
    sources.add_up(kept)
    pairs = source_pairs(kept, sources).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    words = leading_terms(kept, terms, sources, top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(words.withColumn("part", F.lit("term")).select(columns))


SOURCE_DIFFERENCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents),
words AS (
  SELECT doc, lang, source, translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs),
kept AS (
  SELECT lang, term, count(*)::HUGEINT AS total FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3),
counts AS (
  SELECT lang, source, term, count(*)::HUGEINT AS n FROM words JOIN kept USING (lang, term) GROUP BY lang, source, term),
groups AS (SELECT DISTINCT lang, source FROM docs),
scales AS (
  SELECT g.lang, g.source, coalesce((SELECT sum(n) FROM counts c WHERE c.lang = g.lang AND c.source = g.source), 0)
         + (SELECT count(*) FROM kept k WHERE k.lang = g.lang) AS scale
  FROM groups g),
shares AS (
  SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n, 1 + 1000000000 * (coalesce(c.n, 0) + 1)::HUGEINT // scale::HUGEINT AS p,
         1 + 1000000000 * (k.total + 1) // (sum(k.total) OVER (PARTITION BY s.lang, s.source) + count(*) OVER (PARTITION BY s.lang, s.source))::HUGEINT AS q
  FROM scales s JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
