"""Every corpus operator on awkward tables: missing values, repeated rows, clashing column names, no rows at all."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from revlens.llm import (decontamination, fill_in_middle, histogram_packing, jobs, packing, pii, quality_classifier,
                         quality_rules, secrets, simhash, source_divergence, substring_dedup, subwords, token_counts)

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept boolean, score double, row int, "
          "part int, bits string, rank int, share int, spans string, item_id string")
EXTRA = (None, None, None, True, 0.5, 1, 2, "x", 3, 4, "y", "z")
# Made-up texts for the test, one of them very long.
TEXTS = [None, "", " ", "\n\n", "word", "word", "a  b \x00 ▁ \U0001F600 é", "long text of words " * 20_000, "x" * 50_000]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def model():
    settings = subwords.SubwordSettings(buckets=64)
    return subwords.SubwordModel(settings, np.zeros(64, dtype=np.float32), 0.0, -1.0)


OPERATORS = {
    "packing": lambda docs, items: packing.pack(packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"))),
    "rules": lambda docs, items: quality_rules.score_documents(docs),
    "secrets": lambda docs, items: secrets.secret_report(docs, secrets.train_markov(secrets.identifier_samples(docs))),
    "classifier": lambda docs, items: subwords.score_texts(docs, model()),
    "tokens": lambda docs, items: token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")),
    "benchmark": decontamination.contamination,
    "personal data": lambda docs, items: pii.personal_data(docs),
    "substrings": lambda docs, items: substring_dedup.remove_repeats(docs),
    "differences": lambda docs, items: source_divergence.divergence(docs),
    "middle last": lambda docs, items: fill_in_middle.fill_in_middle(docs),
    "histogram packing": lambda docs, items: histogram_packing.pack(histogram_packing.token_pieces(docs, tokenizer("word_bpe_49k.json"))),
    "near duplicates": lambda docs, items: simhash.near_duplicates(docs),
}


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, t, *EXTRA) for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, "no id here", *EXTRA), (None, None, *EXTRA)]
    items = spark.createDataFrame([(1, None), (2, ""), (3, "too short"), (None, "an item without an id is an item too")],
                                  "item_id long, text string")
    return spark.createDataFrame(rows, SCHEMA), items, rows


@pytest.mark.parametrize("name", OPERATORS)
def test_awkward_rows(tables, name):
    docs, items, rows = tables
    found = OPERATORS[name](docs, items).collect()
    if name in ("benchmark", "differences"):  # all rows are of one source
        assert [r for r in found if name == "benchmark" or r["part"] == "pair"] == []
    elif name == "packing":
        assert sum(r["piece"] == 0 for r in found) == len(rows)
    elif name == "histogram packing":
        assert sum(r["start"] == 0 for r in found) == len(rows)
    else:
        assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows(tables, name):
    docs, items, _ = tables
    assert OPERATORS[name](docs.limit(0), items.limit(0)).collect() == []


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_documents_as_they_came(spark, tables, tmp_path, stage):
    docs, items, _ = tables
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (docs, docs.limit(0)):
        found = dict(corpus_pipeline.STAGES)[stage](spark, table, str(tmp_path))
        assert found.columns == docs.columns
        assert found.count() <= table.count()


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    copied, other, lone = ("the quick brown fox jumps over the lazy dog " * 5, "rain fell on the harbour all night long " * 5,
                           "seven old maps hung in the narrow hall " * 5)
    rows = [(1, copied), (1, copied), (2, copied), (2, other), (None, lone), (None, lone)]
    found = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, copied), (2, other), (None, lone)], key=str)


@pytest.mark.parametrize("job", [jobs.document_toxicity, jobs.document_quality])
@pytest.mark.parametrize("labels, score", [([], 0.5), ([(i, 1, 1) for i in range(9)], None), ([(i, i % 2, i % 2) for i in range(90, 140)], None),
                                           ([(None, 1, 0), (1, None, None)], 0.5)])
def test_labels_that_teach_nothing(spark, tables, tmp_path, job, labels, score):
    docs, _, rows = tables
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = job(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and len({r.score for r in found}) == 1
    assert all(0 < r.score < 1 for r in found) and score in (None, found[0].score)


def test_quality_learns_from_repeats_and_words(spark):
    texts = [" ".join(f"word{(i * k) % 97}" for k in range(1, 60)) if i % 2 else f"word{i % 97} " * 60 for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_classifier.fit_quality(docs, docs.where("doc_id < 200").selectExpr("doc_id", "doc_id % 2 AS quality"))
    assert np.mean([r.predicted == r.doc_id % 2 for r in subwords.score_texts(docs.where("doc_id >= 200"), model).collect()]) > 0.95
