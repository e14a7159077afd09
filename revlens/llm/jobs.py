"""The corpus jobs: each applies one operator to the whole documents table of a folder.

Jobs that need a tokenizer take its file's path, or find it in the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (decontamination, fill_in_middle, histogram_packing, packing, pii, quality_rules, secrets, simhash,
                         source_divergence, substring_dedup, token_counts)
from revlens.llm.quality_classifier import fit_quality
from revlens.llm.subwords import SubwordModel, score_texts
from revlens.llm.toxicity import fit_toxicity
from revlens.sources.tables import load


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenizes all documents and packs them into as few 2,048-token sequences as best fit finds."""
    pieces = packing.token_pieces(load(spark, tables_dir, "documents"), tokenizer or _tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures every document, records the rules it fails, and applies the current policy."""
    return quality_rules.score_documents(load(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds credentials and other random-looking strings in every document."""
    docs = load(spark, tables_dir, "documents")
    return secrets.secret_report(docs, secrets.train_markov(secrets.identifier_samples(docs)))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Counts every document's tokens and finds where a text over 4,096 tokens would be cut."""
    return token_counts.count_tokens(load(spark, tables_dir, "documents"), tokenizer or _tokenizer("piece_bpe_32k.model"))


def _scored(docs: DataFrame, model: SubwordModel, held_out: Column) -> DataFrame:
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns toxicity from two thirds of the labelled documents and scores all documents."""
    docs, labels, held_out = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"), _remainder(3) == 1
    return _scored(docs, fit_toxicity(docs, labels.where(~held_out)), held_out)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns quality from three quarters of the labelled documents and scores all documents."""
    docs, labels, held_out = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"), _remainder(4) == 2
    return _scored(docs, fit_quality(docs, labels.where(~held_out)), held_out)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists the documents that hold a benchmark item, with the items they hold."""
    return decontamination.contamination(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds personal data in every document."""
    return pii.personal_data(load(spark, tables_dir, "documents"))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes every 200-byte passage that occurs twice anywhere in the corpus."""
    return substring_dedup.remove_repeats(load(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.near_duplicates(load(spark, tables_dir, "documents"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compares the vocabulary of every source with that of the others and of the whole language."""
    return source_divergence.divergence(load(spark, tables_dir, "documents"))


def middle_last_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves the middle of every document to its end; digests stand for the output and for the text restored from it."""
    found = fill_in_middle.fill_in_middle(load(spark, tables_dir, "documents"))
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))


def pack_by_length(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenizes all documents and packs them into 4,096-token sequences by the histogram of their lengths."""
    pieces = histogram_packing.token_pieces(load(spark, tables_dir, "documents"), tokenizer or _tokenizer("word_bpe_49k.json"))
    return histogram_packing.pack(pieces)
