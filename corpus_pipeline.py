"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage gets what the one before it
kept, written as Parquet below the shared folder and read again, so a lost
executor never takes a finished stage with it. All stages but the last return
documents with the columns they came with.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, packing, pii, quality_rules, simhash
from revlens.session import storage_root
from revlens.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.passing_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row, the one with the smallest id, of each group of near duplicates.

    Rows are told apart by a key of their own, so ids may be missing or shared.
    The key is stored with the rows, as it could come out differently if computed again.
    """
    path = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}/rows"
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "key")
    kept = groups.join(rows.select("key", order.alias("order")), "key").groupBy("group").agg(F.min("order")["key"].alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_benchmark(docs, load(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks personal data in the texts."""
    return pii.masked_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenizes the documents and places their pieces in sequences; the tokenizer lies in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents table; returns the packed pieces."""
    folder = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = load(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
