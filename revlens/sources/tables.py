"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("reviews", "review_lines", "deliveries", "member_scores", "categories", "stop_words")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One project table; ``tables_dir`` holds ``<name>.parquet`` files or folders."""
    return spark.read.parquet(table_path(tables_dir, name))
