"""Replaying a stored table as a stream of files in arrival order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import storage_root, stored_paths


ROWS_PER_FILE = 100_000


def files_per_range(spark: SparkSession, folder: str) -> int:
    """The number of files that each range in ``folder`` has: a stream that takes so many at a time takes one range.

    The files of one write have the same name but for their number.
    """
    writes = Counter(path.rsplit("/", 1)[1].split("-", 2)[-1] for path in stored_paths(spark, f"{folder}/*.parquet"))
    return max(writes.values(), default=1)


def replay_files(df: DataFrame, order: str, folder: str, slices: int = 4) -> str:
    """Writes ``df`` into ``folder`` as ``slices`` consecutive ranges of ``order``, oldest first.

    All ranges of a call have equally many files, however the input was split, so that
    a stream can take them one at a time.
    """
    for _ in replay_ranges(df, order, folder, slices, even=True):
        pass
    return folder


def replay_ranges(df: DataFrame, order: str, folder: str, slices: int = 4, even: bool = False) -> Iterator[None]:
    """Writes ``df`` into ``folder`` range by range of ``order``, and stops after each for whoever reads it.

    Each range is its own write, so file times follow the order and a file stream source
    reads the ranges in sequence. A later call adds what the folder lacks, late rows too:
    it counts the rows of each ``order`` value on both sides, which reads that column
    alone, and compares whole rows only where the numbers differ. If nothing lacks, it stops once,
    for files that a stopped reader left. Rows are shuffled only for ``even`` numbers of files.
    """
    spark = df.sparkSession
    if stored_paths(spark, f"{folder}/*.parquet"):
        storage_root(spark)
        held = spark.read.schema(df.schema).parquet(folder)
        counts = [rows.groupBy(order).count() for rows in (df, held)]
        changed = counts[0].exceptAll(counts[1]).select(order).checkpoint()
        if changed.isEmpty():
            yield
            return
        here, there = (rows.join(changed, order, "left_semi").select(df.columns) for rows in (df, held))
        df = here.exceptAll(there).checkpoint()
    key = F.col(order).cast("double")
    probs = [i / slices for i in range(1, slices)]
    found = df.select(F.percentile_approx(key, probs, 10000).alias("q"), F.min(key).alias("least"), F.count("*").alias("n")).first()
    files = max(1, -(-found["n"] // (slices * ROWS_PER_FILE)))
    edges = [None, *sorted(set(found["q"] or []) - {found["least"]}), None]  # no range is empty
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.where(key >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(key < F.lit(edges[i + 1]))
        (part.repartition(files) if even else part).write.mode("append").parquet(folder)
        yield
