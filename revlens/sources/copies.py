"""Stored results that are made anew from time to time.

Every copy gets a folder of its own below the result's path. It counts once its
write has finished, and readers take the newest one that counts. Nothing stored
earlier is overwritten or removed, so a stopped write loses nothing and a job
that still reads an earlier copy keeps it. When old copies may go is up to
whoever runs the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from revlens.session import stored_paths

MARK = "_SUCCESS"  # Spark's own mark of a finished write


def new_copy(path: str) -> str:
    """A folder for the next copy; names sort by time."""
    return f"{path}/{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def newest_copy(spark: SparkSession, path: str) -> str | None:
    """The newest finished copy below ``path``, if there is one."""
    done = stored_paths(spark, f"{path}/*/{MARK}")
    return done[-1].rsplit("/", 1)[0] if done else None


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Marks a copy that several writes made up, once all of them are done."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARK}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(mark)


def store_copy(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Writes ``df`` as the next copy and reads it back."""
    folder = new_copy(path)
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_copy(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished copy as a table."""
    folder = newest_copy(spark, path)
    if folder is None:
        raise FileNotFoundError(f"nothing finished is stored below {path}")
    return spark.read.parquet(folder)
